"""Secrets in texts: candidate strings judged by a random forest.

Candidates are words with a long run of letters and digits.  The forest, which
is trained on labelled findings, removes those that only look like secrets:
checksums, commit and record ids, version strings and examples.  Everything is
done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: At least so many characters of a candidate come in one run.
RUN = 16
LETTERS = "A-Za-z+/_-"
#: A whole run with a digit in it; names of settings mostly have none.
VALUE = rf"(?<![0-9{LETTERS}])(?=[{LETTERS}]*[0-9])[0-9{LETTERS}]{{{RUN},}}"
#: Words before a candidate that count as its neighbours; one word after it does, too.
BEFORE = 3

SECRET_WORDS = r"pass(word|wd|phrase)?|pwd|secret|token|api.?key|auth\w*|bearer|credentials?|private|akia|signature"
HARMLESS_WORDS = (r"commit|sha\d*|md5|checksum|digest|hash|revision|uuid|guid|etag|version|build|order|invoice|isbn|"
                  r"tracking|serial|example|sample|dummy|placeholder|page|file|image")
HARMLESS_PATHS = r"test|example|sample|fixture|mock|docs?/|\.lock|changelog|readme"
#: Parts of words that people put into names but generators of secrets don't.
DICTIONARY = (r"example|sample|test|dummy|user|name|file|data|image|page|index|version|build|release|order|item|"
              r"your|here|key|secret|token|password|change|lorem|ipsum|the|and|ing|tion|ment|xxx+|000+|123+|abc")

#: Labelled findings, all made up: is it a secret, its path, the words before and after, and an expression for the
#: string, in which `h` is a random hexadecimal text of 64 characters and `i` the number of the variant.
FINDINGS = (
    (1, "src/config.py", "the token =", "in", "left(h, 40)"),
    (1, "notes", "that token =", "the", "left(h, 40)"),
    (1, "app/settings.yml", "and password=", "of", "left(h, 18)"),
    (1, "notes", "with the and", "is", "concat('AKIA', upper(translate(left(h, 16), '018', 'GKZ')))"),
    (1, "deploy/env", "export aws_secret_access_key =", "region", "left(base64(unhex(h)), 40)"),
    (1, "src/client.ts", "const api_key =", "send", "concat('sk_live_', left(base64(unhex(h)), 24))"),
    (1, "src/http.go", "Authorization: Bearer", "header", "replace(base64(unhex(h)), '=', '')"),
    (1, "notes", "my auth token is", "please", "concat('ghp_', left(replace(base64(unhex(h)), '/', 'x'), 36))"),
    (0, "changelog.md", "fixed in commit", "by", "left(h, 40)"),
    (0, "notes", "see commit", "for", "left(h, 40)"),
    (0, "download.html", "file sha256 checksum", "size", "h"),
    (0, "notes", "the md5 hash", "of", "left(h, 32)"),
    (0, "yarn.lock", "resolved integrity", "version", "concat('sha512-', base64(unhex(h)))"),
    (0, "notes", "record uuid", "was",
     "concat_ws('-', left(h, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))"),
    (0, "docs/setup.md", "set password to", "or", "concat('your_password_here_', i)"),
    (0, "tests/test_login.py", "token =", "assert", "concat('example_token_', left(h, 4))"),
    (0, "readme", "for example", "is", "concat('AKIAEXAMPLE', i, '0000EXAMPLE')"),
    (0, "notes", "the page file", "and", "concat('image_data_version_', i)"),
    (0, "notes", "and then the", "of", "concat('release-build-', i, '-index')"),
    (0, "orders.csv", "tracking order", "sent", "lpad(conv(left(h, 12), 16, 10), 16, '4')"),
    (0, "notes", "of the card", "and", "lpad(conv(left(h, 12), 16, 10), 16, '4')"),
    (0, "notes", "mail to the", "with", "concat('user_name_', i, '_test')"),
)
VARIANTS = 40

FEATURES = ("length", "class_changes", "digit_share", "upper_share", "dictionary_share", "harmless_path",
            "secret_near", "harmless_near")


def with_features(found: DataFrame) -> DataFrame:
    """Add what the forest looks at to candidates (value, path, before, after)."""
    length = F.length("value")

    def share(pattern: str) -> Column:
        return (length - F.length(F.regexp_replace("value", pattern, ""))) / length

    near = F.lower(F.concat_ws(" ", "before", "after"))
    runs = F.size(F.regexp_extract_all("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0)))
    return found.withColumns({
        "length": length.cast("double"), "class_changes": (runs - 1) / length, "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"), "dictionary_share": share(f"(?i){DICTIONARY}"),
        "harmless_path": F.lower("path").rlike(HARMLESS_PATHS).cast("double"),
        "secret_near": near.rlike(rf"(^|[^a-z])\w*({SECRET_WORDS})").cast("double"),
        "harmless_near": near.rlike(rf"(^|[^a-z])({HARMLESS_WORDS})([^a-z]|$)").cast("double")})


def labelled_findings(spark: SparkSession) -> DataFrame:
    """The table the forest is trained on: (label, path, before, after, value)."""
    kinds = [spark.range(VARIANTS).select(
        F.sha2(F.concat_ws("-", F.lit(k), F.col("id")), 256).alias("h"), F.col("id").alias("i")).select(
        F.lit(float(label)).alias("label"), F.lit(path).alias("path"), F.lit(before).alias("before"),
        F.lit(after).alias("after"), F.expr(value).alias("value"))
        for k, (label, path, before, after, value) in enumerate(FINDINGS)]
    table = kinds[0]
    for kind in kinds[1:]:
        table = table.union(kind)
    return table


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def train_forest(findings: DataFrame) -> RandomForestClassificationModel:
    rows = _assembler().transform(with_features(findings)).select("label", "features").coalesce(2)
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=7).fit(rows)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """(id, path, word, value, before, after) of each long string with digits in the texts.

    A word such as compact JSON can hold several.  Each has the text between it
    and the one before as its key, or the last such text that has letters.
    """
    def keys(word: Column, words_before: Column) -> Column:
        gaps = F.split(word, VALUE)
        start = F.struct(F.array().cast("array<string>").alias("keys"), words_before.alias("last"))

        def add(found: Column, gap: Column) -> Column:
            key = (F.when(F.size(found["keys"]) == 0, F.concat_ws(" ", found["last"], gap))
                   .when(gap.rlike(r"\p{L}"), gap).otherwise(found["last"]))
            return F.struct(F.concat(found["keys"], F.array(key)).alias("keys"), key.alias("last"))

        return F.aggregate(gaps, start, add, lambda found: found["keys"])

    def described(word: Column, i: Column) -> Column:
        first = F.greatest(i - BEFORE, F.lit(0))
        return F.struct(i.alias("word"), F.regexp_extract_all(word, F.lit(VALUE), F.lit(0)).alias("values"),
                        keys(word, F.concat_ws(" ", F.slice("words", first + 1, i - first))).alias("keys"),
                        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"))

    # Texts without any such string are passed over before they are cut into words.
    return (docs.select(F.col(id_col), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                        F.col(text_col).alias("text")).where(F.col("text").rlike(VALUE))
            .withColumn("words", F.split("text", r"\s+")).drop("text")
            .withColumn("found", F.filter(F.transform("words", lambda word, i: F.when(
                word.rlike(VALUE), described(word, i))), lambda x: x.isNotNull()))
            .select(id_col, "path", F.explode("found").alias("found"))
            .select(id_col, "path", "found.*", F.posexplode("found.values").alias("at", "value"))
            .select(id_col, "path", "word", "value", F.get("keys", F.col("at")).alias("before"),
                    F.when(F.col("at") == F.size("values") - 1, F.col("after")).otherwise("").alias("after")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source") -> DataFrame:
    """One row per secret: id, the number of its word in the text (from 0), the string and its probability.

    Null and empty texts have none; a null path is an empty one.  A string that
    stands in a text twice is found twice.  Other columns are ignored.
    """
    model = train_forest(labelled_findings(docs.sparkSession))
    judged = model.transform(_assembler().transform(with_features(find_candidates(docs, id_col, text_col, path_col))))
    return judged.where("prediction = 1").select(
        id_col, "word", F.col("value").alias("secret"), vector_to_array("probability")[1].alias("probability"))


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in the documents table."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
