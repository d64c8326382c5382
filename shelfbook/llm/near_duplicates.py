"""Exact n-gram Jaccard join: which documents share at least three quarters of their shingles.

Two sets with a Jaccard similarity of t or more share a shingle among the
first `n - ceil(t n) + 1` of each set, under any order of all shingles.  The
join uses several such orders.  All of them put shingles that many documents
share last, so a common passage rarely brings documents together; they differ
in how they rank the rest.

1. Under the first order, documents that share prefix shingles are put into
   bundles: where few documents have a shingle, two documents that share enough
   of these, and else all documents of similar size that have it.
2. Inside a bundle, pairs must also share a prefix shingle under each further
   order.  What is left is verified on the whole sets.
3. Each block of a bundle returns the smallest linked document for each
   document, never all pairs, and connected components join these up.

Copies with equal sets are one document from step 2 on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.graph import components
from shelfbook.llm.shingles import WIDTH, mix, shingle_sets
from shelfbook.llm.storage import written

THRESHOLD = 75
ORDERS = 3

#: Shingles that a document order knows as common: at most so many are sent to the tasks.
#: Any order gives the same links, so this bounds memory, not the result.
COMMON_SHINGLES = 400_000
#: A shingle counts as common if so many documents among a few thousand neighbours have it.
COMMON_NEARBY = 4
NEARBY_SHINGLES = 2_000_000

#: A prefix has one more shingle for so many of its set than it needs.  Linked documents then share several, which
#: tells them from those that share one by chance.
SPARE = 25
#: Documents that share a shingle are paired one by one up to this number.
FEW = 8
#: Documents and shingles that a task compares at once, from each of two blocks.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and in how many documents each was counted, by shingle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= COMMON_NEARBY
            return pa.record_batch([_signed(found[often]), pa.array(n[often])], ["shingle", "n"])

        held, size = [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0)):
                held.append(found)
                size += len(found)
                if size >= NEARBY_SHINGLES:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    most = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow())
    shingles = most["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], most["n"].to_numpy()[order]


class _Orders:
    """Prefixes of shingle sets under several orders of all shingles, common ones last in each."""

    def __init__(self, common: np.ndarray, counts: np.ndarray, threshold: int):
        self.common, self.counts, self.threshold = common, counts, threshold

    def prefix(self, found: np.ndarray, order: int) -> tuple[np.ndarray, int]:
        """The prefix of a set, and how many of its shingles are not common."""
        length = len(found) - -(-self.threshold * len(found) // 100) + 1 + len(found) // SPARE
        weight = np.zeros(len(found), np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, found), len(self.common) - 1)
            weight = np.where(self.common[at] == found, self.counts[at], 0)
        rank = mix(found + np.uint64(order))
        rare = np.flatnonzero(weight == 0)
        if len(rare) >= length:
            return found[rare[np.argpartition(rank[rare], length - 1)[:length]]], len(rare)
        return found[np.lexsort((rank, weight))[:length]], len(rare)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(first) - 1
    several = np.bincount(column)[column] > 1
    owner, column = owner[several], column[several]
    out = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate(([False], column[1:] != column[:-1])))
        for at in range(0, column[-1] + 1, 4096):
            part = slice(*np.searchsorted(column, (at, at + 4096)))
            has = np.zeros((len(sets), 4096 if column[-1] >= 4096 else column[-1] + 1), np.float32)
            has[owner[part], column[part] - at] = 1
            out += has @ has.T
    return out.astype(np.int64)


def _linked(sets: list[np.ndarray], orders: _Orders) -> np.ndarray:
    """Which two of the sets are similar enough; only pairs that pass every order are verified."""
    likely = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    for order in range(ORDERS):
        if likely.any():
            likely &= _shared([orders.prefix(x, order)[0] for x in sets]) > 0
    left = np.flatnonzero(likely.any(0) | likely.any(1))
    links = np.zeros_like(likely)
    if len(left):
        both, size = _shared([sets[i] for i in left]), np.array([len(sets[i]) for i in left])
        links[np.ix_(left, left)] = 100 * both >= orders.threshold * (size[:, None] + size - both)
    return links & likely


def _least_linked(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each document the smallest one that links of this block lead to."""
    links, least = links | links.T, ids.copy()
    np.fill_diagonal(links, True)
    while True:
        now = np.where(links, least[None, :], np.iinfo(np.int64).max).min(1)
        if (now == least).all():
            return least
        least = now


def _bundles(docs: DataFrame, orders: _Orders, facts: DataFrame) -> DataFrame:
    """(bundle, doc, size): documents that may be linked, one for each distinct set."""

    def packed(held: list[tuple]) -> pa.RecordBatch:
        ids, size, parts, rare = zip(*held, strict=True)
        n = [len(x) for x in parts]
        return pa.record_batch([_signed(np.concatenate(parts)), pa.array(np.repeat(np.array(ids, np.int64), n)),
                                pa.array(np.repeat(np.array(size, np.int32), n)),
                                pa.array(np.repeat(np.array(rare, np.int32), n))], ["shingle", "doc", "size", "rare"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for doc, found in zip(batch.column(0).to_numpy(), shingle_sets(batch.column(1)), strict=True):
                if len(found):
                    held.append((doc, len(found), *orders.prefix(found, 0)))
                if len(held) == 1000:
                    yield packed(held)
                    held = []
            if held:
                yield packed(held)

    postings = docs.mapInArrow(prefixes, "shingle long, doc long, size int, rare int")
    shared = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(postings.join(shared, "shingle"), "shared-prefixes")
    few, many = shared.where(F.col("n") <= FEW), shared.where(F.col("n") > FEW)
    others = many.groupBy("doc").agg(F.count("*").alias("others"))
    # Two documents that share none of the few's shingles have at least this many of the others' in common.
    enough = many.join(others, "doc").where(F.col("others") >= F.floor(F.col("size") / SPARE))
    return (_pairs(few, others, orders.threshold).union(_common_bundles(enough, orders.threshold)).join(facts.where("doc = class").select("doc"), "doc")
            .select("bundle", "doc", "size"))


def _pairs(postings: DataFrame, others: DataFrame, threshold: int) -> DataFrame:
    """Bundles (bundle, doc, size) of two documents that may be linked by how many prefix shingles they share.

    Two linked sets have `threshold * (a + b) / (100 + threshold)` shingles in common.  Those that aren't
    in both prefixes all lie behind the prefix of one of the two, so there are at most as many as it has there.  `others` has how many shingles of a prefix are not in `postings`, any of which may be shared.
    """
    def behind(size: str) -> Column:
        return F.ceil(F.col(size) * threshold / 100) - 1 - F.floor(F.col(size) / SPARE)

    def similar(x: Column, y: Column) -> Column:
        return ((x["doc"] < y["doc"]) & (100 * x["size"] >= threshold * y["size"])
                & (100 * y["size"] >= threshold * x["size"]))

    near = F.flatten(F.transform("docs", lambda x: F.transform(F.filter("docs", lambda y: similar(x, y)), lambda y: F.struct(
        x["doc"].alias("a"), x["size"].alias("size_a"), y["doc"].alias("b"), y["size"].alias("size_b")))))
    counted = (postings.groupBy("shingle").agg(F.collect_list(F.struct("doc", "size")).alias("docs"))
               .select(F.explode(near).alias("pair")).select("pair.*")
               .groupBy("a", "size_a", "b", "size_b").agg(F.count("*").alias("common")))
    needed = (F.ceil((F.col("size_a") + F.col("size_b")) * threshold / (100 + threshold))
              - F.greatest(behind("size_a"), behind("size_b")))
    more = F.least(F.coalesce("more_a", F.lit(0)), F.coalesce("more_b", F.lit(0)))
    likely = (counted.join(others.toDF("a", "more_a"), "a", "left").join(others.toDF("b", "more_b"), "b", "left")
              .where(F.col("common") + more >= needed))
    return likely.select(F.xxhash64("a", "b").alias("bundle"), F.explode(F.array(
        F.struct(F.col("a").alias("doc"), F.col("size_a").alias("size")),
        F.struct(F.col("b").alias("doc"), F.col("size_b").alias("size")))).alias("one")).select("bundle", "one.*")


def _common_bundles(postings: DataFrame, threshold: int) -> DataFrame:
    """Bundles (bundle, doc, size) of all documents of similar size that have a shingle in their prefix.

    A bundle is named after its document with the fewest uncommon shingles, so shingles of one group of near
    copies, whose original has them all, mostly make the same bundle.
    """
    # Sizes of linked documents differ by a factor of at most 100 / threshold: one class, or the next.
    own = F.floor(F.log("size") / F.log(F.lit(100 / threshold * 1.0001))).cast("int")
    classed = postings.withColumn("own", own).withColumn("size_class", F.explode(F.array("own", F.col("own") + 1)))
    groups = (classed.groupBy("shingle", "size_class")
              .agg(F.min(F.struct("rare", "doc")).alias("hub"), F.count("*").alias("n"),
                   F.max(F.col("own") == F.col("size_class")).alias("new"))
              .where("n > 1 and new").select("shingle", "size_class", F.xxhash64("hub.doc", "size_class").alias("bundle")))
    return classed.join(groups, ["shingle", "size_class"]).select("bundle", "doc", "size").distinct()


def _links(docs: DataFrame, bundles: DataFrame, orders: _Orders) -> DataFrame:
    """(a, b) links that connect the documents of each bundle as all its links do."""
    blocks = (bundles.groupBy("bundle").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
              .where("n > 1").withColumn("blocks", F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS),
                                                              F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block")))
    members = (bundles.join(blocks, "bundle").withColumn("block", block)
               .withColumn("other", F.explode(other))
               .select("doc", F.xxhash64("bundle", F.least("block", "other"), F.greatest("block", "other"))
                       .alias("task")))
    # Each text is joined once and then dealt out to the blocks that compare it.
    placed = members.groupBy("doc").agg(F.collect_set("task").alias("tasks"))
    texts = (docs.join(placed, "doc").select(F.explode("tasks").alias("task"), "doc", "text")
             .repartition("task").sortWithinPartitions("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            a = np.array(ids, np.int64)
            b = _least_linked(a, _linked(sets, orders)) if len(a) > 1 else a
            return pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        task, ids, sets = None, [], []
        for batch in batches:
            for now, doc, own in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                                     shingle_sets(batch.column(2)), strict=True):
                if now != task:
                    if len(ids) > 1:
                        yield found()
                    task, ids, sets = now, [], []
                ids.append(doc)
                sets.append(own)
        if len(ids) > 1:
            yield found()

    return texts.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: int = THRESHOLD) -> DataFrame:
    """One row per document: id, n_shingles and component_id.

    Two documents are linked when their sets of distinct five-word shingles
    have a Jaccard similarity of at least `threshold` percent.  component_id is
    the smallest id that links lead to, the document's own included.  Documents
    without words (empty or null texts) have no shingles and no links.  Ids must
    be unique; a null id gives a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(x), x.sum(dtype=np.uint64), mix(x ^ np.uint64(WIDTH)).sum(dtype=np.uint64))
                    for x in shingle_sets(batch.column(1))]
            size, one, two = (np.array(x, np.uint64) for x in zip(*sets, strict=True)) if sets else [np.empty(0, np.uint64)] * 3
            yield pa.record_batch([batch.column(0), _signed(size), _signed(one), _signed(two)],
                                  ["doc", "size", "one", "two"])

    sets = written(docs.mapInArrow(describe, "doc long, size long, one long, two long"), "shingle-sets")
    classes = sets.where("size > 0 and doc is not null").groupBy("size", "one", "two").agg(F.min("doc").alias("class"))
    facts = written(sets.join(classes, ["size", "one", "two"], "left")
                    .select("doc", "size", F.coalesce("class", "doc").alias("class")), "shingle-classes")
    present = docs.where("doc is not null")
    orders = _Orders(*_common_shingles(present), threshold)
    found = components(_links(present, _bundles(present, orders, facts), orders))
    return (facts.join(found, facts["class"] == found["node"], "left")
            .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "class").alias("component_id")))


def document_components(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of which no near duplicate has a smaller id, with all their columns.

    Documents without an id are not compared and stay.
    """
    dropped = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
