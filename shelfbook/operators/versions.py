"""Optimistic concurrency for change requests.

A change request quotes the ``row_version`` it was prepared against.  It is
refused when the target row is missing, when the quoted version is not an
integer, or when it differs from the stored version; a blank version skips
the check.  Within one batch only one request may change a target, since an
accepted change raises the version the next one would have to quote; callers
refuse the later ones as ``conflict`` once all other checks are made, so a
refused request blocks nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.functions.text import clean_text
from shelfbook.session import partitions_for


def version_check(requests: DataFrame, current: DataFrame, target_col: str = "target_id",
                  version_col: str = "expected_version", required: bool = False) -> DataFrame:
    """Add ``version_reason`` (null when the request may proceed) to each request.

    ``current`` holds ``id`` and ``row_version`` of the target table.  With
    ``required``, a blank version is refused instead of skipping the check.
    """
    cur = current.select(F.col("id").alias("_tid"), F.col("row_version").alias("_cur_version"))
    text = F.coalesce(clean_text(F.col(version_col).cast("string")), F.lit(""))
    quoted = text.try_cast("long")
    joined = requests.join(cur, F.col(target_col) == F.col("_tid"), "left")
    own: Column = (F.when(F.col("_tid").isNull(), F.lit("not_found"))
                      .when(F.lit(required) & (text == ""), F.lit("missing_version"))
                      .when((text != "") & quoted.isNull(), F.lit("bad_version"))
                      .when((text != "") & (quoted != F.col("_cur_version")), F.lit("stale")))
    return joined.withColumn("version_reason", own).drop("_tid")


def first_claims(requests: DataFrame, keys: list[str], taken: str, reason: str = "reason") -> DataFrame:
    """Refuse as ``taken`` all but the first (by ``seq``) open request for the same ``keys``.

    Open requests have no ``reason`` yet; a null key claims nothing.
    """
    first = requests.where(F.col(reason).isNull()).groupBy(*keys).agg(F.min("seq").alias("_claimed_by"))
    return (requests.join(first, keys, "left")
            .withColumn(reason, F.coalesce(reason, F.when(F.col("seq") > F.col("_claimed_by"), F.lit(taken))))
            .drop("_claimed_by"))


def reject_stale_changes(requests: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Verdict per change request over several tables.

    ``requests`` holds ``seq, table, target_id, expected_version``; ``targets``
    maps each table name to its current rows.  Returns ``seq, table,
    target_id, expected_version, current_version, status, reason``.  Every
    request must quote a version here.  Requests are dealt out by target, to
    more tasks the more rows there are.
    """
    def target(table: Column, key: str) -> Column:
        return F.struct(table.alias("table"), F.col(key).cast("long").alias("id"))

    current = reduce(DataFrame.unionByName, [
        table.where("id IS NOT NULL").select(target(F.lit(name), "id").alias("id"), "row_version") for name, table in targets.items()])
    known = requests.where(F.col("table").isin(*targets)).withColumn("_target", target(F.col("table"), "target_id"))
    tasks = partitions_for(requests.sparkSession, known.count() + current.count())
    checked = version_check(known.repartition(tasks, "_target"), current, "_target", required=True)
    # One pass over each target's requests: joining their first one would sort them all again.
    first = F.min(F.when(F.col("version_reason").isNull(), F.col("seq"))).over(Window.partitionBy("_target"))
    reason = F.coalesce("version_reason", F.when(F.col("seq") > F.col("_first"), F.lit("conflict")))
    return checked.withColumn("_first", first).withColumn("reason", reason).select(
        "seq", "table", "target_id", F.col("expected_version").cast("string").alias("expected_version"),
        F.col("_cur_version").alias("current_version"),
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason")
