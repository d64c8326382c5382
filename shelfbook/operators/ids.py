"""Deterministic positions and fresh ids for new rows.

New rows get ids above the current maximum, derived from the request's
position, so a recomputation after a lost executor yields the same ids.
Positions are dense ranks in a total order, computed without a global
single-partition window: rows are range-partitioned and sorted, each
partition counts its rows, and a small table of per-partition offsets (one
row per partition) is broadcast back.  Large tables get more partitions, so
that no task sorts more rows than a small one would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.session import materialize, partitions_for


def with_positions(df: DataFrame, order: list[str | Column], name: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order)."""
    n = partitions or partitions_for(df.sparkSession, df.count())
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id()))
    # Range bounds come from sampling, so every branch must read the same
    # partitioning: the ranked rows are written once and both the offsets and
    # the final positions are computed from that copy.
    # An increasing id counts the rows of its partition in the lower 33 bits.
    local = materialize(ranged.withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_off"))


def max_id(table: DataFrame, col: str = "id") -> DataFrame:
    """One-row frame ``base_id``: the greatest id in use, 0 for an empty table."""
    return table.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias(f"base_{col}"))


def add_base(df: DataFrame, table: DataFrame, alias: str, col: str = "id") -> DataFrame:
    """Cross join the one-row max id of ``table`` as column ``alias``."""
    base = max_id(table, col).withColumnRenamed(f"base_{col}", alias)
    return df.crossJoin(F.broadcast(base))


def line_number(seq: Column, pos: Column) -> Column:
    """A number of its own for line ``pos`` (from 0) of request ``seq`` (from 1), however many lines there are."""
    seq, pos = seq.cast("long"), pos.cast("long")
    return F.when(pos < seq, seq * seq + pos).otherwise(pos * pos + pos + seq)
