"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_DEC = "decimal(28,6)"
DEC = "decimal(18,6)"


def d28(col: Column) -> Column:
    """Cast to decimal(28,6), the type of a sum over decimal(18,6) values."""
    return col.cast(SUM_DEC)


def zero() -> Column:
    return F.lit(0).cast(SUM_DEC)


def signed_entry_amount(direction: Column | str = "direction",
                        amount: Column | str = "amount") -> Column:
    """Money-ledger amounts are stored unsigned; 'increase' adds, anything else subtracts."""
    d = F.col(direction) if isinstance(direction, str) else direction
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(d == "increase", a).otherwise(-a)


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None).

    ``order`` must be a total order (end it with a unique key) so the result
    does not depend on partitioning.  Spark plans this as a per-partition
    top-k followed by a small merge, never a global sort of the input.
    """
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def ranked_top_k(df: DataFrame, k: int, *order: Column, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows with a 1-based rank; the window runs over at most ``k`` rows."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def default_warehouse_id(warehouses: DataFrame) -> DataFrame:
    """One-row frame with the lowest warehouse id, active or not."""
    return warehouses.agg(F.min("id").alias("fallback_warehouse_id"))
