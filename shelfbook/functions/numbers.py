"""The tolerance used when stock and money figures are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = "0.000001"
DEC = "decimal(18,6)"


def eps() -> Column:
    return F.lit(EPS).cast(DEC)
