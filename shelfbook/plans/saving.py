"""Where write jobs leave the rows that tables gain or re-state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfbook.session import checkpoint_dir
from shelfbook.sources.tables import table_path


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], output: str | None = None) -> str:
    """Write each changed table to ``output`` as ``<name>.parquet`` and return that folder.

    Without ``output`` they go to a new folder under the checkpoint folder.  Rows
    with an id that the stored table has replace the stored row; others are new.
    """
    folder = output or f"{checkpoint_dir(spark).rstrip('/')}/changes-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(table_path(folder, name))
    return folder


def saved(spark: SparkSession, changes, output: str | None = None) -> DataFrame:
    """Save the tables of a write operator's result and return its verdicts."""
    save_tables(spark, changes.tables, output)
    return changes.verdicts
