"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from shelfbook.session import checkpoint_dir

#: Whether Spark deletes a query's shuffle files when it ends, not when the driver next collects garbage.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables written on the way to the one that `concluded` writes.
_used: ContextVar[list[str] | None] = ContextVar("used", default=None)


def fresh_folder(df: DataFrame, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, compression: str | None = None, lasting: bool = False) -> DataFrame:
    """Write `df` as Parquet and read it back, so that nothing before it is computed again.

    What was shuffled for it is deleted as soon as it is written.  A `lasting`
    table is not deleted by `concluded`.
    """
    folder, conf = fresh_folder(df, name), df.sparkSession.conf
    before = conf.get(DELETE_SHUFFLES, "false")
    conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(folder, compression=compression)
    finally:
        conf.set(DELETE_SHUFFLES, before)
    if _used.get() is not None and not lasting:
        _used.get().append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def concluded(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """`written` for what `make` returns; then the tables that `make` itself had written are deleted."""
    used: list[str] = []
    before = _used.set(used)
    try:
        table = make()
    finally:
        _used.reset(before)
    result, spark = written(table, name), table.sparkSession
    for folder in used:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result
