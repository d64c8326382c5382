"""Structured Streaming job for the return push feed.

Events are read as a stream and handled per micro-batch with
``foreachBatch``.  Each batch writes idempotent outputs under ``<out>/``,
one folder per table and batch id, overwritten on a retry:

* ``events``: every parsed event, rejected ones with their reason;
* ``winners``: tracking numbers with news in this batch, with their registering
  event matched to a product;
* ``return_inbounds``, ``stock_movements`` and ``after_sales``: the rows that
  these register.  A later batch may re-state a tracking number; its latest
  batch counts.

Deduplication has no time bound: a streaming aggregate keeps the earliest
accepted event per tracking number in Spark's state store, so a batch costs in
proportion to its own size, and a late push that is older than the current
winner re-states that tracking number.  The registering event is the earliest
by (received_at, body), so the final state does not depend on how the feed was
cut into batches, and a restart from the checkpoint resumes without repeating
work.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfbook.operators import returns as ops
from shelfbook.session import checkpoint_dir, materialize
from shelfbook.sources.tables import SCHEMAS, Tables

REGISTERED = ("return_inbounds", "stock_movements", "after_sales")
#: New ids of one batch lie in a range of their own.
IDS_PER_BATCH = 1 << 32


def _events_handler(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/events/batch_id={batch_id}")
    return handle


def _winners_handler(out_dir: str, tables: Tables, as_of: datetime):
    def handle(batch: DataFrame, batch_id: int) -> None:
        winners = materialize(ops.match_winners(batch, tables["products"], tables["warehouses"]))
        rows = ops.registered_rows(winners, tables["return_inbounds"], tables["stock_movements"],
                                   tables["sales_orders"], as_of, first_id=batch_id * IDS_PER_BATCH)
        for name, frame in {"winners": winners, **rows}.items():
            frame.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
    return handle


def _source(spark: SparkSession, events_path: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(SCHEMAS["return_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = events_path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        # A single stored table file.  The file source only accepts folders or
        # globs, so name the file by a glob that matches just itself.
        reader = reader.option("basePath", path.rsplit("/", 1)[0] or "/")
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_return_stream(spark: SparkSession, events_path: str, tables: Tables, out_dir: str,
                      checkpoint_location: str, as_of: datetime, max_files_per_trigger: int | None = None) -> None:
    """Consume everything available in ``events_path`` and stop (``availableNow``).

    Two queries read the feed, each with its own progress folder: one logs
    every parsed event per batch; the other keeps, in Spark's state store, the
    earliest accepted event per tracking number not already registered, and
    writes what the numbers seen in a batch register.
    """
    parsed = ops.parse_return_events(_source(spark, events_path, max_files_per_trigger))
    log = (parsed.writeStream.foreachBatch(_events_handler(out_dir))
           .option("checkpointLocation", f"{checkpoint_location}/events")
           .trigger(availableNow=True).start())
    log.awaitTermination()
    known = tables["return_inbounds"].select("tracking_no")
    accepted = (ops.parse_return_events(_source(spark, events_path, max_files_per_trigger))
                .filter(F.col("reject_reason").isNull())
                .join(known, "tracking_no", "left_anti"))
    event = F.struct(*[c for c in accepted.columns if c != "tracking_no"])
    earliest = (accepted.groupBy("tracking_no")
                .agg(F.min_by(event, F.struct("received_at", "raw_payload")).alias("event")).select("tracking_no", "event.*"))
    winners = (earliest.writeStream.outputMode("update")
               .foreachBatch(_winners_handler(out_dir, tables, as_of))
               .option("checkpointLocation", f"{checkpoint_location}/winners")
               .trigger(availableNow=True).start())
    winners.awaitTermination()


def stream_results(spark: SparkSession, out_dir: str, tables: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Outcomes per event and the rows registered so far, from a stream's output folder."""
    parsed = spark.read.parquet(f"{out_dir}/events").drop("batch_id")
    try:
        winners = spark.read.parquet(f"{out_dir}/winners")
    except AnalysisException:  # no accepted event yet
        none = ops.match_winners(ops.first_events(parsed.limit(0), tables["return_inbounds"]),
                                 tables["products"], tables["warehouses"])
        return ops.event_outcomes(parsed, none), {}
    latest = winners.groupBy("tracking_no").agg(F.max("batch_id").alias("batch_id"))

    def current(rows: DataFrame, tracking_no: str = "tracking_no") -> DataFrame:
        keys = latest.withColumnRenamed("tracking_no", tracking_no)
        return rows.join(keys, [tracking_no, "batch_id"], "left_semi").drop("batch_id").select(
            [c for c in rows.columns if c != "batch_id"])

    found = {name: current(spark.read.parquet(f"{out_dir}/{name}"), "source_no" if name == "stock_movements" else "tracking_no")
             for name in REGISTERED}
    found["rejected_events"] = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "received_at", "raw_payload", "reject_reason")
    return ops.event_outcomes(parsed, current(winners)), found


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream run under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
