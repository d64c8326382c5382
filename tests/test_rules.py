"""Rules that requests of any kind share: versions, numbers, ids and JSON bodies.  All rows are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from shelfbook import session
from shelfbook.functions.jsontext import json_object
from shelfbook.operators.audit import movement_history
from shelfbook.operators.ids import line_number, with_positions
from shelfbook.operators.master import register_sites
from shelfbook.operators.payments import revise_settlements
from shelfbook.operators.postings import number
from shelfbook.operators.versions import first_claims, reject_stale_changes, version_check
from tests.helpers import T0, empty, frame, movements, warehouses

AS_OF = datetime(2026, 7, 1)


def test_a_refused_request_does_not_block_the_next(spark):
    stored = spark.createDataFrame([(1, 0), (2, 3)], "id long, row_version int")
    asked = spark.createDataFrame([(1, 1, "7"), (2, 1, "0"), (3, 1, "0"), (4, 2, "x"), (5, 2, ""), (6, 9, "0")],
                                  "seq long, target_id long, expected_version string")
    checked = first_claims(version_check(asked, stored), ["target_id"], "conflict", "version_reason")
    found = {r.seq: r.version_reason for r in checked.collect()}
    assert found == {1: "stale", 2: None, 3: "conflict", 4: "bad_version", 5: None, 6: "not_found"}


def test_numbers_of_long_positions_differ(spark):
    rows = spark.createDataFrame([(7,), (10_000_000,), (100_000_001,)], "seq long")
    found = [r.n for r in rows.select(number("PO", AS_OF, F.col("seq")).alias("n")).collect()]
    assert [x.removeprefix("PO20260701000000") for x in found] == ["00000007", "10000000", "100000001"]


def test_line_numbers_never_meet(spark):
    pairs = spark.range(1, 41).crossJoin(spark.range(90).toDF("pos"))
    assert pairs.select(line_number(F.col("id"), F.col("pos")).alias("n")).distinct().count() == 40 * 90


def test_only_one_whole_json_object_is_one(spark):
    bodies = ['{"a": "1"}', ' {"a": 1} ', "{'a': '1'}", '{"a": 1} rest', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "[1]",
              '"a"', "", '{"a": 1', '{"a": NaN}', "{}", '{"a": "x", "a": "y"}', '{"a":"1"}]}', '{"a":1}] garbage {}',
              '{"a":1}, "end": 1} {}', '{"a":1}], "end": 1}', '{"a": 1}, "b": {"c": 2}']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(bodies)], "i int, body string")
    found = {r.i: r.m for r in rows.select("i", json_object("body").alias("m")).collect()}
    assert found == {i: None for i in range(18)} | {0: {"a": "1"}, 1: {"a": "1"}, 11: {}, 12: {"a": "y"}}


def test_a_change_must_quote_a_version(spark):
    stored = spark.createDataFrame([(1, 0)], "id long, row_version int")
    asked = spark.createDataFrame([(1, "t", 1, ""), (2, "t", 1, None), (3, "t", 1, "0")],
                                  "seq long, table string, target_id long, expected_version string")
    found = {r.seq: r.reason for r in reject_stale_changes(asked, {"t": stored}).collect()}
    assert found == {1: "missing_version", 2: "missing_version", 3: None}


def test_two_settlements_never_take_one_number(spark):
    stored = frame(spark, "platform_settlements", [
        dict(id=i, settlement_no=f"S{i}", status="active", row_version=0, created_at=T0) for i in (1, 2, 3)])
    asked = spark.createDataFrame(
        [(1, 1, "0", "edit", "NEW"), (2, 2, "0", "edit", "NEW"), (3, 3, "0", "void", "NEW")],
        "seq long, settlement_id long, expected_version string, action string, settlement_no string")
    for name in ("platform", "settled_at", "note"):
        asked = asked.withColumn(name, F.lit(""))
    for name in ("amount", "commission", "freight", "refund_amount"):
        asked = asked.withColumn(name, F.lit(1))
    found = {r.seq: r.reason for r in revise_settlements(asked, stored, AS_OF).verdicts.collect()}
    assert found == {1: None, 2: "duplicate_settlement_no", 3: None}


def test_a_warehouse_is_registered_once(spark):
    asked = spark.createDataFrame([(1, "main", "", ""), (2, "north", "", ""), (3, "north", "", ""), (4, "north", "B1", ""),
                                   (5, "main", "A-01", ""), (6, " ", "", "")],
                                  "seq long, warehouse_name string, location_code string, note string")
    found = {r.seq: r.reason for r in register_sites(asked, warehouses(spark), AS_OF).verdicts.collect()}
    assert found == {1: "duplicate_warehouse", 2: None, 3: "duplicate_warehouse", 4: None, 5: "duplicate_location",
                     6: "missing_name"}


def test_every_edit_of_a_movement_has_a_log_row(spark):
    rows = movements(spark, [(1, 1, 3, "adjust_in", "manual")]).withColumn("row_version", F.lit(3))
    assert sorted((r.action, r.detail) for r in movement_history(rows).where("action = 'update'").collect()) == [
        ("update", "version 1"), ("update", "version 2"), ("update", "version 3")]


def test_large_batches_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    rows = with_positions(spark.range(0, 3000, 3).select((3000 - F.col("id")).alias("id")), ["id"])
    assert [r.seq for r in rows.orderBy("id").collect()] == list(range(1, 1001))
    assert max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()) <= 200
    stored = spark.range(1000).selectExpr("id", "1 row_version")
    asked = spark.range(2000).selectExpr("id seq", "'t' table", "id % 1000 target_id", "'1' expected_version")
    verdicts = reject_stale_changes(asked, {"t": stored})
    assert verdicts.where("(reason is null) <> (seq < 1000)").isEmpty() and verdicts.count() == 2000
    assert max(r["count"] for r in verdicts.groupBy(F.spark_partition_id()).count().collect()) <= 200
