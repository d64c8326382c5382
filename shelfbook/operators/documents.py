"""Purchase and sale documents: posting, amending and reversing.

A document posts one stock movement per line (purchase_in or sale_out at
the line price) and one money entry for its total (payable or receivable).
A sale needs on hand for its demand summed per item and warehouse; its lines
may use different warehouses, so sales are judged together in arrival
order.  A document number belongs to the first *accepted* request that
quotes it, so a request refused for stock does not use the number up.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.operators import admission
from shelfbook.functions.text import clean_text
from shelfbook.operators.audit import log_rows
from shelfbook.operators.common import SUM_DEC, d28, zero
from shelfbook.operators.ids import add_base, line_number
from shelfbook.operators.postings import DEC, entry_rows, movement_rows, number, ts
from shelfbook.operators.stock import on_hand
from shelfbook.operators.versions import version_check
from shelfbook.session import materialize

DOCUMENT_TYPES = ("purchase", "sale")


@dataclass
class DocumentChanges:
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    deleted: dict[str, DataFrame] = field(default_factory=dict)


def _usable_lines(lines: Column) -> Column:
    return F.filter(lines, lambda x: x["item_id"].isNotNull() & x["warehouse_id"].isNotNull()
                    & (F.coalesce(x["quantity"], F.lit(0)) > 0))


def _total(lines: Column) -> Column:
    return F.aggregate(lines, zero(), lambda acc, x: (
        acc + F.abs(x["quantity"]) * F.coalesce(x["unit_price"], F.lit(0))).cast(SUM_DEC))


def _stock_lines(demand: DataFrame, movements: DataFrame) -> DataFrame:
    """Admission lines from ``seq, item_id, warehouse_id, delta``."""
    start = on_hand(movements, ["item_id", "warehouse_id"], "start_on_hand")
    return (demand.join(start, ["item_id", "warehouse_id"], "left")
            .select(F.lit("item").alias("group"), "seq",
                    F.concat_ws("/", F.col("item_id").cast("string"),
                                F.col("warehouse_id").cast("string")).alias("key"),
                    d28(F.coalesce("start_on_hand", zero())).alias("start_on_hand"),
                    zero().alias("start_locked"), d28(F.col("delta")).alias("d_on_hand"),
                    zero().alias("d_locked"), F.lit(None).cast(SUM_DEC).alias("need_available"),
                    (F.col("delta") < 0).alias("check_on_hand"), zero().alias("own_locked")))


def _number_key(number_col: str) -> Column:
    """What a document number is unique for: its type and itself."""
    return F.concat("document_type", F.lit(":"), number_col)


def _postings(docs: DataFrame, movements: DataFrame, entries: DataFrame, as_of: datetime,
              prefix: str) -> tuple[DataFrame, DataFrame]:
    """Movements per line and one entry per document for accepted documents.

    ``docs`` holds ``seq, document_id, document_no, document_type, partner_id,
    total_amount, _lines``.
    """
    lines = (docs.select("seq", "document_id", "document_no", "document_type", "partner_id",
                         F.posexplode("_lines").alias("pos", "l"))
             .select("*", F.col("l.item_id").alias("item_id"),
                     F.col("l.warehouse_id").alias("warehouse_id"),
                     F.when(F.col("document_type") == "purchase", F.abs("l.quantity"))
                     .otherwise(-F.abs("l.quantity")).alias("quantity"),
                     F.coalesce("l.unit_price", F.lit(0)).alias("unit_cost"),
                     F.when(F.col("document_type") == "purchase", F.lit("purchase_in"))
                     .otherwise(F.lit("sale_out")).alias("movement_type")))
    lines = add_base(lines, movements, "_base")
    mv = movement_rows(lines, F.col("_base") + line_number(F.col("seq"), F.col("pos")),
                       number("SM" + prefix, as_of, F.col("seq"), F.col("pos") + 1),
                       F.col("document_type"), F.col("document_no"), F.lit(None).cast("string"),
                       as_of, document_id=F.col("document_id"), partner_id=F.col("partner_id"),
                       created_by="documents")
    heads = add_base(docs, entries, "_base")
    en = entry_rows(heads, F.col("_base") + F.col("seq"), number("AE" + prefix, as_of, F.col("seq")),
                    F.col("partner_id"),
                    F.when(F.col("document_type") == "purchase", F.lit("payable"))
                    .otherwise(F.lit("receivable")), F.lit("increase"), F.col("total_amount"),
                    F.col("document_type"), F.col("document_no"), F.lit(None).cast("string"),
                    as_of, created_by="documents")
    return mv, en


def _line_structs(documents: DataFrame, lines_col: str) -> Column:
    line_type = documents.schema["lines"].dataType.elementType
    return F.transform(lines_col, lambda x, i: F.struct(
        (F.col("_base_line") + line_number(F.col("seq"), i)).cast("long").alias("id"),
        x["item_id"].alias("item_id"), x["warehouse_id"].alias("warehouse_id"),
        x["quantity"].cast(DEC).alias("quantity"),
        F.coalesce(x["unit_price"], F.lit(0)).cast(DEC).alias("unit_price"),
        (F.abs(x["quantity"]) * F.coalesce(x["unit_price"], F.lit(0))).cast(DEC)
        .alias("line_amount"), x["note"].cast("string").alias("note")).cast(line_type))


def post_documents(requests: DataFrame, documents: DataFrame, movements: DataFrame,
                   entries: DataFrame, as_of: datetime) -> DocumentChanges:
    """Post documents (``seq, document_type, partner_id, document_no, source_channel,
    note, lines``; lines: ``item_id, warehouse_id, quantity, unit_price, note``)."""
    req = (requests.withColumn("_lines", _usable_lines(F.col("lines")))
           .withColumn("document_no", F.coalesce(F.nullif(clean_text(F.col("document_no")), F.lit("")),
                                                 F.when(F.col("document_type") == "purchase",
                                                        number("PO", as_of, F.col("seq")))
                                                 .otherwise(number("SO", as_of, F.col("seq"))))))
    stored = documents.select("document_type", "document_no", F.lit(True).alias("_stored"))
    req = req.join(stored.distinct(), ["document_type", "document_no"], "left")
    pre = (F.when(~F.col("document_type").isin(*DOCUMENT_TYPES), F.lit("bad_document_type"))
           .when(F.size("_lines") == 0, F.lit("no_lines"))
           .when(F.col("_stored"), F.lit("duplicate_document_no")))
    req = req.withColumn("reason", pre).withColumn("_number", _number_key("document_no"))
    cand = req.filter(F.col("reason").isNull())
    # Purchases in the batch add stock that later sales may use; sales take it.
    sign = F.when(F.col("document_type") == "purchase", F.lit(1)).otherwise(F.lit(-1))
    demand = (cand.select("seq", sign.alias("_sign"), F.explode("_lines").alias("l"))
              .groupBy("seq", F.col("l.item_id").alias("item_id"),
                       F.col("l.warehouse_id").alias("warehouse_id"))
              .agg(F.sum(F.col("_sign") * F.abs("l.quantity")).alias("delta")))
    judged = (admission.decide(req, {"duplicate_document_no": "_number"}, _stock_lines(demand, movements))
              .withColumn("total_amount", _total(F.col("_lines")).cast(DEC)))
    verdicts = judged.select("seq", "document_type", "document_no", "total_amount",
                             F.when(F.col("reason").isNull(), "posted").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    all_lines = documents.select(F.explode("lines").alias("l")).select(F.col("l.id").alias("id"))
    ok = add_base(add_base(ok, documents, "_base_doc"), all_lines, "_base_line").withColumn(
        "document_id", F.col("_base_doc") + F.col("seq"))
    now = ts(as_of)
    heads = ok.select(
        F.col("document_id").alias("id"), "document_no", "document_type",
        F.coalesce(F.nullif(F.col("source_channel"), F.lit("")), F.lit("manual"))
        .alias("source_channel"), F.col("partner_id").cast("long"),
        F.lit("confirmed").alias("status"), F.lit(0).alias("row_version"),
        F.lit(None).cast("long").alias("reversed_from_id"),
        F.lit(None).cast("string").alias("reversed_document_no"),
        F.lit(None).cast("timestamp_ntz").alias("voided_at"),
        F.lit(None).cast("string").alias("voided_by"), "total_amount",
        F.lit(0).cast(DEC).alias("paid_amount"), F.col("note").cast("string"),
        F.lit("documents").alias("created_by"), now.alias("created_at"), now.alias("updated_at"),
        _line_structs(documents, "_lines").alias("lines"))
    mv, en = _postings(ok, movements, entries, as_of, "D")
    logs = log_rows(heads, "document", F.col("id"), "create", "document posted",
                    F.format_string("%s %.2f", F.col("document_no"),
                                    F.col("total_amount").cast("double")), "documents", as_of)
    return DocumentChanges(verdicts, {"trade_documents": heads, "stock_movements": mv,
                                      "account_entries": en, "operation_logs": logs})


def amend_documents(requests: DataFrame, documents: DataFrame, movements: DataFrame,
                    entries: DataFrame, as_of: datetime) -> DocumentChanges:
    """Edit confirmed documents and repost them.

    ``requests``: ``seq, document_id, expected_version, document_no (blank
    keeps it), partner_id (null keeps it), note, lines``.  The old movements
    (by document id or by source type and number) and entries (by source)
    are deleted and the document is posted again at ``as_of``.  A sale is
    checked against on hand with its old movements given back; a purchase
    edit has no stock check.  Of several valid edits to one number, only the
    first may take it.
    """
    req = version_check(requests.withColumnRenamed("document_id", "target_id"), documents)
    cur = documents.select(F.col("id").alias("target_id"), F.col("status").alias("_status"),
                           "document_type", F.col("document_no").alias("_old_no"),
                           F.col("partner_id").alias("_old_partner"))
    req = (req.join(cur, "target_id", "left")
           .withColumn("new_no", F.coalesce(F.nullif(clean_text(F.col("document_no")), F.lit("")),
                                            F.col("_old_no")))
           .withColumn("partner_id", F.coalesce("partner_id", "_old_partner"))
           .withColumn("_lines", _usable_lines(F.col("lines"))))
    holders = documents.select("document_type", F.col("document_no").alias("new_no"),
                               F.col("id").alias("_holder"))
    req = req.join(holders, ["document_type", "new_no"], "left")
    pre = F.coalesce(
        F.col("version_reason"),
        F.when(F.col("_status") != "confirmed", F.lit("bad_status")),
        F.when(F.col("_holder").isNotNull() & (F.col("_holder") != F.col("target_id")),
               F.lit("duplicate_document_no")),
        F.when(F.size("_lines") == 0, F.lit("no_lines")))
    req = materialize(req.withColumn("reason", pre).withColumn("_number", _number_key("new_no")))
    cand = req.filter(F.col("reason").isNull())
    old_mv = (movements.join(cand.select(F.col("target_id").alias("document_id")),
                             "document_id", "left_semi")
              .unionByName(movements.join(
                  cand.select(F.col("document_type").alias("source_type"),
                              F.col("_old_no").alias("source_no")),
                  ["source_type", "source_no"], "left_semi"))
              .dropDuplicates(["id"]))
    old_links = (old_mv.join(cand.select("seq", F.col("target_id").alias("document_id")),
                             "document_id")
                 .unionByName(old_mv.join(cand.select(
                     "seq", F.col("document_type").alias("source_type"),
                     F.col("_old_no").alias("source_no")), ["source_type", "source_no"]))
                 .dropDuplicates(["id", "seq"]))
    sale_old = (old_links.filter(F.col("status") == "active")
                .join(cand.filter(F.col("document_type") == "sale").select("seq"), "seq")
                .select("seq", "item_id", "warehouse_id", (-F.col("quantity")).alias("delta")))
    sale_new = (cand.filter(F.col("document_type") == "sale")
                .select("seq", F.explode("_lines").alias("l"))
                .select("seq", F.col("l.item_id").alias("item_id"),
                        F.col("l.warehouse_id").alias("warehouse_id"),
                        (-F.abs("l.quantity")).alias("delta")))
    demand = (sale_old.unionByName(sale_new).groupBy("seq", "item_id", "warehouse_id")
              .agg(F.sum("delta").alias("delta")))
    judged = (admission.decide(req, {"conflict": "target_id", "duplicate_document_no": "_number"},
                               _stock_lines(demand, movements))
              .withColumn("total_amount", _total(F.col("_lines")).cast(DEC)))
    verdicts = judged.select("seq", F.col("target_id").alias("document_id"),
                             F.col("new_no").alias("document_no"),
                             F.when(F.col("reason").isNull(), "amended").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    gone_mv = old_links.join(ok.select("seq"), "seq", "left_semi").select("id").distinct()
    gone_en = (entries.join(ok.select(F.col("document_type").alias("source_type"),
                                      F.col("_old_no").alias("source_no")),
                            ["source_type", "source_no"], "left_semi").select("id"))
    all_lines = documents.select(F.explode("lines").alias("l")).select(F.col("l.id").alias("id"))
    ok = add_base(ok, all_lines, "_base_line").withColumn("document_id", F.col("target_id")) \
        .withColumn("document_no", F.col("new_no"))
    now = ts(as_of)
    new_heads = ok.select("target_id", "document_no", "partner_id", "note", "total_amount",
                          _line_structs(documents, "_lines").alias("_new_lines"))
    heads = documents.join(new_heads.withColumnRenamed("target_id", "id")
                           .withColumnRenamed("document_no", "_no")
                           .withColumnRenamed("partner_id", "_pid")
                           .withColumnRenamed("note", "_note")
                           .withColumnRenamed("total_amount", "_total"), "id").select(
        *[c for c in documents.columns if c not in (
            "document_no", "partner_id", "note", "total_amount", "lines", "updated_at",
            "row_version")],
        F.col("_no").alias("document_no"), F.col("_pid").cast("long").alias("partner_id"),
        F.col("_note").cast("string").alias("note"), F.col("_total").alias("total_amount"),
        F.col("_new_lines").alias("lines"), now.alias("updated_at"),
        (F.col("row_version") + 1).alias("row_version")).select(*documents.columns)
    mv, en = _postings(ok, movements, entries, as_of, "E")
    logs = log_rows(heads, "document", F.col("id"), "update", "document amended",
                    F.col("document_no"), "documents", as_of)
    return DocumentChanges(verdicts, {"trade_documents": heads, "stock_movements": mv,
                                      "account_entries": en, "operation_logs": logs},
                           {"stock_movements": gone_mv, "account_entries": gone_en})


def reverse_documents(requests: DataFrame, documents: DataFrame, movements: DataFrame,
                      entries: DataFrame, as_of: datetime, actor: str = "documents"
                      ) -> DocumentChanges:
    """Void or red-flush confirmed documents (``seq, document_id, expected_version,
    action ('void'|'red_flush')``).

    The document becomes 'voided' or 'reversed' with ``VOID-``/``RED-<no>``;
    the original rows stay active and opposite rows are added: a purchase
    gives back its stock (adjust_out at the line price, checked against on
    hand) and lowers the payable; a sale takes its stock back (return_in)
    and lowers the receivable.
    """
    req = version_check(requests.withColumnRenamed("document_id", "target_id"), documents)
    cur = documents.select(F.col("id").alias("target_id"), F.col("status").alias("_status"),
                           "document_type", "document_no", "partner_id", "total_amount",
                           F.col("lines").alias("_lines"))
    req = req.join(cur, "target_id", "left")
    pre = F.coalesce(
        F.col("version_reason"),
        F.when(~F.col("action").isin("void", "red_flush"), F.lit("bad_action")),
        F.when(F.col("_status") != "confirmed", F.lit("bad_status")),
        F.when(F.size("_lines") == 0, F.lit("no_lines")))
    req = req.withColumn("reason", pre).withColumn(
        "reverse_no", F.concat(F.when(F.col("action") == "void", "VOID-").otherwise("RED-"),
                               "document_no"))
    cand = req.filter(F.col("reason").isNull())
    give_back = (cand.filter(F.col("document_type") == "purchase")
                 .select("seq", F.explode("_lines").alias("l"))
                 .groupBy("seq", F.col("l.item_id").alias("item_id"),
                          F.col("l.warehouse_id").alias("warehouse_id"))
                 .agg((-F.sum(F.abs("l.quantity"))).alias("delta")))
    judged = admission.decide(req, {"conflict": "target_id"}, _stock_lines(give_back, movements))
    verdicts = judged.select("seq", F.col("target_id").alias("document_id"), "action",
                             "reverse_no",
                             F.when(F.col("reason").isNull(),
                                    F.when(F.col("action") == "void", "voided")
                                    .otherwise("reversed")).otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    now = ts(as_of)
    is_void = F.col("_action") == "void"
    heads = documents.join(ok.select(F.col("target_id").alias("id"),
                                     F.col("action").alias("_action"),
                                     F.col("reverse_no").alias("_rno")), "id").select(
        *[c for c in documents.columns if c not in (
            "status", "row_version", "reversed_document_no", "voided_at", "voided_by",
            "updated_at")],
        F.when(is_void, "voided").otherwise("reversed").alias("status"),
        (F.col("row_version") + 1).alias("row_version"),
        F.col("_rno").alias("reversed_document_no"),
        F.when(is_void, now).alias("voided_at"), F.when(is_void, F.lit(actor)).alias("voided_by"),
        now.alias("updated_at")).select(*documents.columns)
    source_type = F.concat("document_type", F.lit("_"), "action")
    lines = (ok.select("seq", "target_id", "document_type", "action", "reverse_no", "partner_id",
                       F.posexplode("_lines").alias("pos", "l"))
             .select("*", F.col("l.item_id").alias("item_id"),
                     F.col("l.warehouse_id").alias("warehouse_id"),
                     F.when(F.col("document_type") == "purchase", -F.abs("l.quantity"))
                     .otherwise(F.abs("l.quantity")).alias("quantity"),
                     F.coalesce("l.unit_price", F.lit(0)).alias("unit_cost"),
                     F.when(F.col("document_type") == "purchase", F.lit("adjust_out"))
                     .otherwise(F.lit("return_in")).alias("movement_type")))
    lines = add_base(lines, movements, "_base")
    mv = movement_rows(lines, F.col("_base") + line_number(F.col("seq"), F.col("pos")),
                       number("SMV", as_of, F.col("seq"), F.col("pos") + 1), source_type,
                       F.col("reverse_no"), F.lit(None).cast("string"), as_of,
                       document_id=F.col("target_id"), partner_id=F.col("partner_id"),
                       created_by=actor)
    heads_en = add_base(ok, entries, "_base")
    en = entry_rows(heads_en, F.col("_base") + F.col("seq"), number("AEV", as_of, F.col("seq")),
                    F.col("partner_id"),
                    F.when(F.col("document_type") == "purchase", F.lit("payable"))
                    .otherwise(F.lit("receivable")), F.lit("decrease"),
                    F.abs("total_amount"), source_type, F.col("reverse_no"),
                    F.lit(None).cast("string"), as_of, created_by=actor)
    logs = log_rows(heads, "document", F.col("id"), "reverse", "document reversed",
                    F.col("reversed_document_no"), actor, as_of)
    return DocumentChanges(verdicts, {"trade_documents": heads, "stock_movements": mv,
                                      "account_entries": en, "operation_logs": logs})
