"""Payments and marketplace settlements.

A payment is a decreasing money-ledger entry: a customer receipt lowers the
receivable, a supplier payment lowers the payable.  A settlement records a
marketplace payout with ``net = amount - commission - freight - refund``
(it may be negative) and is not tied to either ledger.  Both check the
accounts snapshot: a request that quotes a different, non-blank token was
prepared against an older view and is refused unless it forces the save.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.text import clean_text
from shelfbook.operators.admission import decide
from shelfbook.operators.audit import log_rows
from shelfbook.operators.finance import ledger_snapshot
from shelfbook.operators.ids import add_base
from shelfbook.operators.postings import DEC, entry_rows, number, ts
from shelfbook.operators.versions import first_claims, version_check

PAYMENT_KINDS = {
    # kind -> (account type, default note)
    "customer_receive": ("receivable", "客户收款"),
    "supplier_pay": ("payable", "供应商付款"),
}


@dataclass
class FinanceChanges:
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def snapshot_reason(df: DataFrame, entries: DataFrame, token_col: str = "snapshot_token",
                    force_col: str = "force_save") -> DataFrame:
    """Add ``_snapshot_stale`` for requests quoting an outdated accounts token."""
    token = ledger_snapshot(entries, "accounts").select(F.col("token").alias("_current_token"))
    quoted = clean_text(F.col(token_col))
    stale = ((quoted != "") & (quoted != F.col("_current_token"))
             & ~F.coalesce(F.col(force_col).cast("boolean"), F.lit(False)))
    return df.crossJoin(F.broadcast(token)).withColumn("_snapshot_stale", stale)


def _kind_cols(kind: Column) -> tuple[Column, Column]:
    account = F.when(kind == "customer_receive", F.lit("receivable")).when(
        kind == "supplier_pay", F.lit("payable"))
    note = F.when(kind == "customer_receive", F.lit(PAYMENT_KINDS["customer_receive"][1])).when(
        kind == "supplier_pay", F.lit(PAYMENT_KINDS["supplier_pay"][1]))
    return account, note


def post_payments(requests: DataFrame, entries: DataFrame, as_of: datetime) -> FinanceChanges:
    """Record payments.

    ``requests``: ``seq, entry_type ('customer_receive'|'supplier_pay'),
    partner_id, amount, source_no, note, snapshot_token, force_save``.  The
    amount must be positive; there is no overpayment or partner-type check.
    """
    account, default_note = _kind_cols(F.col("entry_type"))
    req = snapshot_reason(requests, entries).withColumn("_account", account)
    reason = (F.when(~(F.coalesce(F.col("amount"), F.lit(0)) > 0), F.lit("bad_amount"))
              .when(F.col("_snapshot_stale"), F.lit("stale_snapshot"))
              .when(F.col("_account").isNull(), F.lit("bad_entry_type")))
    judged = req.withColumn("reason", reason)
    verdicts = judged.select("seq", "entry_type", "partner_id", "amount",
                             F.when(F.col("reason").isNull(), "posted").otherwise("rejected")
                             .alias("status"), "reason")
    ok = add_base(judged.filter(F.col("reason").isNull()), entries, "_base")
    note = F.coalesce(F.nullif(clean_text(F.col("note")), F.lit("")), default_note)
    new_entries = entry_rows(ok, F.col("_base") + F.col("seq"), number("AE", as_of, F.col("seq")),
                             F.col("partner_id"), F.col("_account"), F.lit("decrease"),
                             F.col("amount"), F.lit("payment"), clean_text(F.col("source_no")),
                             note, as_of, created_by="finance")
    logs = log_rows(new_entries, "account_entry", F.col("id"), "create", "payment recorded",
                    F.format_string("%s/%s %.2f", F.col("account_type"), F.col("direction"),
                                    F.col("amount").cast("double")), "finance", as_of)
    return FinanceChanges(verdicts, {"account_entries": new_entries, "operation_logs": logs})


def _payment_target(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("id").alias("target_id"), F.col("status").alias("_status"),
                          F.col("source_type").alias("_source"))


def amend_payments(requests: DataFrame, entries: DataFrame, as_of: datetime) -> FinanceChanges:
    """Edit active payment entries (``seq, entry_id, expected_version, entry_type,
    partner_id, amount, source_no, note``); version + 1."""
    req = version_check(requests.withColumnRenamed("entry_id", "target_id"), entries)
    req = req.join(_payment_target(entries), "target_id", "left")
    account, default_note = _kind_cols(F.col("entry_type"))
    reason = F.coalesce(
        F.col("version_reason"),
        F.when((F.col("_status") != "active") | (F.col("_source") != "payment"),
               F.lit("not_active_payment")),
        F.when(~(F.coalesce(F.col("amount"), F.lit(0)) > 0), F.lit("bad_amount")),
        F.when(account.isNull(), F.lit("bad_entry_type")))
    judged = first_claims(req.withColumn("reason", reason), ["target_id"], "conflict")
    verdicts = judged.select("seq", F.col("target_id").alias("entry_id"),
                             F.when(F.col("reason").isNull(), "amended").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull()).select(
        F.col("target_id").alias("id"), F.col("partner_id").alias("_np"),
        account.alias("_na"), F.abs("amount").cast(DEC).alias("_amt"),
        clean_text(F.col("source_no")).alias("_ns"),
        F.coalesce(F.nullif(clean_text(F.col("note")), F.lit("")), default_note).alias("_nn"))
    now = ts(as_of)
    keep = [c for c in entries.columns if c not in (
        "partner_id", "account_type", "direction", "amount", "source_no", "note", "updated_at",
        "row_version")]
    updated = entries.join(ok, "id").select(
        *keep, F.col("_np").alias("partner_id"), F.col("_na").alias("account_type"),
        F.lit("decrease").alias("direction"), F.col("_amt").alias("amount"),
        F.col("_ns").alias("source_no"), F.col("_nn").alias("note"), now.alias("updated_at"),
        (F.col("row_version") + 1).alias("row_version")).select(*entries.columns)
    logs = log_rows(updated, "account_entry", F.col("id"), "update", "payment edited",
                    F.col("amount").cast("string"), "finance", as_of)
    return FinanceChanges(verdicts, {"account_entries": updated, "operation_logs": logs})


def void_payments(requests: DataFrame, entries: DataFrame, as_of: datetime,
                  actor: str = "finance") -> FinanceChanges:
    """Void active payment entries (``seq, entry_id, expected_version``); no opposite row."""
    req = version_check(requests.withColumnRenamed("entry_id", "target_id"), entries)
    req = req.join(_payment_target(entries), "target_id", "left")
    reason = F.coalesce(F.col("version_reason"), F.when(
        (F.col("_status") != "active") | (F.col("_source") != "payment"),
        F.lit("not_active_payment")))
    judged = first_claims(req.withColumn("reason", reason), ["target_id"], "conflict")
    verdicts = judged.select("seq", F.col("target_id").alias("entry_id"),
                             F.when(F.col("reason").isNull(), "voided").otherwise("rejected")
                             .alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull()).select(F.col("target_id").alias("id"))
    now = ts(as_of)
    updated = entries.join(ok, "id").select(
        *[c for c in entries.columns if c not in (
            "status", "row_version", "reversed_entry_no", "voided_at", "voided_by", "updated_at")],
        F.lit("voided").alias("status"), (F.col("row_version") + 1).alias("row_version"),
        F.concat(F.lit("VOID-"), "entry_no").alias("reversed_entry_no"), now.alias("voided_at"),
        F.lit(actor).alias("voided_by"), now.alias("updated_at")).select(*entries.columns)
    logs = log_rows(updated, "account_entry", F.col("id"), "void", "payment voided",
                    F.col("reversed_entry_no"), actor, as_of)
    return FinanceChanges(verdicts, {"account_entries": updated, "operation_logs": logs})


def _money(c: str) -> Column:
    return F.coalesce(F.col(c).cast(DEC), F.lit(0).cast(DEC))


def _net() -> Column:
    return (_money("amount") - _money("commission") - _money("freight")
            - _money("refund_amount")).cast(DEC)


def post_settlements(requests: DataFrame, settlements: DataFrame, entries: DataFrame,
                     as_of: datetime) -> FinanceChanges:
    """Record payouts (``seq, settlement_no, platform, amount, commission, freight,
    refund_amount, settled_at, note, snapshot_token, force_save``).

    A blank number is generated; a number already stored or taken by an
    earlier accepted request is refused.
    """
    req = snapshot_reason(requests, entries).withColumn(
        "settlement_no", F.coalesce(F.nullif(clean_text(F.col("settlement_no")), F.lit("")),
                                    number("SET", as_of, F.col("seq"))))
    stored = settlements.select("settlement_no", F.lit(True).alias("_stored")).distinct()
    req = req.join(stored, "settlement_no", "left")
    first = (req.filter(~F.col("_snapshot_stale") & F.col("_stored").isNull())
             .groupBy("settlement_no").agg(F.min("seq").alias("_first")))
    req = req.join(first, "settlement_no", "left")
    reason = (F.when(F.col("_snapshot_stale"), F.lit("stale_snapshot"))
              .when(F.col("_stored") | (F.col("_first") < F.col("seq")),
                    F.lit("duplicate_settlement_no")))
    judged = req.withColumn("reason", reason).withColumn("net_amount", _net())
    verdicts = judged.select("seq", "settlement_no", "net_amount",
                             F.when(F.col("reason").isNull(), "posted").otherwise("rejected")
                             .alias("status"), "reason")
    ok = add_base(judged.filter(F.col("reason").isNull()), settlements, "_base")
    now = ts(as_of)
    rows = ok.select(
        (F.col("_base") + F.col("seq")).alias("id"), "settlement_no",
        F.lit("active").alias("status"), F.lit(0).alias("row_version"),
        F.lit(None).cast("string").alias("reversed_settlement_no"),
        F.lit(None).cast("timestamp_ntz").alias("voided_at"),
        F.lit(None).cast("string").alias("voided_by"), clean_text(F.col("platform"))
        .alias("platform"), _money("amount").alias("amount"),
        _money("commission").alias("commission"), _money("freight").alias("freight"),
        _money("refund_amount").alias("refund_amount"), "net_amount",
        clean_text(F.col("settled_at")).alias("settled_at"), clean_text(F.col("note"))
        .alias("note"), now.alias("created_at"), now.alias("updated_at"))
    logs = log_rows(rows, "settlement", F.col("id"), "create", "settlement recorded",
                    F.format_string("%s net %.2f", F.col("settlement_no"),
                                    F.col("net_amount").cast("double")), "finance", as_of)
    return FinanceChanges(verdicts, {"platform_settlements": rows, "operation_logs": logs})


def revise_settlements(requests: DataFrame, settlements: DataFrame, as_of: datetime,
                       actor: str = "finance") -> FinanceChanges:
    """Edit or void active settlements.

    ``requests``: ``seq, settlement_id, expected_version, action
    ('edit'|'void')`` plus the edit fields of :func:`post_settlements`.  An
    edit recomputes net and keeps numbers unique, also among the edits of one
    batch; a void sets 'voided' and ``VOID-<no>``.
    """
    req = version_check(requests.withColumnRenamed("settlement_id", "target_id"), settlements)
    cur = settlements.select(F.col("id").alias("target_id"), F.col("status").alias("_status"),
                             F.col("settlement_no").alias("_old_no"))
    req = req.join(cur, "target_id", "left").withColumn(
        "new_no", F.coalesce(F.nullif(clean_text(F.col("settlement_no")), F.lit("")),
                             F.col("_old_no")))
    holders = settlements.select(F.col("settlement_no").alias("new_no"),
                                 F.col("id").alias("_holder"))
    req = req.join(holders, "new_no", "left")
    is_edit = F.col("action") == "edit"
    reason = F.coalesce(
        F.col("version_reason"),
        F.when(F.col("_status") != "active", F.lit("not_active")),
        F.when(~F.col("action").isin("edit", "void"), F.lit("bad_action")),
        F.when(is_edit & F.col("_holder").isNotNull() & (F.col("_holder") != F.col("target_id")),
               F.lit("duplicate_settlement_no")))
    judged = decide(req.withColumn("reason", reason).withColumn("_claimed_no", F.when(is_edit, F.col("new_no"))),
                    {"conflict": "target_id", "duplicate_settlement_no": "_claimed_no"}).withColumn("net_amount", _net())
    verdicts = judged.select("seq", F.col("target_id").alias("settlement_id"), "action",
                             F.when(F.col("reason").isNull(),
                                    F.when(is_edit, "amended").otherwise("voided"))
                             .otherwise("rejected").alias("status"), "reason")
    ok = judged.filter(F.col("reason").isNull())
    now = ts(as_of)
    edits = ok.filter(is_edit).select(
        F.col("target_id").alias("id"), F.col("new_no").alias("_no"),
        clean_text(F.col("platform")).alias("_pf"), _money("amount").alias("_a"),
        _money("commission").alias("_c"), _money("freight").alias("_f"),
        _money("refund_amount").alias("_r"), F.col("net_amount").alias("_n"),
        clean_text(F.col("settled_at")).alias("_s"), clean_text(F.col("note")).alias("_t"))
    edited = settlements.join(edits, "id").select(
        *[c for c in settlements.columns if c not in (
            "settlement_no", "platform", "amount", "commission", "freight", "refund_amount",
            "net_amount", "settled_at", "note", "updated_at", "row_version")],
        F.col("_no").alias("settlement_no"), F.col("_pf").alias("platform"),
        F.col("_a").alias("amount"), F.col("_c").alias("commission"),
        F.col("_f").alias("freight"), F.col("_r").alias("refund_amount"),
        F.col("_n").alias("net_amount"), F.col("_s").alias("settled_at"),
        F.col("_t").alias("note"), now.alias("updated_at"),
        (F.col("row_version") + 1).alias("row_version")).select(*settlements.columns)
    voids = ok.filter(~is_edit).select(F.col("target_id").alias("id"))
    voided = settlements.join(voids, "id").select(
        *[c for c in settlements.columns if c not in (
            "status", "row_version", "reversed_settlement_no", "voided_at", "voided_by",
            "updated_at")],
        F.lit("voided").alias("status"), (F.col("row_version") + 1).alias("row_version"),
        F.concat(F.lit("VOID-"), "settlement_no").alias("reversed_settlement_no"),
        now.alias("voided_at"), F.lit(actor).alias("voided_by"), now.alias("updated_at")
    ).select(*settlements.columns)
    changed = edited.unionByName(voided)
    logs = log_rows(changed, "settlement", F.col("id"), "update", "settlement revised",
                    F.concat_ws(" ", "status", "settlement_no"), actor, as_of)
    return FinanceChanges(verdicts, {"platform_settlements": changed, "operation_logs": logs})
