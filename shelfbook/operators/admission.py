"""Ordered admission of requests that compete for stock, numbers or rows.

A request (an order to reserve or ship, an import row, a production run)
changes the stock of one or more keys (item and warehouse) and is refused
when any of its checked keys would go short.  Requests are judged in arrival
order (``seq``) and a refused request uses no stock, so a later, smaller
request may still pass.  With 10 on hand and requests for 8, 5 and 2 the
verdicts are accept, refuse, accept.

Requests are decided in rounds.  In each, windows per key give the lowest and
the highest balance that every undecided line can meet, depending on which of
the undecided requests before it will be accepted.  A request that passes at
its lowest balances is accepted, one that fails at its highest is refused, and
both narrow the bounds of the next round.  The first undecided request always
meets one exact balance, so every round decides some; most batches need few,
since what is left of a scarce key shrinks quickly.  Work is only ever split by
key and by request, never by warehouse or batch.

Input: one row per (request, key), already summed per key within the request:

``group, seq, key, start_on_hand, start_locked, d_on_hand, d_locked,
need_available, check_on_hand, own_locked``

* ``group`` and ``key`` together name what is used.
* ``d_on_hand`` / ``d_locked``: change applied to the key when accepted.
* ``need_available``: when not null, require ``on_hand - (locked -
  own_locked) >= need_available - eps``.
* ``check_on_hand``: when true, require ``on_hand + d_on_hand >= -eps``.

Output: ``seq, accepted`` for every request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.functions.numbers import eps
from shelfbook.operators.common import SUM_DEC, d28, zero
from shelfbook.session import materialize

LINE_COLUMNS = ["group", "seq", "key", "start_on_hand", "start_locked", "d_on_hand", "d_locked",
                "need_available", "check_on_hand", "own_locked"]


def _judged(lines: DataFrame) -> DataFrame:
    """Lines with ``accepted`` set for the requests that one round decides."""
    earlier = (Window.partitionBy("group", "key").orderBy("seq")
               .rowsBetween(Window.unboundedPreceding, -1))

    def balance(start: Column, change: Column, bound) -> Column:
        counted = F.when(F.col("accepted"), change).when(F.col("accepted").isNull(), bound(change, zero()))
        return start + F.coalesce(F.sum(counted).over(earlier), zero())

    change = F.coalesce("d_on_hand", zero())
    free = change - F.coalesce("d_locked", zero())
    start = F.coalesce("start_on_hand", zero())
    start_free = start - F.coalesce("start_locked", zero())

    def passes(on_hand: Column, available: Column) -> Column:
        enough = available + F.coalesce("own_locked", zero()) >= F.col("need_available") - eps()
        covered = on_hand + change >= -eps()
        return (F.coalesce(enough, F.lit(True))
                & (~F.coalesce("check_on_hand", F.lit(False)) | covered))

    sure = passes(balance(start, change, F.least), balance(start_free, free, F.least))
    possible = passes(balance(start, change, F.greatest), balance(start_free, free, F.greatest))
    request = Window.partitionBy("seq")
    return (lines.withColumn("_sure", sure).withColumn("_possible", possible)
            .withColumn("now", F.coalesce("accepted", F.when(F.min("_sure").over(request), F.lit(True))
                                          .when(~F.min("_possible").over(request), F.lit(False))))
            .drop("_sure", "_possible"))


def admit(lines: DataFrame) -> DataFrame:
    """Verdict per request: ``(seq, accepted)``; see the module docstring."""
    lines = lines.select(*LINE_COLUMNS, F.lit(None).cast("boolean").alias("accepted"))
    decided = []
    while True:
        judged = materialize(_judged(lines))
        decided.append(judged.where("accepted IS NULL AND now IS NOT NULL")
                       .select("seq", F.col("now").alias("accepted")).distinct())
        left = judged.where("now IS NULL").select("group", "key").distinct()
        if left.isEmpty():
            return reduce(DataFrame.union, decided)
        # Refused requests change nothing, and settled keys no longer matter.
        lines = (judged.where("now IS NULL OR now").join(left, ["group", "key"], "left_semi")
                 .select(*LINE_COLUMNS, F.col("now").alias("accepted")))


def unit_lines(requests: DataFrame, group: str, key: str) -> DataFrame:
    """Lines that let only one accepted request have each value of ``key``; a null claims nothing."""
    return requests.where(F.col(key).isNotNull()).select(
        F.lit(group).alias("group"), "seq", F.col(key).cast("string").alias("key"),
        F.lit(1).cast(SUM_DEC).alias("start_on_hand"), zero().alias("start_locked"),
        F.lit(-1).cast(SUM_DEC).alias("d_on_hand"), zero().alias("d_locked"),
        F.lit(None).cast(SUM_DEC).alias("need_available"), F.lit(True).alias("check_on_hand"),
        zero().alias("own_locked"))


def decide(requests: DataFrame, claims: dict[str, str], stock: DataFrame | None = None,
           reason: str = "reason") -> DataFrame:
    """Fill ``reason`` of the requests that fail because of other requests or of stock.

    Requests that have a reason already take no part.  ``claims`` maps a
    refusal to the column whose value only one accepted request may have (a
    row to change, a new number); ``stock`` has the lines of :func:`admit` for
    what each request takes.  A refused request holds on to nothing, and the
    refusals are given in the order of ``claims``, lack of stock last.
    """
    requests = materialize(requests)
    open_now = requests.where(F.col(reason).isNull())
    lines = [unit_lines(open_now, refusal, key) for refusal, key in claims.items()]
    if stock is not None:
        lines.append(stock.select(F.concat(F.lit("stock "), F.col("group").cast("string")).alias("group"),
                                  "seq", F.col("key").cast("string").alias("key"),
                                  *[d28(F.col(c)).alias(c) if c != "check_on_hand" else F.col(c) for c in LINE_COLUMNS[3:]])
                     .join(open_now.select("seq"), "seq", "left_semi").select(*LINE_COLUMNS))
    verdict = materialize(admit(reduce(DataFrame.unionByName, lines)))
    judged = requests.join(verdict, "seq", "left")
    refusals = []
    for number, (refusal, key) in enumerate(claims.items()):
        holder = (open_now.join(verdict.where("accepted"), "seq").groupBy(F.col(key).alias(f"_key{number}"))
                  .agg(F.min("seq").alias(f"_holder{number}")))
        judged = judged.join(holder, F.col(key) == F.col(f"_key{number}"), "left")
        refusals.append(F.when(~F.col("accepted") & (F.col(f"_holder{number}") < F.col("seq")), F.lit(refusal)))
    return (judged.withColumn(reason, F.coalesce(reason, *refusals, F.when(~F.col("accepted"), F.lit("insufficient_stock"))))
            .select(*requests.columns))
