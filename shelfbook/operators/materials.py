"""Bills of materials through all their levels: total needs, and what to make and to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.operators.catalog import bom_lines
from shelfbook.operators.common import d28, zero
from shelfbook.operators.stock import on_hand
from shelfbook.session import materialize

OPEN_ORDERS = ("pending_review", "locked")


def bom_edges(products: DataFrame) -> DataFrame:
    """(product, part, quantity) per usable bill-of-materials entry; repeated entries stay separate."""
    return (bom_lines(products).where("component_item_id IS NOT NULL AND quantity IS NOT NULL")
            .select(F.col("product_id").alias("product"), F.col("component_item_id").alias("part"), "quantity"))


def reachable(edges: DataFrame) -> DataFrame:
    """(product, part, level) of all parts below each product, ``level`` being the shortest way.

    Ways are joined end to end until none gets shorter and none is new, so the
    number of rounds grows with the logarithm of the depth, and loops end too.
    """
    found = materialize(edges.select("product", "part", F.lit(1).alias("level")).distinct())
    size = found.agg(F.count("*"), F.sum("level")).first()
    while size[0]:
        below = found.select(F.col("product").alias("part"), F.col("part").alias("below"), F.col("level").alias("more"))
        longer = found.join(below, "part").select("product", F.col("below").alias("part"), F.col("level") + F.col("more"))
        found = materialize(found.union(longer).groupBy("product", "part").agg(F.min("level").alias("level")))
        before, size = size, found.agg(F.count("*"), F.sum("level")).first()
        if size == before:
            break
    return found


def _pairs_through_loops(ways: DataFrame) -> DataFrame:
    """(product, part) pairs with a part on the way, ends included, that contains itself."""
    back = ways.select(F.col("part").alias("product"), F.col("product").alias("part"))
    # One member stands for each loop: all of them have the same parts above and below.
    loops = (ways.join(back, ["product", "part"]).groupBy("product").agg(F.min("part").alias("loop"))
             .select("loop").distinct())
    above = ways.join(loops, ways["part"] == loops["loop"]).select("product", "loop")
    below = ways.join(loops, ways["product"] == loops["loop"]).select("loop", "part")
    return above.join(below, "loop").select("product", "part").distinct()


def explode_materials(products: DataFrame) -> DataFrame:
    """Total need of every part, at any level, for one unit of each product with a bill of materials.

    ``required`` adds up all chains of entries from product to part, each the
    product of its quantities; ``level`` is the length of the shortest.  Where
    a part contains itself on the way there is no such sum: ``cyclic`` is true
    and ``required`` null.  Entries without a component or quantity are ignored.
    """
    edges = materialize(bom_edges(products).groupBy("product", "part").agg(F.sum("quantity").cast("double").alias("required")))
    ways = reachable(edges)
    cyclic = materialize(_pairs_through_loops(ways).withColumn("cyclic", F.lit(True)))
    looped = cyclic.where("product = part").select(F.col("product").alias("looped"))
    # Chains that touch no loop come to an end.
    plain = materialize(edges.join(looped, edges["product"] == looped["looped"], "left_anti")
                        .join(looped, F.col("part") == looped["looped"], "left_anti"))
    step = total = plain
    while not step.isEmpty():
        below = plain.select(F.col("product").alias("part"), F.col("part").alias("below"), F.col("required").alias("each"))
        step = materialize(step.join(below, "part").groupBy("product", F.col("below").alias("part"))
                           .agg(F.sum(F.col("required") * F.col("each")).alias("required")))
        total = total.union(step.select(total.columns))
    total = total.groupBy("product", "part").agg(F.sum("required").alias("required"))
    return (ways.join(total, ["product", "part"], "left").join(cyclic, ["product", "part"], "left")
            .select(F.col("product").alias("product_id"), F.col("part").alias("component_item_id"),
                    F.when(F.col("cyclic").isNull(), F.col("required")).alias("required"), "level",
                    F.col("cyclic").isNotNull().alias("cyclic")))


def plan_materials(products: DataFrame, sales_orders: DataFrame, movements: DataFrame) -> DataFrame:
    """What to make and to buy, at every level, so that open orders can ship and safety stocks are kept.

    An item is made if it is producible, has a bill of materials and doesn't
    contain itself; anything else that is missing is bought.  What is made
    needs its parts in turn, each entry's need rounded half up to six decimals.
    """
    edges = materialize(bom_edges(products))
    assemblies = edges.select(F.col("product").alias("part")).distinct()
    looped = reachable(edges.join(assemblies, "part", "left_semi")).where("product = part").select("product")
    makeable = (products.where("is_producible").select(F.col("id").alias("product"))
                .join(edges, "product", "left_semi").join(looped, "product", "left_anti"))
    demand = (sales_orders.where(F.col("status").isin(*OPEN_ORDERS)).select(F.explode("lines").alias("line"))
              .where("line.item_id IS NOT NULL AND line.quantity IS NOT NULL")
              .groupBy(F.col("line.item_id").alias("item_id")).agg(d28(F.sum("line.quantity")).alias("demand")))
    safety = products.where("is_active").select(F.col("id").alias("item_id"), d28(F.col("safety_stock")).alias("safety"))
    makes = makeable.select(F.col("product").alias("item_id"), F.lit(True).alias("makeable"))
    items = (demand.join(on_hand(movements, ["item_id"]), "item_id", "full").join(safety, "item_id", "full")
             .join(makes, "item_id", "full"))
    items = materialize(items.select("item_id", *[d28(F.coalesce(name, zero())).alias(name) for name in ("demand", "on_hand", "safety")],
                                     F.col("makeable").isNotNull().alias("makeable")))
    own = d28(F.col("demand") + F.col("safety") - F.col("on_hand"))

    def needs(made: DataFrame, among: DataFrame) -> DataFrame:
        """(item_id, needed): what the products made take of the parts in ``among``."""
        each = F.round(F.col("make") * F.col("quantity"), 6)
        return (made.where("make > 0").join(among, "product").groupBy(F.col("part").alias("item_id"))
                .agg(d28(F.sum(each)).alias("needed")))

    # Amounts settle from the top down: after as many rounds as there are levels nothing changes any more.
    inner = materialize(edges.join(makeable.select(F.col("product").alias("part")), "part", "left_semi"))
    start = materialize(items.where("makeable").select(F.col("item_id"), own.alias("own")))
    made = materialize(start.select(F.col("item_id").alias("product"), d28(F.greatest("own", zero())).alias("make")))
    while True:
        amount = d28(F.greatest(F.col("own") + F.coalesce("needed", zero()), zero()))
        again = materialize(start.join(needs(made, inner), "item_id", "left")
                            .select(F.col("item_id").alias("product"), amount.alias("make")))
        changed = again.join(made.withColumnRenamed("make", "before"), "product").where("make <> before")
        made, settled = again, changed.isEmpty()
        if settled:
            break
    found = items.join(needs(made, edges), "item_id", "full")
    values = {name: F.coalesce(name, zero()) for name in ("demand", "on_hand", "safety", "needed")}
    required = d28(values["demand"] + values["needed"])
    missing = d28(F.greatest(required + values["safety"] - values["on_hand"], zero()))
    makeable_missing = F.when(F.col("makeable"), missing).otherwise(zero())
    return (found.where((required > 0) | (missing > 0))
            .select("item_id", d28(values["demand"]).alias("demand"), required.alias("required"),
                    d28(values["on_hand"]).alias("on_hand"), d28(makeable_missing).alias("make"),
                    d28(missing - makeable_missing).alias("buy")))
