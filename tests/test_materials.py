"""Bills of materials through all levels, against plain recursive loops.  All products are made up for the tests."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfbook.operators.materials import explode_materials, plan_materials
from tests.helpers import D, T0, empty, frame, movements


def product_rows(edges, producible=()):
    parts = defaultdict(list)
    for number, (product, part, quantity) in enumerate(edges, 1):
        parts[product].append(dict(id=number, component_item_id=part, quantity=None if quantity is None else D(quantity), note=None, created_at=T0))
    ids = sorted(set(parts) | set(producible))
    return [dict(id=i, item_code=f"P{i}", item_name="part", item_type="finished", unit="pc", is_active=i % 5 != 0, is_producible=i in producible,
                 is_packaging=False, is_sellable=True, lead_days=0, safety_stock=i % 3, purchase_price=0, cost_price=0, sale_price=0,
                 created_at=T0, updated_at=T0, bom=parts[i]) for i in ids]


def random_edges(seed, nodes, count, loops):
    """Parts that several products share, on many levels; with loops some edges lead back up."""
    drawn = random.Random(seed)
    edges = []
    for _ in range(count):
        a, b = sorted(drawn.sample(range(nodes), 2))
        edges.append((b, a, drawn.choice(["0.5", "1", "2", "1.333333"])) if loops and drawn.random() < 0.07 else (a, b, drawn.choice(["0.25", "1", "3"])))
    return edges


def plain_explosion(edges):
    below = defaultdict(list)
    for product, part, quantity in edges:
        if part is not None and quantity is not None:
            below[product].append((part, float(quantity)))

    def levels(product):
        found, edge, depth = {}, {product}, 0
        while edge:
            depth += 1
            edge = {part for one in edge for part, _ in below[one]} - set(found)
            found |= dict.fromkeys(edge, depth)
        return found

    reach = {product: levels(product) for product in list(below)}
    looped = {product for product in reach if product in reach[product]}
    need = defaultdict(float)

    def walk(product, item, quantity):
        for part, each in below[item]:
            if part not in looped:
                need[product, part] += quantity * each
                walk(product, part, quantity * each)

    for product in reach:
        if product not in looped:
            walk(product, product, 1.0)
    rows = {}
    for product, parts in reach.items():
        for part, level in parts.items():
            cyclic = any(v in ({product} | set(parts)) and (part == v or part in reach[v]) for v in looped)
            rows[product, part] = (None if cyclic else need[product, part], level, cyclic)
    return rows


def test_explosion_with_shared_parts_and_loops(spark):
    edges = [(a + 100 * k, b + 100 * k, q) for k in range(6) for a, b, q in random_edges(k, 14 + k, 26, k % 2)]
    edges += [(900, 901, "2"), (900, 901, "1"), (901, 902, "3"), (910, 910, "1"), (911, 910, "1"), (920, None, "1"), (921, 922, None)]
    want = plain_explosion(edges)
    found = {(r.product_id, r.component_item_id): (r.required, r.level, r.cyclic)
             for r in explode_materials(frame(spark, "products", product_rows(edges))).collect()}
    assert found.keys() == want.keys() and {x[2] for x in want.values()} == {True, False}
    for pair, (required, level, cyclic) in want.items():
        assert found[pair][1:] == (level, cyclic)
        assert found[pair][0] == (None if cyclic else pytest.approx(required, rel=1e-9))
    assert found[900, 902] == (9.0, 2, False) and found[911, 910] == (None, 1, True)
    assert explode_materials(empty(spark, "products")).count() == 0


def plain_plan(rows, demand, stock):
    cents = Decimal("0.000001")
    parts = {row["id"]: [(x["component_item_id"], x["quantity"]) for x in row["bom"] if x["component_item_id"] is not None and x["quantity"] is not None]
             for row in rows}
    reach = {i: {part for part, _ in x} for i, x in parts.items()}
    for _ in rows:
        reach = {i: x | {y for part in x for y in reach.get(part, ())} for i, x in reach.items()}
    makeable = {row["id"] for row in rows if row["is_producible"] and parts[row["id"]] and row["id"] not in reach[row["id"]]}
    safety = {row["id"]: D(row["safety_stock"]) for row in rows if row["is_active"]}
    items = set(demand) | set(stock) | set(parts) | {x for y in reach.values() for x in y}
    needed = {i: D(0) for i in items}
    for _ in range(len(rows) + 1):
        missing = {i: max(D(0), demand.get(i, D(0)) + needed[i] + safety.get(i, D(0)) - stock.get(i, D(0))) for i in items}
        needed = {i: D(0) for i in items}
        for product in makeable:
            for part, quantity in parts[product]:
                needed[part] += (missing[product] * quantity).quantize(cents, ROUND_HALF_UP)
    found = {}
    for i in items:
        required = demand.get(i, D(0)) + needed[i]
        if required > 0 or missing[i] > 0:
            make = missing[i] if i in makeable else D(0)
            found[i] = (demand.get(i, D(0)), required, stock.get(i, D(0)), make, missing[i] - make)
    return found


def test_plan_of_several_levels(spark):
    edges = [(a + 100 * k, b + 100 * k, q) for k in range(5) for a, b, q in random_edges(50 + k, 12, 18, k == 4)]
    products = {x for edge in edges for x in edge[:2]}
    rows = product_rows(edges, {i for i in products if i % 7})
    drawn = random.Random(5)
    demand = {i: D(drawn.randint(1, 9)) / 3 for i in drawn.sample(sorted(products), 20)} | {7777: D(2)}
    demand = {i: x.quantize(Decimal("0.000001")) for i, x in demand.items()}
    stock = {i: D(drawn.randint(-3, 12)) for i in drawn.sample(sorted(products), 25)}
    base = dict(source_channel="manual", row_version=0, total_amount=0, created_at=T0, updated_at=T0)
    orders = [dict(base, id=i, order_no=f"O{i}", status=("locked", "pending_review")[i % 2],
                   lines=[dict(id=i, item_id=i, quantity=x, sale_price=D(0), line_amount=D(0), shipped_quantity=D(0))]) for i, x in demand.items()]
    orders.append(dict(orders[0], id=9999, order_no="sent", status="shipped"))
    ledger = movements(spark, [(i, 1 + i % 2, x, "adjust_in", "manual") for i, x in stock.items()])
    found = {r.item_id: (r.demand, r.required, r.on_hand, r.make, r.buy)
             for r in plan_materials(frame(spark, "products", rows), frame(spark, "sales_orders", orders), ledger).collect()}
    want = plain_plan(rows, demand, stock)
    assert found == want and any(x[3] > 0 for x in want.values()) and any(x[4] > 0 for x in want.values())
