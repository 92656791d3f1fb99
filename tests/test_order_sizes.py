"""Order size ranges equal the best offer found by trying every quantity."""

import random

from builders import ladder
from tierscope.operators.order_sizes import order_size_lookup

SCHEMA = """part string, manufacturer string, distributor string, stock bigint, min_qty bigint,
    ladder array<struct<quantity:bigint,price:double>>"""


def _ranges(spark, offers):
    rows = order_size_lookup(spark.createDataFrame(offers, SCHEMA)).orderBy("part", "from_quantity")
    return [(r.part, r.from_quantity, r.to_quantity, r.unit_price, r.distributor) for r in rows.collect()]


def _price(tiers, quantity):
    found = None
    for tier in tiers:
        at = tier["quantity"] or 0
        if at <= quantity and (found is None or at >= found[0]):
            found = (at, tier["price"] or 0.0)
    return found[1] if found else 0.0


def _tried(offers, top):
    out = []
    for part in sorted({o[0] for o in offers}):
        for q in range(1, top + 1):
            can = [
                (_price(tiers, q), distributor)
                for p, _, distributor, stock, least, tiers in offers
                if p == part and stock is not None and (least or 0) <= q <= stock and _price(tiers, q) > 0
            ]
            if not can:
                continue
            if out and out[-1][0] == part and out[-1][2] == q - 1 and out[-1][3:] == min(can):
                out[-1] = (part, out[-1][1], q, *min(can))
            else:
                out.append((part, q, q, *min(can)))
    return out


def test_cheaper_distributors_take_over_by_order_size(spark):
    offers = [
        ("P", "M", "A", 150, None, ladder((1, 1.0), (100, 0.7))),
        ("P", "M", "B", 50, None, ladder((1, 0.9))),
    ]
    assert _ranges(spark, offers) == [("P", 1, 50, 0.9, "B"), ("P", 51, 99, 1.0, "A"), ("P", 100, 150, 0.7, "A")]
    assert _ranges(spark, []) == []


def test_ranges_equal_trying_every_quantity(spark):
    draw = random.Random(3)
    offers = []
    for _ in range(400):
        tiers = [(draw.choice([None, 0, *range(1, 70)]), draw.choice([None, 0.0, 1.0, 2.0, 3.0, 4.0])) for _ in range(draw.randrange(5))]
        least, stock = draw.choice([None, 0, 3, 20]), draw.choice([None, 0, 1, *range(5, 90)])
        offers.append((f"P{draw.randrange(60)}", "M", draw.choice("ABCa"), stock, least, ladder(*tiers)))
    assert _ranges(spark, offers + offers[:50]) == _tried(offers, 100)
