"""Cheapest orders against trying every quantity, and price estimates against what they may know."""

import os
import random

from builders import ladder, offer, offers_df, watchlist_df
from tierscope.operators.estimates import band_start
from tierscope.operators.orders import plan_watchlist_orders
from tierscope.plans.jobs import estimate_prices
from tierscope.plans.price_tables import PriceTables
from tierscope.schema import LISTING
from tierscope.sources.tables import read_offers


def price_of(tiers, n):
    """The price of the last tier among those with the largest break up to ``n``."""
    reached = [(q or 0, i, p or 0.0) for i, (q, p) in enumerate(tiers) if (q or 0) <= n]
    return max(reached)[2] if reached else None


def cheapest(offers, quantity):
    best = None
    for distributor, min_qty, multiple, stock, tiers in offers:
        for n in range(max(1, quantity, min_qty or 0), stock + 1):
            unit = price_of(tiers, n)
            if unit and unit > 0 and n % max(1, multiple or 1) == 0:
                order = (n * unit, n, distributor, unit)
                best = order if best is None else min(best, order)
    return best


def test_orders_match_trying_every_quantity(spark):
    r = random.Random(4)
    kept, watched, expected = [], [], {}
    for part in range(60):
        offers = []
        for distributor in range(r.randint(1, 3)):
            tiers = [(r.choice([None, r.randint(1, 90)]), r.choice([None, 0.0, 1.0, 0.5, 0.25, 2.0])) for _ in range(r.randint(1, 5))]
            offers.append((f"D{distributor}", r.choice([None, 1, 30]), r.choice([None, 0, 1, 7, 12]), r.randint(1, 120), tiers))
        kept += [("x", d, "M", f"P{part}", "x", "x", "x", "x", f"key {d}", 1, a, b, s, t, 1.0) for d, a, b, s, t in offers for _ in range(2)]
        for quantity in (1, 40, r.randint(1, 130), None):
            watch_id = len(watched)
            watched.append({"watch_id": watch_id, "part": f"p{part}", "manufacturer": r.choice([None, "M"]), "quantity": quantity, "added_at": None})
            expected[watch_id] = cheapest(offers, quantity) if quantity else None
    schema = ", ".join(f"{c} string" for c in LISTING)
    schema += ", round_no int, min_qty bigint, order_multiple bigint, stock bigint, ladder array<struct<quantity:bigint,price:double>>, quote_max double"
    rows = plan_watchlist_orders(spark.createDataFrame(kept, schema), watchlist_df(spark, watched)).collect()
    assert len(rows) == len(watched)
    for x in rows:
        order = expected[x.watch_id]
        found = (x.total_price, x.order_quantity, x.distributor, x.unit_price)
        assert found == (order or (None,) * 4) and (x.listing_key == f"key {order[2]}" if order else x.listing_key is None)


def test_order_goes_up_to_a_cheaper_break(spark):
    rows = [offer(ladder=ladder((1, 1.0), (100, 0.7)), stock=500)]
    watched = [{"watch_id": i, "part": "pn-1", "manufacturer": m, "quantity": 90, "added_at": None} for i, m in enumerate([None, "other"])]
    found = plan_watchlist_orders(PriceTables(offers_df(spark, rows)).current_offers, watchlist_df(spark, watched)).collect()
    assert {x.watch_id: (x.order_quantity, x.total_price) for x in found} == {0: (100, 70.0), 1: (None, None)}


def test_bands_start_at_or_below_their_quantities(spark):
    rows = spark.range(0, 5000)
    found = rows.select("id", band_start(rows.id).alias("start")).collect()
    assert all(x.start <= x.id < max(1, x.start) * 2 ** 0.25 + 1 for x in found)


def test_estimates_never_see_the_latest_prices(spark, scratch):
    early, late = "2024-05-01", "2024-06-20"
    old = [offer(observed_on=early, item_no=f"A{i}", ladder=ladder((1, 2.0 + i), (10, 1.0 + i))) for i in range(3)]
    new = lambda price: [
        offer(observed_on=late, item_no="A1", ladder=ladder((1, price), (10, price / 2)), stock=12),
        offer(observed_on=late, item_no="new", ladder=ladder((5, price),), stock=5),
        offer(observed_on=late, part="NEW", manufacturer="unknown", ladder=ladder((1, price),), stock=1),
    ]
    found = []
    for price in (3.0, 300.0):
        tables = PriceTables(offers_df(spark, old + new(price)))
        rows = estimate_prices(spark, tables, os.path.join(scratch, str(price))).collect()
        found.append({(x.part, x.item_no, x.quantity): x.estimated_price for x in rows})
    assert found[0] == found[1]
    assert found[0] == {("PN-1", "A1", 1): 3.0, ("PN-1", "A1", 10): 2.0, ("PN-1", "A1", 12): 2.0, ("PN-1", "new", 5): 3.0, ("NEW", "A1", 1): 3.0}


def test_estimates_beat_the_median_of_a_part(spark, data_root, scratch):
    tables = PriceTables(read_offers(spark, os.path.join(data_root, "sf0.01", "offers.parquet")))
    estimated = estimate_prices(spark, tables, scratch)
    assert estimated.where("not (estimated_price > 0 and estimated_price < 1e300)").count() == 0
    assert estimated.drop("estimated_price").exceptAll(tables.current_prices).count() == 0 and estimated.count() == tables.current_prices.count()
    errors = spark.read.parquet(os.path.join(scratch, "estimate_errors")).first()
    assert errors.rows == estimated.count() and errors.error <= 0.8 * errors.baseline_error


def test_no_estimates_without_earlier_offers(spark, scratch):
    tables = PriceTables(offers_df(spark, [offer()]))
    assert tables.current_prices.count() and estimate_prices(spark, tables, scratch).count() == 0
