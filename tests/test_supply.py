"""Supply operators on small rows with results worked out by hand."""

from builders import click, clicks_df, ladder, offer, offers_df, watchlist_df
from tierscope.operators.clean import clean_offers
from tierscope.operators.supply import demand_and_supply, distributor_curves, part_number_crosswalk, stock_depletion


def test_stock_depletion_follows_last_observations(spark):
    rows = [
        offer(observed_on="2024-06-01", stock=90),
        offer(observed_on="2024-06-12", stock=50),
        offer(observed_on="2024-06-12", stock=40),
        offer(observed_on="2024-06-12", stock=40),
        offer(observed_on="2024-07-20", stock=-3, buy_url=None, ladder=None),
        offer(observed_on="2024-08-01", stock=None),
        offer(observed_on="bad", stock=7),
        offer(observed_on="2024-06-01", stock=5, stock_note="Europe"),
    ]
    got = stock_depletion(offers_df(spark, rows)).orderBy("round_no").collect()
    assert [tuple(r)[-5:] for r in got] == [(11, 40, None, None, False), (14, 0, 11, -40, True)]


def test_demand_and_supply_keeps_both_sides(spark):
    clicks = [click(part="pn-1", clicks=4), click(part="PN-1", clicks=None), click(part="PN-1", clicks=4), click(site="Main"), click(part="X"), click(part=None)]
    offers = [
        offer(observed_on="2024-05-02", stock=10),
        offer(observed_on="2024-05-20", stock=30),
        offer(observed_on="2024-05-20", stock=5, distributor="D2", item_no="B"),
        offer(observed_on="2024-06-20", stock=8),
        offer(observed_on="2024-06-20", stock=8, manufacturer=None),
    ]
    got = demand_and_supply(clicks_df(spark, clicks), clean_offers(offers_df(spark, offers)))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("2024/05", "PN-1", "M1", 8, 2, 35),
        ("2024/05", "X", "M1", 1, 0, 0),
        ("2024/06", "PN-1", "M1", 0, 1, 8),
    ]


def test_distributor_curves_share_quantities(spark):
    rows = [
        offer(ladder=ladder((1, 2.0), (10, 1.0))),
        offer(ladder=ladder((1, 2.0), (10, 1.0))),
        offer(distributor="D2", ladder=ladder((5, 1.5), (0, 3.0)), stock=9),
        offer(distributor="D3", ladder=ladder((1, 2.0)), min_qty=6),
    ]
    got = distributor_curves(clean_offers(offers_df(spark, rows)))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (1, "D1", 2.0, 1, 1),
        (1, "D2", 3.0, 1, 2),
        (5, "D1", 2.0, 1, 2),
        (5, "D2", 1.5, 1, 1),
        (10, "D1", 1.0, 1, 1),
        (10, "D3", 2.0, 1, 2),
    ]


def test_crosswalk_joins_spellings(spark):
    offers = offers_df(spark, [offer(part="ab‐1"), offer(part="AB-1"), offer(part="AB-1"), offer(part=None)])
    clicks = clicks_df(spark, [click(part=" ab - 1 "), click(part="AB-1"), click(part="AB_1")])
    watch = watchlist_df(spark, [{"watch_id": 1, "part": "AB-1", "manufacturer": None, "quantity": 1, "added_at": None}])
    got = {r[0]: tuple(r)[1:] for r in part_number_crosswalk(offers, clicks, watch).collect()}
    assert got == {
        "ab‐1": ("AB-1", 1, 0, 0, 3),
        "AB-1": ("AB-1", 2, 1, 1, 3),
        " ab - 1 ": ("AB-1", 0, 1, 0, 3),
        "AB_1": ("AB_1", 0, 1, 0, 1),
    }
