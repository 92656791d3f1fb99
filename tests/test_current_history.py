"""Current prices, the shared quantity grid and last-quarter ranges on one listing's history."""

import math

from builders import ladder, offer, offers_df, watchlist_df
from tierscope.operators import compare, current, history
from tierscope.plans.price_tables import PriceTables

# One Americas listing seen in four rounds; round 11 is the latest.
HISTORY_ROWS = [
    offer(observed_on="2024-02-20", stock=500, ladder=ladder((1, 9.0))),
    offer(observed_on="2024-03-01", stock=200, ladder=ladder((1, 2.0), (100, 1.0))),
    offer(observed_on="2024-05-15", stock=40, ladder=ladder((10, 1.5), (1, 3.0))),
    offer(observed_on="2024-06-14", stock=50, ladder=ladder((1, 2.5), (25, 2.0), (100, 1.25))),
]

EXPECTED_RANGES = {
    1: (2.0, 2.0, 2.5, 3.0, 3.0, 2.5, 0.5),
    10: (1.5, 1.5, 2.0, 2.5, 2.5, 2.0, 0.5),
    25: (1.5, 1.5, 2.0, 2.0, 2.0, 1.833333, 0.288675),
    50: (2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 0.0),
    100: (1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None),
}


def _tables(spark, rows=HISTORY_ROWS):
    return PriceTables(offers_df(spark, rows))


def test_current_prices(spark):
    t = _tables(spark)
    assert t.clean.agg({"round_no": "max"}).first()[0] == 11
    got = sorted((r.quantity, r.price) for r in t.current_prices.collect())
    assert got == [(1, 2.5), (25, 2.0), (50, 2.0)]


def test_price_ranges(spark):
    ranges = {r.quantity: r for r in _tables(spark).price_ranges.collect()}
    assert set(ranges) == set(EXPECTED_RANGES)
    for q, expected in EXPECTED_RANGES.items():
        r = ranges[q]
        got = (r.min_price, r.q1_price, r.median_price, r.q3_price, r.max_price, r.mean_price, r.std_price)
        for g, e in zip(got, expected):
            assert (g is None and e is None) or math.isclose(g, e, abs_tol=1e-6), (q, got)


def test_reprices_count_once(spark):
    rows = HISTORY_ROWS + [HISTORY_ROWS[2]] * 3
    ranges = {r.quantity: r for r in _tables(spark, rows).price_ranges.collect()}
    assert math.isclose(ranges[25].mean_price, 1.833333, abs_tol=1e-6)


def test_current_with_history_and_position(spark):
    t = _tables(spark)
    rows = {r.quantity: r for r in compare.current_vs_range(t.current_with_history).collect()}
    assert rows[1].position == "within" and rows[1].pct_vs_median == 0.0
    assert rows[25].position == "within"
    assert math.isclose(rows[50].pct_vs_median, 0.0)


def test_listing_without_current_price(spark):
    rows = HISTORY_ROWS + [offer(distributor="D9", observed_on="2024-05-15", ladder=ladder((1, 2.0)))]
    t = _tables(spark, rows)
    missing = compare.listings_without_current_price(t.price_ranges, t.current_prices, t.history_offers).collect()
    assert [(r.distributor, r.last_round) for r in missing] == [("D9", 10)]


def test_quantity_grid_keeps_repeats(spark):
    t = _tables(spark, HISTORY_ROWS + [HISTORY_ROWS[3]])
    grid = history.quantity_grid(t.history_offers, t.current_offers)
    per_round = {}
    for r in grid.collect():
        per_round.setdefault(r.round_no, []).append(r.quantity)
    assert sorted(per_round[11]) == sorted([1, 10, 25, 50, 100] * 2)


def test_last_known_and_merge(spark):
    rows = HISTORY_ROWS + [offer(distributor="D9", observed_on="2024-05-15", ladder=ladder((1, 2.0)))]
    t = _tables(spark, rows)
    last = current.last_known_prices(t.kept).collect()
    assert {(r.distributor, r.round_no) for r in last} == {("D1", 11), ("D9", 10)}
    early = current.current_prices(t.kept.where("round_no = 5"))
    late = current.current_prices(t.kept.where("round_no = 11"))
    rounds = current.newest_rounds(t.kept.where("round_no in (5, 11)"))
    a = current.merge_last_known(current.merge_last_known(None, early, rounds), late, rounds)
    b = current.merge_last_known(current.merge_last_known(None, late, rounds), early, rounds)
    again = current.merge_last_known(a, late, rounds)
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(again.collect()) == sorted(late.collect())


def test_merge_drops_listing_whose_newest_round_has_no_point(spark):
    # Round 11's only tier starts above its stock, so nothing in it can be bought.
    rows = [
        offer(observed_on="2024-03-01", stock=200, ladder=ladder((1, 2.0))),
        offer(observed_on="2024-06-14", stock=50, ladder=ladder((100, 2.5))),
        offer(distributor="D9", observed_on="2024-05-15", ladder=ladder((1, 2.0))),
    ]
    t = _tables(spark, rows)
    expected = sorted(current.last_known_prices(t.kept).collect())
    assert {(r.distributor, r.round_no) for r in expected} == {("D9", 10)}
    batches = [t.kept.where(f"round_no = {n}") for n in (5, 10, 11)]
    for order in (batches, batches[::-1], batches + batches):
        points, rounds = None, None
        for kept in order:
            rounds = current.merge_newest_rounds(rounds, current.newest_rounds(kept))
            points = current.merge_last_known(points, current.current_prices(kept), rounds)
        assert sorted(points.collect()) == expected


def test_watchlist_prices(spark):
    t = _tables(spark)
    watch = watchlist_df(
        spark,
        [
            {"watch_id": 1, "part": "pn-1", "manufacturer": None, "quantity": 30, "added_at": None},
            {"watch_id": 2, "part": "PN-1", "manufacturer": "M2", "quantity": 30, "added_at": None},
            {"watch_id": 3, "part": "PN-1", "manufacturer": "M1", "quantity": 60, "added_at": None},
            {"watch_id": 4, "part": "PN-1", "manufacturer": "M1", "quantity": None, "added_at": None},
        ],
    )
    got = {r.watch_id: (r.unit_price, r.extended_price, r.buyable) for r in current.watchlist_prices(t.current_offers, watch).collect()}
    assert got == {1: (2.0, 60.0, True), 3: (2.0, 120.0, False), 4: (None, None, False)}


def test_backfill_latest_equals_current(spark):
    t = _tables(spark)
    back = current.backfill_current_prices(t.kept).where("round_no = 11")
    assert sorted(back.collect()) == sorted(t.current_prices.collect())
    ranges = history.backfill_price_ranges(t.kept).where("as_of_round = 11").drop("as_of_round")
    assert sorted(ranges.collect()) == sorted(t.price_ranges.collect())


def test_price_at_quantities(spark):
    t = _tables(spark)
    got = {(r.quantity, r.unit_price, r.buyable) for r in current.price_at_quantities(t.current_offers).collect()}
    assert got == {(1, 2.5, True), (10, 2.5, True), (100, 1.25, False), (1000, 1.25, False), (10000, 1.25, False)}


def test_report_case_folding_option(spark):
    from builders import click, clicks_df
    from tierscope.operators import clicks, report

    t = _tables(spark)
    top = clicks.top_clicked_parts(clicks.click_totals(clicks_df(spark, [click(part="pn-1", manufacturer="M1", clicks=4)])))
    assert report.popular_parts_report(t.current_prices, t.price_ranges, top).count() == 0
    folded = report.popular_parts_report(t.current_prices, t.price_ranges, top, fold_case=True).collect()
    assert {r.quantity for r in folded} == {1, 25, 50} and all(r.click_count == 4 for r in folded)
    assert all(r.median_price is not None for r in folded)
    both = [click(part=p, manufacturer="M1", clicks=n) for p, n in (("pn-1", 4), ("PN-1", 3))]
    top = clicks.top_clicked_parts(clicks.click_totals(clicks_df(spark, both)))
    joined = report.popular_parts_report(t.current_prices, t.price_ranges, top, fold_case=True).collect()
    assert len(joined) == len(folded) and all(r.click_count == 7 for r in joined)


def test_approx_carrier_counts_are_exact_for_few_carriers(spark):
    from tierscope.operators.compare import approx_carrier_counts

    points = spark.range(27_000).selectExpr("concat('P', id % 3000) part", "concat('D', id) distributor", "if(id % 2 = 0, '', null) manufacturer")
    counts = approx_carrier_counts(points).groupBy("number_of_carrier").count().collect()
    assert [tuple(r) for r in counts] == [(9, 3000)]
