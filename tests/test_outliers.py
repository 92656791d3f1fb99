"""Quote scoring, the outlier audit and kept offers, and outlier fences."""

import math

from builders import ladder, offer, offers_df
from tierscope.operators import outliers
from tierscope.operators.clean import clean_offers

# Seven distributors quoting one market whose median quote price is 1.0:
# (ladder, audited, kept).
BOUNDARY_QUOTES = [
    (ladder((1, -1.0)), True, False),
    (ladder((1, 0.01)), False, True),
    (ladder((1, 1.0)), False, True),
    (ladder((1, 50.0), (10, 1.0), (100, 1.0)), False, True),
    (ladder((1, 51.0), (10, 1.0), (100, 1.0)), True, False),
    (ladder((1, 20.0)), False, False),
    (ladder((1, 21.0)), True, False),
]


def _market(spark):
    rows = [offer(distributor=f"D{i}", ladder=lad) for i, (lad, _, _) in enumerate(BOUNDARY_QUOTES)]
    return clean_offers(offers_df(spark, rows))


def test_boundaries(spark):
    clean = _market(spark)
    quotes = outliers.quote_price_stats(clean)
    medians = outliers.market_medians(quotes)
    assert [r.market_median for r in medians.collect()] == [1.0]
    audited = {r.distributor for r in outliers.outlier_audit(outliers.quote_scores(quotes, medians)).collect()}
    kept = {r.listing_key.split("|")[0][len("distributor"):] for r in outliers.kept_offers(clean, medians).collect()}
    assert audited == {f"D{i}" for i, (_, a, _) in enumerate(BOUNDARY_QUOTES) if a}
    assert kept == {f"D{i}" for i, (_, _, k) in enumerate(BOUNDARY_QUOTES) if k}
    assert not audited & kept


def test_each_quote_votes_once(spark):
    rows = [offer(distributor="D1", ladder=ladder((1, 1.0)))] * 5 + [
        offer(distributor="D2", ladder=ladder((1, 3.0))),
        offer(distributor="D3", ladder=ladder((1, 4.0))),
    ]
    medians = outliers.market_medians(outliers.quote_price_stats(clean_offers(offers_df(spark, rows))))
    assert [r.market_median for r in medians.collect()] == [3.0]


def test_null_market_columns_and_distributor(spark):
    rows = [
        offer(distributor=None, ladder=ladder((1, 100.0))),
        offer(distributor="D2", ladder=ladder((1, 1.0))),
        offer(distributor="D3", ladder=ladder((1, 1.0))),
        offer(manufacturer=None, distributor="D4"),
    ]
    clean = clean_offers(offers_df(spark, rows))
    quotes = outliers.quote_price_stats(clean)
    medians = outliers.market_medians(quotes)
    scores = {(r.manufacturer, r.distributor): r for r in outliers.quote_scores(quotes, medians).collect()}
    assert scores[("M1", None)].ratio == 1.0 / 1.0 * 100.0
    assert scores[(None, "D4")].market_median is None and scores[(None, "D4")].ratio is None
    kept = outliers.kept_offers(clean, medians).collect()
    assert sorted(r.listing_key.split("|")[0] for r in kept) == ["distributorD2", "distributorD3"]


def test_zero_median_gives_null_ratio(spark):
    rows = [offer(distributor="D1", ladder=ladder((1, 0.0))), offer(distributor="D2", ladder=ladder((1, 0.0)))]
    clean = clean_offers(offers_df(spark, rows))
    quotes = outliers.quote_price_stats(clean)
    scores = outliers.quote_scores(quotes, outliers.market_medians(quotes)).collect()
    assert all(r.ratio is None and r.max_ratio is None for r in scores)
    assert outliers.kept_offers(clean, outliers.market_medians(quotes)).count() == 0


def _fences(spark, groups):
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, price double")
    return {r.g: r for r in outliers.outlier_fences(df, ["g"], "price").collect()}


def test_fences_golden(spark):
    f = _fences(spark, {"a": [1.0, 2.0, 3.0, 4.0], "b": [10.0, 10.0], "c": [5.0], "d": [None]})
    a = f["a"]
    assert (a.median_price, a.q1_price, a.q3_price) == (2.0, 1.0, 3.0)
    assert math.isclose(a.std_outlier_lb_price, -3.954972, abs_tol=1e-6)
    assert math.isclose(a.std_outlier_up_price, 8.954972, abs_tol=1e-6)
    assert (a.iqr_outlier_lb_price, a.iqr_outlier_up_price, a.outlier_lb_price, a.outlier_up_price) == (-8.0, 12.0, -8.0, 20.0)
    b = f["b"]
    assert (b.std_outlier_lb_price, b.iqr_outlier_up_price, b.outlier_lb_price, b.outlier_up_price) == (10.0, 10.0, 1.0, 100.0)
    c = f["c"]
    assert (c.std_outlier_lb_price, c.iqr_outlier_up_price, c.outlier_lb_price, c.outlier_up_price) == (
        -math.inf,
        math.inf,
        -math.inf,
        math.inf,
    )
    d = f["d"]
    assert all(d[k] is None for k in d.asDict() if k != "g")


def test_suffix_renames_at_once(spark):
    df = spark.createDataFrame([(1, 2, 3)], "k int, a int, a_x int")
    assert outliers.suffix_columns(df, ["k"], "x").columns == ["k", "a_x", "a_x_x"]
