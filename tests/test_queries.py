"""Every query against its DuckDB statement over the same Parquet tables."""

import os

import pytest

from oracle import compare
from tierscope.operators import clicks_sql as cs
from tierscope.operators import price_sql as ps
from tierscope.operators import trends_sql as ts
from tierscope.plans import queries as q

STATEMENTS = {
    "site_month_clicks": cs.SITE_MONTH_CLICKS_SQL,
    "click_totals": cs.CLICK_TOTALS_SQL,
    "top_clicked_parts": cs.TOP_CLICKED_PARTS_SQL,
    "popular_current_prices": cs.POPULAR_CURRENT_PRICES_SQL,
    "popular_price_ranges": cs.POPULAR_PRICE_RANGES_SQL,
    "popular_part_curves": cs.POPULAR_PART_CURVES_SQL,
    "top_parts_without_offers": cs.TOP_PARTS_WITHOUT_OFFERS_SQL,
    "latest_round": ps.LATEST_ROUND_SQL,
    "current_offers": ps.CURRENT_OFFERS_SQL,
    "offer_price_tiers": ps.OFFER_PRICE_TIERS_SQL,
    "price_at_stock": ps.PRICE_AT_STOCK_SQL,
    "current_prices": ps.CURRENT_PRICES_SQL,
    "watchlist_prices": ps.WATCHLIST_PRICES_SQL,
    "cheapest_current_offers": ps.CHEAPEST_CURRENT_OFFERS_SQL,
    "last_known_prices": ps.LAST_KNOWN_PRICES_SQL,
    "carrier_counts": ps.CARRIER_COUNTS_SQL,
    "history_offers": ps.HISTORY_OFFERS_SQL,
    "history_break_quantities": ps.HISTORY_BREAK_QUANTITIES_SQL,
    "current_stock_quantities": ps.CURRENT_STOCK_QUANTITIES_SQL,
    "quantity_grid": ps.QUANTITY_GRID_SQL,
    "history_price_points": ps.HISTORY_PRICE_POINTS_SQL,
    "price_ranges": ps.PRICE_RANGES_SQL,
    "current_with_history": ps.CURRENT_WITH_HISTORY_SQL,
    "current_vs_range": ps.CURRENT_VS_RANGE_SQL,
    "listings_without_current_price": ps.LISTINGS_WITHOUT_CURRENT_PRICE_SQL,
    "clean_offers": ps.CLEAN_OFFERS_SQL,
    "validate_offers": ps.VALIDATE_OFFERS_SQL,
    "build_price_tables": ps.CURRENT_PRICES_SQL,
    "build_part_samples": cs.TOP_CLICKED_PARTS_SQL,
    "popular_parts_report": cs.POPULAR_PARTS_REPORT_SQL,
    "price_curves": cs.PRICE_CURVES_SQL,
    "buyable_prices_now": ps.BUYABLE_PRICES_NOW_SQL,
    "dedupe_offers": ps.DEDUPE_OFFERS_SQL,
    "export_price_tables_avro": ps.CURRENT_PRICES_SQL,
    "export_report_avro_and_csv": cs.POPULAR_PARTS_REPORT_SQL,
    "run_price_report": cs.POPULAR_PARTS_REPORT_SQL,
    "listing_lifecycle": ps.LISTING_LIFECYCLE_SQL,
    "carrier_counts_by_round": ps.CARRIER_COUNTS_BY_ROUND_SQL,
    "listing_key_collisions": ps.LISTING_KEY_COLLISIONS_SQL,
    "price_at_quantities": ps.PRICE_AT_QUANTITIES_SQL,
    "round_stage_counts": ps.ROUND_STAGE_COUNTS_SQL,
    "quote_price_stats": ps.QUOTE_PRICE_STATS_SQL,
    "market_medians": ps.MARKET_MEDIANS_SQL,
    "quote_scores": ps.QUOTE_SCORES_SQL,
    "outlier_audit": ps.OUTLIER_AUDIT_SQL,
    "kept_offers": ps.KEPT_OFFERS_SQL,
    "price_outlier_fences": ps.PRICE_OUTLIER_FENCES_SQL,
    "fence_outlier_tiers": ps.FENCE_OUTLIER_TIERS_SQL,
    "distributor_price_ratio": ps.DISTRIBUTOR_PRICE_RATIO_SQL,
    "nonmonotone_ladders": ps.NONMONOTONE_LADDERS_SQL,
    "late_offers": ps.LATE_OFFERS_SQL,
    "backfill_current_prices": ps.BACKFILL_CURRENT_PRICES_SQL,
    "backfill_price_ranges": ps.BACKFILL_PRICE_RANGES_SQL,
    "round_price_changes": ts.ROUND_PRICE_CHANGES_SQL,
    "ladder_discount_depth": ts.LADDER_DISCOUNT_DEPTH_SQL,
    "distributor_share": ts.DISTRIBUTOR_SHARE_SQL,
}


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, sf_dir, name):
    ok, detail = compare(getattr(q, name)(spark, sf_dir), STATEMENTS[name], sf_dir)
    assert ok, detail


def test_approximate_queries_stay_within_bounds(spark, sf_dir):
    exact = {r.part: r for r in q.carrier_counts(spark, sf_dir).collect()}
    approx = {r.part: r for r in q.approx_carrier_counts(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    for part, e in exact.items():
        a = approx[part]
        assert abs(a.number_of_carrier - e.number_of_carrier) <= round(0.05 * e.number_of_carrier)
        assert abs(a.number_of_mfr - e.number_of_mfr) <= round(0.05 * e.number_of_mfr)
    ranges = {tuple(r[:10]): r for r in q.price_ranges(spark, sf_dir).collect()}
    approx_ranges = {tuple(r[:10]): r for r in q.approx_price_ranges(spark, sf_dir).collect()}
    assert set(ranges) == set(approx_ranges)
    medians = {tuple(r[:4]): r.market_median for r in q.market_medians(spark, sf_dir).collect()}
    approx_medians = {tuple(r[:4]): r.market_median for r in q.approx_market_medians(spark, sf_dir).collect()}
    assert set(medians) == set(approx_medians)
    assert sum(1 for k in medians if (medians[k] is None) != (approx_medians[k] is None)) == 0
