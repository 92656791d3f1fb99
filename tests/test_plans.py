"""Plan shape: native expressions only, no cartesian products, the top list broadcast."""

import os
import re

import pytest

from builders import plan_text, runs_python
from tierscope.operators import clicks, current, estimates, history, price_index, report
from tierscope.plans import queries as q


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


HOT_PATH = [
    "clean_offers",
    "kept_offers",
    "current_prices",
    "history_price_points",
    "price_ranges",
    "current_with_history",
    "outlier_audit",
    "category_row_samples",
    "backfill_price_ranges",
]


@pytest.mark.parametrize("name", HOT_PATH)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = plan_text(getattr(q, name)(spark, small_dir))
    assert not runs_python(plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_list_is_broadcast(spark, small_dir):
    t = q.tables_of(spark, small_dir)
    plan = plan_text(report.popular_current_prices(t.current_prices, q.top_of(spark, small_dir)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_category_sample_limits_before_shuffle(spark, small_dir):
    plan = plan_text(clicks.category_row_samples(q.month_clicks_of(spark, small_dir)))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = plan_text(q.latest_round(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("ladder" in line for line in scan)
    assert all("listed_part" not in line and "request_id" not in line for line in scan)


def _operators(df):
    """Names of the plan's operators, from the result down to the tables."""
    tree = plan_text(df).split("\n\n")[0]
    return re.findall(r"(\w+) \(\d+\)$", tree, re.MULTILINE)


def test_points_move_before_they_are_repeated_for_rounds(spark, small_dir):
    found = _operators(history.backfill_price_ranges(q.tables_of(spark, small_dir).kept))
    assert found.index("Generate") < found.index("Exchange")


def test_item_prices_are_grouped_away_from_the_offers(spark, small_dir):
    found = _operators(price_index.item_prices(q.tables_of(spark, small_dir).kept))
    assert not [x for x in found[found.index("Exchange") : found.index("Generate")] if "Aggregate" in x]


def test_listing_ladders_move_their_tiers_once(spark, small_dir):
    found = _operators(estimates.listing_ladders(q.tables_of(spark, small_dir).kept))
    assert found[: found.index("Generate")].count("Exchange") == 1


def test_price_points_collapse_away_from_the_offers(spark, small_dir):
    found = _operators(current.backfill_current_prices(q.tables_of(spark, small_dir).kept))
    assert not [x for x in found[found.index("Exchange") : found.index("Generate")] if "Aggregate" in x]
