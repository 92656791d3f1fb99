"""Results do not depend on partitioning, skew splits or broadcast decisions."""

import os
from contextlib import contextmanager

import pytest

from builders import ladder, offer, offers_df, plan_text
from tierscope.plans import queries as q
from tierscope.plans.price_tables import PriceTables

SKEW_SPLITS = {
    "spark.sql.shuffle.partitions": "31",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

QUERIES = [
    "kept_offers",
    "outlier_audit",
    "current_prices",
    "price_ranges",
    "current_with_history",
    "last_known_prices",
    "backfill_price_ranges",
    "category_row_samples",
    "category_part_samples",
    "popular_parts_report",
    "cheapest_current_offers",
]


def _rows(df):
    return sorted((tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@contextmanager
def skew_splits(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SPLITS}
    try:
        for k, v in SKEW_SPLITS.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_under_skew_splits(spark, data_root, name):
    sf_dir = os.path.join(data_root, "sf0.01")
    expected = _rows(getattr(q, name)(spark, sf_dir))
    with skew_splits(spark):
        got = _rows(getattr(q, name)(spark, sf_dir))
    assert got == expected


@pytest.mark.parametrize("table", ["kept", "scores"])
def test_hot_market_is_split(spark, table):
    """One part has most of the offers; the join with market medians deals its rows to several tasks."""
    price = lambda i: ladder((1, 1.0 + i % 50 / 100), (10, 0.9))
    rows = [offer(part="HOT" if i % 10 else f"PN-{i}", distributor=f"D{i}", ladder=price(i)) for i in range(4000)]
    offers = offers_df(spark, rows).repartition(16)  # as from many files
    expected = _rows(getattr(PriceTables(offers), table))
    with skew_splits(spark):
        found = getattr(PriceTables(offers), table)
        got = _rows(found)
        final_plan = plan_text(found).split("Initial Plan")[0]
    assert got == expected and len(got) == 4000
    assert "SortMergeJoin(skew=true)" in final_plan


def test_hot_listing_is_split(spark):
    """One listing has most of the offers; pricing them on its quantities is dealt to several tasks."""
    rows = [
        offer(item_no="HOT" if i % 10 else f"I{i}", stock=1000 + i, ladder=ladder((1, 1.0 + i % 50 / 100), (10 + i % 7, 0.9)))
        for i in range(4000)
    ]
    offers = offers_df(spark, rows).repartition(16)  # as from many files
    expected = _rows(PriceTables(offers).price_ranges)
    with skew_splits(spark):
        found = PriceTables(offers).price_ranges
        got = _rows(found)
        final_plan = plan_text(found).split("Initial Plan")[0]
    assert got == expected and got
    assert "SortMergeJoin(skew=true)" in final_plan
