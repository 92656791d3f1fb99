"""Reports on popular parts: current prices, ranges, curves and carrier counts.

Joins with the top list are left to Spark, which broadcasts it when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.operators.compare import carrier_counts
from tierscope.operators.current import watch_match
from tierscope.schema import CURRENT_POINT, LISTING, LISTING_KEYS, RANGE_STATS

PAIR = ["part", "manufacturer"]
CURVE_POINT = ["quantity", "price", "stock", "min_price", "median_price", "max_price"]
CARRIERS = ["number_of_carrier", "number_of_mfr"]


def _top(top: DataFrame, fold_case: bool = False) -> DataFrame:
    """The top list's pairs and their clicks.

    Click part numbers are matched as written; ``fold_case`` upper-cases them
    first, as offers' part numbers are, so lower-case clicks find their offers.
    Pairs that then are equal become one, with the sum of their clicks.
    """
    if not fold_case:
        return top.select("part", "manufacturer", "click_count")
    return top.groupBy(F.upper("part").alias("part"), "manufacturer").agg(F.sum("click_count").alias("click_count"))


def carrier_counts_for(points: DataFrame, parts: DataFrame) -> DataFrame:
    """Carrier counts over all current points of the given parts only."""
    wanted = parts.select("part").distinct()
    return carrier_counts(points.join(wanted, "part", "left_semi"))


def popular_current_prices(points: DataFrame, top: DataFrame, fold_case: bool = False) -> DataFrame:
    """Current points of the top pairs, exact case unless ``fold_case``, with click totals and carrier counts."""
    pairs = _top(top, fold_case)
    matched = points.join(pairs, PAIR, "inner")
    counts = carrier_counts_for(points, pairs.select("part"))
    return (
        matched.join(counts, "part", "left")
        .select(*CURRENT_POINT, "click_count", *CARRIERS)
        .distinct()
    )


def popular_price_ranges(ranges: DataFrame, top: DataFrame, fold_case: bool = False) -> DataFrame:
    """Last-quarter ranges of the top pairs, exact case unless ``fold_case``, with click totals."""
    return (
        ranges.join(_top(top, fold_case), PAIR, "inner")
        .select(*LISTING, "quantity", *RANGE_STATS, "click_count")
        .distinct()
    )


REPORT_COLUMNS = CURRENT_POINT + ["click_count"] + CARRIERS + RANGE_STATS


def popular_parts_report(points: DataFrame, ranges: DataFrame, top: DataFrame, fold_case: bool = False) -> DataFrame:
    """Each top pair's current points beside their last-quarter range and carrier counts.

    Ranges match on the listing and quantity only, so a null click total
    never loses its history.
    """
    current = popular_current_prices(points, top, fold_case)
    history = popular_price_ranges(ranges, top, fold_case).drop("click_count")
    keys = [LISTING_KEYS[0], "quantity", *LISTING_KEYS[1:]]
    return current.join(history, keys, "left").select(*REPORT_COLUMNS)


def _curves(rows: DataFrame, extra: list[str]) -> DataFrame:
    entry = F.struct(*[F.col(c) for c in CURVE_POINT])
    return rows.groupBy(*LISTING, *extra).agg(F.array_sort(F.collect_list(entry)).alias("curve"))


def price_curves(with_history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Price-versus-quantity curve with range band per listing of the watched parts.

    A point matched by several watchlist rows counts once.
    """
    watch = watchlist.select("part", "manufacturer")
    matched = with_history.join(watch, watch_match(with_history, watch), "left_semi")
    return _curves(matched, [])


def popular_part_curves(with_history: DataFrame, top: DataFrame) -> DataFrame:
    """Curves for every listing of the top pairs, with the pair's click total."""
    matched = with_history.join(_top(top), PAIR, "inner")
    return _curves(matched, ["click_count"]).select(*LISTING, "click_count", "curve")


def top_parts_without_offers(top: DataFrame, points: DataFrame) -> DataFrame:
    """Top pairs with no current point, and whether upper-casing the part would find one."""
    pairs = top.select(*PAIR).distinct()
    present = points.select(*PAIR).join(pairs, PAIR, "left_semi").distinct()
    folded_pairs = top.select(F.upper("part").alias("part"), "manufacturer").distinct()
    folded = (
        points.select(*PAIR)
        .join(folded_pairs, PAIR, "left_semi")
        .distinct()
        .select(F.col("part").alias("__folded"), "manufacturer", F.lit(True).alias("case_match"))
    )
    missing = top.select(*PAIR, "click_count").join(present, PAIR, "left_anti")
    return (
        missing.withColumn("__folded", F.upper("part"))
        .join(folded, ["__folded", "manufacturer"], "left")
        .select(*PAIR, "click_count", F.coalesce("case_match", F.lit(False)).alias("case_match"))
    )


SAMPLED_REPORT_COLUMNS = CURRENT_POINT + ["part_class", "part_category"] + CARRIERS + RANGE_STATS


def sampled_parts_report(samples: DataFrame, with_history: DataFrame, points: DataFrame) -> DataFrame:
    """The current-versus-range report for sampled parts, any manufacturer, exact case."""
    chosen = samples.select("part_class", "part_category", "part")
    counts = carrier_counts_for(points, chosen)
    return (
        with_history.join(chosen, "part", "inner")
        .join(counts, "part", "left")
        .select(*SAMPLED_REPORT_COLUMNS)
    )
