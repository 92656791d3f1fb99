"""Current prices against their history, listing life cycles and carrier counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.schema import CURRENT_POINT, LISTING, LISTING_KEYS, RANGE_STATS


def current_with_history(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each current price point beside its listing's last-quarter range at the same quantity.

    Both inputs grow with the feed and are built from exploded ladders, whose
    sizes static estimates miss, so the join is a sort-merge join.
    """
    stats = ranges.select(*LISTING, "quantity", *RANGE_STATS).hint("merge")
    keys = [LISTING_KEYS[0], "quantity", *LISTING_KEYS[1:]]
    return points.join(stats, keys, "left").select(*CURRENT_POINT, *RANGE_STATS)


def current_vs_range(with_history: DataFrame) -> DataFrame:
    """Where each current price sits in its range, and its percentage gap to the median."""
    price, lo, hi, med = (F.col(c) for c in ("price", "min_price", "max_price", "median_price"))
    position = (
        F.when(lo.isNull(), F.lit("no_history"))
        .when(price < lo, F.lit("below"))
        .when(price > hi, F.lit("above"))
        .otherwise(F.lit("within"))
    )
    gap = F.try_divide(F.lit(100.0) * (price - med), med)
    return with_history.select(
        *CURRENT_POINT, "min_price", "median_price", "max_price", position.alias("position"), gap.alias("pct_vs_median")
    )


def listings_without_current_price(ranges: DataFrame, points: DataFrame, history: DataFrame) -> DataFrame:
    """Listings with a last-quarter range but no current price point, and their last round."""
    ranged = ranges.select(*LISTING_KEYS).distinct()
    priced = points.select(*LISTING_KEYS).distinct().hint("merge")
    last = history.groupBy(*LISTING_KEYS).agg(F.max("round_no").alias("last_round"))
    return (
        ranged.join(priced, LISTING_KEYS, "left_anti")
        .join(last, LISTING_KEYS, "inner")
        .select(*LISTING, "last_round")
    )


def listing_lifecycle(kept: DataFrame, latest: Column | int) -> DataFrame:
    """First and last round of each listing, rounds seen, offers, and whether it is current."""
    latest = latest if isinstance(latest, Column) else F.lit(latest)
    return kept.groupBy(*LISTING).agg(
        F.min("round_no").alias("first_round"),
        F.max("round_no").alias("last_round"),
        F.count_distinct("round_no").alias("rounds_seen"),
        F.count(F.lit(1)).alias("offers"),
    ).withColumn("in_latest", F.coalesce(F.col("last_round") == latest, F.lit(False)))


def carrier_counts(points: DataFrame) -> DataFrame:
    """Distinct distributors and manufacturers carrying each part."""
    return points.groupBy("part").agg(
        F.count_distinct("distributor").alias("number_of_carrier"),
        F.count_distinct("manufacturer").alias("number_of_mfr"),
    )


def approx_carrier_counts(points: DataFrame, log_entries: int = 14) -> DataFrame:
    """Carrier counts from theta sketches, which grow with a part's carriers.

    Counts up to 2 to the power ``log_entries`` are exact; larger ones have a
    relative standard error of about 0.8 % at the default.
    """

    def count(name: str) -> Column:
        # Sketches skip empty strings, so each value gets a character in front.
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), name), log_entries))

    return points.groupBy("part").agg(
        count("distributor").alias("number_of_carrier"), count("manufacturer").alias("number_of_mfr")
    )


def carrier_counts_by_round(kept: DataFrame) -> DataFrame:
    """Distributors, manufacturers, listings and offers per part in each round."""
    return kept.groupBy("round_no", "part").agg(
        F.count_distinct("distributor").alias("distributors"),
        F.count_distinct("manufacturer").alias("manufacturers"),
        F.count_distinct("listing_key").alias("listings"),
        F.count(F.lit(1)).alias("offers"),
    )
