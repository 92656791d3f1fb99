"""Price movement across rounds and the depth of quantity discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.quantiles import nearest_rank_stats
from tierscope.schema import CURRENT_POINT, LISTING

CHANGE_COLUMNS = LISTING + [
    "quantity",
    "round_no",
    "median_price",
    "points",
    "previous_round",
    "previous_median_price",
    "change_pct",
]


def round_price_changes(points: DataFrame) -> DataFrame:
    """Per listing, quantity and round: the nearest-rank median price and its change since the
    listing's previous round at that quantity.

    ``points`` are history price points; the window over rounds of one listing
    and quantity holds at most the rounds of the history window.
    """
    medians = nearest_rank_stats(
        points,
        [*LISTING, "quantity", "round_no"],
        "price",
        {"median_price": 0.5},
        moments={"count": "points"},
    )
    w = Window.partitionBy(*LISTING, "quantity").orderBy("round_no")
    prev = F.lag("median_price").over(w)
    return medians.select(
        *LISTING,
        "quantity",
        "round_no",
        "median_price",
        "points",
        F.lag("round_no").over(w).alias("previous_round"),
        prev.alias("previous_median_price"),
        F.try_divide(F.lit(100.0) * (F.col("median_price") - prev), prev).alias("change_pct"),
    )


OFFER_TERMS = CURRENT_POINT[:-2]
DEPTH_COLUMNS = OFFER_TERMS + [
    "smallest_quantity",
    "price_at_smallest",
    "largest_quantity",
    "price_at_largest",
    "discount_pct",
]


def ladder_discount_depth(points: DataFrame) -> DataFrame:
    """Per current offer, how far the unit price falls from its smallest to its largest buyable quantity.

    ``points`` are current price points. At a quantity with two prices, the
    smallest quantity takes the lower price and the largest the higher one.
    """
    grouped = points.groupBy(*OFFER_TERMS).agg(
        F.min(F.struct("quantity", "price")).alias("__lo"),
        F.max(F.struct("quantity", "price")).alias("__hi"),
    )
    lo, hi = F.col("__lo.price"), F.col("__hi.price")
    return grouped.select(
        *OFFER_TERMS,
        F.col("__lo.quantity").alias("smallest_quantity"),
        lo.alias("price_at_smallest"),
        F.col("__hi.quantity").alias("largest_quantity"),
        hi.alias("price_at_largest"),
        F.try_divide(F.lit(100.0) * (lo - hi), lo).alias("discount_pct"),
    )


SHARE_COLUMNS = [
    "part",
    "manufacturer",
    "distributor",
    "points",
    "share_of_points",
    "cheapest_points",
    "share_of_cheapest",
]


def distributor_share(points: DataFrame, cheapest: DataFrame) -> DataFrame:
    """Per part and manufacturer, each distributor's share of the current points and of the
    quantities at which it offers the lowest price.

    ``points`` are current price points and ``cheapest`` the cheapest current
    offers. Counts are aggregated per distributor before the per-part totals,
    so the window over a part holds one row per distributor.
    """
    pair = ["part", "manufacturer"]
    held = points.groupBy(*pair, "distributor").agg(F.count(F.lit(1)).alias("points"))
    wins = cheapest.groupBy(*pair, "distributor").agg(F.count(F.lit(1)).alias("cheapest_points"))
    both = held.join(wins, [*pair, "distributor"], "left").withColumn(
        "cheapest_points", F.coalesce("cheapest_points", F.lit(0).cast("long"))
    )
    w = Window.partitionBy(*pair)
    return both.select(
        *pair,
        "distributor",
        "points",
        (F.col("points") / F.sum("points").over(w)).alias("share_of_points"),
        "cheapest_points",
        F.try_divide(F.col("cheapest_points").cast("double"), F.sum("cheapest_points").over(w)).alias("share_of_cheapest"),
    )
