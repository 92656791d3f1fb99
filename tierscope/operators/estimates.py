"""What parts usually cost: typical ladders learned from earlier offers, and estimates read from them.

A typical ladder holds the median price of each band of quantities. There is
one for each listing and, for listings not seen before, for ever wider groups
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ladder import price_at
from tierscope.functions.quantiles import nearest_rank_stats, sorted_rank_stats
from tierscope.operators.outliers import offer_tiers
from tierscope.schema import LISTING, LISTING_KEYS

# Groups with a typical ladder, from the narrowest to all offers.
GROUPS = {
    "listings": LISTING_KEYS,
    "distributor_parts": ["part", "manufacturer", "distributor"],
    "parts": ["part", "manufacturer"],
    "manufacturers": ["manufacturer"],
    "all": [],
}

# Quantities within a factor of 2 ** (1 / BANDS_PER_DOUBLING) share a band.
BANDS_PER_DOUBLING = 4


def band_start(quantity: Column) -> Column:
    """The smallest quantity of the band that ``quantity`` falls into; below 1 and null count as 0."""
    band = F.floor(F.log2(quantity.cast("double")) * BANDS_PER_DOUBLING)
    return F.when(quantity >= 1, F.ceil(F.pow(F.lit(2.0), band / BANDS_PER_DOUBLING))).otherwise(0).cast("long")


def typical_ladders(prices: DataFrame, keys: list[str]) -> DataFrame:
    """One ladder for each group of ``keys``: the median ``price`` of each band, a few hundred tiers at most."""
    return as_ladders(nearest_rank_stats(prices, [*keys, "quantity"], "price", {"typical": 0.5}), keys)


def as_ladders(medians: DataFrame, keys: list[str]) -> DataFrame:
    """The ``typical`` prices of each group's bands as one ladder."""
    tiers = F.sort_array(F.collect_list(F.struct("quantity", F.col("typical").alias("price"))))
    return medians.groupBy(*keys).agg(tiers.alias("typical_ladder"))


def listing_ladders(earlier: DataFrame) -> DataFrame:
    """Typical ladders of single listings, from kept offers.

    The tiers move once, to a task for each listing, which finds the medians
    and then the ladder.
    """
    keys = GROUPS["listings"]
    tiers = offer_tiers(earlier, *keys).where("price > 0").withColumn("quantity", band_start(F.col("quantity")))
    tiers = tiers.repartition(*keys)
    return as_ladders(sorted_rank_stats(tiers, [*keys, "quantity"], "price", {"typical": 0.5}), keys)


def group_ladders(listings: DataFrame, group: str) -> DataFrame:
    """Typical ladders of a wider group, to which each listing adds one price a band."""
    tiers = listings.select(*LISTING, F.explode("typical_ladder").alias("tier")).select(*LISTING, "tier.*")
    return typical_ladders(tiers, GROUPS[group])


def read_price(ladder: Column, quantity: Column) -> Column:
    """A ladder's price at ``quantity``, or that of its first tier below it."""
    return F.coalesce(price_at(ladder, quantity), F.get(ladder, 0)["price"])


def estimate_prices(points: DataFrame, learned: dict[str, DataFrame]) -> DataFrame:
    """``points`` with ``estimated_price``, from the narrowest group that has a typical ladder.

    Estimates depend on a point's listing and quantity alone. There are no rows
    where nothing was learned.
    """
    rows = points.withColumn("__all", learned["all"].select("typical_ladder").scalar())
    for group, keys in GROUPS.items():
        if keys:
            rows = rows.join(learned[group].select(*keys, F.col("typical_ladder").alias(f"__{group}")), keys, "left")
    prices = [read_price(F.col(f"__{group}"), F.col("quantity")) for group in GROUPS]
    estimated = rows.withColumn("estimated_price", F.coalesce(*prices))
    return estimated.select(*points.columns, "estimated_price").where("estimated_price is not null")


def estimate_errors(estimated: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row: the mean absolute log error of the estimates, and that of a part's plain median price.

    The plain median is that of all earlier tiers of the part and manufacturer,
    or of all earlier ones where it has none.
    """
    tiers = offer_tiers(earlier, "part", "manufacturer").where("price > 0")
    medians = nearest_rank_stats(tiers, ["part", "manufacturer"], "price", {"part_median": 0.5})
    overall = nearest_rank_stats(tiers.withColumn("every", F.lit(1)), ["every"], "price", {"median": 0.5}).select("median").scalar()
    rows = estimated.join(medians, ["part", "manufacturer"], "left")
    off = lambda guess: F.avg(F.abs(F.ln(guess / F.col("price"))))
    return rows.agg(
        F.count("*").alias("rows"),
        off(F.col("estimated_price")).alias("error"),
        off(F.coalesce("part_median", overall)).alias("baseline_error"),
    )
