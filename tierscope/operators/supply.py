"""Supply across distributors: stock over time, stock beside demand, comparable curves, part spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.labels import observation_date
from tierscope.functions.ladder import price_at, purchasable
from tierscope.operators.clean import EXCLUDED_REGIONS, derive_offer_labels, normalize_part_numbers
from tierscope.operators.clicks import DEFAULT_SITE
from tierscope.schema import LISTING, LISTING_KEYS


def stock_depletion(offers: DataFrame) -> DataFrame:
    """Stock of each listing at the end of every round it appears in, and the change since its round before.

    Takes raw offers, since sold-out ones count here. Negative stock counts as
    0; of several last observations the one with the smallest stock decides.
    """
    labelled = derive_offer_labels(normalize_part_numbers(offers)).where(
        ~F.col("region").isin(*EXCLUDED_REGIONS) & F.col("round_no").isNotNull() & F.col("stock").isNotNull()
    )
    stock = F.greatest(F.col("stock"), F.lit(0).cast("long"))
    seen = F.struct(observation_date(F.col("observed_on")).alias("day"), "fetched_at", (-stock).alias("minus_stock"))
    last = labelled.groupBy(*LISTING_KEYS, "round_no").agg(F.max(seen).alias("__last"))
    levels = last.select(*LISTING, "round_no", (-F.col("__last.minus_stock")).alias("stock"))
    rounds = Window.partitionBy(*LISTING_KEYS).orderBy("round_no")
    return levels.withColumns(
        {
            "previous_round": F.lag("round_no").over(rounds),
            "stock_change": F.col("stock") - F.lag("stock").over(rounds),
            "sold_out": F.col("stock") == 0,
        }
    )


def demand_and_supply(clicks: DataFrame, clean: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Per month, part and manufacturer: clicks on ``site``, distributors offering it, and stock on offer.

    A listing counts with its largest stock of the month. Clicked parts are
    upper-cased, as offered ones are.
    """
    keys = ["month", "part", "manufacturer"]
    none = F.lit(0).cast("long")
    clicked = clicks.where(F.col("site") == site).select(
        F.col("click_month").alias("month"),
        F.upper("part").alias("part"),
        "manufacturer",
        F.coalesce("clicks", none).alias("click_count"),
        none.alias("distributors"),
        none.alias("stock"),
    )
    offered = clean.withColumn("month", F.date_format(observation_date(F.col("observed_on")), "yyyy/MM"))
    carriers = offered.select(*keys, "distributor").distinct().select(
        *keys, none.alias("click_count"), F.col("distributor").isNotNull().cast("long").alias("distributors"), none.alias("stock")
    )
    stocks = offered.groupBy(*keys, "listing_key").agg(F.max("stock").alias("stock")).select(
        *keys, none.alias("click_count"), none.alias("distributors"), "stock"
    )
    rows = clicked.unionByName(carriers).unionByName(stocks).dropna(subset=keys)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("click_count", "distributors", "stock")])


def distributor_curves(current: DataFrame) -> DataFrame:
    """Each distributor's lowest price for a part at every break quantity that any distributor of it has.

    ``price_rank`` is 1 for the cheapest distributor at a quantity; equal
    prices share a rank. Both sides of the join come from exploded ladders, so
    it is pinned to a sort-merge join.
    """
    item = ["part", "manufacturer"]
    offers = current.select(*item, "distributor", "listing_key", "stock", "min_qty", "ladder").distinct()
    quantities = (
        offers.select(*item, F.explode(F.transform("ladder", lambda t: t["quantity"])).alias("quantity"))
        .where(F.col("quantity") > 0)
        .distinct()
    )
    points = offers.join(quantities.hint("merge"), item).withColumn("price", price_at("ladder", "quantity"))
    cheapest = (
        points.where(purchasable(F.col("price"), F.col("quantity"), F.col("stock"), F.col("min_qty")))
        .groupBy(*item, "quantity", "distributor")
        .agg(F.min("price").alias("price"), F.count_distinct("listing_key").alias("listings"))
    )
    by_price = Window.partitionBy(*item, "quantity").orderBy("price")
    return cheapest.withColumn("price_rank", F.rank().over(by_price).cast("long"))


def part_number_crosswalk(offers: DataFrame, clicks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every spelling of a part number, the form it shares with its other spellings, and where it occurs.

    The shared form is upper-case, without white space, and has plain hyphens
    for all dashes.
    """
    tables = {"offers": offers, "click_rows": clicks, "watched": watchlist}
    rows = [
        df.select(F.col("part").alias("spelling"), *[F.lit(int(name == own)).cast("long").alias(name) for name in tables])
        for own, df in tables.items()
    ]
    found = rows[0].unionByName(rows[1]).unionByName(rows[2]).where(F.col("spelling").isNotNull())
    counted = found.groupBy("spelling").agg(*[F.sum(name).alias(name) for name in tables])
    plain = F.regexp_replace(F.regexp_replace(F.upper("spelling"), r"\p{IsWhite_Space}+", ""), r"\p{Pd}", "-")
    alike = Window.partitionBy("canonical_part")
    return counted.select("spelling", plain.alias("canonical_part"), *tables).withColumn(
        "spellings", F.count(F.lit(1)).over(alike)
    )
