"""A chained price index: each round against the one before it, over items priced in both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.operators.outliers import offer_tiers
from tierscope.schema import LISTING, LISTING_KEYS

# Prices further apart than this are taken for different goods or a mistake.
MAX_CHANGE = 20.0


def item_prices(kept: DataFrame) -> DataFrame:
    """The lowest positive price of each item, a listing at one quantity, in each round.

    Few offers share an item and round, so the tiers are dealt by item before
    they are grouped: grouping them first would hold nearly all of them in
    memory beside the offers.
    """
    tiers = offer_tiers(kept, *LISTING, "round_no").where("quantity is not null and price > 0")
    tiers = tiers.repartition(*LISTING_KEYS, "quantity")
    return tiers.groupBy(*LISTING_KEYS, "quantity", "round_no").agg(F.min("price").alias("price"))


def price_index(kept: DataFrame, max_change: float = MAX_CHANGE) -> DataFrame:
    """Per manufacturer and round, the mean price change since its previous round and the index, 100 at first.

    An item's price is compared with its own last one, and counts where that
    is from the manufacturer's previous round. Items shrink to one sum for each
    pair of rounds before a manufacturer's rows meet.
    """
    own = Window.partitionBy(*LISTING_KEYS, "quantity").orderBy("round_no")
    last = F.lag(F.struct("round_no", "price")).over(own)
    items = item_prices(kept).withColumn("last", last)
    before = F.col("last.price")
    alike = (F.col("price") <= max_change * before) & (before <= max_change * F.col("price"))
    pairs = items.groupBy("manufacturer", "round_no", F.col("last.round_no").alias("since")).agg(
        F.count_if(alike).alias("n"), F.sum(F.when(alike, F.ln(F.col("price") / before))).alias("logs")
    )
    in_order = Window.partitionBy("manufacturer").orderBy("round_no")
    rounds = pairs.groupBy("manufacturer", "round_no").agg(F.collect_list(F.struct("since", "n", "logs")).alias("pairs"))
    rounds = rounds.withColumn("previous", F.lag("round_no").over(in_order))
    matched = F.get(F.filter("pairs", lambda p: p["since"] == F.col("previous")), 0)
    rounds = rounds.select("manufacturer", "round_no", matched["n"].alias("n"), F.try_divide(matched["logs"], matched["n"]).alias("log"))
    running = F.sum(F.coalesce("log", F.lit(0.0))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rounds.select(
        "manufacturer",
        "round_no",
        F.coalesce("n", F.lit(0)).cast("long").alias("matched_items"),
        F.exp("log").alias("change"),
        (100 * F.exp(running)).alias("price_index"),
    )
