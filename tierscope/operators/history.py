"""Last-quarter history: each listing re-priced on a shared quantity grid, and its price range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ladder import price_at, purchasable
from tierscope.functions.quantiles import approx_quantile_stats, sorted_rank_stats
from tierscope.schema import KEPT, LISTING, LISTING_KEYS, RANGE_STATS

# The window is the latest round and this many rounds before it.
LOOKBACK_ROUNDS = 6

# Columns that decide a history offer's points: identical re-scrapes collapse.
HISTORY_OFFER = LISTING + ["round_no", "min_qty", "order_multiple", "stock", "ladder"]

QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
MOMENTS = {"min": "min_price", "max": "max_price", "mean": "mean_price", "stddev": "std_price"}


def _lit(v: Column | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def history_offers(kept: DataFrame, latest: Column | int, lookback: int = LOOKBACK_ROUNDS) -> DataFrame:
    """Kept offers of the latest round and the ``lookback`` rounds before it."""
    return kept.where(F.col("round_no") >= _lit(latest) - lookback)


def history_break_quantities(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct break quantity a listing had in the window."""
    return history.select(
        *by, *LISTING, F.explode(F.transform("ladder", lambda t: t["quantity"])).alias("quantity")
    ).distinct()


def current_stock_quantities(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct stock level a listing shows in the latest round, as a quantity."""
    return current.select(*by, *LISTING, F.col("stock").alias("quantity")).distinct()


def grid_quantities(history: DataFrame, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null quantities each listing needs prices at: its breaks and its current stocks.

    Both sources are united before one deduplication, so the grid costs a
    single aggregation with map-side combining.
    """
    breaks = history.select(*by, *LISTING, F.explode(F.transform("ladder", lambda t: t["quantity"])).alias("quantity"))
    stocks = current.select(*by, *LISTING, F.col("stock").alias("quantity"))
    return breaks.unionByName(stocks).where(F.col("quantity").isNotNull()).distinct()


def quantity_grid(history: DataFrame, current: DataFrame) -> DataFrame:
    """Every history offer, repeats kept, paired with each quantity of its listing's grid."""
    return history.select(*KEPT).join(grid_quantities(history, current), LISTING, "inner")


def distinct_offers(history: DataFrame) -> DataFrame:
    """History offers reduced to their distinct point-deciding columns, with the quote maximum.

    Repeats and identical re-scrapes collapse; the quote maximum is a function
    of the ladder, so carrying it splits no group.
    """
    return history.select(*HISTORY_OFFER, "quote_max").distinct()


def priced_grid(offers: DataFrame, is_current: Column) -> DataFrame:
    """Distinct history offers priced at their listing's grid quantities, purchasable points only.

    ``offers`` come from :func:`distinct_offers`, so every (offer, quantity)
    pair is unique. The current offers, those meeting ``is_current``, are part
    of the history, so one explode of the offers yields both the break
    quantities and the current stock levels, and the grid and the offers share
    one exchange.

    Both sides of the grid join grow with the feed and come out of explodes,
    whose sizes Spark's static estimates do not track, so the join is pinned
    to a sort-merge join: it shuffles both sides on the listing and lets
    adaptive execution split a hot listing, rather than trusting an estimate
    to broadcast ladders.
    """
    needs = F.concat(
        F.transform("ladder", lambda t: t["quantity"]),
        F.when(is_current, F.array(F.col("stock"))).otherwise(F.array().cast("array<bigint>")),
    )
    quantities = (
        offers.select(*LISTING_KEYS, F.explode(needs).alias("quantity"))
        .where(F.col("quantity").isNotNull())
        .distinct()
    )
    grid = offers.join(quantities.hint("merge"), LISTING_KEYS, "inner")
    price = price_at("ladder", "quantity")
    keep = purchasable(price, F.col("quantity"), F.col("stock"), F.col("min_qty"))
    return grid.select(*HISTORY_OFFER, price.alias("price"), "quantity").where(keep)


def history_price_points(history: DataFrame, latest: Column | int) -> DataFrame:
    """Last-quarter offers priced on their listing's shared quantity grid."""
    return priced_grid(distinct_offers(history), F.col("round_no") == _lit(latest))


def _ranges(points: DataFrame, by: Sequence[str], exact: bool, accuracy: int) -> DataFrame:
    """Statistics of ``price`` per listing and quantity, and per element of each array column in ``by``.

    The narrow points are dealt anew by listing and quantity. Otherwise the
    statistics would rely on the grid join's partitioning, which keeps Spark
    from splitting a listing that holds much of the feed. A point travels once,
    and is repeated for the elements of its arrays where it arrives.
    """
    keys = [*LISTING_KEYS[:1], "quantity", *LISTING_KEYS[1:]]
    points = points.select(*keys, *by, "price").repartition(*keys)
    for name in by:
        points = points.select(*[F.explode(c).alias(c) if c == name else c for c in points.columns])
    keys += by
    if exact:
        stats = sorted_rank_stats(points, keys, "price", QUARTILES, moments=MOMENTS)
    else:
        stats = approx_quantile_stats(points, keys, "price", QUARTILES, accuracy=accuracy, moments=MOMENTS)
    return stats.select(*by, *LISTING, "quantity", *RANGE_STATS)


def price_ranges(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per listing and quantity: min, nearest-rank quartiles and median, max, mean, sample deviation."""
    return _ranges(points, by, True, 0)


def approx_price_ranges(points: DataFrame, by: Sequence[str] = (), accuracy: int = 1000) -> DataFrame:
    """As :func:`price_ranges`, quartiles from a bounded quantile sketch for very large groups."""
    return _ranges(points, by, False, accuracy)


def backfill_price_ranges(kept: DataFrame, lookback: int = LOOKBACK_ROUNDS) -> DataFrame:
    """Price ranges as they stood at every round, each round in turn taken as the latest.

    An offer counts in its own round and the ``lookback`` rounds after it,
    restricted to rounds that have kept offers. Its listing's grid there has
    the break quantities of the offers that count, and the stock levels of
    the round itself. Each quantity carries the rounds whose grids have it,
    so every offer is priced once per quantity, and only the narrow points
    are spread over the rounds, after they have moved.
    """
    offers = distinct_offers(kept)
    rounds = offers.agg(F.collect_set("round_no")).scalar()
    counts_in = lambda r: F.sequence(r, r + lookback)
    none = F.lit(None).cast("int")
    need = lambda quantity, break_in, stock_in: F.struct(
        quantity.alias("quantity"), break_in.alias("break_in"), stock_in.alias("stock_in")
    )
    needs = F.concat(
        F.transform("ladder", lambda t: need(t["quantity"], F.col("round_no"), none)),
        F.array(need(F.col("stock"), none, F.col("round_no"))),
    )
    grids = F.concat(F.flatten(F.transform(F.collect_set("break_in"), counts_in)), F.collect_set("stock_in"))
    quantities = (
        offers.select(*LISTING_KEYS, F.inline(needs))
        .where(F.col("quantity").isNotNull())
        .groupBy(*LISTING_KEYS, "quantity")
        .agg(F.array_intersect(grids, rounds).alias("grids"))
    )
    grid = offers.join(quantities.hint("merge"), LISTING_KEYS, "inner")
    price = price_at("ladder", "quantity")
    points = grid.where(purchasable(price, F.col("quantity"), F.col("stock"), F.col("min_qty"))).select(
        *LISTING_KEYS, "quantity", price.alias("price"), F.array_intersect(counts_in(F.col("round_no")), "grids").alias("as_of_round")
    )
    return price_ranges(points.where(F.size("as_of_round") > 0), ["as_of_round"])
