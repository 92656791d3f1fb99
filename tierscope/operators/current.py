"""Current prices: what each listing charges in the latest round at each buyable quantity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ladder import ladder_points, price_at, purchasable
from tierscope.schema import CURRENT_POINT, KEPT, LISTING, LISTING_KEYS

# Order sizes at which ladders are evaluated by default.
DEFAULT_QUANTITIES = (1, 10, 100, 1000, 10000)


def latest_round(clean: DataFrame) -> DataFrame:
    """One row: the largest non-null round among cleaned offers, before outlier removal."""
    return clean.agg(F.max("round_no").cast("int").alias("latest_round"))


def latest_round_value(clean: DataFrame) -> Column:
    """The latest round as a scalar subquery, evaluated once per query by Spark."""
    return latest_round(clean).scalar()


def _lit(v: Column | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def current_offers(kept: DataFrame, latest: Column | int) -> DataFrame:
    """Kept offers observed in the latest round, repeats kept."""
    return kept.where(F.col("round_no") == _lit(latest))


def offer_price_tiers(current: DataFrame) -> DataFrame:
    """One row per ladder tier of each current offer, keeping the ladder."""
    return current.select(*KEPT, F.explode("ladder").alias("__tier")).select(
        *KEPT, F.col("__tier.price").alias("price"), F.col("__tier.quantity").alias("quantity")
    )


def price_at_stock(current: DataFrame) -> DataFrame:
    """Each current offer with the unit price of buying its whole stock."""
    return current.select(*KEPT, price_at("ladder", "stock").alias("price"), F.col("stock").alias("quantity"))


def price_points(offers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Purchasable points of each offer: its tiers plus its whole stock, one row per distinct point.

    Both kinds of point come from one array per row, so the offers are read
    once; the ladder is dropped before repeats collapse. Few points repeat, so
    they are dealt to tasks first: collapsing them where they arise would hold
    nearly all of them in memory beside the offers.
    """
    carried = list(dict.fromkeys([*columns, "stock", "min_qty"]))
    points = offers.select(*carried, F.explode(ladder_points("ladder", "stock")).alias("__pt"))
    price, quantity = F.col("__pt.price"), F.col("__pt.quantity")
    keep = purchasable(price, quantity, F.col("stock"), F.col("min_qty")) & (quantity > 0)
    points = points.where(keep).select(*columns, price.alias("price"), quantity.alias("quantity"))
    return points.repartition(*points.columns).distinct()


def current_prices(current: DataFrame) -> DataFrame:
    """Every purchasable current price point per listing, outliers already removed."""
    return price_points(current, CURRENT_POINT[:-2])


BUYABLE_COLUMNS = LISTING + ["round_no", "min_qty", "order_multiple", "stock"]


def buyable_prices_now(clean: DataFrame, latest: Column | int | None = None) -> DataFrame:
    """Current price points straight from cleaned offers, with no outlier removal."""
    latest = latest_round_value(clean) if latest is None else latest
    return price_points(clean.where(F.col("round_no") == _lit(latest)), BUYABLE_COLUMNS)


WATCH_COLUMNS = [
    "watch_id",
    "region",
    "distributor",
    "manufacturer",
    "part",
    "package_type",
    "custom_date_code",
    "date_code",
    "item_no",
    "listing_key",
    "stock",
    "min_qty",
    "order_multiple",
    "quantity",
    "unit_price",
    "extended_price",
    "buyable",
]


def watch_match(offers: DataFrame, watchlist: DataFrame) -> Column:
    """Join condition: the watched part upper-cased equals the offer's part, and the
    watched manufacturer is null or equal."""
    return (offers["part"] == F.upper(watchlist["part"])) & (
        watchlist["manufacturer"].isNull() | (watchlist["manufacturer"] == offers["manufacturer"])
    )


def watchlist_prices(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Unit and extended price of each watched part at its watched order size, per current listing."""
    offers = current.select(*KEPT).distinct()
    watch = watchlist.select("watch_id", "part", "manufacturer", F.col("quantity").alias("watch_quantity"))
    pairs = offers.join(watch, watch_match(offers, watch), "inner")
    q = F.col("watch_quantity")
    unit = price_at(offers["ladder"], q)
    buyable = F.coalesce(purchasable(unit, q, offers["stock"], offers["min_qty"]) & q.isNotNull(), F.lit(False))
    return pairs.select(
        "watch_id",
        *[offers[c] for c in LISTING],
        offers["stock"],
        offers["min_qty"],
        offers["order_multiple"],
        q.alias("quantity"),
        unit.alias("unit_price"),
        (unit * q).alias("extended_price"),
        buyable.alias("buyable"),
    )


def cheapest_current_offers(points: DataFrame) -> DataFrame:
    """Lowest current unit price per part, manufacturer and quantity, and who offers it.

    Ties go to the smaller distributor, then the smaller listing key.
    """
    best = F.min(F.struct("price", "distributor", "listing_key")).alias("__best")
    return points.groupBy("part", "manufacturer", "quantity").agg(
        best, F.count_distinct("listing_key").alias("listings")
    ).select(
        "part",
        "manufacturer",
        "quantity",
        F.col("__best.price").alias("price"),
        F.col("__best.distributor").alias("distributor"),
        F.col("__best.listing_key").alias("listing_key"),
        "listings",
    )


def last_round_offers(kept: DataFrame) -> DataFrame:
    """Each listing's kept offers from the last round it appeared in."""
    last = kept.groupBy(*LISTING_KEYS).agg(F.max("round_no").alias("__last"))
    return kept.join(last, LISTING_KEYS, "inner").where(F.col("round_no") == F.col("__last")).select(*KEPT)


def last_known_prices(kept: DataFrame) -> DataFrame:
    """Every listing's price points from its own last round, not the global latest."""
    return current_prices(last_round_offers(kept))


def newest_rounds(kept: DataFrame) -> DataFrame:
    """Each listing's newest round among ``kept`` offers, buyable or not."""
    return kept.groupBy(*LISTING_KEYS).agg(F.max("round_no").alias("round_no"))


def merge_newest_rounds(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge per-listing newest rounds; the result keeps each listing's largest round."""
    both = incoming if stored is None else stored.unionByName(incoming)
    return both.groupBy(*LISTING_KEYS).agg(F.max("round_no").alias("round_no"))


def merge_last_known(stored: DataFrame | None, incoming: DataFrame, rounds: DataFrame) -> DataFrame:
    """Merge newly computed last-known points into stored ones, keyed by listing.

    ``rounds`` (from :func:`merge_newest_rounds` over :func:`newest_rounds` of
    every merged batch of kept offers) names each listing's newest round seen;
    points of any other round are dropped. Merging a round again, or rounds in
    any order, gives the same table, and a listing whose newest round yields no
    buyable point gets no rows, as in :func:`last_known_prices`.
    """
    both = incoming if stored is None else stored.select(*CURRENT_POINT).unionByName(incoming.select(*CURRENT_POINT))
    last = rounds.select(*LISTING_KEYS, F.col("round_no").alias("__last"))
    return (
        both.join(last, LISTING_KEYS, "inner")
        .where(F.col("round_no") == F.col("__last"))
        .select(*CURRENT_POINT)
        .distinct()
    )


AT_QUANTITY_COLUMNS = CURRENT_POINT[:-2] + ["quantity", "unit_price", "buyable"]


def price_at_quantities(current: DataFrame, quantities: Sequence[int] = DEFAULT_QUANTITIES) -> DataFrame:
    """Every current ladder evaluated at each of ``quantities``, flagged when buyable."""
    sizes = F.array(*[F.lit(int(q)).cast("long") for q in quantities])
    rows = current.select(*KEPT, F.explode(sizes).alias("quantity"))
    unit = price_at("ladder", "quantity")
    buyable = F.coalesce(purchasable(unit, F.col("quantity"), F.col("stock"), F.col("min_qty")), F.lit(False))
    return rows.select(*CURRENT_POINT[:-2], "quantity", unit.alias("unit_price"), buyable.alias("buyable")).distinct()


def backfill_current_prices(kept: DataFrame) -> DataFrame:
    """Current price points as they stood in every round.

    A round's points depend only on that round's own offers, so one pass over
    all kept offers, keyed by round, gives every round at once.
    """
    return current_prices(kept)
