"""Price-ladder expressions.

A ladder is ``array<struct<quantity, price>>``: quantity breaks with a unit
price each, in any order. Everything here is a higher-order array function
evaluated in the JVM, one pass over the tiers, with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_at(ladder: Column | str, quantity: Column | str) -> Column:
    """Unit price of ``ladder`` when ordering ``quantity`` units.

    The price of the tier with the largest break at or below the quantity; of
    equal breaks the last one in array order wins. A null break or price reads
    as 0. The last break extends without limit and nothing is interpolated.
    Null when no break is at or below the quantity, or the quantity is null.
    """
    ladder, quantity = _col(ladder), _col(quantity)
    start = F.struct(F.lit(None).cast("long").alias("q"), F.lit(None).cast("double").alias("p"))

    def step(best: Column, tier: Column) -> Column:
        brk = F.coalesce(tier["quantity"], F.lit(0).cast("long"))
        better = (brk <= quantity) & (best["q"].isNull() | (brk >= best["q"]))
        chosen = F.struct(brk.alias("q"), F.coalesce(tier["price"], F.lit(0.0)).alias("p"))
        return F.when(better, chosen).otherwise(best)

    return F.aggregate(ladder, start, step, lambda best: best["p"])


def tier_prices(ladder: Column | str) -> Column:
    """The ladder's non-null tier prices in ascending order."""
    prices = F.transform(_col(ladder), lambda t: t["price"])
    return F.array_sort(F.filter(prices, lambda p: p.isNotNull()))


def nearest_rank_element(sorted_values: Column, fraction: float) -> Column:
    """Element at 1-based position ceil(fraction * n) of a sorted array; null when empty."""
    n = F.size(sorted_values)
    pos = F.greatest(F.ceil(F.lit(fraction) * n), F.lit(1))
    return F.when(n > 0, F.get(sorted_values, (pos - 1).cast("int")))


def ladder_median(ladder: Column | str) -> Column:
    """Nearest-rank median of the ladder's non-null tier prices (of 1, 2, 3, 4 it is 2)."""
    return nearest_rank_element(tier_prices(ladder), 0.5)


def ladder_max(ladder: Column | str) -> Column:
    """Largest non-null tier price; null when no tier has a price."""
    return F.array_max(tier_prices(ladder))


def first_price_rise(ladder: Column | str) -> Column:
    """Quantity of the first tier priced above the tier before it.

    Tiers with a null break or price are ignored; the rest are ordered by break,
    equal breaks keeping their array order. Null when prices never rise.
    """
    indexed = F.transform(
        _col(ladder),
        lambda t, i: F.struct(t["quantity"].alias("q"), i.alias("i"), t["price"].alias("p")),
    )
    usable = F.array_sort(F.filter(indexed, lambda s: s["q"].isNotNull() & s["p"].isNotNull()))
    start = F.struct(F.lit(None).cast("double").alias("prev"), F.lit(None).cast("long").alias("rise"))

    def step(acc: Column, s: Column) -> Column:
        rises = acc["rise"].isNull() & acc["prev"].isNotNull() & (s["p"] > acc["prev"])
        return F.struct(s["p"].alias("prev"), F.when(rises, s["q"]).otherwise(acc["rise"]).alias("rise"))

    return F.aggregate(usable, start, step, lambda acc: acc["rise"])


def ladder_points(ladder: Column | str, stock: Column | str) -> Column:
    """The ladder's own tiers as (quantity, price) plus the point for buying the whole stock."""
    ladder, stock = _col(ladder), _col(stock)
    tiers = F.transform(
        ladder, lambda t: F.struct(t["quantity"].alias("quantity"), t["price"].alias("price"))
    )
    whole_stock = F.struct(stock.alias("quantity"), price_at(ladder, stock).alias("price"))
    return F.concat(tiers, F.array(whole_stock))


def purchasable(price: Column, quantity: Column, stock: Column, min_qty: Column) -> Column:
    """A point one can buy: positive price, within stock, at or above the minimum order."""
    return (
        (price > 0)
        & (stock.isNull() | (quantity <= stock))
        & (min_qty.isNull() | (min_qty <= quantity))
    )
