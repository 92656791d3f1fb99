"""The cheapest order that delivers a wanted number of units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.ladder import price_at
from tierscope.schema import KEPT

ORDER_COLUMNS = ["distributor", "listing_key", "order_quantity", "unit_price", "total_price"]


def order_candidates(ladder: Column, wanted: Column, min_qty: Column, order_multiple: Column) -> Column:
    """The order sizes among which the cheapest is found, as an array.

    Between two breaks the unit price is fixed, so the smallest order that is
    allowed there costs least: one size for each tier, and one for the wanted
    quantity itself.
    """
    least = F.greatest(F.lit(1).cast("long"), wanted, min_qty)  # nulls don't count
    step = F.greatest(F.lit(1).cast("long"), order_multiple)
    starts = F.concat(F.array(least), F.transform(ladder, lambda t: F.greatest(least, t["quantity"])))
    return F.array_distinct(F.transform(starts, lambda n: n + F.pmod(-n, step)))


def plan_watchlist_orders(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For each watched part and quantity, the order of least cost over all matching current offers.

    An order buys at least the watched quantity and the minimum order, at most
    the stock, and a multiple of the order multiple; it may go up to a price
    break where that costs less. Ties go to the smaller order, then the smaller
    distributor and listing key. Where no order is possible, or no quantity is
    watched, the order's columns are null.

    Equal questions are answered once, and each offer brings only its own best
    order before offers meet.
    """
    question = ["part", "manufacturer", "quantity"]
    asked = [f"asked_{c}" for c in question]
    questions = watchlist.select(*question).where("quantity is not null").distinct().toDF(*asked)
    any_maker = F.col("asked_manufacturer").isNull() | (F.col("asked_manufacturer") == F.col("manufacturer"))
    pairs = current.select(*KEPT).join(questions, (F.col("part") == F.upper("asked_part")) & any_maker)

    def priced(n: Column) -> Column:
        unit = price_at("ladder", n)
        cost = (n * unit).alias("total_price")
        return F.struct(cost, n.alias("order_quantity"), "distributor", "listing_key", unit.alias("unit_price"))

    sizes = order_candidates(F.col("ladder"), F.col("asked_quantity"), F.col("min_qty"), F.col("order_multiple"))
    in_stock = F.filter(sizes, lambda n: n <= F.col("stock"))
    possible = F.filter(F.transform(in_stock, priced), lambda order: order["unit_price"] > 0)
    best = pairs.select(*asked, F.array_min(possible).alias("order")).groupBy(*asked).agg(F.min("order").alias("order"))
    same = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(question, asked)]
    planned = watchlist.join(best, same, "left")
    return planned.select("watch_id", *question, *[F.col(f"order.{c}").alias(c) for c in ORDER_COLUMNS])
