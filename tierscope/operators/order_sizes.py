"""The lowest current price for every order size, as ranges of quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.ladder import price_at

ITEM = ["part", "manufacturer"]


def price_spans(offers: DataFrame) -> DataFrame:
    """The runs of quantities over which an offer can be bought at one unit price.

    A run starts at a ladder break, ends before the next one, and lies between
    the minimum order (at least 1) and the stock.
    """
    breaks = F.array_sort(F.array_distinct(F.transform("ladder", lambda t: F.coalesce(t["quantity"], F.lit(0)))))

    def span(at: Column, i: Column) -> Column:
        until = F.coalesce(F.get("breaks", i + 1) - 1, F.col("stock"))
        return F.struct(
            F.greatest(at, "min_qty", F.lit(1)).alias("first"),
            F.least(until, "stock").alias("last"),
            price_at("ladder", at).alias("unit_price"),
        )

    offers = offers.where("stock IS NOT NULL").select(*ITEM, "distributor", "stock", "min_qty", "ladder", breaks.alias("breaks"))
    spans = offers.select(*ITEM, "distributor", F.explode(F.transform("breaks", span)).alias("span"))
    return spans.select(*ITEM, "distributor", "span.*").where("first <= last AND unit_price > 0")


# A span is the union of a few blocks, where block b of level k holds the quantities
# from b * 2^k to (b + 1) * 2^k - 1. At each level at most its first and last block count.
_BLOCKS = """flatten(transform(sequence(0, length(bin(last + 1))), k -> transform(
    filter(
        array(
            if(shiftright(first - 1, k) % 2 = 0, shiftright(first - 1, k) + 1, null),
            if(shiftright(last + 1, k) % 2 = 1, shiftright(last + 1, k) - 1, null)
        ),
        b -> b IS NOT NULL AND shiftright(first - 1, k) + 1 < shiftright(last + 1, k)
    ),
    b -> struct(k AS level, b AS block))))"""
_BLOCKS_AROUND = "transform(sequence(0, length(bin(quantity)) - 1), k -> struct(k AS level, shiftright(quantity, k) AS block))"


def order_size_lookup(current: DataFrame) -> DataFrame:
    """For each part and manufacturer, the ranges of order sizes with one best price and distributor.

    Ties in price go to the smaller distributor; sizes that nobody sells are in
    no range. Spans are cut into blocks of quantities, and each block keeps its
    best offer before anything is shuffled, so that offers of a much-sold part
    never meet one another. The best offer can only change where a span starts or
    has ended; there it is the best of the few blocks around that quantity.
    """
    spans = price_spans(current)
    best = F.min(F.struct("unit_price", "distributor")).alias("best")
    blocks = spans.select(*ITEM, "unit_price", "distributor", F.explode(F.expr(_BLOCKS)).alias("at"))
    blocks = blocks.groupBy(*ITEM, "at.level", "at.block").agg(best)
    turns = spans.select(*ITEM, F.explode(F.array("first", F.col("last") + 1)).alias("quantity")).distinct()
    around = turns.select(*ITEM, "quantity", F.explode(F.expr(_BLOCKS_AROUND)).alias("at")).select(*ITEM, "quantity", "at.*")
    found = around.join(blocks, [*ITEM, "level", "block"], "left").groupBy(*ITEM, "quantity").agg(F.min("best").alias("best"))
    in_order = Window.partitionBy(*ITEM).orderBy("quantity")
    changes = found.withColumn("before", F.lag("best").over(in_order)).where(~F.col("best").eqNullSafe(F.col("before")))
    ranges = changes.withColumn("to_quantity", F.lead("quantity").over(in_order) - 1).where("best IS NOT NULL")
    return ranges.select(*ITEM, F.col("quantity").alias("from_quantity"), "to_quantity", "best.unit_price", "best.distributor")
