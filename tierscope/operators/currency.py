"""Ladders of several currencies in US dollars, at the rate of the day they were observed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.labels import observation_date

BASE_CURRENCY = "USD"

# A table of daily rates is sent to every task up to this many rows, some 40 MB,
# and joined by a shuffle on currency and day beyond.
BROADCAST_RATES = 1_000_000


def daily_rates(rates: DataFrame) -> DataFrame:
    """The rate in force for each currency and day up to the last day that any currency has one.

    Rates that are null, not finite or not above 0 don't count. The last
    publication of a day's rate counts, and holds until the next day with one.
    """
    usd = F.col("usd_rate")
    usable = rates.where((usd > 0) & ~F.isnan(usd) & (usd != float("inf")))
    daily = usable.groupBy("currency", "rate_date").agg(F.max(F.struct("rate_id", "usd_rate"))["usd_rate"].alias("usd_rate"))
    until_next = F.date_sub(F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date")), 1)
    last = usable.agg(F.max("rate_date")).first()[0]
    held = daily.withColumn("until", F.coalesce(until_next, F.lit(last).cast("date")))
    days = F.explode(F.sequence("rate_date", "until"))
    return held.select(F.col("currency").alias("rate_currency"), days.alias("rate_day"), "usd_rate")


def in_dollars(ladder: Column, usd_rate: Column) -> Column:
    """``ladder`` with each price multiplied; missing tiers and prices stay missing."""
    converted = lambda t: F.struct(t["quantity"].alias("quantity"), (t["price"] * usd_rate).alias("price"))
    return F.transform(ladder, lambda t: F.when(t.isNotNull(), converted(t)))


def convert_archive_offers(archive: DataFrame, rates: DataFrame) -> DataFrame:
    """Every archive row with its ladder in US dollars at the last rate on or before its observation date.

    Currencies match in upper case. Where a row has no currency, or needs a
    rate and has no date or no rate, its ladder becomes null and its currency
    stays as delivered.

    Rates are spread over the days they hold for, so that currency and day
    together name one rate: a few currencies with most of the rows still
    spread over many tasks.
    """
    daily = daily_rates(rates)
    size, last = daily.agg(F.count("*"), F.max("rate_day")).first()
    daily = daily.hint("broadcast" if size <= BROADCAST_RATES else "merge")
    code, last = F.upper("currency"), F.lit(last).cast("date")
    dated = archive.withColumn("__day", F.when(code != BASE_CURRENCY, observation_date(F.col("observed_on"))))
    # After the last day with a rate, each currency's last one holds.
    held = F.when(F.col("__day") > last, last).otherwise(F.col("__day"))
    dated = dated.withColumns({"__code": code, "__day": held})
    rated = dated.join(daily, (F.col("__code") == F.col("rate_currency")) & (F.col("__day") == F.col("rate_day")), "left")
    is_base, has_rate = F.col("__code") == BASE_CURRENCY, F.col("usd_rate").isNotNull()
    ladder = F.when(is_base, F.col("ladder")).when(has_rate, in_dollars(F.col("ladder"), F.col("usd_rate")))
    currency = F.when(is_base | has_rate, F.lit(BASE_CURRENCY)).otherwise(F.col("currency"))
    return rated.withColumns({"ladder": ladder, "currency": currency}).select(*archive.columns)
