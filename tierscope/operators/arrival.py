"""Arrival timing of the feed: offers fetched after their half-month round closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.labels import half_of_month, observation_date, round_of


def round_end(day) -> F.Column:
    """Instant a round closes: 00:00 UTC on the 15th for days 1-14, else on the 1st of the next month."""
    end_day = F.when(
        F.dayofmonth(day) < 15, F.make_date(F.year(day), F.month(day), F.lit(15))
    ).otherwise(F.add_months(F.trunc(day, "month"), 1))
    return F.timestamp_seconds(F.unix_date(end_day).cast("long") * 86400)


def late_offers(offers: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Dated offers fetched at or after their round's end plus ``grace_seconds``, repeats kept."""
    day = observation_date(F.col("observed_on"))
    dated = offers.select(
        "request_id",
        "fetched_at",
        "observed_on",
        "part",
        "distributor",
        round_of(F.month(day), half_of_month(day)).alias("round_no"),
        round_end(day).alias("round_end"),
    ).where(F.col("round_end").isNotNull())
    lateness = F.unix_micros("fetched_at") - F.unix_micros("round_end")
    return dated.where(lateness >= F.lit(grace_seconds) * 1_000_000).withColumn(
        "late_seconds", F.floor(lateness / 1_000_000).cast("long")
    )
