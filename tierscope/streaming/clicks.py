"""Click streams: totals in a table updated by key, and the top list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.operators import clicks
from tierscope.sources.tables import stream_site_clicks
from tierscope.streaming.tables import BucketTable, replace_table

AVAILABLE_NOW = {"availableNow": True}


#: Parts of the totals table; a batch rewrites those that its clicks fall into.
BUCKETS = 64


def _month_clicks(spark: SparkSession, source: str, month: str, site: str, files_per_trigger: int | None) -> DataFrame:
    return clicks.site_month_clicks(stream_site_clicks(spark, source, files_per_trigger), month, site)


def _totals(path: str) -> BucketTable:
    bucket = F.pmod(F.xxhash64("part", "manufacturer"), F.lit(BUCKETS))
    return BucketTable(path, "part string, manufacturer string, click_count bigint", bucket)


def click_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """The totals that :func:`stream_click_totals` maintains at ``table``."""
    return _totals(table).read(spark)


def _added(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy("part", "manufacturer").agg(F.sum("click_count").alias("click_count"))


def stream_click_totals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    month: str = clicks.DEFAULT_MONTH,
    site: str = clicks.DEFAULT_SITE,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Maintain click totals per part and manufacturer in a table updated by key.

    Each batch adds its own sums to the stored ones and rewrites only the buckets
    of keys that it has clicks for; read the table with :func:`click_totals_table`.
    """
    totals = _totals(table)

    def add(batch: DataFrame, batch_id: int) -> None:
        totals.update(clicks.click_totals(batch), _added, batch_id)

    rows = _month_clicks(spark, source, month, site, files_per_trigger)
    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_top_clicked_parts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    month: str = clicks.DEFAULT_MONTH,
    site: str = clicks.DEFAULT_SITE,
    top_k: int = clicks.TOP_K,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Replace the top list after each batch with the top ``top_k`` of the totals so far."""
    totals = clicks.click_totals(_month_clicks(spark, source, month, site, files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(clicks.top_clicked_parts(batch, top_k), table)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
