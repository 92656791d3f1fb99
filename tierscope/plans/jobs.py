"""Batch jobs that write tables: the price job, the click job and the reports.

Writers replace earlier output. Outputs are deterministic, so a rerun after
a stop rewrites every table whole from the same input.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierscope.operators import clicks, estimates, report
from tierscope.operators.clean import passing_offers, validate_offers
from tierscope.operators.currency import convert_archive_offers
from tierscope.operators.current import last_known_prices, merge_last_known, merge_newest_rounds, newest_rounds
from tierscope.plans.price_tables import PriceTables
from tierscope.schema import LISTING
from tierscope.sources.sinks import (
    read_avro,
    read_saved_table,
    write_avro,
    write_avro_and_csv,
    write_csv,
    write_parquet,
)
from tierscope.sources.tables import read_exchange_rates, read_offer_archive, read_offers, read_site_clicks

AUDIT = "outlier_audit"
CURRENT = "current_prices"
RANGES = "price_ranges"
REPORT = "popular_parts_report"
MERGE_LOG = "merges"

# The first year of an archive, whose rounds are 1 to 24.
BASE_YEAR = 2023


def price_table_paths(out_dir: str) -> dict[str, str]:
    """Where :func:`build_price_tables` writes its three tables."""
    return {name: os.path.join(out_dir, name) for name in (AUDIT, CURRENT, RANGES)}


def build_price_tables(
    spark: SparkSession, offers_path: str, out_dir: str, rename: dict[str, str] | None = None, **options
) -> dict[str, str]:
    """Clean offers, drop outlier quotes, and write the audit, current prices and ranges.

    ``rename`` maps the feed's column names to those of the offers schema;
    ``options`` are those of :class:`PriceTables`.
    """
    return write_price_tables(PriceTables(read_offers(spark, offers_path, rename), **options), out_dir)


def write_price_tables(tables: PriceTables, out_dir: str) -> dict[str, str]:
    """Write the audit, current prices and ranges of ``tables``; return their folders.

    The window's kept offers feed two of them, so they are persisted for the
    run (lost blocks are recomputed from lineage) and released at the end. The
    tables are independent, so their writes are submitted as concurrent Spark
    jobs and fill the cluster while one job's stages are narrow.
    """
    paths = price_table_paths(out_dir)
    tables.resolve_latest()
    kept = tables.kept_window.persist(StorageLevel.MEMORY_AND_DISK)
    outputs = {AUDIT: tables.audit, CURRENT: tables.current_prices, RANGES: tables.price_ranges}
    try:
        run_concurrently(*[partial(write_parquet, df, paths[name]) for name, df in outputs.items()])
    finally:
        kept.unpersist()
    return paths


def archive_tables(
    spark: SparkSession,
    archive_path: str,
    rates_path: str,
    rename: dict[str, str] | None = None,
    base_year: int = BASE_YEAR,
    **options,
) -> PriceTables:
    """The price tables of a feed of several years and currencies, all in US dollars."""
    offers = convert_archive_offers(read_offer_archive(spark, archive_path, rename), read_exchange_rates(spark, rates_path))
    return PriceTables(offers, base_year=base_year, **options)


def build_archive_price_tables(spark: SparkSession, archive_path: str, rates_path: str, out_dir: str, **options) -> dict[str, str]:
    """As :func:`build_price_tables`, over an archive; ``options`` are those of :func:`archive_tables`."""
    return write_price_tables(archive_tables(spark, archive_path, rates_path, **options), out_dir)


def run_concurrently(*writes: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs and return their results.

    Plans are built before the writes start, so the threads only submit jobs;
    the first failure is re-raised after every write has ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]


def estimate_prices(spark: SparkSession, tables: PriceTables, out_dir: str) -> DataFrame:
    """Learn typical prices from the rounds before the latest, and estimate the current prices from the saved copy.

    The typical ladders are under ``typical_prices``, the estimates under
    ``estimated_prices``, and both the estimates' error and that of a part's
    plain median price under ``estimate_errors``. The earlier offers, which
    both the ladders and the errors read, are under ``earlier_offers``.
    """
    earlier_path = os.path.join(out_dir, "earlier_offers")
    write_parquet(tables.kept.where(F.col("round_no") < tables.latest).select(*LISTING, "ladder"), earlier_path)
    earlier = spark.read.parquet(earlier_path)
    folder, estimates_path = os.path.join(out_dir, "typical_prices"), os.path.join(out_dir, "estimated_prices")
    paths = {group: os.path.join(folder, group) for group in estimates.GROUPS}
    write_parquet(estimates.listing_ladders(earlier), paths["listings"])
    listings = spark.read.parquet(paths["listings"])
    wider = [group for group in paths if group != "listings"]
    run_concurrently(*[partial(write_parquet, estimates.group_ladders(listings, group), paths[group]) for group in wider])
    learned = {group: spark.read.parquet(path) for group, path in paths.items()}
    write_parquet(estimates.estimate_prices(tables.current_prices, learned), estimates_path)
    estimated = spark.read.parquet(estimates_path)
    write_parquet(estimates.estimate_errors(estimated, earlier), os.path.join(out_dir, "estimate_errors"))
    return estimated


def part_sample_paths(out_dir: str, month: str, top_k: int, size: int) -> tuple[str, str]:
    """Folders of the top parts and category samples of one month, under ``yyyyMM``."""
    folder = os.path.join(out_dir, month.replace("/", ""))
    return os.path.join(folder, f"top_{top_k}_clicks"), os.path.join(folder, f"random_{size}_per_category")


def build_part_samples(
    spark: SparkSession,
    clicks_path: str,
    out_dir: str,
    month: str = clicks.DEFAULT_MONTH,
    site: str = clicks.DEFAULT_SITE,
    top_k: int = clicks.TOP_K,
    size: int = clicks.SAMPLE_SIZE,
    seed: int = clicks.SAMPLE_SEED,
) -> tuple[str, str]:
    """Write the month's most-clicked pairs and a seeded row sample per category; return both folders."""
    month_clicks = clicks.site_month_clicks(read_site_clicks(spark, clicks_path), month, site)
    top_path, sample_path = part_sample_paths(out_dir, month, top_k, size)
    run_concurrently(
        partial(write_parquet, clicks.top_clicked_parts(clicks.click_totals(month_clicks), top_k), top_path),
        partial(write_parquet, clicks.category_row_samples(month_clicks, size, seed), sample_path),
    )
    return top_path, sample_path


def saved_report(spark: SparkSession, tables_dir: str, top_path: str) -> DataFrame:
    """The popular-parts report computed from saved price tables and saved top parts."""
    paths = price_table_paths(tables_dir)
    top = read_saved_table(spark, top_path, "top parts")
    points = read_saved_table(spark, paths[CURRENT], "current prices")
    ranges = read_saved_table(spark, paths[RANGES], "price ranges")
    return report.popular_parts_report(points, ranges, top)


def write_popular_parts_report(spark: SparkSession, tables_dir: str, top_path: str, report_path: str) -> DataFrame:
    """Write the report as one CSV with a header at ``report_path + '_csv'``; return its rows."""
    rows = saved_report(spark, tables_dir, top_path)
    write_csv(rows, report_path)
    return rows


def run_price_report(
    spark: SparkSession, offers_path: str, out_dir: str, top_path: str, **options
) -> DataFrame:
    """Build the price tables, then report the saved top parts against them."""
    read_saved_table(spark, top_path, "top parts")
    build_price_tables(spark, offers_path, out_dir, **options)
    return write_popular_parts_report(spark, out_dir, top_path, os.path.join(out_dir, REPORT))


def export_price_tables_avro(spark: SparkSession, offers_path: str, out_dir: str, **options) -> dict[str, str]:
    """Write current prices and price ranges as Snappy Avro folders."""
    tables = PriceTables(read_offers(spark, offers_path), **options)
    paths = {CURRENT: os.path.join(out_dir, CURRENT + "_avro"), RANGES: os.path.join(out_dir, RANGES + "_avro")}
    tables.resolve_latest()
    run_concurrently(
        partial(write_avro, tables.current_prices, paths[CURRENT]),
        partial(write_avro, tables.price_ranges, paths[RANGES]),
    )
    return paths


def export_report_avro_and_csv(spark: SparkSession, tables_dir: str, top_path: str, report_path: str) -> DataFrame:
    """Write the saved report as Snappy Avro and as one CSV; return the rows read back from Avro."""
    avro_path, _ = write_avro_and_csv(saved_report(spark, tables_dir, top_path), report_path)
    return read_avro(spark, avro_path)


def split_validated(spark: SparkSession, offers_path: str, validated_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write passing offers to one table and failing offers, with reasons, to a quarantine.

    Both writes apply the same deterministic checks to the same input, so
    every row lands in exactly one of the two.
    """
    offers = read_offers(spark, offers_path)
    run_concurrently(
        partial(write_parquet, passing_offers(offers), validated_path),
        partial(write_parquet, validate_offers(offers), quarantine_path),
    )
    return validated_path, quarantine_path


def merge_last_known_table(spark: SparkSession, table_dir: str, kept: DataFrame) -> DataFrame:
    """Merge a batch of kept offers into the last-known prices under ``table_dir``; return the stored rows.

    Each merge writes whole new tables, of each listing's newest round and of
    its points, and then notes them in the log beside them. The newest entry in
    the log is what counts, so a merge that stops part way changes nothing and
    can be run again. Merges must follow each other. Tables of earlier merges
    stay until the owner of ``table_dir`` removes them.
    """
    newest = _newest_merge(spark, table_dir)
    stored_points, stored_rounds, number = None, None, 0
    if newest is not None:
        number = newest["merge_no"]
        stored_points, stored_rounds = (spark.read.parquet(os.path.join(table_dir, newest["folder"], x)) for x in ("points", "rounds"))
    folder = f"merge-{uuid.uuid4().hex[:12]}"
    points_path, rounds_path = (os.path.join(table_dir, folder, x) for x in ("points", "rounds"))
    write_parquet(merge_newest_rounds(stored_rounds, newest_rounds(kept)), rounds_path)
    write_parquet(merge_last_known(stored_points, last_known_prices(kept), spark.read.parquet(rounds_path)), points_path)
    entry = spark.range(1, numPartitions=1).select(F.lit(number + 1).cast("bigint").alias("merge_no"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(os.path.join(table_dir, MERGE_LOG))
    return spark.read.parquet(points_path)


def _newest_merge(spark: SparkSession, table_dir: str) -> Row | None:
    """The log's entry for the last complete merge; None only where none was ever completed."""
    try:
        log = spark.read.schema("merge_no bigint, folder string").parquet(os.path.join(table_dir, MERGE_LOG))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("merge_no")).first()
