"""One entry point per query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the feed's tables as ``offers.parquet``,
``site_clicks.parquet``, ``part_watchlist.parquet``, ``offer_archive.parquet``
and ``exchange_rates.parquet``. Queries that write
tables put them under the shared folder named by ``spark.checkpoint.dir``
and return the rows the query describes, read back where the job reads back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.operators import clean as cleaning
from tierscope.operators import clicks, compare, currency, current, families, history, order_sizes, orders, outliers, report, supply, trends
from tierscope.operators import price_index as index
from tierscope.plans import jobs
from tierscope.plans.price_tables import PriceTables
from tierscope.plans.workspace import output_dir, shared_root
from tierscope.operators.arrival import late_offers as find_late_offers
from tierscope.sources.sinks import read_avro, write_csv
from tierscope.sources.tables import (
    read_exchange_rates,
    read_offer_archive,
    read_offers,
    read_part_watchlist,
    read_site_clicks,
    table_path,
)


def offers_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_offers(spark, table_path(data_dir, "offers"))


def month_clicks_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.site_month_clicks(read_site_clicks(spark, table_path(data_dir, "site_clicks")))


def watchlist_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_part_watchlist(spark, table_path(data_dir, "part_watchlist"))


def tables_of(spark: SparkSession, data_dir: str) -> PriceTables:
    return PriceTables(offers_of(spark, data_dir))


def top_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.top_clicked_parts(clicks.click_totals(month_clicks_of(spark, data_dir)))


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for plans that read it in several places."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def archive_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "offer_archive"), table_path(data_dir, "exchange_rates")


# Offer cleaning and validation


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).clean


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "validate_offers")
    _, quarantine = jobs.split_validated(
        spark, table_path(data_dir, "offers"), os.path.join(out, "validated"), os.path.join(out, "quarantine")
    )
    return spark.read.parquet(quarantine)


def dedupe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_offers(offers_of(spark, data_dir))


def listing_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listing_key_collisions(tables_of(spark, data_dir).clean)


def late_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_late_offers(offers_of(spark, data_dir))


# Quotes and outliers


def quote_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).quotes


def market_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).medians


def approx_market_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_market_medians(tables_of(spark, data_dir).quotes)


def quote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).scores


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).audit


def kept_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).kept


def price_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.price_outlier_fences(tables_of(spark, data_dir).clean)


def fence_outlier_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = tables_of(spark, data_dir).clean
    return outliers.fence_outlier_tiers(clean, outliers.price_outlier_fences(clean))


def distributor_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.distributor_price_ratio(tables_of(spark, data_dir).scores)


def nonmonotone_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.nonmonotone_ladders(tables_of(spark, data_dir).clean)


def round_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_of(spark, data_dir)
    stages = {"cleaned": t.clean, "quotes": t.quotes, "audited": t.audit, "kept": t.kept}
    parts = [
        df.select("round_no", *[F.lit(1 if name == other else 0).cast("long").alias(other) for other in stages])
        for name, df in stages.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("round_no").agg(*[F.sum(c).alias(c) for c in stages])


# Current prices


def latest_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.latest_round(tables_of(spark, data_dir).clean)


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).current_offers


def offer_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.offer_price_tiers(tables_of(spark, data_dir).current_offers)


def price_at_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.price_at_stock(tables_of(spark, data_dir).current_offers)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).current_prices


def buyable_prices_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.buyable_prices_now(tables_of(spark, data_dir).clean)


def watchlist_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.watchlist_prices(tables_of(spark, data_dir).current_offers, watchlist_of(spark, data_dir))


def order_size_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_sizes.order_size_lookup(tables_of(spark, data_dir).current_offers)


def cheapest_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.cheapest_current_offers(tables_of(spark, data_dir).current_prices)


def last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest round merged into a stored table of all rounds before it."""
    tables = tables_of(spark, data_dir)
    out, is_latest = output_dir(spark, "last_known_prices"), F.col("round_no") == tables.latest
    jobs.merge_last_known_table(spark, out, tables.kept.where(~is_latest))
    return jobs.merge_last_known_table(spark, out, tables.kept.where(is_latest))


def price_at_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.price_at_quantities(tables_of(spark, data_dir).current_offers)


def backfill_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.backfill_current_prices(tables_of(spark, data_dir).kept)


# History and ranges


def history_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).history_offers


def history_break_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_break_quantities(tables_of(spark, data_dir).history_offers)


def current_stock_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_stock_quantities(tables_of(spark, data_dir).current_offers)


def quantity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_of(spark, data_dir)
    return history.quantity_grid(t.history_offers, t.current_offers)


def history_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).history_points


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).price_ranges


def approx_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_price_ranges(tables_of(spark, data_dir).history_points)


def backfill_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.backfill_price_ranges(tables_of(spark, data_dir).kept)


def round_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.round_price_changes(tables_of(spark, data_dir).history_points)


def ladder_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.ladder_discount_depth(tables_of(spark, data_dir).current_prices)


def distributor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    points = tables_of(spark, data_dir).current_prices
    return trends.distributor_share(points, current.cheapest_current_offers(points))


# Supply


def stock_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.stock_depletion(offers_of(spark, data_dir))


def demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    clicked = read_site_clicks(spark, table_path(data_dir, "site_clicks"))
    return supply.demand_and_supply(clicked, tables_of(spark, data_dir).clean)


def distributor_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.distributor_curves(tables_of(spark, data_dir).current_offers)


def part_number_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    clicked = read_site_clicks(spark, table_path(data_dir, "site_clicks"))
    return supply.part_number_crosswalk(offers_of(spark, data_dir), clicked, watchlist_of(spark, data_dir))


# Orders and estimates


def plan_watchlist_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlist = watchlist_of(spark, data_dir)
    tables = tables_of(spark, data_dir).only_parts(watchlist.select(F.upper("part").alias("part")))
    return orders.plan_watchlist_orders(tables.current_offers, watchlist)


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.estimate_prices(spark, tables_of(spark, data_dir), output_dir(spark, "estimate_prices"))


# Archives of several years and currencies


def convert_archive_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, rates = archive_paths(data_dir)
    return currency.convert_archive_offers(read_offer_archive(spark, archive), read_exchange_rates(spark, rates))


def archive_price_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.build_archive_price_tables(spark, *archive_paths(data_dir), output_dir(spark, "archive_price_tables"))
    return spark.read.parquet(paths[jobs.CURRENT])


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.price_index(jobs.archive_tables(spark, *archive_paths(data_dir)).kept)


# Comparisons and listings


def current_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_of(spark, data_dir).current_with_history


def current_vs_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.current_vs_range(tables_of(spark, data_dir).current_with_history)


def listings_without_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_of(spark, data_dir)
    return compare.listings_without_current_price(t.price_ranges, t.current_prices, t.history_offers)


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables_of(spark, data_dir)
    return compare.listing_lifecycle(t.kept, t.latest)


def carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.carrier_counts(tables_of(spark, data_dir).current_prices)


def approx_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.approx_carrier_counts(tables_of(spark, data_dir).current_prices)


def carrier_counts_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.carrier_counts_by_round(tables_of(spark, data_dir).kept)


# Clicks


def site_month_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_clicks_of(spark, data_dir)


def click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.click_totals(month_clicks_of(spark, data_dir))


def top_clicked_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_of(spark, data_dir)


def approx_top_clicked_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.approx_top_clicked_parts(month_clicks_of(spark, data_dir))


def category_row_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.category_row_samples(month_clicks_of(spark, data_dir))


def category_part_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.category_part_samples(month_clicks_of(spark, data_dir))


def build_part_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    top_path, _ = jobs.build_part_samples(spark, table_path(data_dir, "site_clicks"), output_dir(spark, "build_part_samples"))
    return spark.read.parquet(top_path)


# Reports


def popular_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    top = computed(top_of(spark, data_dir))
    return report.popular_current_prices(tables_of(spark, data_dir).only_parts(top).current_prices, top)


def popular_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    top = computed(top_of(spark, data_dir))
    return report.popular_price_ranges(tables_of(spark, data_dir).only_parts(top).price_ranges, top)


def popular_part_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    top = computed(top_of(spark, data_dir))
    return report.popular_part_curves(tables_of(spark, data_dir).only_parts(top).current_with_history, top)


def price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlist = watchlist_of(spark, data_dir)
    tables = tables_of(spark, data_dir).only_parts(watchlist.select(F.upper("part").alias("part")))
    return report.price_curves(tables.current_with_history, watchlist)


def top_parts_without_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_parts_without_offers(top_of(spark, data_dir), tables_of(spark, data_dir).current_prices)


def sampled_parts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = computed(clicks.category_part_samples(month_clicks_of(spark, data_dir)))
    t = tables_of(spark, data_dir).only_parts(samples)
    rows = computed(report.sampled_parts_report(samples, t.current_with_history, t.current_prices))
    out = output_dir(spark, "sampled_parts_report")
    write_csv(rows, os.path.join(out, "sampled_parts_report"))
    return rows


# Whole jobs


def build_price_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.build_price_tables(spark, table_path(data_dir, "offers"), output_dir(spark, "build_price_tables"))
    return spark.read.parquet(paths[jobs.CURRENT])


def _report_inputs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    out = output_dir(spark, name)
    top_path, _ = jobs.build_part_samples(spark, table_path(data_dir, "site_clicks"), out)
    return out, top_path


def popular_parts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, top_path = _report_inputs(spark, data_dir, "popular_parts_report")
    jobs.build_price_tables(spark, table_path(data_dir, "offers"), out)
    return jobs.write_popular_parts_report(spark, out, top_path, os.path.join(out, jobs.REPORT))


def run_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, top_path = _report_inputs(spark, data_dir, "run_price_report")
    return jobs.run_price_report(spark, table_path(data_dir, "offers"), out, top_path)


def export_price_tables_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jobs.export_price_tables_avro(spark, table_path(data_dir, "offers"), output_dir(spark, "export_price_tables_avro"))
    return read_avro(spark, paths[jobs.CURRENT])


def export_report_avro_and_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    out, top_path = _report_inputs(spark, data_dir, "export_report_avro_and_csv")
    jobs.build_price_tables(spark, table_path(data_dir, "offers"), out)
    return jobs.export_report_avro_and_csv(spark, out, top_path, os.path.join(out, jobs.REPORT))


def part_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.part_families(offers_of(spark, data_dir))
