"""Offer streams: cleaning, validation, and the audit, current prices and ranges kept up to date.

The audit is kept as the scores of all distinct quotes, in buckets of markets:
a micro-batch scores anew only the buckets that it has quotes for. For current
prices and ranges it appends its cleaned rows to a table partitioned by round,
then recomputes the prices when it touches or advances the latest round, and the
ranges when it touches the seven-round window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierscope.operators.clean import CLEAN_COLUMNS, clean_offers, with_reasons
from tierscope.operators.history import LOOKBACK_ROUNDS
from tierscope.operators.outliers import SCORE_COLUMNS, market_medians, outlier_audit, quote_price_stats, quote_scores
from tierscope.plans.price_tables import PriceTables
from tierscope.plans.workspace import shared_root
from tierscope.schema import OFFER_COLUMNS, OFFERS, QUOTE
from tierscope.sources.tables import stream_offers
from tierscope.streaming.tables import BucketTable, read_batches, read_table, replace_table, write_batch

AVAILABLE_NOW = {"availableNow": True}

#: Parts that the markets of each round are dealt to; a late offer rewrites the scores of one.
MARKET_BUCKETS = 16
SCORES = """region string, round_no int, part string, manufacturer string, distributor string,
    ladder array<struct<quantity:bigint,price:double>>, market_median double, quote_median double,
    quote_max double, ratio double, max_ratio double"""


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_clean_offers(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Clean offers as files arrive and append them to a Parquet table, exactly once."""
    cleaned = clean_offers(stream_offers(spark, source, files_per_trigger))
    writer = cleaned.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


def stream_validate_offers(
    spark: SparkSession,
    source: str,
    validated: str,
    quarantine: str,
    checkpoint: str,
    *,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Route each arriving offer to the validated table or, with its reasons, to the quarantine."""

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = with_reasons(batch).persist()
        try:
            write_batch(checked.where(F.size("reasons") == 0).select(*OFFER_COLUMNS), validated, batch_id)
            write_batch(checked.where(F.size("reasons") > 0), quarantine, batch_id)
        finally:
            checked.unpersist()

    writer = stream_offers(spark, source, files_per_trigger).writeStream.foreachBatch(route)
    return _start(writer.option("checkpointLocation", checkpoint), trigger)


class RoundState:
    """Folders of the stored offers and quote scores, and of the maintained tables."""

    def __init__(self, root: str):
        self.root = root
        self.clean = os.path.join(root, "clean_offers")
        self.scores = os.path.join(root, "quote_scores")
        self.rounds = os.path.join(root, "rounds_seen")
        self.current = os.path.join(root, "current_prices")
        self.ranges = os.path.join(root, "price_ranges")
        self.checkpoint = os.path.join(root, "_checkpoint")


def quarantined_offers(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Offers that :func:`stream_validate_offers` set aside, with their reasons; no rows while every offer is valid."""
    schema = T.StructType([*OFFERS.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
    return spark.read.schema(schema).parquet(quarantine_path).select(*schema.names)


def _rounds_of(df: DataFrame) -> list:
    """Distinct rounds of a micro-batch; at most the rounds of the calendar, plus null."""
    return [r[0] for r in df.select("round_no").distinct().collect()]


def _clean_rows(spark: SparkSession, state: RoundState, rounds: list | None = None) -> DataFrame:
    rows = read_batches(spark, state.clean, CLEAN_COLUMNS)
    if rounds is None:
        return rows
    known = [r for r in rounds if r is not None]
    cond = F.col("round_no").isin(*known) if known else F.lit(False)
    if None in rounds:
        cond = cond | F.col("round_no").isNull()
    return rows.where(cond)


def _scores(state: RoundState) -> BucketTable:
    place = F.pmod(F.xxhash64("region", "part", "manufacturer"), F.lit(MARKET_BUCKETS))
    return BucketTable(state.scores, SCORES, F.coalesce("round_no", F.lit(0)) * MARKET_BUCKETS + place)


def _rescored(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Scores of the stored and new quotes against the medians of both together."""
    columns = [*QUOTE, "quote_median", "quote_max"]
    quotes = stored.select(columns).unionByName(new.select(columns)).distinct()
    shared_root(quotes.sparkSession)
    quotes = quotes.checkpoint()
    return quote_scores(quotes, market_medians(quotes))


def maintain_price_tables(
    spark: SparkSession,
    source: str,
    state_root: str,
    *,
    audit: bool = True,
    current: bool = True,
    ranges: bool = True,
    lookback: int = LOOKBACK_ROUNDS,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Keep the audit, current prices and last-quarter ranges equal to those of all rows so far.

    Read them with :func:`audit_table`, :func:`current_prices_table` and
    :func:`price_ranges_table`. A late offer changes its market's median, so the
    scores in its bucket of markets are rewritten, and no others.
    """
    state = RoundState(state_root)

    def update(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_offers(batch)
        if audit:
            _scores(state).update(quote_price_stats(cleaned), _rescored, batch_id)
        if not (current or ranges):
            return
        cleaned = cleaned.persist()
        try:
            write_batch(cleaned, state.clean, batch_id, ("round_no",))
            touched = _rounds_of(cleaned)
        finally:
            cleaned.unpersist()
        if not touched:
            return
        # One tiny row per touched round and batch: the latest round is read
        # from these instead of listing every file of the cleaned offers.
        seen = spark.createDataFrame([(r,) for r in touched], "round_no int")
        write_batch(seen, state.rounds, batch_id)
        latest = spark.read.parquet(state.rounds).agg(F.max("round_no")).first()[0]
        if latest is None:
            return
        window = list(range(latest - lookback, latest + 1))
        if current and latest in touched:
            tables = PriceTables.from_clean(_clean_rows(spark, state, [latest]), latest=latest, lookback=lookback)
            replace_table(tables.current_prices, state.current)
        if ranges and any(r in window for r in touched):
            tables = PriceTables.from_clean(_clean_rows(spark, state, window), latest=latest, lookback=lookback)
            replace_table(tables.price_ranges, state.ranges)

    writer = stream_offers(spark, source, files_per_trigger).writeStream.foreachBatch(update)
    return _start(writer.option("checkpointLocation", state.checkpoint), trigger)


def audit_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained outlier audit: stored quote scores that fail the outlier test."""
    return outlier_audit(_scores(RoundState(state_root)).read(spark)).select(*SCORE_COLUMNS)


def current_prices_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained current prices; no rows before the first sellable offer."""
    stored = read_table(spark, RoundState(state_root).current)
    return _no_offers(spark).current_prices if stored is None else stored


def price_ranges_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained last-quarter ranges; no rows before the first sellable offer."""
    stored = read_table(spark, RoundState(state_root).ranges)
    return _no_offers(spark).price_ranges if stored is None else stored


def _no_offers(spark: SparkSession) -> PriceTables:
    return PriceTables(spark.createDataFrame([], OFFERS), latest=0)
