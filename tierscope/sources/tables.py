"""Readers with declared schemas.

Columns are resolved by name against a declared ``StructType`` so a changed
footer cannot silently retype a column. ``rename`` maps source column names to
ours, for feeds that use other names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierscope.schema import EXCHANGE_RATES, OFFER_ARCHIVE, OFFERS, PART_WATCHLIST, SITE_CLICKS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType, rename: dict[str, str] | None) -> DataFrame:
    if not rename:
        return spark.read.schema(schema).parquet(path)
    inverse = {ours: theirs for theirs, ours in rename.items()}
    source_schema = T.StructType(
        [T.StructField(inverse.get(f.name, f.name), f.dataType, f.nullable) for f in schema.fields]
    )
    raw = spark.read.schema(source_schema).parquet(path)
    return raw.select([F.col(inverse.get(f.name, f.name)).alias(f.name) for f in schema.fields])


def read_offers(spark: SparkSession, path: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Raw offers from Parquet at ``path`` (a file, folder or glob)."""
    return _read(spark, path, OFFERS, rename)


def read_offer_archive(spark: SparkSession, path: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Raw offers of several years, each with the currency of its ladder."""
    return _read(spark, path, OFFER_ARCHIVE, rename)


def read_exchange_rates(spark: SparkSession, path: str) -> DataFrame:
    """Daily US dollar rates, corrections included."""
    return spark.read.schema(EXCHANGE_RATES).parquet(path)


def read_offers_of_year(spark: SparkSession, year_root: str, rename: dict[str, str] | None = None) -> DataFrame:
    """All offers of one year stored as two-character sub-folders (one per day or month) of ``year_root``.

    The sub-folders are read as one table; no column is derived from the path.
    """
    return read_offers(spark, os.path.join(year_root, "??"), rename)


def read_site_clicks(spark: SparkSession, path: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Monthly click records from Parquet at ``path``."""
    return _read(spark, path, SITE_CLICKS, rename)


def read_site_month(
    spark: SparkSession, clicks_root: str, month: str, site: str, rename: dict[str, str] | None = None
) -> DataFrame:
    """Click records of one ``yyyy/MM`` folder under ``clicks_root``, kept for one site.

    The site filter is pushed into the Parquet scan.
    """
    rows = read_site_clicks(spark, os.path.join(clicks_root, month), rename)
    return rows.where(F.col("site") == site)


def read_part_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The parts a user wants priced, with the order size of interest."""
    return spark.read.schema(PART_WATCHLIST).parquet(path)


def stream_offers(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Offers as a stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(OFFERS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def stream_site_clicks(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Click records as a stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(SITE_CLICKS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
