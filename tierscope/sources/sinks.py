"""Table writers: Parquet, single-file CSV with a header, Snappy Avro.

Each writer replaces earlier output at its path. Spark's file committer only
publishes a complete set of files (marked by ``_SUCCESS``), so a rerun after a
stop replaces a partial folder whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Spark ships Avro as an external module; when its short name is not
# registered, the file format class itself is still on the classpath.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Overwrite ``path + '_csv'`` with a CSV that has a header.

    ``single_file`` gives exactly one part file. It uses ``repartition(1)``
    rather than ``coalesce(1)`` so the stages before it keep their
    parallelism; only the final write runs as one task, which suits reports.
    Array and struct columns are rejected by the CSV format.
    """
    target = path + "_csv"
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(target)
    return target


def _is_missing_source(exc: Exception) -> bool:
    text = str(exc)
    return "Failed to find data source" in text or "DATA_SOURCE_NOT_FOUND" in text


def write_avro(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Snappy-compressed Avro.

    The source is looked up before anything is written or replaced, so trying
    the short name first is safe.
    """
    last: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.format(fmt).option("compression", "snappy").mode("overwrite").save(path)
            return path
        except Exception as exc:
            if not _is_missing_source(exc):
                raise
            last = exc
    raise RuntimeError("no Avro data source is available in this Spark session") from last


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro folder written by :func:`write_avro`."""
    last: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as exc:
            if not _is_missing_source(exc):
                raise
            last = exc
    raise RuntimeError("no Avro data source is available in this Spark session") from last


def write_avro_and_csv(df: DataFrame, path: str) -> tuple[str, str]:
    """Write ``df`` as Avro at ``path`` and as one CSV at ``path + '_csv'``.

    The frame is persisted so both writes see the same rows and the input is
    computed once.
    """
    kept = df.persist()
    try:
        avro = write_avro(kept, path)
        csv = write_csv(kept, path)
    finally:
        kept.unpersist()
    return avro, csv


def read_saved_table(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read a Parquet table written by an earlier job, failing clearly when it is missing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(
            f"saved {what} table not found at {path}; run the job that writes it first"
        ) from exc
