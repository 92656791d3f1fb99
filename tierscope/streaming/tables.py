"""Table writes used inside ``foreachBatch``: batches under their own id, and tables updated by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
BUCKET = "bucket"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under its own ``batch_id`` partition.

    Dynamic partition overwrite replaces only the partitions this batch
    writes, so replaying the batch replaces its rows instead of repeating them.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_columns: list[str]) -> DataFrame | None:
    """All rows written by :func:`write_batch`, without the batch key; None before the first batch."""
    try:
        return spark.read.parquet(path).select(*schema_columns)
    except AnalysisException:
        return None


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``, which must not read from it."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class BucketTable:
    """A stored table that micro-batches update by key, one bucket of keys at a time.

    A batch writes the buckets it changes as a new version and then logs them;
    a bucket's rows are those of its latest logged version. So a stop between
    the two steps leaves the table as it was, and a batch that is replayed after
    its log entry changes nothing. The table belongs to one stream, whose batch
    ids only rise. Versions that no reader needs any more are left to the owner
    of the folder.

    ``bucket`` gives a row's bucket from its key and must stay the same for the
    life of the table.
    """

    def __init__(self, path: str, schema: str, bucket: Column):
        self.schema = T.StructType.fromDDL(schema)
        self.bucket = bucket.cast("long")
        self.data, self.log = f"{path}/data", f"{path}/log"

    def versions(self, spark: SparkSession) -> dict[int, int]:
        """The latest version of each bucket that has rows."""
        try:
            log = spark.read.schema(f"{BUCKET} bigint, version bigint").parquet(f"{self.log}/*")
        except AnalysisException:
            return {}
        return {b: v for b, v in log.groupBy(BUCKET).agg(F.max("version")).collect()}

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table; no rows before the first update."""
        return self._rows(spark, self.versions(spark))

    def _rows(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        folders = [f"{self.data}/{v}/{BUCKET}={b}" for b, v in sorted(versions.items())]
        return spark.read.schema(self.schema).parquet(*folders)

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int) -> None:
        """Replace the buckets of ``changes`` with ``merge(their stored rows, changes)``."""
        spark = changes.sparkSession
        versions = self.versions(spark)
        if batch_id <= max(versions.values(), default=-1):
            return
        changes = changes.persist()
        try:
            touched = [r[0] for r in changes.select(self.bucket).distinct().collect()]
            if touched:
                merged = merge(self._rows(spark, {b: versions[b] for b in touched if b in versions}), changes)
                # Small buckets share a task and a large one is dealt to several.
                dealt = merged.select(*self.schema.names, self.bucket.alias(BUCKET)).hint("rebalance", BUCKET)
                dealt.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.data}/{batch_id}")
                self._commit(spark, touched, batch_id)
        finally:
            changes.unpersist()

    def _commit(self, spark: SparkSession, touched: list[int], batch_id: int) -> None:
        entry = spark.createDataFrame([(b, batch_id) for b in touched], f"{BUCKET} bigint, version bigint")
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.log}/{batch_id}")
