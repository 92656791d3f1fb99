"""Helpers that the corpus operators share: stored intermediate tables and running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierscope.plans.workspace import shared_root

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the cluster's shared folder, used by this run alone."""
    return f"{shared_root(spark)}/tierscope-corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage, so later steps neither compute the rows again nor
    depend on the executors that computed them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_total_before(df: DataFrame, order: Column, value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all rows that come before in ``order``.

    Rows are range-partitioned, so no task sees the whole table; only one sum
    per partition meets in one place.
    """
    value = value.cast("long")
    ranged = df.repartitionByRange(order).withColumns({"__part": F.spark_partition_id(), "__value": value})
    placed = stored(ranged, "ranged")
    sums = placed.groupBy("__part").agg(F.sum("__value").alias("__sum"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("__part").alias("__of"), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
        .join(starts, F.col("__part") == F.col("__of"))
        .withColumn(name, F.col("__start") + F.col("__inside"))
        .drop("__part", "__value", "__of", "__start", "__inside")
    )


def keep_one_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], largest: bool) -> DataFrame:
    """The row with the largest or smallest ``doc_id`` of each group, all columns as they were.

    ``grouped`` returns (doc_id, group) for rows (doc_id, text). It sees a
    stored key of each row as ``doc_id``, so rows with equal or null ids stay
    apart. The key also breaks ties; rows with a null id stay only where their
    whole group has none.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-rows")
    groups = grouped(rows.select(F.col("__row").alias("doc_id"), "text")).toDF("__member", "__group")
    known, best = (F.col("doc_id").isNotNull(), F.max) if largest else (F.col("doc_id").isNull(), F.min)
    members = rows.select("__row", "doc_id").join(groups, F.col("__row") == F.col("__member"))
    kept = members.groupBy("__group").agg(best(F.struct(known.alias("known"), "doc_id", "__row")).alias("best"))
    kept = kept.select(F.col("best.__row").alias("__kept"))
    return rows.join(kept, F.col("__row") == F.col("__kept"), "left_semi").drop("__row")
