"""Exact duplicates: documents whose texts are equal but for the case of A-Z."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import read_table

#: What `exact_duplicates` returns for the documents table.
EXACT_DUPLICATES_SQL = """
WITH keyed AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM keyed
"""


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Groups form on a 128-bit content hash and on the text's bytes themselves,
    so a hash collision never joins two texts. Each task first shrinks its
    copies of a text to one row, so a text that a third of all documents share
    reaches its group as one row per task.

    The largest ``doc_id`` of a group stays. Null and empty texts are equal.
    Rows that repeat both id and text cannot be told apart and share one
    verdict; a null ``doc_id`` stays only where its whole group has none. Only
    ``doc_id`` and ``text`` are read, so other columns cannot clash.
    """
    body = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("digest", F.unhex(F.md5("body")))
    groups = (
        body.groupBy("digest", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(
            F.col("digest").alias("group_digest"),
            F.sha2("body", 256).alias("group_sha256"),
            "keep_id",
            "group_size",
        )
    )
    rows = body.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    same = (rows["digest"] == groups["group_digest"]) & (rows["text_sha256"] == groups["group_sha256"])
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, same, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read_table(spark, folder, "documents"))
