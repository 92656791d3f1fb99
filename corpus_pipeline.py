"""Prepare the documents table for training: filter, deduplicate, mix, and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierscope.llm.byte_bpe import encode_documents, load_encoder
from tierscope.llm.exact_dedup import exact_duplicates
from tierscope.llm.mixing import mix_sources, word_count
from tierscope.llm.near_dedup import near_duplicates
from tierscope.llm.tables import keep_one_of_each, read_table, stored
from tierscope.llm.toxicity import fit_chain, label_categories, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that the classifier doesn't reject, all columns as they were; null and empty texts stay."""
    categories = label_categories()
    chain = fit_chain(docs, read_table(spark, sf_dir, "labels"), categories)
    # A row's other columns go in place of its id, so that each comes back with its own verdict.
    others = [c for c in docs.columns if c != "text"]
    judged = toxicity(docs.select(F.struct(*others).alias("doc_id"), "text"), chain, list(categories), with_text=True)
    return judged.where(~F.col("rejected")).select("doc_id.*", "text").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with equal texts but for ASCII case, the one with the largest id; null and empty texts are equal."""
    return keep_one_of_each(docs, lambda rows: exact_duplicates(rows).select("doc_id", "keep_id"), largest=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of linked texts, the row with the smallest id; texts without words stay."""
    return keep_one_of_each(docs, lambda rows: near_duplicates(rows).select("doc_id", "component_id"), largest=False)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice.

    Rows with one id, source and size are alike to the mix, so its counts for
    them are dealt out one to each row.
    """
    taken = mix_sources(docs).where("copies > 0").groupBy(F.struct("doc_id", "source", "size").alias("__taken"))
    taken = taken.agg(F.collect_list(F.col("copies").cast("int")).alias("__counts"))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    # Structs with nulls in the same fields are equal.
    met = docs.withColumn("__key", key).join(taken, F.col("__key") == F.col("__taken"))
    # By the other side's key, as which the join has dealt the rows out already; texts move once.
    place = F.row_number().over(Window.partitionBy("__taken").orderBy(F.xxhash64("text")))
    repeated = met.withColumn("__place", place).withColumn("__copies", F.get("__counts", F.col("__place") - 1))
    repeated = repeated.where("__copies > 0")
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to; null and empty texts have no ids."""
    decoded = encode_documents(docs, load_encoder(), decode=True)
    return decoded.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before; an empty table gives no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
