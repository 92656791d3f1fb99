"""Quality rules judged per document and per host.

A document fails on its own when it is too short or repeats itself. Softer
rules are noisy for one document but telling for a host: their failures are
counted per host, the rates are shrunk towards that of all hosts, and a host
most of whose documents fail is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import WORD_GAP, read_table, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Softer rules, which count against the host only.
MAX_SYMBOL_SHARE = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
WORD_LENGTHS = (2.0, 12.0)
#: A host is rejected when more than this share of its documents fails, after shrinking.
MAX_HOST_FAIL_RATE = 0.5
#: A host is rejected only where its rate lies above by so many standard deviations of what is known of it.
SURENESS = 1.64
#: Bounds on the prior's weight in documents; equal rates everywhere would make it infinite.
PRIOR_WEIGHTS = (2.0, 1000.0)


def host_of(source: Column) -> Column:
    """The host of a URL in lower case; any other source name as it is."""
    host = F.regexp_extract(source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.lower(host)).otherwise(source)


def document_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text and whether the document fails on its own."""
    no_longs, no_pairs = F.array().cast("array<bigint>"), F.array().cast("array<struct<h:bigint,at:int>>")
    rows = docs.select("doc_id", host_of(F.col("source")).alias("host"), F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.withColumns(
        {
            "words": F.filter(F.split("body", WORD_GAP), lambda w: w != ""),
            "lines": F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    rows = rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.translate("body", " \t\n\x0b\f\r", "")).cast("long"),
            "n_symbols": (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.when(F.size("words") < 3, no_longs).otherwise(
                F.transform(
                    F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
                )
            ),
        }
    )
    # Sorting each window's hash with its place brings equal windows together.
    rows = rows.withColumn(
        "ordered",
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), no_pairs).otherwise(
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        ),
    )
    rows = rows.withColumn(
        "starts",
        F.sort_array(
            F.filter(
                F.transform(
                    "ordered",
                    lambda x, i: F.when(
                        (x["h"] == F.get("ordered", i - 1)["h"]) | (x["h"] == F.get("ordered", i + 1)["h"]), x["at"]
                    ),
                ),
                lambda at: at.isNotNull(),
            )
        ),
    )
    # Each repeated window adds its words up to the next one's start, three at most.
    rows = rows.withColumn(
        "n_repeat_words",
        F.aggregate(
            F.transform("starts", lambda at, i: F.least(F.lit(3), F.get("starts", i + 1) - at)),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("body", "words", "lines", "windows", "ordered", "starts")


def host_verdicts(counts: DataFrame) -> DataFrame:
    """Per host, the share of documents that fail any rule, shrunk by a beta prior fitted to all hosts.

    The prior has the hosts' mean rate and, by the method of moments, the
    weight that their spread implies beyond the chance spread of hosts with few
    documents: where hosts hardly differ, a few failures say little about one
    of them. A host is rejected when its shrunk rate is surely above the limit,
    so a single document never speaks for its host.
    """
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    fails = (
        F.col("base_failed")
        | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
        | ~mean_length.between(*WORD_LENGTHS)
    )
    hosts = counts.groupBy("host").agg(F.count("*").alias("n"), F.count_if(fails).alias("failed"))
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n")).alias("chance"))
    low, high = PRIOR_WEIGHTS
    # Of the largest possible spread, ``chance`` is due to small hosts even where all are alike.
    share = F.try_divide(F.col("var"), F.col("mean") * (1 - F.col("mean")))
    real = F.try_divide(share - F.col("chance"), 1 - F.col("chance"))
    weight = F.when(real > 0, 1 / real - 1).otherwise(high)
    prior = spread.select("mean", F.greatest(F.lit(low), F.least(F.lit(high), weight)).alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    deviation = F.sqrt(shrunk * (1 - shrunk) / (F.col("n") + F.col("weight") + 1))
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select(
        F.col("host").alias("judged_host"),
        shrunk.alias("host_fail_rate"),
        (shrunk - SURENESS * deviation > MAX_HOST_FAIL_RATE).alias("host_rejected"),
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, own failure and final verdict of every document.

    Null texts count as empty and fail; documents without a source form one
    host. Repeated rows are judged and returned each. Only ``doc_id``,
    ``text`` and ``source`` are read, so other columns cannot clash.
    """
    counts = stored(document_counts(docs), "document-counts")
    hosts = host_verdicts(counts)
    return counts.join(hosts, counts["host"].eqNullSafe(hosts["judged_host"]), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
        "host",
        "host_fail_rate",
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return quality_verdicts(read_table(spark, folder, "documents"))
