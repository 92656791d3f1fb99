"""Draw documents whose words and word pairs resemble those of a target corpus.

Line breaks part words, so a text's features are those of its lines plus one
word pair across each break. Many lines occur again and again: features are
found once for each distinct line and count as often as the line occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import read_table, stored, with_total_before

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Lines that are more than one in so many of all lines are joined apart; there are at most as many of them.
COMMON_SHARE = 10_000
#: Bytes of text whose words are held at once, unless one line is longer.
BLOCK_BYTES = 1 << 20

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_OR_BREAK = re.compile(rb"[0-9a-z\x80-\xff]+|\n")


def line_features(lines: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Each line's number of words and the buckets of its words and word pairs, as 16-bit integers."""
    tokens = WORD_OR_BREAK.findall(b"\n".join(lines).lower() + b"\n")
    n = len(tokens)
    words = np.fromiter(map(crc32, tokens), np.uint32, n)
    # A checksum goes on where that of the first word ended.
    pairs = np.fromiter(map(crc32, [b" " + x for x in tokens[1:]], words.tolist()), np.uint32, n - 1)
    is_word = np.fromiter((x != b"\n" for x in tokens), bool, n)
    breaks = np.flatnonzero(~is_word)
    both = np.stack([words, np.append(pairs, np.uint32(0))], axis=1) % BUCKETS
    there = np.stack([is_word, np.append(is_word[:-1] & is_word[1:], False)], axis=1)
    start = 0
    for stop in breaks.tolist():
        yield stop - start, both[start:stop][there[start:stop]].astype("<u2").tobytes()
        start = stop + 1


def pairs_across_lines(text: bytes) -> bytes:
    """The buckets of the word pairs that a line break parts, over lines without words too."""
    found, last = [], None
    for line in text.lower().split(b"\n") if b"\n" in text else []:
        first = WORD.search(line)
        if first is None:
            continue
        if last is not None:
            found.append(crc32(b" " + first[0], crc32(last)) % BUCKETS)
        last = WORD.search(line[::-1])[0][::-1]
    return np.array(found, dtype="<u2").tobytes()


def _blocks(lines: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for i, line in enumerate(lines):
        held.append(line.as_py())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def distinct_lines(texts: DataFrame) -> DataFrame:
    """Each distinct line of ``text`` that isn't empty: its key, copies, words and feature buckets."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    counted = lines.groupBy("line").agg(F.count("*").alias("copies"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in _blocks(batch.column("line")):
                words, buckets = zip(*line_features(held))
                rest = batch.slice(first, len(held)).select(["key", "copies"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(words, pa.int64()), pa.array(buckets, pa.binary())], ["key", "copies", "n_words", "buckets"]
                )

    keyed = counted.select(line_key(F.col("line")).alias("key"), "copies", F.col("line").cast("binary").alias("line"))
    return keyed.mapInArrow(read, "key struct<a:bigint,b:bigint>, copies bigint, n_words bigint, buckets binary")


def line_key(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def documents_by_line(docs: DataFrame) -> DataFrame:
    """Each row's own key, its ``doc_id``, the keys of its lines and the buckets of its pairs across lines."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            across = pa.array([pairs_across_lines(x.as_py() or b"") for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.select(["row", "doc_id", "keys"]).columns, across], ["row", "doc_id", "keys", "buckets"])

    keys = F.transform(F.filter(F.split("text", "\n"), lambda x: x != ""), line_key)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), keys.alias("keys"), F.col("text").cast("binary"))
    return rows.mapInArrow(read, "row bigint, doc_id bigint, keys array<struct<a:bigint,b:bigint>>, buckets binary")


def bucket_counts(lines: DataFrame, docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts: features of lines times their copies, and pairs across lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            held = [np.frombuffer(x.as_py(), dtype="<u2") for x in batch.column("buckets")]
            copies = np.repeat(batch.column("copies").to_numpy(), [len(x) for x in held])
            if len(copies):
                total += np.bincount(np.concatenate(held), weights=copies, minlength=BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    features = lines.select("copies", "buckets").unionByName(docs.select(F.lit(1).cast("long").alias("copies"), "buckets"))
    found = features.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, with one more of each."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def with_gain(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by their number and the sum of their gains."""
    kept = [x for x in rows.columns if x != "buckets"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_py(), dtype="<u2") for x in batch.column("buckets")]
            sums = pa.array([int(gains[x].sum()) for x in held], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array([len(x) for x in held], pa.int64()), sums], [*kept, "n", "gain"])

    schema = ", ".join(f"{x} {rows.schema[x].dataType.simpleString()}" for x in kept)
    return rows.mapInArrow(add, f"{schema}, n bigint, gain bigint")


def document_weights(docs: DataFrame, lines: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row its ``doc_id``, number of words and features, and the mean gain of its features, rounded down."""
    known = with_gain(lines, gains)
    total = lines.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") > total / COMMON_SHARE
    used = docs.select("row", F.explode("keys").alias("at"))
    figures = ["row", "n_words", "n", "gain"]
    common = F.broadcast(known.where(is_common))  # COMMON_SHARE rows at most
    often = used.join(common, F.col("at") == F.col("key")).select(*figures)
    seldom = used.join(common.select("key"), F.col("at") == F.col("key"), "left_anti")
    seldom = seldom.join(known.where(~is_common), F.col("at") == F.col("key")).select(*figures)
    across = with_gain(docs.select("row", "doc_id", "buckets"), gains).select("row", F.lit(0).cast("long").alias("n_words"), "n", "gain", "doc_id")
    parts = across.unionByName(often.unionByName(seldom), allowMissingColumns=True)
    summed = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), F.sum("n").alias("n_features"), F.sum("gain").alias("gain")
    )
    below = F.col("gain") - F.pmod("gain", F.greatest("n_features", F.lit(1)))
    weight = (below / F.greatest("n_features", F.lit(1))).cast("long")
    return summed.select("doc_id", "n_words", "n_features", weight.alias("weight"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Every document's weight and score, and the rank of those that are drawn.

    Features are runs of one or two words of ASCII letters, digits and other
    characters beyond ASCII, with A-Z in lower case, hashed to ``BUCKETS``.
    Noise fixed by ``seed`` and the id is added to the weight, so that the
    highest scores are a draw without replacement by importance. ``percent`` of
    the documents with ``MIN_WORDS`` words are drawn.

    Null and empty texts have no features and the weight 0. Each row is scored
    and may be drawn, also where ids repeat; a null id draws the noise of an
    empty one and comes last among ties. Empty tables are allowed on either
    side. Only ``doc_id`` and ``text`` are read.
    """
    lines, texts = stored(distinct_lines(docs), "distinct-lines"), stored(documents_by_line(docs), "lines-of-documents")
    aims = target.select(F.lit(0).alias("doc_id"), "text")
    wanted = bucket_counts(distinct_lines(aims), documents_by_line(aims))
    weights = document_weights(texts, lines, bucket_gains(bucket_counts(lines, texts), wanted))
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(share)))), "scored-documents")
    eligible = F.col("n_words") >= MIN_WORDS
    order = F.struct(-F.col("score"), F.col("doc_id").isNull(), "doc_id", "n_features")
    ranked = with_total_before(scored.where(eligible), order, F.lit(1), "before")
    drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("before") < drawn, F.col("before") + 1).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampling_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
