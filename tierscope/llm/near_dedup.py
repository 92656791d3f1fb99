"""Near duplicates: documents that share most of their word shingles.

MinHash bands bring likely pairs together. Inside a band's bucket, signatures
are compared a batch of values at a time, and a pair is dropped as soon as its
similarity is too unlikely to reach the threshold. What survives is confirmed
on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.components import components
from tierscope.llm.tables import read_table, stored
from tierscope.llm.words import LOWER, WHITE_SPACE, pieces, row_groups, shingle_sets, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80

#: A pair at the threshold shares no band with a chance of (1 - 0.8 ** 4) ** 24, about 3 in a million.
BANDS = 24
BAND_VALUES = 4
VALUES = BANDS * BAND_VALUES
#: Signature values compared before each decision to go on with a pair.
BATCH = 16
#: A pair is dropped when its chance to reach the threshold falls below this.
MISS = 1e-5
#: Members of a bucket or cluster that meet in one step; larger ones are cut into parts.
PART = 1024

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


def least_matches(percent: int) -> list[int]:
    """After each batch, the fewest equal values with which a pair goes on.

    With a flat prior, similarity after m of n equal values follows
    Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    p, out = percent / 100, []
    for n in range(BATCH, VALUES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < MISS:
            m += 1
            tail += math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        out.append(m)
    return out


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in pieces(texts):
        hashes, firsts = word_hashes(LOWER[data], offsets, WHITE_SPACE)
        yield first, *shingle_sets(hashes, firsts, words)


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its number of distinct shingles, a 128-bit key of the set, and its MinHash signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signed = [], [], []
            for _, shingles, firsts in _sets(batch.column("text"), words):
                values = np.empty((len(firsts) - 1, VALUES), dtype=np.uint32)
                for k, factor in enumerate(_FACTORS):
                    # One more value, the largest, lets texts without shingles at the end have a place.
                    hashed = np.append(mix_high(shingles, factor), np.uint32(0xFFFFFFFF))
                    values[:, k] = np.minimum.reduceat(hashed, firsts[:-1])
                sizes.append(np.diff(firsts))
                for i, (start, stop) in enumerate(zip(firsts[:-1], firsts[1:])):
                    some = stop > start
                    keys.append(hashlib.blake2b(shingles[start:stop], digest_size=16).digest() if some else None)
                    signed.append(values[i].tobytes() if some else None)
            n = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(signed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    schema = "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, schema)


def mix_high(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
    return ((shingles * factor) >> np.uint64(32)).astype(np.uint32)


def likely_pairs(signed: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows whose signatures may reach the threshold, and how many values are equal."""
    firsts, seconds, equal = [], [], []
    for top in range(0, len(signed), 128):
        block = signed[top : top + 128]
        same = np.zeros((len(block), len(signed)), dtype=np.uint8)
        for k in range(BATCH):
            same += block[:, k, None] == signed[None, :, k]
        a, b = np.nonzero(same >= least[0])
        a, b = (a + top)[later := a + top < b], b[later]
        m = same[a - top, b].astype(np.int64)
        for step, bound in enumerate(least[1:], 1):
            columns = slice(step * BATCH, (step + 1) * BATCH)
            m += (signed[a, columns] == signed[b, columns]).sum(axis=1)
            a, b, m = a[on := m >= bound], b[on], m[on]
        firsts.append(a), seconds.append(b), equal.append(m)
    return np.concatenate(firsts), np.concatenate(seconds), np.concatenate(equal)


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows a and b; a label is its component's first row."""
    while len(a):
        # Only roots are hooked, so no earlier link is lost.
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        a, b = a[apart := labels[a] != labels[b]], b[apart]
    return labels


def _confirmed(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs reach the threshold on their full sets."""
    out = np.zeros(len(a), dtype=bool)
    order = np.argsort(a, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
        own = sets[a[rows[0]]]
        for at in range(0, len(rows), 256):
            part = rows[at : at + 256]
            others = [sets[x] for x in b[part]]
            sizes = np.array([len(x) for x in others])
            flat = np.concatenate(others)
            found = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
            both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
            out[part] = 100 * both >= percent * (len(own) + sizes - both)
    return out


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that span the components of each group of ``members``.

    Members have ``group``, ``rep`` and ``signature``; with ``shingles`` too,
    links are confirmed on the full sets, else they are likely ones.
    """
    least, exact = least_matches(percent), "shingles" in members.columns

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_a, found_b = [], []
        for rows in row_groups(batches):
            reps = rows.column("rep").to_numpy()
            signed = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint32).reshape(len(reps), VALUES)
            a, b, equal = likely_pairs(signed, least)
            labels = np.arange(len(reps))
            if exact and len(a):
                sets = [np.frombuffer(x, dtype=np.uint64) for x in rows.column("shingles").to_pylist()]
                # The likeliest pair of each row goes first: it mostly settles where the row belongs.
                order = np.argsort(-equal, kind="stable")
                a, b = a[order], b[order]
                for key in (a, b):
                    best = np.zeros(len(a), dtype=bool)
                    best[np.unique(key, return_index=True)[1]] = True
                    best &= labels[a] != labels[b]
                    good = np.flatnonzero(best)[_confirmed(sets, a[best], b[best], percent)]
                    labels = _join(labels, a[good], b[good])
                a, b = a[apart := labels[a] != labels[b]], b[apart]
                good = _confirmed(sets, a, b, percent)
                a, b = a[good], b[good]
            labels = _join(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            found_a.append(reps[linked]), found_b.append(reps[labels[linked]])
            if len(found_a) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (found_a, found_b)], ["a", "b"])
                found_a, found_b = [], []
        if found_a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (found_a, found_b)], ["a", "b"])

    columns = ["group", "rep", "signature", *["shingles"] * exact]
    return members.select(columns).repartition("group").sortWithinPartitions("group").mapInArrow(link, "a bigint, b bigint")


def _linked(rows: DataFrame, key: str, details: DataFrame, percent: int) -> DataFrame:
    """(node, root) of what links within the groups of ``key`` connect, for rows (key, rep).

    A key with more than ``PART`` rows is cut into parts in two ways, so that
    rows of a dense group are linked over a few steps without meeting pair by
    pair. Only rows that stay outside the key's largest component then meet
    all others, so no link between components is lost.
    """
    rows = rows.select(F.col(key).alias("of"), "rep")
    shared = rows.groupBy(F.col("of").alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(shared, "shared-keys")
    parts = F.ceil(F.col("n") / PART)
    cuts = F.array(*[F.pmod(F.xxhash64(F.lit(cut), "rep"), parts) + cut * parts for cut in range(2)])
    cuts = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(cuts)
    met = rows.join(shared, F.col("of") == F.col("key")).select("of", "rep", F.explode(cuts).alias("part"))
    members = met.select(F.xxhash64("of", "part").alias("group"), "rep")
    roots = components(_links(_with_details(members, details), percent))
    crowded = shared.where(F.col("n") > PART).select("key")
    if crowded.isEmpty():
        return roots
    crowd = rows.join(crowded, F.col("of") == F.col("key"), "left_semi")
    apart = stored(_apart(crowd, roots), "rows-apart")
    if apart.isEmpty():
        return roots
    found = _links(_with_details(apart, details), percent)
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))


def _with_details(members: DataFrame, details: DataFrame) -> DataFrame:
    return members.join(details, F.col("rep") == F.col("own_rep")).drop("own_rep")


def _apart(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """(group, rep) in which rows (of, rep) outside their key's largest component meet all rows of the key."""
    placed = rows.join(roots, F.col("rep") == F.col("node"), "left").select("of", "rep", F.coalesce("root", "rep").alias("root"))
    sizes = placed.groupBy(F.col("of").alias("key"), "root").agg(F.count("*").alias("m"))
    keys = sizes.groupBy("key").agg(F.max(F.struct("m", "root")).alias("top"), F.sum("m").alias("n")).where("n > top.m")
    outside, inside = F.ceil((F.col("n") - F.col("top.m")) / PART), F.ceil(F.col("top.m") / PART)
    is_outside = F.col("root") != F.col("top.root")
    place = F.xxhash64("rep")
    own = F.when(is_outside, F.pmod(place, outside)).otherwise(outside + F.pmod(place, inside))
    every = F.sequence(F.lit(0).cast("long"), outside + inside - 1)
    others = F.filter(every, lambda x: (x != F.col("own")) & (F.col("is_outside") | (x < F.col("outside"))))
    met = placed.join(keys, F.col("of") == F.col("key")).withColumns({"own": own, "is_outside": is_outside, "outside": outside})
    met = met.select("of", "rep", "own", F.explode(others).alias("other"))
    return met.select(F.xxhash64("of", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "rep")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Every document with the smallest id that it reaches over links of similar texts.

    Texts are compared as sets of ``words``-word shingles with A-Z in lower
    case. Documents with one and the same set are one member from the start.
    Likely pairs first give clusters; each cluster's full sets then meet once.

    Null texts and texts without words have no shingles and are linked with
    nothing. Rows with equal ids count as one document. Only ``doc_id`` and
    ``text`` are read, so other columns cannot clash.
    """
    signed = stored(signatures(docs, words), "signatures")
    classes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "signature"))).alias("least"))
    classes = stored(classes.where("least IS NOT NULL").select("set_key", F.col("least.doc_id").alias("rep"), "least.signature"), "distinct-sets")
    width = 4 * BAND_VALUES
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)])
    own = classes.select(F.col("rep").alias("own_rep"), "signature")
    clusters = _linked(classes.select(F.explode(keys).alias("band"), "rep"), "band", own, percent)
    clusters = clusters.select("root", F.col("node").alias("rep")).unionByName(
        clusters.select("root", F.col("root").alias("rep")).distinct()
    )
    clusters = stored(clusters, "clusters")
    full = stored(_full_sets(docs, clusters, words), "full-sets")
    own = own.join(full, F.col("own_rep") == F.col("doc_id")).select("own_rep", "signature", "shingles")
    roots = _linked(clusters, "root", own, percent)
    classes = classes.select(F.col("set_key").alias("class_key"), "rep").join(roots, F.col("rep") == F.col("node"), "left")
    classes = classes.select("class_key", F.coalesce("root", "rep").alias("root"))
    component = F.coalesce("root", "doc_id")
    return signed.join(classes, F.col("set_key") == F.col("class_key"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _full_sets(docs: DataFrame, clusters: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, firsts in _sets(batch.column("text"), words):
                own = [shingles[i:j].tobytes() for i, j in zip(firsts[:-1], firsts[1:])]
                ids = batch.column("doc_id").slice(first, len(own))
                yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.binary())], ["doc_id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.join(clusters.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi")
    return rows.dropDuplicates(["doc_id"]).mapInArrow(sets, "doc_id bigint, shingles binary")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
