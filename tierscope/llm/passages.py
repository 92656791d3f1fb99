"""Repeated passages: bytes that an earlier document has already said.

A string of ``LENGTH`` bytes counts as repeated when it also starts in a
document with a smaller id. Every such string has an anchor, the smallest hash
among its short substrings, so equal strings have equal anchors. Anchors that
one document alone has can hold no repeat and are dropped; strings around the
others meet by anchor, where a run-length index finds the smallest document of
each. Where very many strings have one anchor, as at the edges of a phrase that
most documents share, each string of ``LENGTH`` bytes is its own anchor instead.

Documents travel in chunks of compressed text, and hashes and places in packed
arrays, so that a row is a chunk's share and not a single string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.run_index import RunLengthIndex
from tierscope.llm.tables import read_table, stored
from tierscope.llm.words import mixed, pieces, row_groups

LENGTH = 50
#: Bytes of the substrings whose hashes choose anchors, a multiple of 8.
GRAM = 32
CHUNK_BYTES = 1 << 22
#: Text whose anchors, and whose strings, meet in one group.
ANCHOR_GROUP_BYTES, STRING_GROUP_BYTES = 1 << 26, 1 << 23
#: Starts in one string; longer stretches around one anchor are cut.
MOST_STARTS = 64
#: Different stretches around one anchor from which on their strings no longer meet in one group.
CROWD = 1 << 15

CHUNK = "chunk bigint, doc_ids binary, sizes binary, text binary"


def _packed(x: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(x, dtype=kind).tobytes()


def _squeezed(x: np.ndarray) -> bytes:
    """Whole numbers as compressed differences of neighbours."""
    return zstandard.compress(_packed(np.diff(x, prepend=0), "<i8"), 1)


def _restored(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), dtype="<i8"))


def _short(anchors: np.ndarray) -> np.ndarray:
    """Half of each anchor's bits: enough to sort out most strings, while the few taken for shared get compared like all others."""
    return (anchors >> np.uint64(32)).astype(np.uint32)


def _among(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``x`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(x), dtype=bool)
    return known[np.minimum(np.searchsorted(known, x), len(known) - 1)] == x


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data if len(data) > 7 else bytes(8), strides=(1,))


def _hashed(eight: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the whole strings of ``LENGTH`` bytes at ``places``."""
    out = eight[places]
    for ahead in (*range(8, LENGTH - 8, 8), LENGTH - 8):
        out = out * np.uint64(0x9E3779B97F4A7C15) + eight[places + ahead]
    return mixed(out)


def in_chunks(docs: DataFrame) -> DataFrame:
    """Documents gathered into rows of about ``CHUNK_BYTES`` of text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, n = [], [], 0, 0

        def close() -> pa.RecordBatch:
            row = [(part << 32) + n, _packed(ids, "<i8"), _packed([len(x) for x in texts], "<i8"), zstandard.compress(b"".join(texts), 3)]
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["chunk", "doc_ids", "sizes", "text"])

        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc), texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= CHUNK_BYTES:
                    yield close()
                    ids, texts, held, n = [], [], 0, n + 1
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(gather, CHUNK)


class Chunk:
    """A chunk's documents, and the anchor of every string in them."""

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.doc_ids = np.frombuffer(row["doc_ids"], dtype="<i8")
        self.ends = np.cumsum(np.frombuffer(row["sizes"], dtype="<i8"))
        self.offsets = np.concatenate([[0], self.ends])
        self.text = zstandard.decompress(row["text"]) if self.ends[-1] else b""

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, document, first start, starts) of each stretch of strings with one anchor."""
        array = pa.Array.from_buffers(
            pa.large_binary(), len(self.doc_ids), [None, pa.py_buffer(self.offsets.astype("<i8")), pa.py_buffer(self.text)]
        )
        found = []
        for row, data, offsets in pieces(array):
            starts = len(data) - LENGTH + 1
            if starts <= 0:
                continue
            eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
            grams = len(data) - GRAM + 1
            least = eight[:grams]
            for ahead in range(8, GRAM, 8):
                least = least * np.uint64(0x9E3779B97F4A7C15) + eight[ahead : ahead + grams]
            least = mixed(least)
            width = 1
            while 2 * width <= LENGTH - GRAM + 1:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:starts], least[LENGTH - GRAM + 1 - width :][:starts])
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
            fits = np.arange(starts) + LENGTH <= offsets[1:][owner]
            change = np.ones(starts, dtype=bool)
            change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(change & fits)
            stop = np.minimum(np.append(np.flatnonzero(change), starts)[np.searchsorted(np.flatnonzero(change), first) + 1], offsets[1:][owner[first]] - LENGTH + 1)
            found.append((least[first], owner[first] + row, first + self.offsets[row], stop - first))
        if not found:
            return np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 3
        return tuple(np.concatenate(x) for x in zip(*found))


def _table(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in columns.values()], list(columns))


def shared_anchors(chunks: DataFrame, groups: int) -> DataFrame:
    """(chunk, anchors, crowded): those of a chunk's anchors that two or more documents have, and which have a crowd of strings.

    Anchors are told apart by half of their bits here, and meet by the same
    half, so that all chunks agree on which are crowded.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                anchor, doc, start, count = chunk.stretches()
                order = np.lexsort((doc, anchor))
                anchor, doc, start, count = anchor[order], doc[order], start[order], count[order]
                new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
                last = np.append(new[1:], len(anchor)) - 1
                # Twice the number of different stretches around each anchor, and one more if two documents have it.
                of = np.repeat(np.arange(len(new)), last - new + 1)
                some, eight = np.flatnonzero((last > new)[of]), _eights(chunk.text)
                ends = mixed(_hashed(eight, start[some]) + _hashed(eight, start[some] + count[some] - 1) * np.uint64(3) + of[some].astype(np.uint64))
                differ = np.bincount(of[some][np.unique(ends, return_index=True)[1]], minlength=len(new))
                several = (2 * np.clip(differ, 1, (1 << 15) - 1) + (doc[new] != doc[last])).astype(np.uint16)
                anchor = _short(anchor[new])
                group = (anchor % np.uint32(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                sets = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
                yield _table(
                    {
                        "group": ([group[x[0]] for x in sets], pa.int64()),
                        "chunk": ([row["chunk"]] * len(sets), pa.int64()),
                        "anchors": ([_packed(anchor[x], "<u4") for x in sets], pa.binary()),
                        "several": ([_packed(several[x], "<u2") for x in sets], pa.binary()),
                    }
                )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            anchors = [np.frombuffer(x.as_py(), dtype="<u4") for x in rows.column("anchors")]
            several = np.concatenate([np.frombuffer(x.as_py(), dtype="<u2") for x in rows.column("several")])
            every = np.concatenate(anchors)
            values, counts = np.unique(every, return_counts=True)
            shared = np.union1d(values[counts > 1], every[several % 2 == 1])
            own = [_packed(x[_among(x, shared)], "<u4") for x in anchors]
            # Only anchors with a second stretch somewhere can be crowded, or those of very many chunks.
            extra = np.flatnonzero(several > 3)
            more = np.bincount(np.searchsorted(values, every[extra]), weights=several[extra] // 2 - 1, minlength=len(values))
            crowded = values[counts + more >= CROWD]
            crowds = [_packed(x[_among(x, crowded)], "<u4") for x in anchors]
            columns = {"in_chunk": (rows.column("chunk").to_pylist(), pa.int64()), "anchors": (own, pa.binary())}
            yield _table(columns | {"crowded": (crowds, pa.binary())})

    sent = chunks.mapInArrow(send, "group bigint, chunk bigint, anchors binary, several binary")
    return sent.repartition("group").sortWithinPartitions("group").mapInArrow(choose, "in_chunk bigint, anchors binary, crowded binary")


STRINGS = "group bigint, chunk bigint, strings binary, lengths binary, anchors binary, which binary, docs binary, places binary"


def meeting_strings(chunks: DataFrame, anchors: DataFrame, groups: int) -> DataFrame:
    """The strings around shared anchors, with the group in which equal ones meet."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                anchor, doc, start, count = chunk.stretches()
                shared = np.sort(np.frombuffer(b"".join(row["shared"] or []), dtype="<u4"))
                on = np.flatnonzero(_among(_short(anchor), shared))
                cuts = -(-count[on] // MOST_STARTS)
                part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                on = np.repeat(on, cuts)
                start = start[on] + part * MOST_STARTS
                count = np.minimum(count[on] - part * MOST_STARTS, MOST_STARTS)
                anchor, doc = anchor[on], chunk.doc_ids[doc[on]]
                crowd = _among(_short(anchor), np.sort(np.frombuffer(b"".join(row["crowded"] or []), dtype="<u4")))
                if crowd.any():
                    single, n = np.flatnonzero(crowd), count[crowd]
                    places = np.repeat(start[single], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    anchor = np.concatenate([anchor[~crowd], _hashed(_eights(chunk.text), places)])
                    doc = np.concatenate([doc[~crowd], np.repeat(doc[single], n)])
                    start, count = np.concatenate([start[~crowd], places]), np.concatenate([count[~crowd], np.ones_like(places)])
                group = (mixed(anchor) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                    known: dict[bytes, int] = {}
                    which = [
                        known.setdefault(chunk.text[a : a + n + LENGTH - 1], len(known)) for a, n in zip(start[own].tolist(), count[own].tolist())
                    ]
                    firsts = np.unique(which, return_index=True)[1]
                    yield _table(
                        {
                            "group": ([group[own[0]]], pa.int64()),
                            "chunk": ([chunk.number], pa.int64()),
                            "strings": ([zstandard.compress(b"".join(known), 1)], pa.binary()),
                            "lengths": ([_squeezed([len(x) for x in known])], pa.binary()),
                            "anchors": ([_packed(_short(anchor[own][firsts]), "<u4")], pa.binary()),
                            "which": ([_squeezed(which)], pa.binary()),
                            "docs": ([_squeezed(doc[own])], pa.binary()),
                            "places": ([_squeezed(start[own])], pa.binary()),
                        }
                    )

    lists = anchors.groupBy("in_chunk").agg(F.collect_list("anchors").alias("shared"), F.collect_list("crowded").alias("crowded"))
    return chunks.join(lists, F.col("chunk") == F.col("in_chunk")).drop("in_chunk").mapInArrow(send, STRINGS)


def repeated_starts(strings: DataFrame) -> DataFrame:
    """(chunk, starts, stops): stretches of starts whose strings a smaller document has too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            rows = rows.to_pylist()
            known: dict[bytes, int] = {}
            which, docs = [], [_restored(r["docs"]) for r in rows]
            anchors: list[int] = []
            for r in rows:
                text, ends = zstandard.decompress(r["strings"]), np.cumsum(_restored(r["lengths"])).tolist()
                own = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip([0, *ends], ends)], dtype=np.int64)
                of_string = np.frombuffer(r["anchors"], dtype="<u4")
                anchors += of_string[own >= len(anchors)].tolist()
                which.append(own[_restored(r["which"])])
            strings = list(known)
            least = np.full(len(strings), np.iinfo(np.int64).max)
            np.minimum.at(least, np.concatenate(which), np.concatenate(docs))
            # A string that is alone with its anchor can share its parts with no other string.
            _, inverse, counts = np.unique(np.array(anchors), return_inverse=True, return_counts=True)
            starts = [None] * len(strings)
            several = np.flatnonzero(counts[inverse] > 1)
            if len(several):
                some = [strings[i] for i in several]
                for i, owners in zip(several, RunLengthIndex(some, least[several], LENGTH).matches(some)):
                    starts[i] = owners[: len(strings[i]) - LENGTH + 1]
            sizes = np.array([len(x) - LENGTH + 1 for x in strings])
            flat = np.concatenate([np.full(n, d) if s is None else s for s, n, d in zip(starts, sizes, least)])
            firsts = np.cumsum(sizes) - sizes
            for r, own, doc in zip(rows, which, docs):
                place, n = _restored(r["places"]), sizes[own]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                earlier = flat[np.repeat(firsts[own], n) + step] < np.repeat(doc, n)
                at = np.unique((np.repeat(place, n) + step)[earlier])
                new = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1])[: len(at)])
                stops = at[np.append(new[1:], len(at)) - 1] + 1 if len(at) else at
                yield _table(
                    {
                        "in_chunk": ([r["chunk"]], pa.int64()),
                        "starts": ([_packed(at[new], "<i8")], pa.binary()),
                        "stops": ([_packed(stops, "<i8")], pa.binary()),
                    }
                )

    met = strings.repartition("group").sortWithinPartitions("group")
    return met.mapInArrow(find, "in_chunk bigint, starts binary, stops binary")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a smaller document has in a string of ``LENGTH`` bytes.

    Strings are judged on the texts as given, as UTF-8 bytes, and never cross
    documents. ``kept`` may cut a character in two and is therefore binary.
    Null texts are empty, rows with equal ids never count against each other,
    and a null id counts as 0. Only ``doc_id`` and ``text`` are read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                edge = np.zeros(len(chunk.text) + 1, dtype=np.int32)
                for found in row["found"] or []:
                    np.add.at(edge, np.frombuffer(found["starts"], dtype="<i8"), 1)
                    np.add.at(edge, np.frombuffer(found["stops"], dtype="<i8") + LENGTH - 1, -1)
                gone, data = np.cumsum(edge[:-1]) > 0, np.frombuffer(chunk.text, dtype=np.uint8)
                out = []
                for doc, a, b in zip(chunk.doc_ids.tolist(), chunk.offsets[:-1], chunk.ends):
                    own = gone[a:b]
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    out.append((doc, int(b - a), int(own.sum()), spans, data[a:b][~own].tobytes()))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), "text")
    chunks = stored(in_chunks(docs), "text-chunks")
    size = chunks.agg(F.count("*")).first()[0] * CHUNK_BYTES
    anchors = stored(shared_anchors(chunks, size // ANCHOR_GROUP_BYTES + 1), "shared-anchors")
    found = stored(repeated_starts(meeting_strings(chunks, anchors, size // STRING_GROUP_BYTES + 1)), "repeated-starts")
    found = found.groupBy("in_chunk").agg(F.collect_list(F.struct("starts", "stops")).alias("found"))
    rows = chunks.join(found, F.col("chunk") == F.col("in_chunk"), "left").drop("in_chunk")
    return rows.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
