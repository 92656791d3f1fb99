"""Byte-level BPE encoding and decoding from a file of token ranks.

Most pre-tokens of running text are tokens themselves. A minimal perfect hash
over the vocabulary finds those in one probe; the others are merged pair by
pair, with a heap over their linked bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts split into pre-tokens, which are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a process remembers, and the longest that it remembers.
REMEMBERED, REMEMBERED_CHARS = 1 << 18, 64


class PerfectHash:
    """A minimal perfect hash: n keys in n slots, one probe a lookup.

    Keys fall into small buckets, and each bucket, the fullest first, gets the
    first seed that sends all of its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.seeds = [0] * max(1, n // 4)
        self.slots: list[bytes | None] = [None] * n
        buckets: dict[int, list[tuple[int, int, bytes]]] = {}
        for key in keys:
            bucket, start, step = self._place(key)
            buckets.setdefault(bucket, []).append((start, step, key))
        free = n
        for bucket, held in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(held) == 1:  # a lone key takes a free slot, named by a negative seed
                while self.slots[free - 1] is not None:
                    free -= 1
                self.slots[free - 1], self.seeds[bucket] = held[0][2], -free
                continue
            seed = 0
            while True:
                places = {(start + seed * step) % n for start, step, _ in held}
                if len(places) == len(held) and all(self.slots[p] is None for p in places):
                    break
                seed += 1
            for start, step, key in held:
                self.slots[(start + seed * step) % n] = key
            self.seeds[bucket] = seed

    def _place(self, key: bytes) -> tuple[int, int, int]:
        h = int.from_bytes(hashlib.blake2b(key, digest_size=16).digest(), "little")
        return h % len(self.seeds), (h >> 32) & 0xFFFFFFFF, (h >> 64) | 1

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 if it is not among the keys."""
        bucket, start, step = self._place(key)
        seed = self.seeds[bucket]
        slot = -seed - 1 if seed < 0 else (start + seed * step) % len(self.slots)
        return slot if self.slots[slot] == key else -1


class BytePairEncoder:
    """Encodes texts as token ids and decodes them; ``ranks`` are lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.split = split
        self.whole = PerfectHash(list(self.ranks))
        self.ids = [self.ranks[token] for token in self.whole.slots]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_find_all", "_remember", "_tokens")}

    def ready(self) -> BytePairEncoder:
        """Prepare what a process keeps for itself."""
        if not hasattr(self, "_find_all"):
            self._find_all = regex.compile(self.split).findall
            self._remember = lru_cache(REMEMBERED)(self.encode_piece)
            self._tokens = [b""] * (max(self.ranks.values()) + 1)
            for token, rank in self.ranks.items():
                self._tokens[rank] = token
        return self

    def encode(self, text: str) -> array:
        pieces = self._find_all(text)
        ids = (self._remember(x) if len(x) <= REMEMBERED_CHARS else self.encode_piece(x) for x in pieces)
        return array("I", chain.from_iterable(ids))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        word = piece.encode()
        slot = self.whole.find(word)
        return (self.ids[slot],) if slot >= 0 else self.merge(word)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Join the adjacent parts of the lowest rank, the leftmost first, until none can be joined."""
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        rank_at = [ranks.get(word[i : i + 2], -1) for i in range(n - 1)] + [-1]
        heap = [(rank, i) for i, rank in enumerate(rank_at) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at[i] != rank:
                continue  # one of the two parts has been joined since
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            rank_at[gone] = -1
            rank_at[i] = ranks.get(word[i : after[end]], -1) if end < n else -1
            if rank_at[i] >= 0:
                heapq.heappush(heap, (rank_at[i], i))
            left = before[i]
            if left >= 0:
                rank_at[left] = ranks.get(word[left:end], -1)
                if rank_at[left] >= 0:
                    heapq.heappush(heap, (rank_at[left], left))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i : after[i]]])
            i = after[i]
        return tuple(out)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def load_encoder(folder: str | None = None, file: str = RANKS_FILE) -> BytePairEncoder:
    """The encoder of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return BytePairEncoder(lines.read())


def encoded(bpe: BytePairEncoder, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, body) as (doc_id, n_tokens, ids), a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            ids = [bpe.encode((x.as_py() or b"").decode("utf-8", "replace")) for x in part.column("body")]
            n = pa.array([len(x) for x in ids], pa.int64())
            packed = pa.array([np.asarray(x, dtype="<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n, packed], ["doc_id", "n_tokens", "ids"])


def with_decoded(bpe: BytePairEncoder, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``decoded``, the bytes that their ``ids`` stand for."""
    for batch in batches:
        texts = [bpe.decode(np.frombuffer(x.as_py(), dtype="<u4").tolist()) for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def encode_documents(docs: DataFrame, encoder: BytePairEncoder, decode: bool = False) -> DataFrame:
    """Per document its number of tokens and their ids, as little-endian unsigned 32-bit integers.

    With ``decode`` the bytes that the ids stand for follow, from the same pass
    over the texts. Null and empty texts have no tokens. Rows are encoded and
    returned each. Only ``doc_id`` and ``text`` are read, so other columns
    cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)  # as large as the vocabulary

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value.ready()
        rows = encoded(bpe, batches)
        return with_decoded(bpe, rows) if decode else rows

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids binary"
    return rows.mapInArrow(code, f"{schema}, decoded binary" if decode else schema)


def token_digests(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return encode_documents(docs, encoder, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(read_table(spark, folder, "documents"), load_encoder())
