"""Token ids in a compact table of independently coded blocks.

An entropy coder writes each id with the probability that three adaptive
models give it: what followed the last two ids before, what followed the last
id, and how often each id occurs. The first two name one id each; how far they
are trusted depends on how often both were right in the same state. Models
start anew in every block, and a checksum guards it.

A block is cut into lanes that are coded in step, one id of each at a time, so
numpy works on many ids at once. All lanes share the block's models.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import read_table, scratch_path, with_total_before

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Ids in a block at most.
BLOCK_IDS = 1 << 21
#: Lanes of a block at most; a small block has fewer, of so many ids at least.
LANES, LEAST_LANE_IDS = 2048, 64
#: A frame is closed once it has so many ids; a longer document makes a longer frame.
FRAME_IDS = 1 << 22
#: Texts are encoded together up to about so many bytes.
TEXT_BYTES = 1 << 23
#: Ids must be below 2 to this power.
ID_BITS = 20
#: Pairs of ids that order 2 tells apart, as a power of two.
SLOT_BITS = 18
#: Pre-tokens whose ids a process remembers, twice over at most, and the longest that it remembers.
REMEMBERED, REMEMBERED_CHARS = 700_000, 64
#: Pre-tokens that the library gets at once.
NEW_WORDS = 5_000

#: The three models share an id's probability in 64 parts; order 0 divides its parts among all ids, 16 steps or more for each on average.
PART_BITS, STEP_BITS = 6, 4
PARTS = 1 << PART_BITS
#: How far the id in a slot is trusted next, by its trust (0 to 3) and, from the fifth on, if it was right.
NEXT_TRUST = np.array([0, 0, 0, 0, 1, 2, 3, 3])


class Models:
    """The models of a block, and the ids that its lanes have had so far.

    An event is the state of orders 2 and 1, one of 32, plus 0 if order 2 named
    the id, 32 if only order 1 did, and 64 if order 0 coded it.
    """

    def __init__(self, id_bits: int, steps: int, lanes: int):
        self.ids, self.events = np.zeros((2, steps, lanes), dtype=np.int64)
        self.order0_bits = id_bits + STEP_BITS
        self.bits = self.order0_bits + PART_BITS
        self.tables = [np.zeros(1 << bits, dtype=np.int64) for bits in (SLOT_BITS, id_bits)]  # id * 4 + trust
        self.counts = np.ones(1 << id_bits, dtype=np.int64)
        self.seen = np.tile([[1], [1], [2]], (1, 32))
        self.last = self.older = np.zeros(lanes, dtype=np.int64)
        self.learnt = self.due = 0

    def weigh(self, step: int) -> None:
        """Set all probabilities by what was coded before ``step``; each time, half as much again has been."""
        ids, events = self.ids[self.learnt : step].ravel(), self.events[self.learnt : step].ravel()
        self.counts += 32 * np.bincount(ids[np.flatnonzero(events >= 64)], minlength=len(self.counts))
        self.seen += np.bincount(events, minlength=96).reshape(3, 32)
        room = 1 << self.order0_bits
        self.width = 1 + self.counts * (room - len(self.counts)) // self.counts.sum()
        self.width[self.counts.argmax()] += room - self.width.sum()
        self.start = np.cumsum(self.width) - self.width
        self.id_at = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.width)
        total = self.seen.sum(axis=0)
        two = np.clip(self.seen[0] * PARTS // total, 1, PARTS - 2)
        one = np.clip(self.seen[1] * PARTS // total, 1, PARTS - 1 - two)
        one[16:] = 0  # there, both name the same id
        rest, none = PARTS - two - one, np.zeros(32, dtype=np.int64)
        self.end2, self.end1, self.share = two << self.order0_bits, (two + one) << self.order0_bits, 1 / rest
        self.base = np.concatenate([none, self.end2, self.end1])
        self.fixed = np.concatenate([self.end2, one << self.order0_bits, none])
        self.times = np.concatenate([none, none, rest])
        self.learnt, self.due = step, step + 1 + step // 2

    def place(self, ids: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of the whole range start, and how wide they are."""
        times = self.times[events]
        return self.base[events] + times * self.start[ids], self.fixed[events] + times * self.width[ids]

    def predict(self) -> None:
        """Set the ids that orders 2 and 1 expect in each lane, and their state."""
        self.at = (self.last * 40503 + self.older) & ((1 << SLOT_BITS) - 1), self.last
        held2, held1 = self.tables[0][self.at[0]], self.tables[1][self.at[1]]
        self.guess, self.trust = (held2 >> 2, held1 >> 2), (held2 & 3, held1 & 3)
        self.state = self.trust[0] * 4 + self.trust[1] + (self.guess[0] == self.guess[1]) * 16

    def learn(self, now: np.ndarray, hits: tuple[np.ndarray, np.ndarray]) -> None:
        """Take in the lanes' ids; ``hits`` tell where orders 2 and 1 had named them."""
        new = now << 2
        for table, at, hit, trust in zip(self.tables, self.at, hits, self.trust):
            table[at] = new + NEXT_TRUST[trust + hit * 4]
        self.last, self.older = now, self.last


def steps_and_lanes(total: int) -> tuple[int, int]:
    """How a block of so many ids is cut; the last lanes are filled up with zeros."""
    lanes = min(LANES, -(-total // LEAST_LANE_IDS))
    return -(-total // lanes), lanes


def encode_block(ids: np.ndarray) -> bytes:
    """The coder's last state in each lane, then its words in the order in which decoding takes them."""
    steps, lanes = steps_and_lanes(len(ids))
    id_bits = max(1, int(ids.max()).bit_length())
    models, padded = Models(id_bits, steps, lanes), np.zeros(steps * lanes, dtype=np.int64)
    padded[: len(ids)] = ids
    models.ids[:] = padded.reshape(lanes, steps).T
    starts, widths = np.empty((2, steps, lanes), dtype=np.int32)
    for step, now in enumerate(models.ids):
        if step == models.due:
            models.weigh(step)
        models.predict()
        hits = now == models.guess[0], now == models.guess[1]
        event = models.events[step] = models.state + 64 - 32 * (hits[0] | hits[1]) - 32 * hits[0]
        starts[step], widths[step] = models.place(now, event)
        models.learn(now, hits)

    # Asymmetric numeral systems: what is coded last is decoded first, so this goes backwards.
    state, words = np.full(lanes, 1 << 31, dtype=np.int64), []
    for start, width in zip(starts[::-1], widths[::-1]):
        full = np.flatnonzero((state >> (63 - models.bits)) >= width)
        out = state[full]
        words.append(out.astype("<u4").tobytes())  # the lower half
        state[full] = out >> 32
        state += state // width * ((1 << models.bits) - width.astype(np.int64)) + start
    return b"".join([np.append(state, id_bits).astype("<i8").tobytes(), *reversed(words)])


def decode_block(payload: bytes, total: int) -> np.ndarray:
    steps, lanes = steps_and_lanes(total)
    first = np.frombuffer(payload, dtype="<i8", count=lanes + 1)
    words, used = np.frombuffer(payload, dtype="<u4", offset=first.nbytes), 0
    state, models = first[:-1].astype(np.int64), Models(int(first[-1]), steps, lanes)
    named, lane = np.empty((3, lanes), dtype=np.int64), np.arange(lanes)
    for step in range(steps):
        if step == models.due:
            models.weigh(step)
        models.predict()
        aim, end1 = state & ((1 << models.bits) - 1), models.end1[models.state]
        order = (aim >= models.end2[models.state]) + (aim >= end1).astype(np.int64)
        named[:2] = models.guess
        # Adding a half keeps the quotient from its neighbours; where order 0 is not meant, any id will do.
        named[2] = models.id_at.take(((aim - end1 + 0.5) * models.share[models.state]).astype(np.int64), mode="clip")
        now = models.ids[step] = named.ravel()[order * lanes + lane]
        event = models.events[step] = order * 32 + models.state
        start, width = models.place(now, event)
        state = (state >> models.bits) * width + aim - start
        short = np.flatnonzero(state < 1 << 31)
        state[short] = (state[short] << 32) | words[used : used + len(short)]
        used += len(short)
        models.learn(now, (now == models.guess[0], now == models.guess[1]))
    return np.ascontiguousarray(models.ids.T).reshape(-1)[:total].astype("<u4")


def encode_blocks(ids: np.ndarray) -> list[tuple[bytes, int]]:
    """(payload, checksum) of each block of a frame."""
    if len(ids) and int(ids.max()) >> ID_BITS:
        raise ValueError(f"ids must be below {1 << ID_BITS}")
    parts = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    return [(encode_block(part), zlib.crc32(part.astype("<u4"))) for part in parts]


def decode_blocks(payloads: list[bytes], checksums: list[int], total: int) -> np.ndarray:
    """The ``total`` ids of a frame's blocks; a block that does not match its checksum is an error."""
    ids = np.empty(total, dtype="<u4")
    for i, (payload, checksum) in enumerate(zip(payloads, checksums)):
        part = ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]
        part[:] = decode_block(payload, len(part))
        if zlib.crc32(part) != checksum:
            raise ValueError(f"block {i} does not match its checksum")
    return ids


LETTER, NUMBER, SPACE = 1, 2, 3
#: What is split from the letters after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def kinds_of_chars() -> np.ndarray:
    """Letter, number, white space or, as 0, anything else, for each code point."""
    kinds, chars = np.zeros(sys.maxunicode + 1, dtype=np.uint8), "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, chars):
            kinds[run.start() : run.end()] = kind
    return kinds


def pre_token_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts start that follow each other in ``chars``, as `byte_bpe.SPLIT` finds them."""
    n, pad = len(chars), len(max(ENDINGS, key=len)) + 1
    first = np.zeros(n + pad, dtype=bool)
    first[text_starts] = first[n:] = True
    kinds, starts = kinds_of_chars()[chars], first.copy()
    starts[1:n] |= kinds[1:] != kinds[:-1]
    # The last white space before other characters stands apart from the rest; a blank joins what follows.
    last = np.flatnonzero((kinds == SPACE) & starts[1 : n + 1] & ~first[1 : n + 1])
    starts[last] = True
    starts[last[chars[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((chars == ord("'")) & starts[:n])
    for ending in ENDINGS:
        at = quotes
        for k, letter in enumerate(ending, 1):
            at = at[~first[at + k]]
            at = at[chars[at + k] == ord(letter)]
        starts[at + 1] = False
        starts[at + 1 + len(ending)] = True
    return np.flatnonzero(starts[:n])


@lru_cache(maxsize=1)
def text_encoder(file: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes whole texts by a tokenizer file; the library sees each distinct pre-token once, while the process remembers it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)  # texts come split
    tokenizer.encode_special_tokens = True
    known: list[dict[str, bytes]] = [{}, {}]  # those met lately, and those met before

    def ids_of(words: list[str]) -> list[bytes]:
        lately, before = known
        ids = list(map(lately.get, words))
        missed = [i for i, found in enumerate(ids) if found is None]
        new = []
        for i in missed:
            ids[i] = before.get(words[i])
            if ids[i] is None:
                new.append(i)
        for at in range(0, len(new), NEW_WORDS):
            some = new[at : at + NEW_WORDS]
            coded = tokenizer.encode([words[i] for i in some], is_pretokenized=True, add_special_tokens=False)
            data = np.array(coded.ids, dtype=np.uint32).tobytes()
            ends = (np.bincount(coded.word_ids, minlength=len(some)).cumsum() * 4).tolist()
            for i, start, end in zip(some, [0, *ends], ends):
                ids[i] = data[start:end]
        lately.update((words[i], ids[i]) for i in missed if len(words[i]) <= REMEMBERED_CHARS)
        if len(lately) > REMEMBERED:
            known[:] = {}, lately
        return ids

    def encode(texts: list[str]) -> list[np.ndarray]:
        whole, ends = "".join(texts), np.cumsum([len(text) for text in texts])
        chars, data = np.frombuffer(whole.encode("utf-32-le"), dtype="<u4"), np.frombuffer(whole.encode(), dtype=np.uint8)
        starts = pre_token_starts(chars, np.append(0, ends[:-1]))
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80)[starts], len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        ids = ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes, pool = np.array([len(x) // 4 for x in ids], dtype=np.int64), np.frombuffer(b"".join(ids), dtype=np.uint32)
        word = words.indices.to_numpy()
        size = sizes[word]
        before = np.append(0, np.cumsum(size))
        flat = pool[np.arange(before[-1]) + np.repeat((np.cumsum(sizes) - sizes)[word] - before[:-1], size)]
        cuts = before[np.searchsorted(starts, ends)]
        return np.split(np.insert(flat, cuts, END_ID), cuts[:-1] + np.arange(1, len(cuts)))

    return encode


FRAME = "frame bigint, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, blocks array<binary>, checksums array<bigint>"


def write_ids(docs: DataFrame, path: str, file: str | None = None) -> None:
    """Encode all texts and write their ids, in ascending ``doc_id`` order, as a table of frames.

    A frame holds whole documents, each closed by ``END_ID``. ``file`` is the
    tokenizer's file, by default the one in the folder that TOKENIZER_DIR
    names. Null texts are empty. Rows with equal ids follow each other. Only
    ``doc_id`` and ``text`` are read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        ids, docs_in, held, frame = [], [], 0, 0

        def close(part: int) -> pa.RecordBatch:
            blocks = encode_blocks(np.concatenate(ids))
            row = {
                "frame": (part << 32) + frame,
                "doc_ids": docs_in,
                "sizes": [len(x) for x in ids],
                "n_ids": held,
                "blocks": [x[0] for x in blocks],
                "checksums": [x[1] for x in blocks],
            }
            many = pa.list_(pa.int64())
            kinds = [pa.int64(), many, many, pa.int64(), pa.list_(pa.binary()), many]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else 0
            size = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = (np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1).tolist()
            for start, end in pairwise([0, *cuts, len(batch)]):
                some = batch.slice(start, end - start)
                texts = [(x.as_py() or b"").decode("utf-8", "replace") for x in some.column("text")]
                for doc, new in zip(some.column("doc_id").to_pylist(), encode(texts)):
                    ids.append(new), docs_in.append(doc)
                    held += len(new)
                    if held >= FRAME_IDS:
                        yield close(part)
                        ids, docs_in, held, frame = [], [], 0, frame + 1
        if ids:
            yield close(part)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id().cast("long"))
    rows.mapInArrow(write, FRAME).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a table that `write_ids` wrote; ``start`` counts the ids before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_blocks(row["blocks"], row["checksums"], row["n_ids"])
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                for at in range(0, len(ends), 1000):
                    own = [ids[a:b].tobytes() for a, b in zip(starts[at : at + 1000], ends[at : at + 1000])]
                    frame = pa.array([row["frame"]] * len(own), pa.int64())
                    columns = [frame, pa.array(row["doc_ids"][at : at + 1000], pa.int64()), pa.array(starts[at : at + 1000], pa.int64())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(own, pa.binary())], ["in_frame", "doc_id", "inside", "ids"])

    frames = spark.read.schema(FRAME).parquet(path)
    before = with_total_before(frames.select("frame", "n_ids"), F.col("frame"), F.col("n_ids"), "before").select("frame", "before")
    # Frames are large rows: each gets read by itself, whatever the size of the files.
    rows = frames.repartition("frame").mapInArrow(read, "in_frame bigint, doc_id bigint, inside bigint, ids binary")
    return rows.join(before, F.col("in_frame") == F.col("frame")).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "ids"
    )


def coded_ids_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "token-ids")
    write_ids(read_table(spark, folder, "documents"), path)
    return read_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
