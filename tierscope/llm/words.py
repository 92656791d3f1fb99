"""Words and their hashes for whole Arrow batches of texts, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at once; a longer text is one piece.
PIECE_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, offsets), each about ``PIECE_BYTES`` long; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray, heads: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and where each text's words start in them.

    ``gaps`` tells for each byte value whether it parts words; words never
    cross from one text into the next. For each length in ``heads`` follow the
    hashes of the words' first bytes, 0 for words that are no longer than that.
    """
    inside = np.concatenate([[False], ~gaps[data], [False]])
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[inner] |= inside[1:-1][inner]
    ends = inside[1:-1] & ~inside[2:]
    ends[inner - 1] |= inside[1:-1][inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # A word's hash is a difference of running sums, shifted back to the origin.
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _BASE_INVERSE, dtype=np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    hashes = [mixed((sums[ends] - sums[starts]) * back[starts]) for ends in (stops, *(np.minimum(stops, starts + n) for n in heads))]
    cut = [np.where(stops - starts > n, x, np.uint64(0)) for n, x in zip(heads, hashes[1:])]
    return hashes[0], np.searchsorted(starts, offsets), *cut


def shingle_sets(hashes: np.ndarray, firsts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted, and where each text's start.

    A text with fewer words has its whole sequence as one shingle; one
    without words has none.
    """
    counts = np.diff(firsts)
    size = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    texts = np.repeat(np.arange(len(counts)), size)
    starts = firsts[:-1][texts] + np.arange(len(texts)) - np.repeat(np.cumsum(size) - size, size)
    left = firsts[1:][texts] - starts
    shingles = np.zeros(len(texts), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    for k in range(words):
        word = np.where(left > k, padded[starts + k], np.uint64(k + 1))
        shingles = mixed(shingles * _BASE + word)
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    fresh = np.ones(len(texts), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    shingles, texts = shingles[fresh], texts[fresh]
    return shingles, np.searchsorted(texts, np.arange(len(counts) + 1))


def row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with one value of ``group`` at a time, from batches sorted by it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        group = rows.column("group").to_numpy()
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        for start, stop in zip([0, *cuts[:-1]], cuts):
            yield rows.slice(start, stop - start)
        held = rows.slice(cuts[-1]) if len(cuts) else rows
    if held is not None and len(held):
        yield held
