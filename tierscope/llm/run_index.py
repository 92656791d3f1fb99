"""A run-length index over short strings that says where long matches begin.

The strings' Burrows-Wheeler transform is kept as runs with the text positions
at both ends of each run. Queries stream through it from their last byte to
the first, all in step, and keep the longest match at every position.
"""

from __future__ import annotations

import numpy as np


class RunLengthIndex:
    """Index of ``strings``, each with an owner; long matches report the smallest owner.

    ``length`` is how long a match must be. Matches never reach from one string
    into the next.
    """

    def __init__(self, strings: list[bytes], owners: np.ndarray, length: int):
        self.length, n = length, len(strings)
        sizes = np.array([len(x) + 1 for x in strings], dtype=np.int64)
        ends = np.cumsum(sizes) - 1
        text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int64) + n
        text[ends] = np.arange(n)  # every string's end is a character of its own
        order = self._sorted(text, int(sizes.max()))
        before = text[order - 1]
        before[before < n] = n - 1  # in the transform, all ends look alike
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        tails = np.append(heads[1:], len(order)) - 1
        self.heads, self.chars = heads, before[heads] - n
        self.tails = tails
        self.first, self.last = order[heads], order[tails]  # text positions at the ends of runs
        # Where the rows of a run go when its character is put in front.
        lengths, by_char = tails - heads + 1, np.argsort(self.chars, kind="stable")
        self.goes = np.empty(len(heads), dtype=np.int64)
        self.goes[by_char] = np.cumsum(lengths[by_char]) - lengths[by_char]
        self.keys = self.chars[by_char] * (len(heads) + 1) + by_char  # finds a character's runs next to a place
        self.runs = by_char
        self.text = np.append(text - n, np.full(length + 1, -1))
        # Rows with equal first bytes form a class; a class knows its smallest owner.
        new = np.concatenate([[True], ~self._equal(strings, np.repeat(ends, sizes), order[1:], order[:-1])])
        starts = np.flatnonzero(new)
        of_row = np.repeat(owners, sizes)[order]
        self.least, self.starts = np.minimum.reduceat(of_row, starts), starts

    @staticmethod
    def _sorted(text: np.ndarray, longest: int) -> np.ndarray:
        ranks, width = text, 1
        while True:
            ahead = np.zeros_like(ranks)
            ahead[:-width] = ranks[width:] + 1
            keys = ranks * (int(ranks.max()) + 2) + ahead
            order = np.argsort(keys)
            ranks = np.empty_like(order)
            ranks[order] = np.cumsum(np.concatenate([[0], keys[order][1:] != keys[order][:-1]]))
            width *= 2
            if width > longest or ranks[order[-1]] == len(order) - 1:
                return order

    def _equal(self, strings: list[bytes], ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``length`` bytes are equal at two text positions, and none of them is past a string's end."""
        data = b"\0".join(strings) + bytes(self.length + 8)
        one = np.frombuffer(data, dtype=np.uint8)
        eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
        on = np.flatnonzero((ends[a] - a >= self.length) & (ends[b] - b >= self.length))
        for k in range(0, self.length - 7, 8):
            on = on[eight[a[on] + k] == eight[b[on] + k]]
        for k in range(self.length // 8 * 8, self.length):
            on = on[one[a[on] + k] == one[b[on] + k]]
        equal = np.zeros(len(a), dtype=bool)
        equal[on] = True
        return equal

    def matches(self, queries: list[bytes]) -> list[np.ndarray]:
        """For each position of each query the smallest owner of its next ``length`` bytes, or -1."""
        sizes = np.array([len(x) for x in queries], dtype=np.int64)
        by_size = np.argsort(-sizes, kind="stable")
        held = np.zeros((len(queries), int(sizes.max(initial=0)) + self.length), dtype=np.int64) - (1 << 40)
        for lane, i in enumerate(by_size):
            held[lane, : sizes[i]] = np.frombuffer(queries[i], dtype=np.uint8)
        sizes, n_runs = sizes[by_size], len(self.heads)
        found = np.full(held.shape, -1, dtype=np.int64)
        row, matched = np.zeros(len(queries), dtype=np.int64), np.zeros(len(queries), dtype=np.int64)
        for step in range(int(sizes.max(initial=0))):
            lanes = np.arange(np.searchsorted(-sizes, -step))  # queries with more than ``step`` bytes
            at = sizes[lanes] - 1 - step
            char = held[lanes, at]
            run = np.searchsorted(self.heads, row[lanes], side="right") - 1
            to, size = row[lanes], matched[lanes]
            off = np.flatnonzero(self.chars[run] != char)
            if len(off):
                # The match ends here; the nearest runs of the character above and below hold the longest one left.
                place = np.searchsorted(self.keys, char[off] * (n_runs + 1) + run[off])
                best, best_row, best_run = np.full(len(off), -1), np.zeros(len(off), dtype=np.int64), run[off].copy()
                for side, sample, edges in ((place, self.first, self.heads), (place - 1, self.last, self.tails)):
                    near = self.runs[np.clip(side, 0, n_runs - 1)]
                    fits = (side >= 0) & (side < n_runs) & (self.chars[near] == char[off])
                    common = self._against(sample[near], held[lanes[off]], at[off] + 1, np.where(fits, size[off], 0))
                    common = np.where(fits, common, -1)
                    better = common > best
                    best, best_row = np.where(better, common, best), np.where(better, edges[near], best_row)
                    best_run = np.where(better, near, best_run)
                size[off], to[off], run[off] = best, best_row, best_run
            known = size >= 0
            row[lanes] = np.where(known, self.goes[run] + to - self.heads[run], 0)
            matched[lanes] = np.where(known, np.minimum(size + 1, self.length), 0)
            long = np.flatnonzero(matched[lanes] >= self.length)
            group = np.searchsorted(self.starts, row[lanes[long]], side="right") - 1
            found[lanes[long], at[long]] = self.least[group]
        out: list[np.ndarray] = [found[0]] * len(queries)
        for lane, i in enumerate(by_size):
            out[i] = found[lane, : sizes[lane]]
        return out

    def _against(self, places: np.ndarray, held: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        common, on = np.zeros(len(places), dtype=np.int64), np.flatnonzero(most > 0)
        for k in range(self.length):
            on = on[(most[on] > k)]
            on = on[self.text[places[on] + k] == held[on, start[on] + k]]
            common[on] += 1
            if not len(on):
                break
        return common
