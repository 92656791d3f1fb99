"""Token counts that follow edits without encoding whole texts again.

A text is kept as runs of pre-tokens, the leaves of a tree whose nodes hold the
characters and tokens below them. An edit finds its leaves from the root,
encodes them again with as much context as their borders need, and updates the
sums above.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.byte_bpe import RANKS_FILE, SPLIT

LEAF_CHARS = 400
#: No pre-token has white space after another character, so texts can be cut there.
_CUT = re.compile(r"(?<=\S)(?=\s)")


def cut_leaves(text: str) -> list[str]:
    """Parts of about ``LEAF_CHARS`` characters, cut where no pre-token is."""
    leaves, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves or [""]


class TokenTree:
    """Token counts of a text under edits; ``count`` gives the tokens of a string."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded_chars = count, 0
        self.leaves = cut_leaves(text)
        self._build([self._encode(leaf) for leaf in self.leaves])

    def _build(self, tokens: list[int]) -> None:
        """Sum up the leaves, whose ``tokens`` are known."""
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        rest = [0] * (self.width - len(self.leaves))
        self.chars = [0] * self.width + [len(leaf) for leaf in self.leaves] + rest
        self.tokens = [0] * self.width + tokens + rest
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _encode(self, text: str) -> int:
        self.encoded_chars += len(text)
        return self.count(text)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the place inside it; the text's end lies in the last leaf."""
        node = 1
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.width, at

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; places past the end mean the end."""
        at = min(max(at, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - at)
        first, offset = self._find(at)
        last, _ = self._find(at + removed)
        text = "".join(self.leaves[first : last + 1])
        text = text[:offset] + inserted + text[offset + removed :]
        # The region grows until white space follows another character at both borders again.
        while first > 0 and not (text[:1].isspace() and self.leaves[first - 1][-1:].strip()):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and not (text[-1:].strip() and self.leaves[last + 1][:1].isspace()):
            last += 1
            text += self.leaves[last]
        if len(text) > 2 * LEAF_CHARS * (last - first + 1):  # outgrown: more leaves, of which only these are encoded
            tokens, parts = self.tokens[self.width : self.width + len(self.leaves)], cut_leaves(text)
            self.leaves[first : last + 1], tokens[first : last + 1] = parts, [self._encode(part) for part in parts]
            self._build(tokens)
            return
        parts = [text] + [""] * (last - first)
        if last > first:  # share the text out again, so that leaves stay short
            cuts = [m.start() for m in _CUT.finditer(text)]
            wanted = [next((c for c in cuts if c >= len(text) * k // len(parts)), len(text)) for k in range(1, len(parts))]
            edges = [0, *wanted, len(text)]
            parts = [text[a:b] for a, b in zip(edges[:-1], edges[1:])]
        for i, part in enumerate(parts, first):
            self.leaves[i] = part
            self.chars[self.width + i], self.tokens[self.width + i] = len(part), self._encode(part)
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def load_counter(folder: str | None = None) -> Callable[[str], int]:
    """Counts tokens by the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def count_after_edits(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token counts before and after each document's edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of (at, removed,
    inserted) applied in order, each to the text that the last one left. Null
    texts are empty, null edits none; a null ``at``, ``removed`` or
    ``inserted`` stands for 0, 0 and nothing. ``encoded_chars`` tells how many
    characters the edits had encoded again. Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(folder)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                tree = TokenTree((text.as_py() or b"").decode("utf-8", "replace"), counter)
                before, tree.encoded_chars = tree.n_tokens, 0
                for e in edits.as_py() or []:
                    if e is not None:
                        tree.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.n_tokens, tree.chars[1], tree.encoded_chars))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            names = ["doc_id", "tokens_before", "tokens_after", "chars_after", "encoded_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    edits = F.col("edits").cast("array<struct<at:bigint,removed:bigint,inserted:string>>").alias("edits")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, tokens_before bigint, tokens_after bigint, chars_after bigint, encoded_chars bigint"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), edits).mapInArrow(count, schema)
