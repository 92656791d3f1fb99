"""The language of texts, from averaged embeddings of hashed subwords and a linear softmax.

A subword is a run of two to four bytes within a word and its borders. The
model is fitted by stochastic gradient descent; its scores are then calibrated
on documents that it has not seen, and so is the score below which it abstains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm.tables import read_table
from tierscope.llm.words import pieces

#: Documents that a model is fitted on; more hardly change a model of a few thousand subwords.
TRAINING_DOCS = 5_000
#: One in so many documents is held out of training, by a checksum of its id.
HELD_OUT = 5
#: One in so many training documents serves calibration only.
CALIBRATING = 5

SUBWORDS = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 12
BATCH = 16
RATE = 0.5
#: The accepted predictions may be wrong this often on calibration documents.
MAX_ERROR = 0.01
UNKNOWN = "und"

_SPACE = np.uint8(32)
_NOT_LETTERS = np.array([x < 128 and not chr(x).isalpha() for x in range(256)])


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, where subwords start in ``data`` and their buckets; none crosses a word or a text."""
    padded = np.append(np.where(_NOT_LETTERS[data], _SPACE, data), np.full(max(SUBWORDS), _SPACE, dtype=np.uint8))
    gap = padded == _SPACE
    ends = np.zeros(len(padded), dtype=bool)  # the last byte of each text
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    n = len(data)
    code, whole = padded[:n].astype(np.uint32), np.ones(n, dtype=bool)
    for length in range(2, max(SUBWORDS) + 1):
        # A border may begin or end a subword, but not lie inside it.
        whole &= ~ends[length - 2 : n + length - 2]
        if length > 2:
            whole &= ~gap[length - 2 : n + length - 2]
        code = (code << np.uint32(8)) | padded[length - 1 : n + length - 1]
        if length in SUBWORDS:
            at = np.flatnonzero(whole & ~(gap[:n] & gap[length - 1 : n + length - 1]))
            mixed = (code[at] + np.uint32(length)) * np.uint32(2654435761)
            yield at, (mixed >> np.uint32(16)).astype(np.int64)


def has_letters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # what each subword says for each language: its embedding times the softmax layer
    bias: np.ndarray
    sharpness: float = 1.0  # calibrated scale of the softmax
    accept_from: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """One row for each text, one column for each language."""
        found = np.zeros((len(texts), len(self.languages)))
        for first, data, offsets in pieces(pc.utf8_lower(texts.fill_null(""))):
            n, counts = len(offsets) - 1, np.zeros(len(offsets) - 1)
            for at, buckets in subwords(data, offsets):
                cuts = np.searchsorted(at, offsets)
                counts += np.diff(cuts)
                for i in range(len(self.languages)):
                    sums = np.append(0.0, np.cumsum(self.table[i][buckets], dtype=np.float64))
                    found[first : first + n, i] += np.diff(sums[cuts])
            found[first : first + n] /= np.maximum(counts, 1)[:, None]
        return found + self.bias

    def chances(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.logits(texts) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_model(bags: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on documents given as (distinct buckets, their shares); ``truth`` indexes ``languages``.

    Every language weighs the same in total, however many documents it has.
    """
    draw = np.random.default_rng(0)
    subword = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    numbers = np.bincount(truth, minlength=len(languages))
    weight = np.minimum(len(truth) / np.maximum(numbers, 1) / max(1, len(languages)), 10.0)
    steps = EPOCHS * -(-len(bags) // BATCH)
    for step in range(steps):
        if step * BATCH % max(1, len(bags)) < BATCH:
            order = draw.permutation(len(bags))
        chosen = order[(step * BATCH) % len(bags) :][:BATCH]
        mean = np.stack([shares @ subword[buckets] for buckets, shares in (bags[i] for i in chosen)])
        error = softmax(mean @ layer + bias)
        error[np.arange(len(chosen)), truth[chosen]] -= 1
        error *= weight[truth[chosen]][:, None] * RATE * (1 - step / steps) / len(chosen)
        back = error @ layer.T
        layer -= mean.T @ error
        bias -= error.sum(axis=0)
        for i, slope in zip(chosen, back):
            buckets, shares = bags[i]
            # Each share is small: scaled so that the document's mean moves by a whole step.
            subword[buckets] -= np.outer(shares / max(1e-9, shares @ shares), slope)
    return LanguageModel(languages, np.ascontiguousarray((subword @ layer).T, dtype=np.float32), bias)


def calibrate(model: LanguageModel, bags: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray) -> LanguageModel:
    """Scale the scores to the documents given, and find the score from which few accepted ones are wrong."""
    if not len(bags):
        return model
    logits = np.stack([model.table[:, buckets] @ shares for buckets, shares in bags]) + model.bias
    rows = np.arange(len(bags))

    def loss(sharpness: float) -> float:
        return -np.log(np.maximum(softmax(logits * sharpness)[rows, truth], 1e-12)).mean()

    model.sharpness = min(np.geomspace(0.05, 50, 61), key=loss)
    chances = softmax(logits * model.sharpness)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == truth
    order = np.argsort(-best, kind="stable")
    errors = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(errors <= MAX_ERROR)
    # With every document accepted nothing is known of lower scores; they pass from an even chance on.
    model.accept_from = float(min(best[order[good[-1]]], 0.5)) if len(good) == len(order) else float(best[order[good[-1]]]) if len(good) else 1.0
    return model


def is_held_out(docs: DataFrame) -> DataFrame:
    """Add ``held_out``; rows with a null id are held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return docs.withColumn("held_out", F.coalesce(checksum % HELD_OUT == 0, F.lit(True)))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit and calibrate a model on documents that are not held out and have a language.

    ``TRAINING_DOCS`` documents at most, drawn by a hash of their ids, are
    reduced to counts of their subwords by Spark and fitted on one machine.
    """
    rows = is_held_out(docs.select("doc_id", "lang", "text")).where("not held_out and lang is not null and text is not null")
    hashed = F.xxhash64(F.col("doc_id").cast("string"))
    drawn = rows.select(hashed.alias("place")).orderBy("place").limit(TRAINING_DOCS)
    last = drawn.agg(F.max("place")).first()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for _, data, offsets in pieces(pc.utf8_lower(batch.column("text"))):
                parts = list(subwords(data, offsets))
                cuts = [np.searchsorted(at, offsets) for at, _ in parts]
                for i in range(len(offsets) - 1):
                    own = np.concatenate([buckets[c[i] : c[i + 1]] for (_, buckets), c in zip(parts, cuts)])
                    used, n = np.unique(own, return_counts=True)
                    bags.append((used.astype("<u2").tobytes(), (n / max(1, len(own))).astype("<f4").tobytes()))
            buckets, shares = zip(*bags) if bags else ((), ())
            columns = [batch.column("place"), batch.column("lang"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["place", "lang", "buckets", "shares"])

    if last is None:
        return LanguageModel([], np.zeros((0, BUCKETS), dtype=np.float32), np.zeros(0))
    chosen = rows.select(hashed.alias("place"), "lang", "text").where(F.col("place") <= last)
    bags = chosen.mapInArrow(read, "place bigint, lang string, buckets binary, shares binary")
    found = bags.orderBy("place", "lang", "buckets").limit(TRAINING_DOCS).toArrow()  # repeated ids don't exceed the bound either
    languages = sorted(set(found.column("lang").to_pylist()))
    truth = np.array([languages.index(x) for x in found.column("lang").to_pylist()])
    held = [
        (np.frombuffer(b.as_py(), "<u2").astype(np.int64), np.frombuffer(s.as_py(), "<f4").astype(float))
        for b, s in zip(found.column("buckets"), found.column("shares"))
    ]
    aside = np.arange(len(held)) % CALIBRATING == CALIBRATING - 1
    model = fit_model([x for x, a in zip(held, aside) if not a], truth[~aside], languages)
    return calibrate(model, [x for x, a in zip(held, aside) if a], truth[aside])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text, its calibrated probability and whether that is enough to accept it.

    A text that is null or has no letter, and any text where the model knows no
    language, is ``und`` with a score of 0 and not accepted. Rows are judged
    each, by their text alone. Only ``doc_id`` and ``text`` are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column("text")
            readable = has_letters(texts) if known.languages else np.zeros(len(texts), dtype=bool)
            chances = known.chances(texts) if known.languages else np.zeros((len(texts), 1))
            best = np.where(readable, chances.argmax(axis=1), len(known.languages))
            score = np.where(readable, chances.max(axis=1), 0.0)
            accepted = readable & (score >= known.accept_from)
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score", "accepted"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double, accepted boolean"
    return is_held_out(docs.select("doc_id", "text")).mapInArrow(judge, schema)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, learn_languages(docs))
