"""Toxicity categories, predicted in turn by a chain of linear models.

Each model reads a text's words and what the models before it say, so a later
category can build on an earlier one. While training, a document's earlier
probabilities come from models that have not seen it; otherwise later models
would trust them more than they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierscope.llm.tables import read_table
from tierscope.llm.words import LOWER, mixed, pieces, word_hashes

#: The most labelled documents that a chain is fitted on; more do not change a model of a few hundred words.
TRAINING_DOCS = 5_000
FOLDS = 5
#: A word is used when its rate differs between the classes by so many standard errors.
MIN_Z = 5.0
MAX_WORDS = 1_000
PENALTY = 0.05
REJECT_FROM = 0.5

#: Words also count by their first bytes, so that a stem is known in all of its forms.
HEADS = (4, 5, 6, 7, 8)
#: Every ASCII character but a letter parts words; other bytes belong to letters.
NOT_LETTERS = np.array([x < 128 and not chr(x).isalpha() for x in range(256)])


@dataclass
class LinearModel:
    """Logistic regression on which of its words a text has and on earlier probabilities."""

    words: np.ndarray  # sorted hashes
    weights: np.ndarray  # of the words, then of the earlier categories, then the constant

    def inputs(self, words: np.ndarray, texts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        x = np.zeros((len(earlier), len(self.weights)), dtype=np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            x[texts[known], at[known]] = 1
        x[:, len(self.words) : -1] = earlier
        x[:, -1] = 1
        return x

    def predict(self, words: np.ndarray, texts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(words, texts, earlier) @ self.weights, -30, 30)))


def fit_model(words: np.ndarray, texts: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> LinearModel:
    """Choose telling words and fit their weights; ``words`` and ``texts`` pair each distinct word with its text."""
    if not len(truth):
        return LinearModel(words, np.array([*np.zeros(earlier.shape[1]), -30.0]))
    found, which = np.unique(words, return_inverse=True)
    n1, n0 = max(1, truth.sum()), max(1, (~truth).sum())
    in1 = np.bincount(which, weights=truth[texts], minlength=len(found))
    in0 = np.bincount(which, minlength=len(found)) - in1
    rate = (in1 + in0 + 1) / (n1 + n0 + 2)
    z = np.abs(in1 / n1 - in0 / n0) / np.sqrt(rate * (1 - rate) * (1 / n1 + 1 / n0))
    telling = np.flatnonzero(z >= MIN_Z)
    telling = np.sort(telling[np.argsort(-z[telling], kind="stable")[:MAX_WORDS]])
    model = LinearModel(found[telling], np.zeros(len(telling) + earlier.shape[1] + 1))
    x = model.inputs(words, texts, earlier).astype(np.float64)
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (p - truth) + penalty * model.weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        model.weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return model


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Runs of texts as (first row, hashes of words and word heads, the text of each, number of texts)."""
    for first, data, offsets in pieces(texts):
        words, firsts, *heads = word_hashes(LOWER[data], offsets, NOT_LETTERS, HEADS)
        owners = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        found = [words, *(x[x != 0] for x in heads)]
        yield first, np.concatenate(found), np.concatenate([owners, *(owners[x != 0] for x in heads)]), len(offsets) - 1


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column]) -> list[LinearModel]:
    """One model for each category, in order, from labelled documents.

    ``categories`` names conditions on the columns of ``labels``. Training runs
    on one machine, over the words of ``TRAINING_DOCS`` documents at most, drawn
    by a hash of their ids.
    """
    flags = [f"is_{i}" for i in range(len(categories))]
    truths = [F.coalesce(condition, F.lit(False)).alias(x) for x, condition in zip(flags, categories.values())]
    drawn = labels.select(F.col("doc_id").cast("long").alias("drawn_id"), *truths).orderBy(F.xxhash64("drawn_id"), "drawn_id").limit(TRAINING_DOCS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, texts, n in text_features(batch.column("text")):
                own = [np.unique(words[texts == i]).tobytes() for i in range(n)]
                rest = batch.slice(first, n).select(["drawn_id", *flags])
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), *rest.columns], ["words", *rest.schema.names])

    # The drawn labels are few enough to send to every task, whatever the corpus.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn_id")).select("text", "drawn_id", *flags)
    schema = f"words binary, drawn_id bigint, {', '.join(f'{x} boolean' for x in flags)}"
    rows = rows.mapInArrow(read, schema).toArrow()
    sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in rows.column("words")]
    words = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
    texts = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    truth = np.column_stack([rows.column(x).to_numpy().astype(bool) for x in flags])
    fold = mixed(rows.column("drawn_id").to_numpy().astype(np.uint64)) % np.uint64(FOLDS)
    earlier, chain = np.zeros((len(sets), 0)), []
    for i in range(len(flags)):
        chain.append(fit_model(words, texts, earlier, truth[:, i]))
        unseen = np.zeros(len(sets))
        for k in range(FOLDS if i + 1 < len(flags) else 0):
            seen = fold != k
            place = np.cumsum(seen) - 1
            model = fit_model(words[seen[texts]], place[texts[seen[texts]]], earlier[seen], truth[seen, i])
            unseen[~seen] = model.predict(words, texts, earlier)[~seen]
        earlier = np.column_stack([earlier, unseen])
    return chain


def toxicity(docs: DataFrame, chain: list[LinearModel], categories: list[str], with_text: bool = False) -> DataFrame:
    """The probability of each category for every document, and whether the last one, which builds on all others, rejects it.

    Null and empty texts have no words and get the chance of a text without
    telling ones. Rows are judged each. Only ``doc_id`` and ``text`` are read,
    so other columns cannot clash. ``with_text`` returns each text beside its
    verdict.
    """
    kept = ["doc_id", "text"] if with_text else ["doc_id"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, texts, n in text_features(batch.column("text")):
                earlier = np.zeros((n, 0))
                for model in chain:
                    earlier = np.column_stack([earlier, model.predict(words, texts, earlier)])
                own = batch.select(kept).slice(first, n)
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, earlier.T)], [*kept, *categories])

    schema = T.StructType([*(docs.schema[x] for x in kept), *(T.StructField(x, T.DoubleType()) for x in categories)])
    judged = docs.select("doc_id", "text").mapInArrow(judge, schema)
    return judged.withColumn("rejected", F.col(categories[-1]) >= REJECT_FROM)


def label_categories() -> dict[str, Column]:
    """Texts of low quality, then toxic ones, as the labels table has them."""
    return {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}


def judged_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    categories = label_categories()
    return toxicity(docs, fit_chain(docs, labels, categories), list(categories))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return judged_by_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
