"""Document quality by Bradley-Terry ranking.

In a pair of a good and a bad document the good one is preferred with a
probability that is logistic in the difference of their scores.  Scores are linear
in features of the text, so learning them is logistic regression on feature
differences.  A quantile of the learned scores then separates good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import documents, load, map_batches, text_of

#: Most labelled documents that the model is fitted on, taken by a hash of their id,
#: and the pairs drawn from them.  The model has a few dozen weights.
FIT_DOCUMENTS = 20_000
FIT_PAIRS = 100_000

#: Score from which a document counts as good.
GOOD_SCORE = 0.3

#: One in so many documents is held out from learning.
HELD_OUT_FOLD = 5

_PENALTY = 1e-3
_STEPS = 50

#: Groups of bytes whose shares of a text are features.
BYTE_GROUPS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",",
    b"!",
    b"?",
    b"|",
    b"#$%&*+=@^_~",
    b"<>[]{}()\\/",
    b"\"':;-`",
    bytes(range(128, 256)),
]
_MEMBERS = np.array([[byte in group for group in BYTE_GROUPS] for byte in range(256)], float)


def features(text: bytes) -> np.ndarray:
    """What a score is made of: character shares, length, word sizes and repetition."""
    if not text.strip():
        return np.zeros(2 * len(BYTE_GROUPS) + 7)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBERS / len(text)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    closed = sum(line.rstrip()[-1:] in b".!?:;\"'" for line in lines)
    more = [1.0, np.log1p(len(words)) / 10, len(text) / len(words) / 10, len(set(words)) / len(words), len(set(lines)) / len(lines), closed / len(lines), np.log1p(len(words) / len(lines)) / 5]
    return np.concatenate([shares, np.sqrt(shares), more])


class Ranking(NamedTuple):
    """Feature weights, and the score that separates good from bad."""

    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut is at ``GOOD_SCORE``."""
        shift = np.log(GOOD_SCORE / (1 - GOOD_SCORE))
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.cut + shift, -500, 500)))


def fit_ranking(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """Learn scores from pairs of a good and a bad row, then the quantile of all scores that separates them best.

    Without both kinds of rows nothing is preferred and every document counts as good.
    """
    best, rest = rows[good], rows[~good]
    if not len(best) or not len(rest):
        return Ranking(np.zeros(rows.shape[1]), 0.0)
    draw = np.random.default_rng(0)
    differences = best[draw.integers(len(best), size=FIT_PAIRS)] - rest[draw.integers(len(rest), size=FIT_PAIRS)]
    weights = np.zeros(rows.shape[1])
    for _ in range(_STEPS):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        slope = _PENALTY * weights - differences.T @ wrong / FIT_PAIRS
        bend = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / FIT_PAIRS + _PENALTY * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    scores = rows @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    right = [(scores[good] >= cut).mean() + (scores[~good] < cut).mean() for cut in cuts]
    # Of equally good quantiles the middle one leaves room on both sides.
    return Ranking(weights, float(np.median(cuts[np.flatnonzero(np.array(right) >= max(right) - 1e-12)])))


def _with_features(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (whose first column is the text in bytes) with column ``features`` in its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(text.as_py()).tolist() for text in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], ["features", *batch.schema.names[1:]])

    rest = "".join(f", {f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[1:])
    return map_batches(docs, run, f"features array<double>{rest}")


def held_out() -> Column:
    """Whether a document is kept from learning: one in ``HELD_OUT_FOLD`` by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLD == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit the ranking on labelled documents that are not held out, at most ``FIT_DOCUMENTS`` of them.

    Only their features reach the driver.  Labels without a quality are ignored.
    """
    known = labels.filter(F.col("quality").isNotNull()).filter(~held_out()).select("doc_id", (F.col("quality") == 1).alias("good"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    rows = _with_features(docs.join(chosen, "doc_id").select(text_of().cast("binary").alias("text"), "good")).toPandas()
    if rows.empty:
        return Ranking(np.zeros(len(features(b""))), 0.0)
    # Rows arrive in any order; the same rows in one order give the same model.
    table = np.column_stack([np.array(rows["features"].tolist()), rows["good"].to_numpy(bool)])
    table = table[np.lexsort(table.T)]
    return fit_ranking(table[:, :-1], table[:, -1] == 1)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """Each row of ``docs`` as a struct ``row`` and the ``score`` of its text; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([features(text.as_py()) for text in batch.column(0)]).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(ranking.score(found))], ["row", "score"])

    rows = docs.select(text_of().cast("binary").alias("text"), F.struct("*").alias("row"))
    return map_batches(rows, run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score below ``GOOD_SCORE``."""
    return score_quality(docs, learn_quality(docs, labels)).filter(F.col("score") >= GOOD_SCORE).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, load(spark, tables_dir, "labels"))).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
