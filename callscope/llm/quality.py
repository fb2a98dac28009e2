"""Document quality by Bradley-Terry ranking.

Every document of good quality is preferred to every bad one. A linear score is learned
from all such pairs by logistic loss on the difference of their features; the quantile of the
learned scores that fits the share of bad documents sets the threshold.

The pairs are never listed. How likely a pair is to be ranked wrongly depends on the scores
of its two documents alone, so documents with nearly the same score are summed up first, and
the sums of good ones meet those of bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.llm.bpe import slices
from callscope.session import durable

SYMBOLS = "!#$%&*+/<=>?@[]^_{|}~"
ACCEPTED = 0.3  # the score that the threshold maps to
FINENESS = 1024  # scores are nearly the same within this fraction of what one unit of every feature adds


def features(text: str | None) -> list[float]:
    """What a text looks like, whatever its language; shares are of its words."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    shares = [len(words) / n and 1 - len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(map(str.isupper, words)) / n,
              text.count("|") / n, sum(map(text.count, SYMBOLS)) / n, sum(map(text.count, ".,;:")) / n, text.count("\n") / n]
    return [*shares, *(np.log1p(100 * s) for s in shares), np.log1p(len(words)), len(text) / n / 10]


@dataclass
class QualityModel:
    """Weights of the features after scaling, and the score at the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8)

    def latent(self, rows: np.ndarray) -> np.ndarray:
        # A product of matrices would round the same row differently beside other rows.
        return (self.scaled(rows) * self.weights).sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; documents at the threshold get ACCEPTED."""
        odds = self.latent(rows) - self.threshold + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = pa.array([features(t) for t in rows.column("text").to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found], ["doc_id", "features"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("features", T.ArrayType(T.DoubleType()))]))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The features of a batch, one row per document."""
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, len(features("")))


def sums_by_score(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all good and over all bad documents, by score.

    Each is an array of matrices, one for documents of nearly the same score: the sum of the
    products of (1, scaled features) with themselves. Scaled features stay within 8 units, so
    there are about 16 * FINENESS matrices at most, however many documents there are.
    """
    size = len(model.weights) + 1
    upper = np.triu_indices(size)
    width = max(np.abs(model.weights).sum(), 1) / FINENESS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch)
            group = 2 * np.floor(model.latent(found) / width).astype(int) + batch.column("quality").to_numpy()
            order = np.argsort(group, kind="stable")
            groups, first = np.unique(group[order], return_index=True)
            one = np.c_[np.ones(len(found)), model.scaled(found)][order]
            sums = np.add.reduceat(one[:, upper[0]] * one[:, upper[1]], first)
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(list(sums), pa.list_(pa.float64()))], ["score_group", "sums"])

    summed = (rows.mapInArrow(run, "score_group long, sums array<double>").groupBy("score_group")
              .agg(vector_to_array(Summarizer.sum(array_to_vector("sums")))).orderBy("score_group").collect())
    groups, found = map(np.array, zip(*summed))
    sums = np.zeros((len(groups), size, size))
    sums[:, *upper] = sums[:, *upper[::-1]] = found
    good = groups % 2 == 1
    return sums[good], sums[~good]


def ascent(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, decay: float) -> tuple[np.ndarray, float]:
    """The Newton step of the weights towards the least loss over all pairs, and the gain it promises."""
    n_bad, x_bad = bad[:, 0, 0], bad[:, 0, 1:]
    pairs = good[:, 0, 0].sum() * n_bad.sum()
    slope, curve = -decay * weights, decay * np.eye(len(weights))
    for part in np.array_split(good, len(good) // 500 + 1):  # so that few numbers are in memory at once
        n_good, x_good = part[:, 0, 0], part[:, 0, 1:]
        apart = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
        lost = 1 / (1 + np.exp(np.clip(apart, -30, 30)))
        unsure = lost * (1 - lost)
        slope += (lost @ n_bad @ x_good - n_good @ lost @ x_bad) / pairs
        across = x_good.T @ unsure @ x_bad
        within = np.tensordot(unsure @ n_bad, part[:, 1:, 1:], 1) + np.tensordot(n_good @ unsure, bad[:, 1:, 1:], 1)
        curve += (within - across - across.T) / pairs
    step = np.linalg.solve(curve, slope)
    return step, float(slope @ step)


def cut(values: DataFrame, rank: int) -> float:
    """A number with ``rank`` of the values(value) below it, or as nearly as equal values allow."""
    value = F.col("value")
    low, high = values.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:  # to the part that holds the value of this rank, until that is a single value
        parts = (values.where(value.between(low, high)).groupBy(F.floor((value - low) / ((high - low) / 1000)).alias("part"))
                 .agg(F.count("*"), F.min(value), F.max(value)).orderBy("part").collect())
        for _, n, low, high in parts:
            if below + n >= rank:
                break
            below += n
    less, more = value < low, value > low
    before, after, n_less, n_more, n = values.agg(F.max(F.when(less, value)), F.min(F.when(more, value)), F.count_if(less), F.count_if(more),
                                                  F.count("*")).first()
    if rank - n_less < n - n_more - rank:
        return low - 1 if before is None else (before + low) / 2
    return low + 1 if after is None else (low + after) / 2


def train(docs: DataFrame, labels: DataFrame, allowed: str = "true", steps: int = 100, decay: float = 1e-4) -> QualityModel:
    """Fit on all documents that labels(doc_id, quality) marks as good (1) or bad (0) and the
    SQL condition ``allowed`` on labels admits.

    Whole texts count, however long; documents whose text is null teach nothing. Repeated
    documents and labels count each time.
    """
    marks = labels.where(f"quality IN (0, 1) AND ({allowed})").select("doc_id", F.col("quality").cast("long"))
    rows = durable(measure(docs.where("text IS NOT NULL")).join(marks, "doc_id").select("quality", "features"))
    each = [F.col("features")[i] for i in range(len(features("")))]
    n, n_good, *spread = rows.agg(F.count("*"), F.count_if(F.col("quality") == 1), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    width = len(each)
    if n_good in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if n_good < n else -1.0)
    model = QualityModel(np.array(spread[:width]), np.array(spread[width:]) + 1e-6, np.zeros(width), 0.0)
    for _ in range(steps):
        step, gain = ascent(*sums_by_score(rows, model), model.weights, decay)
        model.weights = model.weights + step / max(1, np.abs(step).max())
        if gain < 1e-7:
            break

    def latent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.latent(matrix(batch)))], ["value"])

    model.threshold = cut(rows.mapInArrow(latent, "value double"), n - n_good)
    return model


def score(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """docs with one more column, the quality of the whole text from 0 to 1.

    Null and empty texts are scored as texts without words. Each row is judged alone.
    """
    kept = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                scores = model.score(np.array([features(t) for t in rows.column("text").to_pylist()]))
                yield rows.append_column(column, pa.array(scores))

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(column, T.DoubleType())]))
