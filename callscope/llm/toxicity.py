"""Toxic documents by a linear softmax over averaged subword embeddings.

A word's embedding is the mean of its character n-grams' vectors, so a misspelling or an
unseen ending shares most of it. A few words in a row make a bag; the softmax of the bag's
mean says how toxic it is, and the worst bag decides for its document, so one insult in a
long text counts as much as in a short one. Embeddings and softmax are trained together:
a document's label pulls on all its bags at first and ever more on the worst ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callscope.llm.bpe import slices
from callscope.llm.training import labelled_sample

WORDS = re.compile(r"\w+")
GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
BAG = 3  # words
CACHED_WORDS = 1_000_000
PIECE = 1 << 18


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word) of every character n-gram of words, each word with an edge mark at both ends."""
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    rolled, buckets, owners = np.zeros(len(text), np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        rolled = rolled[: len(text) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + text[n - 1:]
        if n in GRAMS:
            inside = np.flatnonzero(word[: len(rolled)] == word[n - 1:])
            mixed = rolled[inside] * np.uint64(0xD6E8FEB86659FD93)
            buckets.append((mixed >> np.uint64(64 - 17)).astype(np.int64))
            owners.append(word[inside])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Each n-gram's share in the log odds, the bias, and the words scored so far."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def word_scores(self, words: list[str]) -> np.ndarray:
        bucket, word = subwords(words)
        total = np.bincount(word, self.weights[bucket], len(words))
        return total / np.maximum(np.bincount(word, minlength=len(words)), 1)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic, that of its worst bag of words."""
        words = WORDS.findall((text or "").lower())
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := list(set(words).difference(self.known)):
            self.known |= zip(new, self.word_scores(new).tolist())
        each = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        bag = min(BAG, len(words))
        sums = np.cumsum(np.r_[0.0, each])
        worst = ((sums[bag:] - sums[:-bag]) / bag).max() if bag else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30))))


def first_guess(split: list[list[str]], labels: np.ndarray, prior: float = 5.0) -> np.ndarray:
    """Log odds that a text is toxic if it holds an n-gram, against any text; near zero for rare n-grams."""
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(split, labels.astype(int)):
        seen[label, np.unique(subwords(list(set(words)))[0])] += 1
    share = np.array([[1 - labels.mean()], [labels.mean()]])
    clean, toxic = np.log(seen / share + prior)
    return toxic - clean


def fit(texts: list[str], labels: list[int], size: int = 4, steps: int = 40, rate: float = 0.3, seed: int = 0) -> ToxicityModel:
    """Train embeddings of ``size`` numbers and the softmax on texts labelled 0 or 1.

    N-grams start from a first guess by counts, without which a few dozen toxic texts teach little.
    """
    split = [WORDS.findall(t.lower()) for t in texts]
    labels = np.array([y for y, s in zip(labels, split) if s], float)
    split = [s for s in split if s]
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.0
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((share + 0.01) / (1.01 - share))))
    index = {w: i for i, w in enumerate(dict.fromkeys(w for s in split for w in s))}
    bucket, owner = subwords(list(index))
    order = np.argsort(owner, kind="stable")
    bucket, owner = bucket[order], owner[order]
    grams = np.bincount(owner, minlength=len(index))
    first_gram = np.r_[0, np.cumsum(grams)[:-1]]
    # Texts are padded with a word of value zero, so that no bag reaches into the next text.
    at = np.concatenate([np.array([*(index[w] for w in s), *[len(index)] * (BAG - 1)]) for s in split])
    lengths = np.array([len(s) + BAG - 1 for s in split])
    first = np.r_[0, np.cumsum(lengths)[:-1]]
    text = np.repeat(np.arange(len(split)), lengths)
    importance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())

    rng = np.random.default_rng(seed)
    model = {"vectors": rng.normal(0, 0.01, (BUCKETS, size)), "softmax": rng.normal(0, 1, (2, size)), "bias": np.zeros(2)}
    toward = model["softmax"][1] - model["softmax"][0]
    model["vectors"] += np.outer(2 * first_guess(split, labels), toward / (toward @ toward))
    speed = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1):
        words = np.add.reduceat(model["vectors"][bucket], first_gram, axis=0) / grams[:, None]
        toward = model["softmax"][1] - model["softmax"][0]
        value = np.r_[words @ toward, 0.0][at]
        sums = np.cumsum(np.r_[0.0, value, np.zeros(BAG - 1)])
        bag = (sums[BAG:] - sums[:-BAG]) / BAG
        # Attention over a text's bags: all alike at first, the worst one alone in the end.
        sharp = 8.0 * step / steps
        top = np.maximum.reduceat(bag, first)
        part = np.exp(sharp * (bag - top[text]))
        part /= np.add.reduceat(part, first)[text]
        logit = np.add.reduceat(part * bag, first) + model["bias"][1] - model["bias"][0]
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) * importance
        spread = np.cumsum(np.r_[part * error[text] / BAG])
        pull = spread - np.r_[np.zeros(BAG), spread[:-BAG]]
        pull = np.bincount(at, pull, len(index) + 1)[:-1]
        push = pull @ words
        per_gram = (pull / grams)[owner]
        mass = np.bincount(bucket, per_gram, BUCKETS)
        slopes = {"vectors": mass[:, None] * toward, "softmax": np.array([-push, push]), "bias": np.array([-1, 1]) * error.sum()}
        for k, slope in slopes.items():
            # One scale for all of a tensor: n-grams that only a few texts have stay small.
            speed[k] = 0.8 * speed[k] + 0.2 * slope / (np.abs(slope).max() + 1e-12)
            model[k] -= rate * speed[k]
    toward = model["softmax"][1] - model["softmax"][0]
    model["vectors"][np.bincount(bucket, minlength=BUCKETS) == 0] = 0  # n-grams never seen say nothing
    return ToxicityModel(model["vectors"] @ toward, float(model["bias"][1] - model["bias"][0]))


def train(docs: DataFrame, labels: DataFrame, allowed: str = "true", toxic: int = 1000, clean: int = 2000,
          most_chars: int = 5_000) -> ToxicityModel:
    """Fit on at most ``toxic`` and ``clean`` documents of up to most_chars characters,
    among those that labels(doc_id, toxic) marks and the SQL condition ``allowed`` admits."""
    return fit(*labelled_sample(docs, labels, "toxic", allowed, {1: toxic, 0: clean}, most_chars))


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """docs with one more column, the probability that the whole text is toxic.

    A null or empty text gets the model's bias. Each row is judged by its text alone.
    """
    weights, bias = model.weights.astype(np.float32), model.bias
    kept = docs.drop(column)
    schema = T.StructType([*kept.schema, T.StructField(column, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(weights, bias)
        for batch in batches:
            for rows in slices(batch):
                scores = pa.array([own.score(t) for t in rows.column("text").to_pylist()], pa.float64())
                yield rows.append_column(column, scores)

    return kept.mapInArrow(run, schema)
