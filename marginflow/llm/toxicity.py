"""Toxicity classifier, regularised by counterfactual identity terms.

A classifier trained on comments learns that naming a group is toxic, because insults often do.
To prevent that, every training text that names a group is also seen with the term swapped for
another of its kind, and a difference between the two scores is penalised. The weight then rests
on the words around the term, and neutral mentions score low.

The model is a logistic regression over hashed words and word beginnings. It is fitted on a
bounded sample of labelled texts; scoring runs over all texts where they are.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marginflow.llm.labelled import labelled_sample

BUCKETS = 1 << 18
PREFIX = 5
SAMPLE_ROWS = 8_000

# Terms of one kind, swapped for each other.
IDENTITY_TERMS = (
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims"),
    ("asian", "black", "latino", "white"),
    ("bisexual", "gay", "lesbian", "straight"),
    ("female", "male", "transgender"),
    ("men", "women"),
    ("man", "woman"),
    ("immigrants", "natives", "refugees"),
    ("blind", "deaf", "disabled"),
)

WORD = re.compile(r"\w+")


def features(text: str) -> np.ndarray:
    """Hash buckets of the distinct lower-cased words of a text, and of their first letters."""
    words = set(WORD.findall(text.lower()))
    starts = {w[:PREFIX] for w in words if len(w) > PREFIX}
    crc = zlib.crc32
    found = [crc(w.encode()) % BUCKETS for w in words]
    found += [crc(w.encode(), 1) % BUCKETS for w in starts]
    return np.unique(np.array(found, np.int32))


def swapped(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with each identity term replaced by the next of its kind; None if it has none."""
    follow = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    named = re.compile(r"\b(" + "|".join(sorted(follow, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    other, n = named.subn(lambda m: follow[m[0].lower()], text)
    return other if n else None


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per hash bucket
    bias: float

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.bias, -30, 30))))


def _columns(rows: Sequence[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the chosen features."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = place[np.concatenate(rows)] if len(rows) else np.zeros(0, np.int64)
    return row[column >= 0], column[column >= 0]


def fit(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    pairs: Sequence[tuple[np.ndarray, np.ndarray]] = (),
    fairness: float = 5.0,
    n_features: int = 4096,
    steps: int = 300,
    decay: float = 1e-3,
) -> ToxicityModel:
    """Fit on the features of texts, their labels, and pairs of a text and its counterfactual.

    Minimises the logistic loss plus ``fairness`` times the mean squared score difference within
    pairs. With one class only, the model is its share.
    """
    labels = np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, bias = np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return ToxicityModel(weights, bias)

    # Features whose frequency differs most between the classes, by its standard error.
    in_class = [np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == c]), minlength=BUCKETS) for c in (0, 1)]
    n0, n1 = (labels == 0).sum(), (labels == 1).sum()
    pooled = (in_class[0] + in_class[1] + 1) / (n0 + n1 + 2)
    z = np.abs(in_class[1] / n1 - in_class[0] / n0) / np.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    z[in_class[0] + in_class[1] < 3] = 0
    chosen = np.argsort(-z, kind="stable")[:n_features]
    chosen = chosen[z[chosen] > 2]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    row, column = _columns(texts, place)
    sides = [_columns([p[k] for p in pairs], place) for k in (0, 1)]
    w = np.zeros(len(chosen) + 1)  # the last is the bias
    w[-1] = bias
    first, second = np.zeros_like(w), np.zeros_like(w)

    def sigmoid(r: np.ndarray, c: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], n) + w[-1], -30, 30)))

    balance = np.where(labels == 1, 0.5 / n1, 0.5 / n0)
    for step in range(1, steps + 1):
        error = (sigmoid(row, column, len(texts)) - labels) * balance
        slope = np.append(np.bincount(column, error[row], len(chosen)), error.sum()) + decay * np.append(w[:-1], 0)
        if pairs:
            a, b = (sigmoid(*side, len(pairs)) for side in sides)
            for (r, c), s, sign in zip(sides, (a, b), (1, -1)):
                pull = 2 * fairness * sign * (a - b) * s * (1 - s) / len(pairs)
                slope += np.append(np.bincount(c, pull[r], len(chosen)), pull.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, target: str = "toxic", rows: int = SAMPLE_ROWS, fairness: float = 5.0) -> ToxicityModel:
    """Fit the classifier on at most ``rows`` labelled documents outside the hold-out."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            others = [swapped(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([features(t) for t in texts], pa.list_(pa.int32())),
                    pa.array([None if t is None else features(t) for t in others], pa.list_(pa.int32())),
                    batch.column("label"),
                    batch.column("_key").cast(pa.string()),
                ],
                ["found", "other", "label", "_key"],
            )

    sample = labelled_sample(docs, labels, target, rows).mapInArrow(extract, "found array<int>, other array<int>, label int, _key string")
    table = sample.toArrow().sort_by("_key")
    found = [x.values.to_numpy() for x in table["found"]]
    other = [x.values.to_numpy() if x.is_valid else None for x in table["other"]]
    return fit(found, table["label"].to_numpy(), [(a, b) for a, b in zip(found, other) if b is not None], fairness)


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1; NULL and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)  # a megabyte of weights

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(features(t.as_py() or "")) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)
