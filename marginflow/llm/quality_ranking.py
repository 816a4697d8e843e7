"""Quality classifier by pairwise ranking (Bradley-Terry).

Labels of single documents become preferences: a good document should score above a bad one. The
model gives each document a score linear in a few measures of its style and is fitted by the
logistic loss on the differences between the two documents of a pair. Ranking needs no
calibrated probabilities; the cut between good and bad is then a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marginflow.llm.labelled import labelled_sample

SAMPLE_ROWS = 20_000
CUT_SCORE = 0.3

# Byte classes whose shares of a text are measured.
BYTE_CLASSES = (b"!", b"|", b"#*$%&<>=~^_{}[]\\", b"0123456789", b".", b",;:", b"?", b"\n", bytes(range(65, 91)), b"'\"()-/", b"@")
MEASURES = len(BYTE_CLASSES) + 4


def measures(text: str) -> np.ndarray:
    """Style of a text: shares of character classes, variety, length of words, words per line."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = text.split()
    n = max(1, len(words))
    per_word = [counts[list(c)].sum() / n for c in BYTE_CLASSES]
    upper = sum(w.isupper() for w in words) / n
    variety = np.log(len(set(words)) + 1) - 0.8 * np.log(n + 1)
    return np.array([*np.log1p(np.multiply(per_word, 10)), upper, min(variety, 0), np.log1p(len(text) / n), np.log1p(len(words)) / 10])


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float  # the rank score that maps to CUT_SCORE

    def rank(self, style: np.ndarray) -> np.ndarray:
        return (style - self.centre) / self.scale @ self.weights

    def score(self, style: np.ndarray) -> np.ndarray:
        shift = np.log(CUT_SCORE / (1 - CUT_SCORE)) - self.cut
        return 1 / (1 + np.exp(-np.clip(self.rank(style) + shift, -30, 30)))


def fit(style: np.ndarray, labels: np.ndarray, pairs_each: int = 8, decay: float = 1e-3, steps: int = 30) -> QualityModel:
    """Fit on measures and labels (1 good, 0 bad); each bad text meets ``pairs_each`` good ones or more.

    With one class only, every text gets the same score, on the side of that class.
    """
    labels = np.asarray(labels)
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES), 1.0 if len(bad) else -1.0)
    centre, scale = style.mean(axis=0), style.std(axis=0) + 1e-6
    scaled = (style - centre) / scale
    rng, n = np.random.default_rng(5), pairs_each * max(len(good), len(bad))
    better, worse = rng.choice(good, n), rng.choice(bad, n)
    difference = scaled[better] - scaled[worse]
    weights = np.zeros(style.shape[1])
    for _ in range(steps):  # Newton steps on the logistic loss of the differences
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = -difference.T @ p / n + decay * weights
        bend = (difference * (p * (1 - p))[:, None]).T @ difference / n + decay * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    ranks = scaled @ weights
    # Cut at the share of bad texts, halfway to the next better score.
    ordered, at = np.sort(ranks), len(bad)
    cut = ordered[max(0, at - 1) : at + 1].mean()
    return QualityModel(centre, scale, weights, float(cut))


def train_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the ranking on at most ``rows`` labelled documents outside the hold-out."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            style = [measures(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array(style, pa.list_(pa.float64())), batch.column("label"), batch.column("_key").cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["style", "label", "_key"])

    sample = labelled_sample(docs, labels, target, rows).mapInArrow(extract, "style array<double>, label int, _key string")
    table = sample.toArrow().sort_by("_key")
    style = np.array(table["style"].to_pylist(), float).reshape(-1, MEASURES)
    return fit(style, table["label"].to_numpy())


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Quality from 0 to 1, good from ``CUT_SCORE`` on; NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)  # a few numbers

    def score(texts: pa.Array) -> pa.Array:
        style = [measures(t.as_py() or "") for t in texts]
        return pa.array(shared.value.score(np.array(style).reshape(-1, MEASURES)), pa.float64())

    return F.arrow_udf(score, "double")(text)
