"""Text quality learned from good examples and unlabelled text alone.

Trusted positives are few, and nobody labels bad web text.  Positive-unlabelled learning
treats the unlabelled text as a mixture with a known share of good text, the class prior.  The
risk of calling bad text good is then the risk on unlabelled text less the part that its good
texts explain; this difference is kept from falling below zero, which stops overfitting.

The prior is estimated first: a plain classifier of positives against unlabelled text ranks
held-back rows, and for every cut the share of unlabelled text above it, divided by the share
of positives above it, bounds the prior from above; the smallest bound is taken.

The model is additive over binned features of the whole text.  Defined results: missing and
empty texts have features of zero and get a score like any other; repeated rows score alike;
an empty table gives an empty result.  Without any positive or any unlabelled row nothing can
be learned, and every text scores 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_000  # feature rows of each kind that a model is fitted on
BINS = 16
N_FEATURES = 11


def text_features(text: str | None) -> list[float]:
    """Shares and ratios that describe the form of a text, whatever its language."""
    data = (text or "").encode("utf-8")
    words = (text or "").split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, n_words = max(len(data), 1), max(len(words), 1)
    spaces = counts[9:14].sum() + counts[32]
    capitals, digits = counts[65:91].sum(), counts[48:58].sum()
    letters = capitals + counts[97:123].sum() + counts[128:].sum()
    return [
        float(np.log1p(len(words))),
        (len(data) - spaces) / n_words,
        (n - spaces - letters - digits) / n_words,
        digits / n,
        capitals / max(letters, 1),
        letters / n,
        counts[10] / n_words,
        len(set(words)) / n_words,
        (len(set(zip(words, words[1:]))) + 1) / n_words,
        len(zlib.compress(data, 1)) / (n + 20),
        counts.max() / n,
    ]


def with_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and features of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, features array<double>").withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature, a weight per feature and bin, and the estimated prior."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_binned(features, self.edges) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column per feature and edge (1 above it, else 0), and a constant."""
    above = (features[:, :, None] > edges[None]).reshape(len(features), -1)
    return np.hstack([above, np.ones((len(features), 1))]).astype(np.float32)


def _descend(gradient, size: int, steps: int = 1200, rate: float = 0.05) -> np.ndarray:
    """Minimise by gradient steps scaled with their running size (Adam)."""
    w, mean, square = (np.zeros(size, np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        g = gradient(w) + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in the unlabelled rows, from binned features of both."""
    p_fit, p_held, u_fit, u_held = positive[::2], positive[1::2], unlabelled[::2], unlabelled[1::2]
    if not len(p_held) or not len(u_held):
        return 0.5

    def gradient(w: np.ndarray) -> np.ndarray:
        return -(1 - _sigmoid(p_fit @ w)) @ p_fit / len(p_fit) + _sigmoid(u_fit @ w) @ u_fit / len(u_fit)

    w = _descend(gradient, positive.shape[1], steps=200)
    p, u = np.sort(p_held @ w), np.sort(u_held @ w)
    cuts = np.quantile(p, np.linspace(0, 0.5, 101))  # at least half of the positives lie above
    p_above = 1 - np.searchsorted(p, cuts) / len(p)
    u_above = 1 - np.searchsorted(u, cuts) / len(u)
    slack = np.sqrt(1 / len(p) + 1 / len(u)) / 2
    return float(np.clip(np.min((u_above + slack) / p_above) - slack, 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((N_FEATURES, 0)), np.zeros(1), 0.5)
    both = np.vstack([positive, unlabelled])
    edges = np.quantile(both, [*np.linspace(0, 1, BINS + 1)[:-1], 0.005, 0.02, 0.98, 0.995], axis=0).T
    p, u = _binned(positive, np.sort(edges, axis=1)), _binned(unlabelled, np.sort(edges, axis=1))
    prior, p_mean = estimate_prior(p, u), p.mean(axis=0)

    def gradient(w: np.ndarray) -> np.ndarray:
        gp, gu = p @ w, u @ w
        bad_p, bad_u = _sigmoid(gp) @ p / len(p), _sigmoid(gu) @ u / len(u)
        if np.logaddexp(0, gu).mean() < prior * np.logaddexp(0, gp).mean():
            return prior * bad_p - bad_u  # the positives explain more than all of it: step back
        return bad_u - prior * p_mean

    return QualityModel(np.sort(edges, axis=1), _descend(gradient, p.shape[1]), prior)


def sampled(features: DataFrame, id_col: str, rows: int) -> np.ndarray:
    """About ``rows`` feature rows at most, chosen by a hash of their ids."""
    share = min(1.0, rows / max(features.count(), 1))
    chosen = features.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)).select("features")
    return np.array(chosen.toPandas()["features"].tolist(), dtype=np.float64)


def score(features: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """Add ``score``, near 1 for text like the positives, to a table with features."""
    columns = features.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array(batch.column(columns.index("features")).to_pylist(), dtype=np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(rows).astype(np.float64))], [*columns, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema)
    return features.mapInArrow(run, f"{fields}, score double")
