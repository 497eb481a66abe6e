"""A quality classifier learned from trusted good documents and unlabelled text.

No document has to be known as bad. The unlabelled texts are a mixture of good and bad ones, and
the share of good ones is estimated, so their loss minus that of the trusted documents is the loss
on bad text. Where that estimate falls below zero, the fit has begun to learn the trusted documents
by heart, and the step is turned back (the non-negative risk).

Only numbers taken from the text are looked at: shares of kinds of characters, repeated words and
lines, and word lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import bounded, column, sum_runs

#: Documents that score at least this much are good.
GOOD = 0.7

_KINDS = np.full(256, 5, np.uint8)  # letters and bytes of letters beyond ASCII
_KINDS[:128] = 0  # signs
for _first, _last, _kind in (("0", "9", 1), ("A", "Z", 2), ("a", "z", 5)):
    _KINDS[ord(_first) : ord(_last) + 1] = _kind
for _signs, _kind in ((" \t", 3), (".,;:!?'\"-()\n", 4)):
    _KINDS[[ord(c) for c in _signs]] = _kind


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; whole texts are read. A null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    kinds = _KINDS[data]
    per_text = lambda flags: sum_runs(flags, size) / np.maximum(size, 1)
    shares = [per_text(kinds == k) for k in range(4)] + [per_text(data == ord(c)) for c in "|!.\n"]
    return np.column_stack([*shares, *_repetition(pc.replace_substring(texts, "\n", " "), " "), *_repetition(texts, "\n"), np.log1p(size) / 10, size < 80])


def _repetition(texts: pa.Array, separator: str) -> list[np.ndarray]:
    """Of the parts between separators: the share that repeat the one before, the share of distinct ones, their mean length."""
    parts = pc.split_pattern(texts, separator)
    n = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(parts)
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.bincount(np.unique(owner * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1), minlength=len(n))
    length = sum_runs(pc.binary_length(flat).to_numpy(zero_copy_only=False), n)
    n = np.maximum(n, 1)
    return [sum_runs(again, n) / n, np.minimum(1, distinct / n**0.8), np.log1p(length / n) / 5]


@dataclass
class QualityModel:
    """Features are cut into steps, each with a weight, so that any band of a feature can count."""

    cuts: np.ndarray
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        steps = [features[:, k, None] > self.cuts[k] for k in range(features.shape[1])]
        return np.concatenate([np.ones((len(features), 1), bool), *steps], axis=1).astype(np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = self.inputs(features) @ self.weights
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.03, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk of the logistic loss with Adam, over all rows at once."""
    cuts = np.quantile(np.concatenate([good, unlabelled]), np.linspace(0.02, 0.98, 17), axis=0).T
    cuts = np.hstack([cuts, np.tile([0.02, 0.05, 0.1, 0.2, 0.35, 0.5], (len(cuts), 1))])
    model = QualityModel(cuts, np.zeros(1 + cuts.size, np.float32))
    p, u = model.inputs(good), model.inputs(unlabelled)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        at_p, at_u = p @ model.weights, u @ model.weights
        wrong_p, wrong_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))  # slopes of the loss as bad text
        on_bad = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope_bad = u.T @ wrong_u / len(u) - prior * (p.T @ wrong_p) / len(p)
        slope = prior * (p.T @ (wrong_p - 1)) / len(p) + slope_bad if on_bad >= 0 else -slope_bad
        slope += decay * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        model.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones.

    A first classifier tells trusted from unlabelled rows. Above a high enough score nearly all unlabelled
    rows are good, so there they are as much rarer than trusted ones as good documents are among all. The
    score taken is the one where that ratio plus its sampling error is least, on rows not used for the fit.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    found = []
    for fold in (0, 1):
        first = fit_positive_unlabelled(good[fold::2], unlabelled[fold::2], 0.5)
        p, u = (np.sort(first.inputs(rows[1 - fold :: 2]) @ first.weights) for rows in (good, unlabelled))
        above_p, above_u = 1 - np.arange(len(p)) / len(p), 1 - np.searchsorted(u, p) / len(u)
        error = sum(np.sqrt(np.log(40) / (2 * len(rows))) for rows in (p, u))  # holds with 95 % confidence
        best = np.argmin((above_u + error) / above_p)
        found.append(min(1.0, above_u[best] / above_p[best]))
    return float(np.mean(found))


def train(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Learn from docs and the good ones among them (quality 1 in labels), using only ids for which allowed holds.

    Other labels are not looked at. At most about sample_rows good documents and as many without regard
    to labels are read for the fit; which ones depends on their ids alone. Rows with null ids are not
    used. Without any good document there is no model.
    """
    allowed = F.lit(True) if allowed is None else allowed
    trusted = labels.where((F.col("quality") == 1) & allowed).select(id_col).distinct()
    total, n = docs.select(id_col).count(), trusted.count()
    draw = lambda salt, rows: F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(rows, 1)))
    texts = docs.select(id_col, text_col).where(allowed)
    # About sample_rows ids go to every task, so no text is shuffled.
    good = texts.join(F.broadcast(trusted.where(draw("labelled", n))), id_col).select(text_col, F.lit(1).alias("good"))
    mixed = texts.where(draw("mixed", total)).select(text_col, F.lit(0).alias("good"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            rows = text_features(column(batch, text_col)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([column(batch, "good"), pa.array([r.tobytes() for r in rows], pa.binary())], ["good", "features"])

    rows = sorted((r[0], bytes(r[1])) for r in good.unionByName(mixed).mapInArrow(described, "good int, features binary").collect())
    trusted_rows, mixed_rows = (np.array([np.frombuffer(f, np.float32) for mark, f in rows if mark == wanted], float) for wanted in (1, 0))
    if not len(trusted_rows):
        return None
    mixed_rows = mixed_rows if len(mixed_rows) else trusted_rows
    return fit_positive_unlabelled(trusted_rows, mixed_rows, estimate_prior(trusted_rows, mixed_rows))


def score(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id and score from 0 to 1; without a model every score is 0.5."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            texts = column(batch, text_col)
            values = model.scores(text_features(texts)) if model else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([column(batch, id_col), pa.array(values, pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of docs whose text scores at least the threshold, with all columns as they are."""
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            yield batch.filter(pa.array(model.scores(text_features(batch.column(at))) >= threshold)) if model else batch

    return docs.mapInArrow(kept, docs.schema)
