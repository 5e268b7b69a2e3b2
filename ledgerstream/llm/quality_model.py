"""A quality classifier for documents: a factorisation machine.

A text becomes one vector of hashed word counts and a few statistics of its
structure and size.  The model adds a weight per feature and, for every pair of
features, the product of their low-rank factors.  The sum over pairs is taken as

    1/2 * sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2),

so a score costs as much as the vector is long.

The model is fitted on a bounded sample of labelled documents and then scores
every document where it lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import stored

N_WORDS = 4096
STATISTICS = ("log_length", "log_words", "word_length", "upper", "digits", "symbols",
              "stops", "distinct_words", "repeated_lines", "line_length")


class _Buckets(dict):
    """Hash buckets of words, each hashed once while the table is small."""

    def __missing__(self, word: str) -> int:
        bucket = zlib.crc32(word.encode("utf-8", "replace")) % N_WORDS
        if len(self) < 500_000:
            self[word] = bucket
        return bucket


_buckets = _Buckets()


def features(text: str | None) -> np.ndarray:
    """The vector of a text: word counts, damped and of length one, then the
    statistics, each of the order of one.  Null counts as empty."""
    text = text or ""
    words = text.split()
    out = np.zeros(N_WORDS + len(STATISTICS), np.float32)
    if words:
        counts = np.bincount(np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words)),
                             minlength=N_WORDS)
        damped = np.log1p(counts)
        out[:N_WORDS] = damped / np.sqrt(damped @ damped)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = np.bincount(_KINDS[np.minimum(codes, 127)], minlength=5)
    lines = [x for x in text.split("\n") if x.strip()]
    size, n = max(1, len(text)), max(1, len(words))
    out[N_WORDS:] = (
        np.log1p(len(text)) / 10, np.log1p(len(words)) / 8, min(4.0, (size - kinds[0]) / n / 6),
        2 * kinds[1] / size, 4 * kinds[2] / size, 4 * kinds[3] / size, 4 * kinds[4] / size,
        len(set(words)) / n, (len(lines) - len(set(lines))) / max(1, len(lines)),
        np.log1p(size / max(1, len(lines))) / 8)
    return out


def _kind(code: int) -> int:
    """0 white space, 1 upper case, 2 digit, 3 symbol, 4 sentence mark, 5 other."""
    char = chr(code)
    return (0 if char.isspace() else 1 if char.isupper() else 2 if char.isdigit()
            else 4 if char in ".,;:!?" else 5 if char.isalpha() or code == 127 else 3)


_KINDS = np.array([_kind(c) for c in range(128)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        pairs = 0.5 * (sums ** 2 - (x ** 2) @ (self.factors ** 2)).sum(axis=1)
        return self.bias + x @ self.weights + pairs

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 12, batch: int = 256,
        rate: float = 0.02, decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
    """Fit by Adam on the logistic loss.  Without rows of both labels, the
    model is the constant share of label 1 (one half without any row)."""
    share = (y.sum() + 1) / (len(y) + 2)
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    params = [np.array([np.log(share / (1 - share))]), np.zeros(width), rng.normal(0, 0.05, (width, rank))]
    model = lambda: FactorisationMachine(float(params[0][0]), params[1], params[2])
    if len(np.unique(y)) < 2:
        params[2][:] = 0
        return model()
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            rows = order[start:start + batch]
            xb = x[rows].astype(np.float64)
            error = (model().scores(xb) - y[rows]) / len(rows)
            weighted = xb * error[:, None]
            factors = params[2]
            slopes = (np.array([error.sum()]), weighted.sum(axis=0) + decay * params[1],
                      weighted.T @ (xb @ factors) - (xb * weighted).sum(axis=0)[:, None] * factors
                      + decay * factors)
            step += 1
            for p, m, v, g in zip(params, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model()


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                      label: str = "quality", sample: int = 8000) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents, those whose keys have the
    smallest hashes.  Rows without a label or key are left out."""
    chosen = stored(labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
                    .select(F.col(key).alias("__key"), F.col(label).cast("double").alias("__label"))
                    .orderBy(F.xxhash64("__key"), "__key", "__label").limit(sample), "quality-sample")

    @F.pandas_udf("binary")
    def vector(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    # At most ``sample`` rows of known width reach the driver.
    rows = (docs.select(F.col(key).alias("__doc"), F.col(f"`{text}`").alias("__text"))
            .join(F.broadcast(chosen), F.col("__doc") == F.col("__key"))
            .select("__label", vector("__text").alias("x")).toArrow())
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16)
    return fit(x.reshape(rows.num_rows, N_WORDS + len(STATISTICS)), rows["__label"].to_numpy())


def quality_score(text: Column, model: FactorisationMachine, block: int = 256) -> Column:
    """The model's probability of label 1 for a text column."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        small = FactorisationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32))
        for texts in batches:
            parts = [small.scores(np.stack([features(t) for t in texts.iloc[at:at + block]])).astype(float)
                     for at in range(0, len(texts), block)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scores(text)
