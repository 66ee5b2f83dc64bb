"""Toxicity scores from word n-grams, learnt online with FTRL-proximal.

Letters-only words, lower-cased, give hashed single words, pairs, and pairs
with one word between. A logistic model over them is fitted with one learning
rate per coordinate and an L1 penalty, which leaves few weights to ship to the
tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlens.llm.text_spans import LOWER, distinct_by_row, flat_bytes, hash_runs, mix, row_groups, word_runs

BUCKET_BITS = 20
_byte = np.arange(256)
_NOT_LETTER = ~((_byte >= 128) | (_byte >= 65) & (_byte <= 90) | (_byte >= 97) & (_byte <= 122))


def gram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs around one word of every text, and each text's first feature."""
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_runs(data, offsets, _NOT_LETTER)
    words = hash_runs(data, starts, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    out = np.empty((len(words), 3), np.int64)
    shift = np.uint64(64 - BUCKET_BITS)
    out[:, 0] = words >> shift
    for k, gap in enumerate((1, 2), start=1):
        # At the end of a row the grams fall back on the single word.
        out[:, k] = out[:, 0]
        together = row[gap:] == row[:-gap]
        grams = mix(words[:-gap] * np.uint64(0x9E3779B97F4A7C15) + words[gap:] + np.uint64(k)) >> shift
        out[: len(words) - gap, k] = np.where(together, grams, out[: len(words) - gap, 0]) if len(words) > gap else out[: len(words) - gap, 0]
    return out.ravel(), first * 3


class FtrlProximal:
    """Logistic regression over sets of feature numbers, one example at a time."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 1.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.bias_z, self.bias_n = 0.0, 0.0

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def bias(self) -> float:
        return -self.bias_z / ((self.beta + self.bias_n**0.5) / self.alpha)

    def learn(self, features: np.ndarray, label: int) -> None:
        w, b = self.weights(features), self.bias()
        error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
        square = error * error
        n = self.n[features]
        self.z[features] += error - (np.sqrt(n + square) - np.sqrt(n)) / self.alpha * w
        self.n[features] = n + square
        self.bias_z += error - ((self.bias_n + square) ** 0.5 - self.bias_n**0.5) / self.alpha * b
        self.bias_n += square


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_groups(batches):
        values, first = distinct_by_row(*gram_features(batch.column("text")))
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column("label"), lists], names=["turn", "label", "features"])


def _train(epochs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[np.ndarray, int]] = []
        for batch in batches:
            lists = batch.column("features")
            flat, first = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            rows += [(flat[a:b], y) for a, b, y in zip(first, first[1:], batch.column("label").to_pylist())]
        # Chance gradients add up with the square root of the rows, and so does the penalty that removes them.
        model = FtrlProximal(1 << BUCKET_BITS, l1=0.12 * len(rows) ** 0.5)
        for _ in range(epochs):
            for features, label in rows:
                model.learn(features, label)
        w = model.weights()
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(w[used], model.bias()))], names=["feature", "weight"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, epochs: int = 3, label_col: str = "toxic") -> dict[int, float]:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label_col`` (0 or 1; other values and
    nulls are left out). Returns the non-zero weights by feature number, with
    the bias at -1. Without labelled rows only the bias is returned, as 0.
    """
    turn = F.xxhash64(F.col("doc_id"), F.lit(1))
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label_col).cast("int").alias("label"), turn.alias("turn")).orderBy("turn", "label").limit(max_rows)
    # At most max_rows ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("turn", "label", "text")
    features = rows.mapInArrow(_featurize, "turn long, label int, features array<int>")
    model = features.repartition(1).sortWithinPartitions("turn").mapInArrow(_train(epochs), "feature long, weight double").collect()
    return {r.feature: r.weight for r in model} or {-1: 0.0}


def toxicity_scores(docs: DataFrame, model: dict[int, float], threshold: float = 0.3) -> DataFrame:
    """Score every whole text with a fitted model: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Null, empty and wordless texts get the score of the bias alone.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BUCKET_BITS)
        for feature, weight in broadcast.value.items():
            if feature >= 0:
                weights[feature] = weight
        for batch in row_groups(batches):
            values, first = gram_features(batch.column("text"))
            # Only the few features with a weight are made distinct by row.
            hit = np.flatnonzero(weights[values])
            keys = np.unique((np.searchsorted(first, hit, "right") - 1) << BUCKET_BITS | values[hit])
            total = np.bincount(keys >> BUCKET_BITS, weights[keys & ((1 << BUCKET_BITS) - 1)], batch.num_rows) + broadcast.value[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast(T.IntegerType()))
