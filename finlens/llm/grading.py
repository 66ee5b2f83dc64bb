"""Quality grades from an ordinal regression over hashed text.

A text's score is the mean weight of its byte trigrams, which show symbols,
capitals and layout as well as words; where a word repeats the one before it,
a feature of its own takes the trigram's place. Ordered thresholds cut the score into
grades (a cumulative-link model), so one set of weights gives the expected
grade and the probability of reaching any grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.text_spans import flat_bytes, hash_runs, row_groups, word_runs
from finlens.session import ship_package

BUCKET_BITS = 16
_ROWS = 64  # rows a training step looks at
_REPEAT = 0  # feature of a word equal to the one before it


@dataclass
class GradeModel:
    """``thresholds[k]`` is where the score passes from grade k to k + 1."""

    weights: np.ndarray
    thresholds: np.ndarray


def trigram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of every text, closed by a line end on both sides, and each text's first."""
    data, offsets = flat_bytes(texts)
    rows = len(texts)
    padded = np.full(len(data) + 2 * rows, ord("\n"), np.uint32)
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(rows), np.diff(offsets)) + 1] = data
    first = offsets + 2 * np.arange(rows + 1)
    codes = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    hashed = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(len(padded), dtype=bool)
    inside[first[1:] - 1] = inside[first[1:] - 2] = False
    hashed = hashed[inside[:-2]]
    starts, ends, _ = word_runs(data, offsets)
    words = hash_runs(data, starts, ends)
    hashed[starts[1:][words[1:] == words[:-1]]] = _REPEAT
    return hashed, offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_grades(texts: pa.Array, grades: np.ndarray, top: int, epochs: int = 8, rate: float = 3.0) -> GradeModel:
    """Fit grades 0..top by stochastic gradient descent with one rate per weight."""
    size = 1 << BUCKET_BITS
    rows = []
    for k in range(0, len(texts), 512):
        values, first = trigram_features(texts.slice(k, 512))
        for a, b in zip(first[:-1], first[1:]):
            found, counts = np.unique(values[a:b], return_counts=True)
            rows.append((found, counts / max(b - a, 1)))
    weights, seen = np.zeros(size), np.full(size, 1e-8)
    shares = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] + 1
    share = shares / (len(grades) + top + 1)
    thresholds, seen_t = np.log(share / (1 - share)), np.full(top, 1.0)
    for _ in range(epochs):
        for k in range(0, len(rows), _ROWS):
            part, y = rows[k : k + _ROWS], grades[k : k + _ROWS]
            index, value = np.concatenate([r[0] for r in part]), np.concatenate([r[1] for r in part])
            owner = np.repeat(np.arange(len(part)), [len(r[0]) for r in part])
            score = np.bincount(owner, weights[index] * value, len(part))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            above, below = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
            chance = np.maximum(above - below, 1e-9)
            step = np.bincount(index, (1 - above - below)[owner] * value, size) / len(part)
            used = np.flatnonzero(step)
            seen[used] += step[used] ** 2
            weights[used] += rate * -step[used] / np.sqrt(seen[used])
            pull = np.bincount(y, above * (1 - above) / chance, top + 1)[:-1] - np.bincount(y, below * (1 - below) / chance, top + 1)[1:]
            pull /= len(part)
            seen_t += pull**2
            thresholds = np.maximum.accumulate(thresholds + 0.1 * pull / np.sqrt(seen_t) + 1e-6 * np.arange(top))
    return GradeModel(weights, thresholds)


def reach_probabilities(model: GradeModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text reaches grade 1, 2, ..., one column per grade."""
    values, first = trigram_features(texts)
    sums = np.concatenate([[0.0], np.cumsum(model.weights[values])])
    score = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
    return _sigmoid(score[:, None] - model.thresholds)


def fit_quality(docs: DataFrame, ratings: DataFrame, top: int, max_rows: int = 16_000) -> GradeModel:
    """Fit a grade model on at most ``max_rows`` rated documents, chosen by a hash of the id.

    ``ratings`` has ``doc_id`` and ``grade`` (0..top; other values and nulls
    are left out). Without any rated document all texts reach every grade
    with probability 0.5.
    """
    turn = F.xxhash64(F.col("doc_id"), F.lit(2))
    usable = F.col("grade").between(0, top) & F.col("doc_id").isNotNull()
    chosen = ratings.where(usable).select("doc_id", F.col("grade").cast("int").alias("grade"), turn.alias("turn")).orderBy("turn", "grade").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if sum(b.num_rows for b in found):
            rated = pa.Table.from_batches(found)
            model = fit_grades(rated.column("text").cast(pa.large_string()).combine_chunks(), rated.column("grade").to_numpy(), top)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tolist()]), pa.array([model.thresholds.tolist()])], names=["weights", "thresholds"])

    # At most max_rows ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("turn", "grade", "text")
    found = rows.repartition(1).sortWithinPartitions("turn").mapInArrow(run, "weights array<double>, thresholds array<double>").first()
    if found is None:
        return GradeModel(np.zeros(1 << BUCKET_BITS), np.zeros(top))
    return GradeModel(np.array(found.weights), np.array(found.thresholds))


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``expected_grade`` and ``reach`` (probability of grade 1, 2, ...) to every document, replacing columns of those names.

    Null and empty texts count as a text of score 0.
    """
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c.lower() not in ("expected_grade", "reach")]
    rows = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", expected_grade double, reach array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            reach = reach_probabilities(broadcast.value, batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(reach) + 1, dtype=np.int32) * reach.shape[1]), pa.array(reach.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(axis=1)), lists], names=[*keep, "expected_grade", "reach"])

    return rows.mapInArrow(run, schema)
