"""Mix sources to target weights by Poisson replication.

A source that should make up more of the mixture than it does has a target
repetition rate above one, the others below one. Each document draws its
number of copies from a Poisson distribution with that mean, from a uniform
number that depends only on its id and the seed, so a rerun or a lost task
gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.expressions import free_name
from finlens.llm.tables import written


def poisson_steps(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until it reaches 1 to double precision."""
    if not rate > 0:
        return []
    k = np.arange(int(rate + 12 * rate**0.5 + 40))
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(k * np.log(rate) - rate - log_factorial)), 1.0).tolist()


def _steps(rates: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in rates:
        yield batch.map(poisson_steps)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5, total: float | None = None) -> DataFrame:
    """Target repetition rate of every source: (source, rows, rate).

    ``weights`` (source, weight) gives the wanted shares; sources without a
    weight get none. Without it a source's share is its row count to the
    power ``smoothing``, which lifts small sources and holds back large ones.
    ``total`` is the expected size of the mixture, by default that of the input.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("rows"))
    if weights is None:
        shares = counts.withColumn("weight", F.pow("rows", F.lit(smoothing)))
    else:
        wanted = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        shares = counts.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    shares = written(shares.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))), "source_shares")
    whole = shares.agg(F.sum("weight").alias("w"), F.sum("rows").alias("n")).first()
    wanted_rows = total if total is not None else (whole.n or 0)
    share = F.col("weight") / F.lit(float(whole.w or 1) or 1.0)
    return shares.select("source", "rows", (share * F.lit(float(wanted_rows)) / F.col("rows")).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document by its source's rate and shuffle the result globally.

    Returns the columns of ``docs`` and ``copy_no`` (0, 1, ...), which
    replaces a column of that name. A null source is a source like any other;
    a source without a rate is left out. Rows that repeat an id draw the same
    number of copies.
    """
    name, steps, draw, copies, place = (free_name(docs, x) for x in ("rated_source", "steps", "draw", "copies", "place"))
    # One row per source, written so that Spark knows its size when it plans the join.
    rated = written(rates.select(F.col("source").alias(name), F.pandas_udf(_steps, "array<double>")("rate").alias(steps)), "source_rates")
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    n_copies = F.size(F.filter(steps, lambda p: p <= F.col(draw))).alias(copies)
    keep = [c for c in docs.columns if c.lower() != "copy_no"]
    counted = docs.select(*keep, drawn.alias(draw)).join(rated, F.col("source").eqNullSafe(F.col(name))).select(*keep, n_copies)
    repeated = counted.where(F.col(copies) > 0).select(*keep, F.explode(F.sequence(F.lit(0), F.col(copies) - 1)).alias("copy_no"))
    return repeated.withColumn(place, F.xxhash64("doc_id", "copy_no", F.lit(seed + 1))).repartition(place).sortWithinPartitions(place).drop(place)
