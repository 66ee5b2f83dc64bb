"""Pairwise-complete Pearson correlation between many series.

Series are in long form ``(obs, item, value)``, e.g. (date, asset, return).
Each series becomes one row and belongs to one block of items. Every pair of
blocks is one group of Spark's, which gets all sums of its pairs from matrix
products, a stretch of observations at a time. So a task holds the series of two
blocks, however many items there are, and each pair is finished where it is made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.session import materialize

#: Items per block; two blocks over ten years of days take about 50 MB.
BLOCK = 500
#: Observations that are turned into matrices together.
STRETCH = 512


def _correlations(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common observations and r (NaN if undefined) of the items ``left`` against ``right``."""
    seen = rows["_obs"].combine_chunks()
    at = pc.dictionary_encode(seen.flatten()).indices.to_numpy()
    item = np.repeat(np.arange(len(rows), dtype=np.int32), pc.list_value_length(seen).to_numpy())
    value = rows["_val"].combine_chunks().flatten().to_numpy()
    n, sxy, sx, sy, sxx, syy = np.zeros((6, len(left), len(right)))
    for start in range(0, int(at.max(initial=-1)) + 1, STRETCH):
        here = np.flatnonzero((at >= start) & (at < start + STRETCH))
        x, there = np.zeros((2, STRETCH, len(rows)))
        x[at[here] - start, item[here]] = value[here]
        there[at[here] - start, item[here]] = 1.0
        a, b, in_a, in_b = x[:, left], x[:, right], there[:, left], there[:, right]
        for total, part in ((n, in_a.T @ in_b), (sxy, a.T @ b), (sx, a.T @ in_b), (sy, in_a.T @ b), (sxx, (a * a).T @ in_b), (syy, in_a.T @ (b * b))):
            total += part
    with np.errstate(divide="ignore", invalid="ignore"):
        vx, vy = sxx - sx * sx / n, syy - sy * sy / n
        r = np.clip((sxy - sx * sy / n) / np.sqrt(vx * vy), -1.0, 1.0)
    # Sums of squares from raw moments can come out a hair off zero.
    return n, np.where((n >= 2) & (vx > 1e-12 * sxx) & (vy > 1e-12 * syy), r, np.nan)


def _block_pair(rows: pa.Table) -> pa.Table:
    low, high = rows["_a"][0].as_py(), rows["_b"][0].as_py()
    own = rows["_own"].to_numpy()
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    n, r = _correlations(rows, left, right)
    if low == high:
        np.fill_diagonal(r, np.where(np.isnan(r.diagonal()), np.nan, 1.0))
    i, j = np.nonzero(n > 0)
    a, b = (rows["_item"].take(pa.array(k)) for k in (left[i], right[j]))
    found = [pa.array(n[i, j].astype(np.int64)), pa.array(r[i, j], from_pandas=True)]
    names = ["grp", "item_a", "item_b", "n_obs", "r"]
    grp = pa.repeat(rows["_grp"][0], len(i))
    out = pa.table([grp, a, b, *found], names=names)
    return out if low == high else pa.concat_tables([out, pa.table([grp, b, a, *found], names=names)])


def pairwise_correlation(df: DataFrame, obs: str, item: str, value: str, by: str | None = None, block: int = BLOCK) -> DataFrame:
    """One row per ordered pair (item_a, item_b), optionally per group ``by``,
    with ``n_obs`` common observations and Pearson ``r`` (null with fewer than
    two or a constant side).

    A series must fit in one row, as one value per calendar day does.
    """
    grp = F.col(by).cast("string") if by else F.lit(None).cast("string")
    base = df.select(
        grp.alias("_grp"), F.col(obs).alias("_obs"), F.col(item).cast("string").alias("_item"),
        F.col(value).cast("double").alias("_val"),
    ).where(F.col("_item").isNotNull() & F.col("_val").isNotNull() & ~F.isnan("_val"))
    lists = base.groupBy("_grp", "_item").agg(F.collect_list(F.struct("_obs", "_val")).alias("_xs"))
    series = materialize(lists.select("_grp", "_item", "_xs._obs", "_xs._val"))
    most = series.groupBy("_grp").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-most // block))
    own = F.pmod(F.xxhash64("_item"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.select("_grp", "_item", "_obs", "_val", "_own", F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"))
    out = pairs.groupBy("_grp", "_a", "_b").applyInArrow(_block_pair, "grp string, item_a string, item_b string, n_obs long, r double")
    return out.withColumnRenamed("grp", by) if by else out.drop("grp")
