"""Exact path-dependent Shapley attributions for boosted trees.

The fitted trees (a few thousand nodes, bounded by the model, not by the data)
are packed into arrays and shipped with the task closure. Each task then
explains its rows batch by batch with NumPy. What a leaf contributes depends
only on which of its path's features the row agrees with, so these sums are
tabulated once per leaf and looked up for each row.

For a leaf with unique path features ``s`` (repeated features merged), let
``z_s`` be the share of training rows that follow the path's branch at that
feature and ``o_s`` whether the explained row does. With ``d`` features on
the path the leaf value ``v`` contributes to feature ``j``

    v * (o_j - z_j) * sum_k  k! (d-1-k)! / d!  *  [t^k] prod_{s != j} (z_s + o_s t)

and the base value is ``sum_leaves v * prod_s z_s`` (Lundberg, Erion and Lee,
2018). Contributions of all trees add up, so attributions plus the base value
equal the ensemble's raw margin exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from finlens.operators.boosting import BoostedTrees


@dataclass
class PackedTree:
    feat: np.ndarray  # (L, D) feature index per path slot, -1 for padding
    lo: np.ndarray  # (L, D) row follows the path when lo < x <= hi
    hi: np.ndarray
    z: np.ndarray  # (L, D) cover share, 1 for padding
    depth: np.ndarray  # (L,) unique features on the path
    value: np.ndarray  # (L,) leaf value
    shapley_w: np.ndarray  # (L, D) k!(d-1-k)!/d!


def _pack_tree(feature: np.ndarray, threshold: np.ndarray, node_value: np.ndarray, cover: np.ndarray) -> PackedTree:
    leaves = []

    def walk(node: int, path: list):
        f = int(feature[node])
        if f < 0:
            leaves.append((float(node_value[node]), path))
            return
        left, right = 2 * node + 1, 2 * node + 2
        walk(left, path + [(f, -np.inf, threshold[node], cover[left] / cover[node])])
        walk(right, path + [(f, threshold[node], np.inf, cover[right] / cover[node])])

    walk(0, [])
    max_d = max(1, max(len({f for f, *_ in p}) for _, p in leaves))
    L = len(leaves)
    feat = np.full((L, max_d), -1, dtype=np.int64)
    lo = np.full((L, max_d), -np.inf)
    hi = np.full((L, max_d), np.inf)
    z = np.ones((L, max_d))
    depth = np.zeros(L, dtype=np.int64)
    value = np.zeros(L)
    w = np.zeros((L, max_d))
    for li, (v, path) in enumerate(leaves):
        merged: dict[int, list] = {}
        for f, a, b, frac in path:
            cur = merged.setdefault(f, [-np.inf, np.inf, 1.0])
            cur[0], cur[1], cur[2] = max(cur[0], a), min(cur[1], b), cur[2] * frac
        for s, (f, (a, b, frac)) in enumerate(merged.items()):
            feat[li, s], lo[li, s], hi[li, s], z[li, s] = f, a, b, frac
        d = len(merged)
        depth[li], value[li] = d, v
        for k in range(d):
            w[li, k] = factorial(k) * factorial(d - 1 - k) / factorial(d)
    return PackedTree(feat, lo, hi, z, depth, value, w)


def pack_trees(model: BoostedTrees) -> list[PackedTree]:
    """All trees of a model with their leaves' paths."""
    return [_pack_tree(*tree) for tree in zip(model.feature, model.threshold, model.value, model.cover)]


def base_value(trees: list[PackedTree]) -> float:
    return float(sum(np.sum(t.value * np.prod(t.z, axis=1)) for t in trees))


def _contributions(t: PackedTree) -> np.ndarray:
    """(L, 2^D, D): each path slot's contribution, for every set of slots that a row may agree with (as bits)."""
    L, D = t.feat.shape
    o = ((np.arange(2**D)[:, None] >> np.arange(D)) & 1).astype(np.float64)
    out = np.zeros((L, 2**D, D))
    for j in range(D):
        poly = np.zeros((L, 2**D, D))
        poly[:, :, 0] = 1.0
        for s in range(D):
            if s != j:
                shifted = np.concatenate([np.zeros((L, 2**D, 1)), poly[:, :, :-1]], axis=2)
                poly = poly * t.z[:, None, s, None] + shifted * (o[:, s, None] * (t.feat[:, s] >= 0)[:, None, None])
        weighted = np.sum(poly * t.shapley_w[:, None, :], axis=2)
        out[:, :, j] = np.where(t.feat[:, j, None] >= 0, t.value[:, None] * (o[:, j] - t.z[:, j, None]) * weighted, 0.0)
    return out


def explain(x: np.ndarray, trees: list[PackedTree], rows: int = 512, tables: list[np.ndarray] | None = None) -> np.ndarray:
    """Attributions (R x F) of the ensemble margin for the rows of ``x`` (R x F), taken ``rows`` at a time.

    ``tables`` has every tree's contributions, if they are at hand from an earlier call.
    """
    phi = np.zeros(x.shape)
    # Between two neighbouring limits of a feature all values take the same branches.
    limits = []
    for f in range(x.shape[1]):
        ends = np.concatenate([np.concatenate([t.lo[t.feat == f], t.hi[t.feat == f]]) for t in trees])
        limits.append(np.append(np.unique(ends[np.isfinite(ends)]), np.inf))
    ranges = np.stack([np.searchsorted(cut[:-1], column) for cut, column in zip(limits, x.T)])
    for t, table in zip(trees, tables or map(_contributions, trees)):
        L, D = t.feat.shape
        table = table.reshape(L * 2**D, D)
        # The smallest type that holds a set of slots keeps these long tables in cache.
        kind, agrees = np.min_scalar_type(2**D - 1), []
        used = np.unique(t.feat[t.feat >= 0])
        for f in used:
            value = limits[f][:, None, None]
            inside = (value > t.lo) & (value <= t.hi) & (t.feat == f)
            agrees.append((inside << np.arange(D)).sum(axis=2).astype(kind))
        slots = (t.feat.reshape(-1, 1) == used).astype(np.float64)
        first = np.arange(L) * 2**D
        for a in range(0, len(x), rows):
            sets = np.zeros((len(x[a : a + rows]), L), kind)
            for f, bits in zip(used, agrees):
                sets += bits[ranges[f, a : a + rows]]
            phi[a : a + rows, used] += table.take(first + sets, axis=0).reshape(len(sets), L * D) @ slots
    return phi


def attribution_rows(df: DataFrame, id_col: str, features: list[str], model: BoostedTrees) -> DataFrame:
    """Long table (id, feature, value, shap, base_value) for every row of ``df``; a row's ``shap`` and base value add up to its log-odds.

    A missing value reads as 0 and stays null in ``value``.
    """
    trees = pack_trees(model)
    base = model.start + base_value(trees)

    def run(batches):
        # About 0.2 MB for a tree of depth 6, made once a task.
        tables = [_contributions(t) for t in trees]
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype="float64")
            phi = explain(np.nan_to_num(x, nan=0.0), trees, tables=tables)
            ids = np.repeat(pdf[id_col].to_numpy(), len(features))
            yield pd.DataFrame(
                {
                    id_col: ids,
                    "feature": np.tile(np.array(features, dtype=object), len(pdf)),
                    "value": x.reshape(-1),
                    "shap": phi.reshape(-1),
                    "base_value": base,
                }
            )

    schema = f"{id_col} long, feature string, value double, shap double, base_value double"
    return df.select(id_col, *features).mapInPandas(run, schema=schema)
