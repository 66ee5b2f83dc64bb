import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_near_duplicates import brute_force, corpus

from finlens.llm import shingle_join as sj


@pytest.mark.parametrize("percent", [60, 85])
def test_components_match_brute_force(spark, percent):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sj.shingle_join(docs, 4, percent).collect()}
    want = brute_force(rows, 4, percent)
    # Bands are made for similarities from 0.85 on; below, links may be missing but none is invented.
    assert got == want if percent == 85 else all(got[i][0] == want[i][0] and got[i][1] >= want[i][1] for i in want)


def test_trees_lose_no_pair_of_a_bucket(spark):
    rng = np.random.default_rng(4)
    sets = {}
    for base in range(12):
        members = rng.integers(1, 1 << 63, 200, dtype=np.uint64)
        for copy in range(6):
            changed = members.copy()
            changed[: copy * 5] = rng.integers(1, 1 << 63, copy * 5, dtype=np.uint64)
            sets[base * 10 + copy] = np.unique(changed)
    rows = []
    for node, values in sets.items():
        bits = sj.bitmaps(values, np.array([0, len(values)]))[0]
        spare = len(values) - int(np.bitwise_count(bits).sum())
        rows.append((node % 2, node, len(values), spare, node // 30, node // 10 if node % 10 < 2 else node, [node % 2], *bits.view(np.int64).tolist()))
    placed = spark.createDataFrame(rows, "band long, node long, n long, spare long, group long, root long, bands array<long>, " + ", ".join(f"b{k} long" for k in range(sj.WORDS)))
    got = {(r.a, r.b) for r in sj.tree_pairs(placed, 85).collect()}
    root = {r[1]: r[5] for r in rows}
    similar = {
        (a, b) for a, b in itertools.combinations(sorted(sets), 2)
        if a % 2 == b % 2 and root[a] != root[b] and len(np.intersect1d(sets[a], sets[b])) * 100 >= 85 * len(np.union1d(sets[a], sets[b]))
    }
    assert similar and similar <= got and len(got) < 200


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert sj.shingle_join(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e F"), (3, None), (4, " \n"), (5, "one"), (6, "ONE")]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in sj.shingle_join(spark.createDataFrame(rows, schema)).withColumn("x", F.lit(1)).collect()}
    assert got == {(7, 2, 2), (None, 2, None), (2, 2, 2), (3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 5)}
