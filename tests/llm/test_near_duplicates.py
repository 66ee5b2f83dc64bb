import random

import numpy as np
import pyarrow as pa
import pytest

from finlens.llm import near_duplicates as nd
from finlens.llm.components import connected_components


def words(text, size):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = [x for x in __import__("re").split("[\x20\x09-\x0d]+", w) if x]
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(rows, size, percent):
    sets = {i: words(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "straße", "Ok"]
    texts = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 4, 30, 120]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += ["", None, " \n", " ", "a b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_brute_force(spark, size):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, size, 80).collect()}
    assert got == brute_force(rows, size, 80)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e F")]
    got = sorted(map(str, nd.near_duplicates(spark.createDataFrame(rows, schema)).select("doc_id", "component_id", "kept").toPandas().values.tolist()))
    assert got == sorted(map(str, [[1.0, 1.0, True], [1.0, 1.0, True], [float("nan"), float("nan"), True], [2.0, 1.0, False]]))


def test_bit_counts_estimate_similarity(spark):
    rng = np.random.default_rng(1)
    pool = rng.integers(1, 1 << 63, 1100, dtype=np.uint64)
    a, b = pool[:1000], pool[100:]
    packed = nd.pack_low_bits(nd.minima(np.concatenate([a, b]), np.array([0, 1000, 2000])))
    df = spark.createDataFrame([([int(x) for x in packed[0].view(np.int64)], [int(x) for x in packed[1].view(np.int64)])], "a array<long>, b array<long>")
    from pyspark.sql import functions as F

    assert abs(df.select(nd.estimated_similarity(F.col("a"), F.col("b"))).first()[0] - 900 / 1100) < 0.15


@pytest.mark.parametrize("union", [5, 10, 20])
def test_estimate_rejects_no_small_sets_at_the_limit(union):
    rng, pairs, shared = np.random.default_rng(5), 20_000, union * 4 // 5
    b = rng.integers(1, 1 << 63, (pairs, union), dtype=np.uint64)
    packed = [nd.pack_low_bits(nd.minima(x.ravel(), np.arange(pairs + 1) * x.shape[1])) for x in (b[:, :shared], b)]
    x = packed[0] ^ packed[1]
    unequal = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(nd._FIELDS)).sum(axis=1)
    assert (unequal > nd.most_unequal_fields(80)).sum() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 300)}}


def test_whole_long_text_counts():
    text = " ".join(f"x{i}" for i in range(400_000))
    values, first = nd.shingle_sets(pa.array([text, None]), 5)
    assert np.diff(first).tolist() == [399_996, 0]


def test_texts_stay_in_place_when_few_have_candidates(spark, monkeypatch):
    plans, write = {}, nd.written
    monkeypatch.setattr(nd, "written", lambda df, name: plans.setdefault(name, df._jdf.queryExecution().toString()) and write(df, name))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "h i j k l m n")]
        got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 1, 3: 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans["sets"] and "SortMergeJoin" not in plans["sets"]
