import math
import random
import re
from collections import Counter

import numpy as np

from finlens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, count):
    counts = {i: Counter(terms(t)) for i, t in docs}
    N, L = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in counts.items():
            m = 100 - 50 + 50 * sum(c.values()) * N // L
            s = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if s > 0:
                scored.append((-s, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:count])}
    return out


def corpus():
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(900)] + ["É", "世界", "x-y", "A.b"]
    make = lambda n: rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(n))
    docs = [(i, make(rng.choice([0, 1, 5, 40, 300]))) for i in rng.sample(range(10**6), 700)]
    docs += [(10**6 + k, docs[5][1]) for k in range(80)] + [(-1, None), (-2, "--- !")]
    return docs, [(i, make(rng.choice([1, 8, 60]))) for i in range(25)] + [(90, None), (91, "unheard"), (92, docs[5][1])]


def test_ranks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK", 64)
    monkeypatch.setattr(rs, "OPENED", 8)
    monkeypatch.setattr(rs, "QUERIES", 20)
    docs, items = corpus()
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    got = rs.ranked_search(frame, spark.createDataFrame(items, "item_id long, text string"), 50)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == brute_force(docs, items, 50)


def test_treap_returns_all_ties_and_no_lower_score():
    rng = np.random.default_rng(2)
    cells = np.unique(rng.integers(0, 37 * 500, 6000))
    impacts = rng.integers(1, 5, len(cells))
    treap = rs.Treap(cells // 500, cells % 500, impacts)
    for _ in range(20):
        rows = rng.choice(37, 6, replace=False)
        scores = np.bincount(cells % 500, impacts * np.isin(cells // 500, rows), 500).astype(int)
        docs, found = treap.best(rows, 10)
        assert dict(zip(docs.tolist(), found.tolist())) == {d: s for d, s in enumerate(scores) if s >= np.sort(scores)[-10]}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rs.ranked_search(docs.limit(0), items).count() == 0 and rs.ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in rs.ranked_search(docs, items).collect()] == [(1, 1, 1, 287 * (10**9 // 3000))]
