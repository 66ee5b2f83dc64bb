import hashlib
import random
import zlib

from finlens.llm.conversation_trie import conversation_trie, reopened

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(rows):
    """Every node of the trie, from plain dictionaries."""
    turns = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(c, []).append((role or "", text or ""))
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(turns.get(c - c % 5, [])[:h] + own[h:])
    nodes = {}
    for c, seq in rebuilt.items():
        for d in range(len(seq) + 1):
            nodes.setdefault(seq[:d], []).append(c)
    out = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if rebuilt[c] == node)
        parent = min(nodes[node[:-1]]) if node else None
        out.add((min(members), len(node), parent, len(members), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, rows):
    got = [tuple(r) for r in conversation_trie(reopened(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()]
    want = brute_force(rows)
    assert len(got) == len(want) and set(got) == want


def test_nodes_match_brute_force(spark):
    # Made-up turns from a small alphabet, so that many conversations begin alike.
    rng = random.Random(3)
    rows = []
    for c in rng.sample(range(400), 150):
        for t in range(rng.choice([1, 1, 2, 4, 7, 12])):
            rows.append((c, t, rng.choice(["user", "user", "bot"]), rng.choice(["hé", "ok", None, "ok"])))
    check(spark, rows)


def test_turnless_repeated_and_empty_conversations(spark):
    # Ids 11 to 14 have no conversation 10 to begin with, so short ones lose all their turns.
    rows = [(c, t, None, None) for c in (11, 12, 13, 14, 20, 21) for t in (1,)] + [(20, None, "user", "first"), (30, 1, "user", "x" * 3000)]
    check(spark, rows)
    check(spark, [(c, 1, "user", "same") for c in range(0, 500, 5)])
    assert conversation_trie(reopened(spark.createDataFrame([], SCHEMA))).count() == 0
