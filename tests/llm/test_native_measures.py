import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from finlens.llm.fingerprints import half_replaced, likeness, id_ranges, merged, sketch
from finlens.llm.quality_rules import apply_rules, default_rules, order_rules, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(covered))


def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(["a ", "b ", "c\n", "é ", "a b c ", "\n", "#", " ", "\t", "世"]) for _ in range(rng.randrange(80))) for _ in range(150)]
    return [None, "", " \n ", "a", "a a a a", "x y z x y z", *made]


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts())], "doc_id long, text string, n_words string")
    got = text_measures(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) for r in got] == [measures(t) for t in texts()]


def test_cascade_keeps_the_same_rows_in_any_order(spark):
    plain = "The quick brown fox jumps over a lazy dog while seven bold wizards brew potions. "
    rows = [(1, plain), (2, plain.upper()), (3, "a# b* c$ d% " * 9), (4, "one line\n" * 30), (5, None), (None, "12 34 56 78"), (1, plain)]
    docs, rules = text_measures(spark.createDataFrame(rows, "doc_id long, text string")), default_rules()
    order = order_rules(docs, rules)
    assert sorted(order) == sorted(rules)
    for names in (order, order[::-1]):
        assert [r.broken_rule is None for r in apply_rules(docs, rules, names).collect()] == [True, False, False, False, True, False, True]
    assert order_rules(docs.limit(0), rules) and apply_rules(docs.limit(0), rules, order).count() == 0


def test_ranges_of_ids_are_ordered_and_know_what_follows(spark):
    ids = sorted(random.Random(4).sample(range(-(10**6), 10**6), 3000))
    frame = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    part, following = id_ranges(frame, 40)
    placed = [r.part for r in frame.select("doc_id", part.alias("part")).orderBy("doc_id").collect()]
    assert placed == sorted(placed) and len(set(placed)) > 30 and max(map(placed.count, set(placed))) < 300
    firsts = [ids[placed.index(k)] for k in sorted(set(placed))]
    assert following == list(zip(sorted(set(placed)), firsts[1:] + firsts[:1]))


def test_edited_copies_at_scale_match_plain_python(spark):
    rng = random.Random(6)
    rows = {i: "".join(rng.choice("abé世 ") for _ in range(rng.randrange(30))) for i in rng.sample(range(10**9), 2000)}
    ids, want = sorted(rows), {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(rows[i]) // 2
        want[i] = rows[i][: len(rows[i]) - half] + rows[after][:half]
    assert {r.doc_id: r.edited for r in half_replaced(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()} == want


def test_edited_copies(spark):
    rows = [(5, "abcdefg"), (2, "éé"), (9, None), (7, "12345678901"), (11, "x"), (None, "lost")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.edited for r in half_replaced(docs).collect()}
    assert got == {2: "éa", 5: "abcd123", 7: "123456", 9: "", 11: "x", None: "lo"}
    assert half_replaced(docs.limit(0)).count() == 0
    repeated = half_replaced(docs.union(docs)).collect()
    assert len(repeated) == 12 and {(r.doc_id, r.edited) for r in repeated} == set(got.items())


def test_sketches_estimate_containment_and_merge(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    rows = [(" ".join(words), " ".join(words[3000:6000]), " ".join(words[:12_000]), " ".join(words[11_996:]))]
    df = spark.createDataFrame(rows, "whole string, part string, a string, b string").select(*[sketch(F.col(c)).alias(c) for c in ("whole", "part", "a", "b")])
    r = df.select(likeness(F.col("whole"), F.col("part")).alias("part"), (merged(F.col("a"), F.col("b")) == F.col("whole")).alias("same"), F.size("whole").alias("n"), likeness(F.col("a"), F.col("b")).alias("apart")).first()
    assert r.part == 1 and r.same and r.apart == 0 and r.n == pytest.approx(5000, rel=0.1)


def test_sketches_of_short_texts(spark):
    df = spark.createDataFrame([("one two", "One  two\n"), ("", None), ("a", "b"), ("a", "")], "a string, b string")
    pairs = df.select(likeness(sketch(F.col("a")), sketch(F.col("b"))).alias("x"), F.size(sketch(F.col("a"))).alias("n")).collect()
    assert [(r.x, r.n) for r in pairs] == [(1, 1), (1, 0), (0, 1), (0, 1)]
    assert hashlib.sha256(b"").hexdigest() == df.select(F.sha2(F.lit(""), 256)).first()[0]


def test_measures_keep_columns_named_like_their_own(spark):
    docs = spark.createDataFrame([(1, "a b", "w", "l", "x", "y")], "doc_id long, text string, words string, lines string, _words string, _lines string")
    row = text_measures(docs).first()
    assert (row.words, row.lines, row._words, row._lines, row.n_words, row.n_lines) == ("w", "l", "x", "y", 2, 1)
