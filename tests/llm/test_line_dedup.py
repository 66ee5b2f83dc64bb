import random
import re
import time

import pyarrow as pa

from finlens.llm import line_dedup
from finlens.llm.line_dedup import drop_repeated_lines
from finlens.llm.tables import written
from finlens.llm.text_spans import row_groups


def brute_force(rows, percent=80):
    """Texts without lines that match an earlier one."""
    seen, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = {w for w in re.split("[\x20\x09-\x0d]+", line.lower()) if w}
            if not words or not any(100 * len(words & w) >= percent * len(words | w) for w in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[i] = None if text is None else "\n".join(kept)
    return out


def corpus():
    rng = random.Random(8)
    vocabulary = [f"v{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 5, 9, 12, 40]))] for _ in range(60)]
    rows = []
    for i in range(150):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(bases)) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                if line:
                    line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line).upper() if rng.random() < 0.1 else " ".join(line))
        rows.append((i * 3, "\n".join(lines)))
    return [*rows, (1, None), (2, ""), (4, "\n \n"), (451, "same\nsame\nSame  ")]


def test_lines_match_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 5, i) for i, t in rows], "doc_id long, text string, id string, n_removed int, repeated long").repartition(4)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "id", "repeated", "n_removed"]
    assert all(r.id == "x" and r.repeated == r.doc_id for r in got.collect())
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c\nd")]
    assert sorted(r.text for r in drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()) == ["a b c", "a b c", "a b c", "d"]


def test_variants_of_a_line_make_few_pairs(spark, monkeypatch):
    """All 300 variants resemble each other, but each needs only one earlier match."""
    rng, pairs, compare = random.Random(3), [], line_dedup._later_of_similar
    monkeypatch.setattr(line_dedup, "_later_of_similar", lambda found, *rest: pairs.append(found.count()) or compare(found, *rest))
    base = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(base[:k] + [f"x{i % 50}"] + base[k + 1 :])) for i, k in enumerate(rng.choices(range(60), k=300))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows)
    assert sum(pairs) < 10 * len(rows)


def test_variants_with_words_of_other_lines_make_few_pairs(spark, monkeypatch):
    """Each variant has several words of its own that other lines use too, and they are rarer than those of the common passage."""
    rng, pairs, compare = random.Random(5), [], line_dedup._later_of_similar
    monkeypatch.setattr(line_dedup, "_later_of_similar", lambda found, *rest: pairs.append(found.count()) or compare(found, *rest))
    base, others = [f"w{k}" for k in range(60)], [f"x{k}" for k in range(400)]
    rows = [(i, " ".join(base + rng.sample(others, 4))) for i in range(400)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows)
    assert sum(pairs) < 20 * len(rows)


def test_written_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in files.getAllFiles().mkString(" ").split() if "/shuffle_" in name}

    before = shuffled()
    table = written(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 1000


def test_groups_of_rows_are_small():
    texts = pa.record_batch({"text": ["a" * 1000] * 10_000})
    groups = list(row_groups(iter([texts])))
    assert sum(g.num_rows for g in groups) == 10_000 and max(g.num_rows for g in groups) <= 1100
