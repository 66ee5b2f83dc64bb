"""Quality rules as a cascade that stops at the first rule a text breaks.

Rules differ in what they cost and in how many texts they reject. Both are
measured on a sample, and the rule that rejects most per second runs first,
so that most poor texts never reach the expensive rules. The order changes
the cost and which rule is named, not which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm.expressions import SPACES, bind, free_name, positions, words_of
from finlens.llm.tables import written

SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words that stand in a window of words found at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; of the sorted
    places left, each adds the words that the one before did not cover.
    """
    windows = F.transform(positions(F.size(words) - (window - 1)), lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(window)]).alias("h"), i.alias("i")))

    def repeated(found: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(found, j)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(found, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    add = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n"), i.alias("last"))
    return F.aggregate(F.sort_array(bind(F.sort_array(windows), repeated)), start, add, lambda acc: acc["n"])


def text_measures(docs: DataFrame) -> DataFrame:
    """Add measures of every whole text, replacing columns of their names; null counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one) and ``n_repeat_words`` (words in repeated three-word runs).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    by_words = bind(words_of(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    by_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    words, found = free_name(docs, "words"), free_name(docs, "lines")
    measured = docs.withColumns({words: by_words, found: by_lines})
    return measured.withColumns({
        "n_words": F.col(words)["n"].cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.col(found)["n"].cast("long"),
        "n_dup_lines": (F.col(found)["n"] - F.col(found)["distinct"]).cast("long"),
        "n_repeat_words": F.col(words)["repeated"].cast("long"),
    }).drop(words, found)


def default_rules() -> dict[str, Column]:
    """What makes a text poor, each a condition over ``text_measures`` and the text; broken where true."""
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}", ""))
    return {
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") * 10 > F.col("n_lines") * 3,
        "repeated_words": F.col("n_repeat_words") * 10 > F.col("n_words") * 3,
        "capitals": capitals * 10 > F.length(text) * 3,
        "letters": letters * 2 < F.col("word_chars"),
    }


def sample_documents(docs: DataFrame, rows: int = 2_000) -> DataFrame:
    """At most ``rows`` ids chosen by a hash, with all columns of ``docs``."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows).distinct()
    return written(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "rule_sample")


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of the rules, those that reject most per second of work first.

    Each rule runs alone over the sample, which has the columns it needs; the
    time of a rule that does nothing is taken off.
    """
    sample = written(sample, "rule_sample")

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))  # the first job also warms up
    idle = run(F.length("text") < 0)[0]
    found = {name: run(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0] - idle, 1e-3))


def apply_rules(docs: DataFrame, rules: Mapping[str, Column], order: list[str]) -> DataFrame:
    """Add ``broken_rule``, the first rule in ``order`` that a row breaks; null if it breaks none.

    Later rules are not evaluated for that row. A condition that is null is not broken.
    """
    first = F.lit(None).cast("string")
    for name in reversed(order):
        first = F.when(rules[name], F.lit(name)).otherwise(first)
    return docs.withColumn("broken_rule", first)
