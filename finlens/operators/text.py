"""Text scoring of policy statements as per-row Spark expressions.

Cleaning, term counting, rate-action flags, sentence splitting, lexicon
sentiment and chunking are all narrow projections (regular expressions and
higher-order array functions), so a corpus of any size is scored in one
pass with no shuffle. Lexicons are small fixed tables; they are turned into
literal maps after a size check rather than joined per word.

Regular expressions use ``(?U)`` so that ``\\s``, ``\\d`` and ``\\w`` are
Unicode-aware (a no-break space is white space) and ``\\z`` for the very
end of the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Boilerplate removed from statements before scoring, in this order: release
# time lines, the immediate-release banner, implementation notes and voting
# records (each up to the next blank line or the end), URLs, rows of
# asterisks and links to statement pages.
BOILERPLATE_PATTERNS = (
    r"For release at \d+:\d+ [ap]\.m\. E[SD]T",
    r"For immediate release",
    r"Implementation Note.*?(?=\n\n|\z)",
    r"Voting for this action:.*?(?=\n\n|\z)",
    r"Voting against.*?(?=\n\n|\z)",
    r"https?://\S+",
    r"\*{3,}",
    r"\d{4}/monetary\d+[a-z]*\.htm",
)

# Rate-action and balance-sheet mentions; ``.{0,n}`` allows up to n characters of any kind.
MENTION_PATTERNS = {
    "mentions_rate_increase": r"(raise|increase|hike).{0,30}(rate|federal funds)",
    "mentions_rate_cut": r"(cut|lower|reduce|decrease).{0,30}(rate|federal funds)",
    "mentions_hold": r"(maintain|hold|keep).{0,30}(rate|federal funds|target)",
    "mentions_qe": r"(asset purchase|quantitative eas|purchase program)",
    "mentions_qt": r"(balance sheet.{0,20}reduc|quantitative tight|runoff)",
}

WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"
SENTENCE_BREAK = r"(?U)(?<=[.!?])[\s\x{1c}-\x{1f}]+"
LETTER_RUN = r"(?U)\p{L}+"
MAX_LEXICON_ROWS = 100_000


def clean_text(text: Column, patterns: Sequence[str] = BOILERPLATE_PATTERNS) -> Column:
    """Replace each boilerplate pattern with a space (case-insensitive, dot
    matches newline), then collapse white space runs and trim."""
    out = text
    for p in patterns:
        out = F.regexp_replace(out, "(?isU)" + p, " ")
    return F.trim(F.regexp_replace(out, WHITESPACE, " "))


def word_count(cleaned: Column) -> Column:
    """White-space separated tokens of already collapsed text."""
    return F.regexp_count(cleaned, F.lit(r"[^ ]+")).cast("int")


def count_substrings(text_lower: Column, term: str) -> Column:
    """Non-overlapping occurrences of a lower-case term (``str.count`` semantics)."""
    t = term.lower()
    removed = F.length(text_lower) - F.length(F.replace(text_lower, F.lit(t), F.lit("")))
    return (removed / F.lit(len(t))).cast("int")


def count_terms(cleaned: Column, terms: Sequence[str]) -> Column:
    """Sum of case-insensitive substring counts of every term ('ease' counts
    inside 'increase')."""
    low = F.lower(cleaned)
    total = F.lit(0)
    for t in terms:
        if t:
            total = total + count_substrings(low, t)
    return total.cast("int")


def mention_flags(cleaned: Column, patterns: dict[str, str] = MENTION_PATTERNS) -> dict[str, Column]:
    return {name: F.coalesce(cleaned.rlike("(?isU)" + p), F.lit(False)).cast("int") for name, p in patterns.items()}


def classify_stance(score: Column, threshold: float = 0.5) -> Column:
    return F.when(score > threshold, "Hawkish").when(score < -threshold, "Dovish").otherwise("Neutral")


def lexicon_terms(terms: DataFrame, category_col: str = "category", term_col: str = "term") -> dict[str, list[str]]:
    """Terms per category of a small fixed lexicon table (size-checked)."""
    rows = terms.select(category_col, term_col).limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError("term lexicon is too large to inline; join it instead")
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r[0], []).append(r[1])
    return {k: sorted(set(v)) for k, v in out.items()}


def valence_map(words: DataFrame, token_col: str = "token", value_col: str = "valence") -> Column:
    """Literal map token -> valence from a small fixed lexicon (size-checked)."""
    rows = words.select(token_col, value_col).limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError("valence lexicon is too large to inline; join it instead")
    pairs = {r[0].lower(): float(r[1]) for r in rows if r[0] is not None and r[1] is not None}
    if not pairs:
        return F.create_map().cast("map<string,double>")
    keys = sorted(pairs)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(pairs[k]) for k in keys]))


def sentences(cleaned: Column, min_chars: int = 21) -> Column:
    """Split after '.', '!' or '?' at white space; keep pieces of at least
    ``min_chars`` characters, or the whole text when none is left."""
    pieces = F.filter(F.split(cleaned, SENTENCE_BREAK), lambda s: F.length(s) >= min_chars)
    return F.when(F.size(pieces) > 0, pieces).otherwise(F.array(cleaned))


def lexicon_score(sentence: Column, valences: Column) -> Column:
    """Sum of token valences normalised to [-1, 1] by ``s / sqrt(s^2 + 15)``."""
    tokens = F.regexp_extract_all(F.lower(sentence), F.lit(LETTER_RUN), 0)
    s = F.aggregate(tokens, F.lit(0.0), lambda acc, t: acc + F.coalesce(F.element_at(valences, t), F.lit(0.0)))
    return F.when(s == 0, F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(15.0)))


def _rint(c: Column, places: int) -> Column:
    scale = float(10**places)
    return F.rint(c * scale) / scale


SENTIMENT_COLUMNS = ("sent_mean", "sent_std", "sent_min", "sent_max", "n_sentences", "pct_positive", "pct_negative")


def with_sentiment(df: DataFrame, cleaned: str, valences: Column, places: int = 4) -> DataFrame:
    """Add the per-document summary of sentence scores.

    The scores array is materialised once as a column and every statistic
    reads it, so each sentence is tokenised and scored exactly once.
    """
    scored = df.withColumn("_scores", F.transform(sentences(F.col(cleaned)), lambda s: lexicon_score(s, valences)))
    scores = F.col("_scores")
    n = F.size(scores).cast("double")
    with_mean = scored.withColumn("_mean", F.aggregate(scores, F.lit(0.0), lambda a, x: a + x) / n)
    mean = F.col("_mean")
    dev = F.aggregate(scores, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    pos = F.size(F.filter(scores, lambda x: x > 0.05)).cast("double") / n
    neg = F.size(F.filter(scores, lambda x: x < -0.05)).cast("double") / n
    out = with_mean.withColumns(
        {
            "sent_mean": _rint(mean, places),
            "sent_std": _rint(F.sqrt(dev), places),
            "sent_min": _rint(F.array_min(scores), places),
            "sent_max": _rint(F.array_max(scores), places),
            "n_sentences": F.size(scores).cast("int"),
            "pct_positive": F.bround(pos, places),
            "pct_negative": F.bround(neg, places),
        }
    )
    return out.drop("_scores", "_mean")


def chunk_words(cleaned: Column, size: int = 400) -> Column:
    """Array of (chunk_no, n_words, chunk_text) for consecutive ``size``-word chunks."""
    words = F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))
    n_chunks = F.ceil(F.size(words) / F.lit(float(size))).cast("int")
    idx = F.when(n_chunks > 0, F.sequence(F.lit(0), n_chunks - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        idx,
        lambda k: F.struct(
            k.alias("chunk_no"),
            F.size(F.slice(words, k * size + 1, size)).cast("int").alias("n_words"),
            F.array_join(F.slice(words, k * size + 1, size), " ").alias("chunk_text"),
        ),
    )
