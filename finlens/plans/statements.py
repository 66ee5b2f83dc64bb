"""Policy-statement corpus: building it from fetched pages, cleaning and
scoring each statement's language, and corpus-level summaries.

Scoring is one narrow projection per statement (no shuffle): boilerplate
removal, keyword counts by stance, rate-action flags, the keyword stance,
sentence-level lexicon sentiment and 400-word chunks for model scoring.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.operators.aggregates import value_shares
from finlens.operators.html import extract_links_batches, extract_text_batches
from finlens.operators.text import (
    chunk_words,
    classify_stance,
    clean_text,
    count_terms,
    sentences,
    lexicon_score,
    lexicon_terms,
    mention_flags,
    valence_map,
    with_sentiment,
    word_count,
)
from finlens.sources.tables import cached_table, read_table

STANCE_CATEGORIES = {"hawkish": "hawk_count", "dovish": "dove_count", "uncertainty": "uncertainty_count"}
SIGNAL_COLUMNS = (
    "doc_id", "issuer", "date", "year", "url", "cleaned_text", "word_count", "hawk_count", "dove_count",
    "uncertainty_count", "hawk_norm", "dove_norm", "net_hawk_score", "stance",
)
SENTIMENT_COLUMNS = ("sent_mean", "sent_std", "sent_min", "sent_max", "n_sentences", "pct_positive", "pct_negative")


def score_statements(texts: DataFrame, terms: dict[str, list[str]], valences: Column | None = None) -> DataFrame:
    """Keyword signals (and sentence sentiment when ``valences`` is given) for
    every statement with text."""
    base = texts.where(F.col("text").isNotNull()).withColumn("cleaned_text", clean_text(F.col("text")))
    cleaned = F.col("cleaned_text")
    counts = {col: count_terms(cleaned, terms.get(cat, [])) for cat, col in STANCE_CATEGORIES.items()}
    step = base.withColumns({"word_count": word_count(cleaned), **counts})
    denom = F.greatest(F.col("word_count"), F.lit(1)).cast("double")
    hawk = F.col("hawk_count") / denom * 100
    dove = F.col("dove_count") / denom * 100
    step = step.withColumns(
        {
            "hawk_norm": F.bround(hawk, 4),
            "dove_norm": F.bround(dove, 4),
            "net_hawk_score": F.bround(hawk - dove, 4),
        }
    ).withColumn("stance", classify_stance(F.col("net_hawk_score")))
    if valences is not None:
        step = with_sentiment(step, "cleaned_text", valences)
    return step


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_texts")


def _terms(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    return lexicon_terms(read_table(spark, data_dir, "stance_terms"))


def _valences(spark: SparkSession, data_dir: str) -> Column:
    return valence_map(read_table(spark, data_dir, "valence_words"))


def scored_statements(spark: SparkSession, data_dir: str, sentiment: bool = True) -> DataFrame:
    return score_statements(
        _texts(spark, data_dir), _terms(spark, data_dir), _valences(spark, data_dir) if sentiment else None
    )


def statement_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_statements(spark, data_dir, sentiment=False).select(*SIGNAL_COLUMNS)


def signal_passages(scored: DataFrame, terms: dict[str, list[str]]) -> DataFrame:
    """Sentences of ``score_statements`` results that hold hawkish or dovish terms, with what each adds to the document's score.

    ``driver_rank`` orders a document's sentences by the difference of both counts; ties share a rank.
    """
    parts = scored.select("doc_id", "word_count", F.posexplode(sentences(F.col("cleaned_text"))).alias("at", "sentence"))
    counts = {f"{c}_count": count_terms(F.col("sentence"), terms.get(name, [])) for c, name in (("hawk", "hawkish"), ("dove", "dovish"))}
    found = parts.withColumns(counts).where("hawk_count > 0 or dove_count > 0")
    net = F.col("hawk_count") - F.col("dove_count")
    order = Window.partitionBy("doc_id").orderBy(F.abs(net).desc())
    return found.select(
        "doc_id", (F.col("at") + 1).alias("sentence_no"), "sentence", "hawk_count", "dove_count",
        (net / F.greatest("word_count", F.lit(1)) * 100).alias("contribution"), F.dense_rank().over(order).alias("driver_rank"),
    )


def statement_signal_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences that drive each statement's hawk score, strongest first."""
    return signal_passages(scored_statements(spark, data_dir, sentiment=False), _terms(spark, data_dir))


def statement_rate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _texts(spark, data_dir).where(F.col("text").isNotNull())
    cleaned = texts.select("doc_id", clean_text(F.col("text")).alias("cleaned_text"))
    return cleaned.select("doc_id", *[c.alias(n) for n, c in mention_flags(F.col("cleaned_text")).items()])


def statement_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _texts(spark, data_dir).where(F.col("text").isNotNull())
    cleaned = texts.select("doc_id", clean_text(F.col("text")).alias("cleaned_text"))
    return with_sentiment(cleaned, "cleaned_text", _valences(spark, data_dir)).select("doc_id", *SENTIMENT_COLUMNS)


def statement_chunks(spark: SparkSession, data_dir: str, size: int = 400, min_chars: int = 51) -> DataFrame:
    texts = _texts(spark, data_dir).where(F.col("text").isNotNull())
    chunks = texts.select("doc_id", F.explode(chunk_words(clean_text(F.col("text")), size)).alias("c"))
    return chunks.select("doc_id", "c.chunk_no", "c.n_words", "c.chunk_text").where(F.length("chunk_text") >= min_chars)


def statement_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_statements(spark, data_dir)
    return s.groupBy("year").agg(
        F.avg("net_hawk_score").alias("net_hawk_score"),
        F.avg("sent_mean").alias("sent_mean"),
        F.avg("uncertainty_count").alias("uncertainty_count"),
        F.count("*").alias("n_docs"),
    )


def statement_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statement_signals(spark, data_dir)
    order = F.struct(
        F.col("word_count"),
        F.col("date").isNotNull().alias("_dated"),
        (-F.coalesce(F.unix_date("date"), F.lit(0))).alias("_early"),
        (-F.col("doc_id")).alias("_small_id"),
    )
    out = s.agg(
        F.max_by(F.struct("doc_id", "date", "word_count"), order).alias("t"),
        F.avg("word_count").alias("mean_word_count"),
    )
    return out.select("t.doc_id", "t.date", "t.word_count", "mean_word_count")


def stance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statement_signals(spark, data_dir)
    return value_shares(s, "stance", ("Hawkish", "Dovish", "Neutral"), count_name="n_docs").select("stance", "n_docs", "share")


# --- chunk-level model stance -------------------------------------------------------

Predictor = Callable[[pd.Series], pd.DataFrame]


def lexicon_chunk_probabilities(chunk_text: Column, valences: Column) -> Column:
    """Transparent stand-in for a sentiment classifier: the chunk's lexicon
    score ``c`` in [-1, 1] splits into positive ``max(c, 0)``, negative
    ``max(-c, 0)`` and neutral ``1 - |c|``."""
    c = lexicon_score(chunk_text, valences)
    # One scoring pass: the three probabilities read the same score.
    return F.transform(F.array(c), lambda v: F.struct(
        F.greatest(v, F.lit(0.0)).alias("positive"),
        F.greatest(-v, F.lit(0.0)).alias("negative"),
        (F.lit(1.0) - F.abs(v)).alias("neutral"),
    ))[0]


def probability_stance(pos: Column, neg: Column, neu: Column) -> Column:
    """Largest of positive (Hawkish), negative (Dovish) and neutral; ties in that order."""
    return (
        F.when(pos.isNull(), F.lit(None).cast("string"))
        .when((pos >= neg) & (pos >= neu), "Hawkish")
        .when(neg >= neu, "Dovish")
        .otherwise("Neutral")
    )


def chunk_model_stance(spark: SparkSession, data_dir: str, predictor: Predictor | None = None) -> DataFrame:
    """Mean positive, negative and neutral probability over each statement's
    chunks and the stance they imply.

    ``predictor`` maps a batch of chunk texts to a frame with columns
    positive, negative, neutral (for example a sentiment model loaded once
    per Python worker); it runs as an Arrow-batched UDF and rows it leaves
    null are skipped. Without one, the lexicon stand-in is used. Statements
    without chunks get null probabilities.
    """
    chunks = statement_chunks(spark, data_dir)
    if predictor is None:
        probs = lexicon_chunk_probabilities(F.col("chunk_text"), _valences(spark, data_dir))
    else:
        @F.pandas_udf("positive double, negative double, neutral double")
        def _predict(texts: pd.Series) -> pd.DataFrame:
            return predictor(texts)[["positive", "negative", "neutral"]]

        probs = _predict(F.col("chunk_text"))
    scored = chunks.withColumn("p", probs)
    per_doc = scored.groupBy("doc_id").agg(
        F.avg("p.positive").alias("positive"), F.avg("p.negative").alias("negative"), F.avg("p.neutral").alias("neutral"),
        F.count("p.positive").alias("n_chunks"),
    )
    docs = _texts(spark, data_dir).where(F.col("text").isNotNull()).select("doc_id")
    out = docs.join(per_doc, "doc_id", "left")
    return out.select(
        "doc_id", "positive", "negative", "neutral", F.coalesce("n_chunks", F.lit(0)).alias("n_chunks"),
        probability_stance(F.col("positive"), F.col("negative"), F.col("neutral")).alias("model_stance"),
    )


# --- corpus from fetched pages --------------------------------------------------------

CALENDAR_PATH = "/monetarypolicy/calendar"


def latest_good_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches only; for a URL fetched several times, its latest fetch."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    latest = ok.groupBy("url").agg(F.max_by(F.struct("year", "html"), F.col("fetched_at")).alias("p"))
    return latest.select("url", "p.year", "p.html")


def build_corpus(pages: DataFrame) -> DataFrame:
    """Statement links from calendar pages joined to the linked pages' main text."""
    good = latest_good_pages(pages)
    calendars = good.where(F.col("url").contains(CALENDAR_PATH))
    found = calendars.select("url", "year", "html").mapInPandas(
        extract_links_batches, "page_url string, year int, link_no int, link_url string"
    )
    bodies = good.where(~F.col("url").contains(CALENDAR_PATH)).select("url", "html").mapInPandas(
        extract_text_batches, "url string, text string"
    )
    joined = found.join(bodies, found["link_url"] == bodies["url"])
    date = F.try_to_date(F.regexp_extract(F.col("link_url"), r"monetary(\d{8})", 1), "yyyyMMdd")
    return joined.select(F.col("link_url").alias("url"), "year", date.alias("date"), "text")


def statement_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_corpus(read_table(spark, data_dir, "policy_pages"))


def corpus_job(spark: SparkSession, data_dir: str, out_dir: str, start_year: int = 2015, end_year: int = 2024) -> DataFrame:
    """Write the corpus sorted by date, reusing a complete one for the same year range."""
    path = f"{out_dir}/statement_corpus_{start_year}_{end_year}"

    def build():
        pages = read_table(spark, data_dir, "policy_pages").where(F.col("year").between(start_year, end_year))
        return build_corpus(pages).orderBy(F.col("date").asc_nulls_last(), "url")

    return cached_table(spark, path, build)


# --- lookups shared with the event study ------------------------------------------

def issuer_order() -> Window:
    return Window.partitionBy("issuer").orderBy(F.col("date").asc_nulls_last(), F.col("doc_id"))


def signals_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the per-document signals table with its sentiment columns."""
    path = f"{out_dir}/statement_signals"
    scored_statements(spark, data_dir).select(*SIGNAL_COLUMNS, *SENTIMENT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
