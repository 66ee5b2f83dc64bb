import math
import re

import numpy as np
import pandas as pd
import pytest
from helpers import assert_frames_match
from pyspark.sql import functions as F

from finlens.operators import html as H
from finlens.operators import text as X
from finlens.plans import statements as S

# Invented statement text, made up for these tests.
SAMPLE = (
    "For release at 2:00 p.m. EST\n\nFor immediate release\n\nThe Committee decided to raise the target range "
    "for the federal funds rate. Inflation remains elevated! Uncertainty is high.\n\n"
    "Implementation Note issued today.\nDetails follow.\n\nVoting for this action: A, B.\n\n"
    "See https://example.org/x and 2024/monetary20240131a.htm ***** done.\n"
)


def _score(spark, texts, terms):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r for r in S.score_statements(df, terms).collect()}


def _py_clean(text):
    for p in X.BOILERPLATE_PATTERNS:
        text = re.sub(p.replace(r"\z", r"\Z"), " ", text, flags=re.DOTALL | re.IGNORECASE)
    return re.sub(r"\s+", " ", text).strip()


def test_cleaning_matches_python_rules(spark):
    got = _score(spark, [SAMPLE], {})[0].cleaned_text
    assert got == _py_clean(SAMPLE)
    assert "release" not in got.lower() and "Voting" not in got and "http" not in got and "***" not in got


def test_term_counts_are_substring_counts(spark):
    out = _score(spark, ["increase uncertainty", ""], {"dovish": ["ease", "uncertainty"], "uncertainty": ["uncertain", "uncertainty"]})
    assert (out[0].hawk_count, out[0].dove_count, out[0].uncertainty_count) == (0, 2, 2)
    assert (out[1].word_count, out[1].net_hawk_score, out[1].stance) == (0, 0.0, "Neutral")


def test_signals_brute_force(spark, sf001):
    terms = X.lexicon_terms(spark.read.parquet(f"{sf001}/stance_terms.parquet"))
    got = S.statement_signals(spark, sf001).toPandas().set_index("doc_id")
    texts = pd.read_parquet(f"{sf001}/policy_texts.parquet").dropna(subset=["text"])
    assert len(got) == len(texts)
    for r in texts.itertuples():
        clean = _py_clean(r.text)
        wc = len(clean.split())
        low = clean.lower()
        counts = {c: sum(low.count(t) for t in terms.get(c, [])) for c in ("hawkish", "dovish", "uncertainty")}
        hawk = counts["hawkish"] / max(wc, 1) * 100
        dove = counts["dovish"] / max(wc, 1) * 100
        row = got.loc[r.doc_id]
        assert row.cleaned_text == clean and row.word_count == wc
        assert (row.hawk_count, row.dove_count, row.uncertainty_count) == (counts["hawkish"], counts["dovish"], counts["uncertainty"])
        assert abs(row.net_hawk_score - round(hawk - dove, 4)) <= 1e-4 + 1e-12


def _py_sentiment(text, valence):
    pieces = [s for s in re.split(r"(?<=[.!?])\s+", text) if len(s) > 20] or [text]
    scores = []
    for s in pieces:
        total = sum(valence.get(t, 0.0) for t in re.findall(r"[^\W\d_]+", s.lower()))
        scores.append(0.0 if total == 0 else total / math.sqrt(total * total + 15))
    a = np.array(scores)
    return a.mean(), a.std(), len(a), (a > 0.05).mean()


def test_sentiment_brute_force(spark, sf001):
    val = pd.read_parquet(f"{sf001}/valence_words.parquet")
    valence = dict(zip(val.token.str.lower(), val.valence))
    got = S.statement_sentiment(spark, sf001).toPandas().set_index("doc_id")
    texts = pd.read_parquet(f"{sf001}/policy_texts.parquet").dropna(subset=["text"])
    for r in texts.itertuples():
        mean, std, n, pos = _py_sentiment(_py_clean(r.text), valence)
        row = got.loc[r.doc_id]
        assert row.n_sentences == n and abs(row.sent_mean - mean) <= 5e-5 and abs(row.sent_std - std) <= 5e-5
        assert abs(row.pct_positive - pos) <= 5e-5


def test_chunks_rebuild_the_text(spark):
    words = " ".join(["a"] * 801)
    df = spark.createDataFrame([(1, words)], "doc_id long, cleaned string")
    chunks = df.select(F.explode(X.chunk_words(F.col("cleaned"))).alias("c")).select("c.*").collect()
    assert [c.n_words for c in chunks] == [400, 400, 1]
    assert " ".join(c.chunk_text for c in chunks) == words


def test_chunk_query_drops_short_chunks(spark, sf001):
    chunks = S.statement_chunks(spark, sf001).toPandas()
    assert (chunks.chunk_text.str.len() > 50).all() and (chunks.n_words <= 400).all()
    texts = S.statement_signals(spark, sf001).select("doc_id", "word_count").toPandas().set_index("doc_id")
    per_doc = chunks.groupby("doc_id").n_words.sum()
    assert (per_doc <= texts.word_count.loc[per_doc.index]).all()


def test_rate_mentions(spark):
    df = spark.createDataFrame([("We decided to raise the federal funds target.",), ("Asset purchases continue; balance sheet runoff.",)], "t string")
    flags = df.select(*[c.alias(n) for n, c in X.mention_flags(F.col("t")).items()]).collect()
    assert flags[0].mentions_rate_increase == 1 and flags[0].mentions_hold == 0
    assert flags[1].mentions_qe == 1 and flags[1].mentions_qt == 1


def test_model_stance_with_a_custom_predictor(spark, sf001):
    def predictor(texts):
        n = len(texts)
        return pd.DataFrame({"positive": [0.2] * n, "negative": [0.5] * n, "neutral": [0.3] * n})

    out = S.chunk_model_stance(spark, sf001, predictor).toPandas()
    with_chunks = out[out.n_chunks > 0]
    assert (with_chunks.model_stance == "Dovish").all() and np.allclose(with_chunks.negative, 0.5)
    assert out[out.n_chunks == 0].positive.isna().all()
    default = S.chunk_model_stance(spark, sf001).toPandas()
    ok = default.dropna(subset=["positive"])
    assert np.allclose(ok.positive + ok.negative + ok.neutral, 1.0)


def test_main_text_and_links():
    # Invented pages, made up for these tests.
    page = (
        "<html><head><script>var x = 1;</script><title>T</title></head><body>"
        "<div class='nav'>Menu</div><div class='col-xs-12 col-sm-8 col-md-8'><p>Body <b>text</b></p>"
        "<p>More &amp; more</p></div></body></html>"
    )
    assert H.main_text(page) == "Body text More & more"
    assert H.main_text("<html><body><div id='article'>A <i>b</i></div></body></html>") == "A b"
    assert H.main_text("<html><head><script>s()</script></head><body><p>x</p></body></html>") == "x"
    cal = (
        "<a href='/newsevents/pressreleases/monetary20200101a.htm'> Press Release </a>"
        "<a href='/newsevents/pressreleases/monetary20200101a.htm'>STATEMENT</a>"
        "<a href='/monetarypolicy/minutes.htm'>Statement</a>"
        "<a href='https://x.org/newsevents/pressreleases/monetary20200202a.htm'>Implementation note</a>"
    )
    assert H.links(cal, "https://bank.example.org/monetarypolicy/calendar2020.htm") == [
        "https://bank.example.org/newsevents/pressreleases/monetary20200101a.htm"
    ] * 2


def test_corpus_build(spark, sf001):
    corpus = S.statement_corpus_build(spark, sf001).toPandas()
    assert len(corpus) > 0 and corpus.text.notna().all()
    dated = corpus.dropna(subset=["date"])
    assert (dated.url.str.extract(r"monetary(\d{8})")[0] == dated.date.map(lambda d: d.strftime("%Y%m%d"))).all()


def test_longest_and_counts(spark, sf001):
    sig = S.statement_signals(spark, sf001).toPandas()
    top = S.statement_longest(spark, sf001).first()
    assert top.word_count == sig.word_count.max() and abs(top.mean_word_count - sig.word_count.mean()) < 1e-9
    counts = S.stance_counts(spark, sf001).toPandas()
    assert counts.n_docs.sum() == len(sig) and abs(counts.share.sum() - 1) < 1e-12


def test_deeply_nested_page_is_read():
    from finlens.operators.html import links, main_text

    page = "<p>word " * 5000 + '<a href="/newsevents/pressreleases/monetary1.htm">Statement</a>'
    assert main_text(page, fallback_chars=10**6).count("word") == 5000
    assert links(page, "https://bank.example.org/x") == ["https://bank.example.org/newsevents/pressreleases/monetary1.htm"]
