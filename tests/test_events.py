import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finlens.functions.stats import correlation_p, t_two_sided_p
from finlens.plans import events as E
from finlens.plans import statements


def test_t_tail_matches_published_tables():
    # Two-sided 5% and 1% critical values of Student's t.
    assert abs(t_two_sided_p(2.228, 10) - 0.05) < 1e-4
    assert abs(t_two_sided_p(2.086, 20) - 0.05) < 1e-4
    assert abs(t_two_sided_p(3.169, 10) - 0.01) < 1e-4
    assert abs(t_two_sided_p(1.0, 1) - 0.5) < 1e-12
    assert abs(t_two_sided_p(12.706, 1) - 0.05) < 1e-4
    # At very many degrees of freedom t is normal.
    assert abs(t_two_sided_p(1.959964, 1e9) - 0.05) < 1e-7 and abs(t_two_sided_p(6.0, 1e9) / 1.973175e-9 - 1) < 1e-4
    assert correlation_p(1.0, 10) == 0.0


def _bars(spark, closes, asset="EQ.CORE"):
    start = dt.date(2021, 1, 4)
    rows = [(asset, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "asset string, date date, close double")


def test_event_returns_hand_case(spark):
    bars = _bars(spark, [100, 100, 100, 110, 121])
    stmts = spark.createDataFrame(
        [(1, "b", dt.date(2021, 1, 7), 0.1, 1.0, 0.9, 2, "Neutral", 0.0), (2, "b", dt.date(2021, 1, 6), 0.1, 1.0, 0.9, 2, "Neutral", 0.0)],
        "doc_id long, issuer string, date date, net_hawk_score double, hawk_norm double, dove_norm double, uncertainty_count int, stance string, sent_mean double",
    )
    out = {r.doc_id: r for r in E.event_study(stmts, bars, assets=("EQ.CORE",)).collect()}
    r = out[1]
    assert abs(r.day0_ret - 10) < 1e-9 and abs(r.fwd_ret - 10) < 1e-9 and abs(r.pre_ret - 10) < 1e-9
    assert 2 not in out  # the third calendar date is position 2 < window


def test_as_of_alignment_goes_forward(spark):
    bars = _bars(spark, [1, 2, 3, 4, 5, 6, 7, 8]).where(F.dayofweek("date").isin(2, 4, 6))
    lookup = E.day_to_position(bars, ("EQ.CORE",)).toPandas().set_index("day").pos
    dates = sorted(bars.toPandas().date)
    for day, pos in lookup.items():
        assert dates[pos] >= day and (pos == 0 or dates[pos - 1] < day)


def test_average_ranks_match_pandas(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "x": rng.integers(0, 20, 300).astype(float)})
    got = E.average_ranks(spark.createDataFrame(pdf.reset_index()), ["g"], "x", "r").toPandas().set_index("index").r
    expect = pdf.groupby("g").x.rank(method="average")
    assert np.allclose(got.sort_index().to_numpy(), expect.sort_index().to_numpy())


def test_correlation_tests_against_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=40)
    y = 0.5 * x + rng.normal(size=40)
    y[3] = np.nan
    pdf = pd.DataFrame({"k": "a", "x": x, "y": y, "doc_id": range(40)})
    small = pd.DataFrame({"k": "b", "x": [1.0, 2.0, 3.0, 4.0], "y": [2.0, 1.0, 4.0, 3.0], "doc_id": range(4)})
    out = E.correlation_tests(spark.createDataFrame(pd.concat([pdf, small])), ["k"]).toPandas().set_index("k")
    assert "b" not in out.index  # four complete pairs are too few
    ok = pdf.dropna()
    r = np.corrcoef(ok.x, ok.y)[0, 1]
    rs = ok.x.rank().corr(ok.y.rank())
    row = out.loc["a"]
    assert row.n == 39 and abs(row.pearson_r - round(r, 4)) < 1e-9 and abs(row.spearman_r - round(rs, 4)) < 1e-9
    assert abs(row.pearson_p - round(correlation_p(r, 39), 4)) < 1e-9


def test_event_study_queries(spark, sf001):
    ev = E.policy_event_study(spark, sf001).toPandas()
    assert set(ev.asset) <= set(E.BENCHMARK_ASSETS) and not ev.duplicated(["doc_id", "asset"]).any()
    assert (ev.event_date >= ev.date).all()
    screen = E.signal_return_correlation_screen(spark, sf001).toPandas()
    assert (screen.n >= 5).all() and set(screen.signal) <= set(E.SIGNALS)
    surprises = E.surprise_classification(spark, sf001).toPandas()
    assert set(surprises.surprise_type) <= {"Hawkish Surprise", "Dovish Surprise", "No Change"}
    assert len(surprises) == ev.doc_id.nunique()
    firsts = surprises.sort_values(["issuer", "date", "doc_id"]).groupby("issuer").head(1)
    assert firsts.hawk_change.isna().all() and (firsts.surprise_type == "No Change").all()
    trends = E.stance_trend_lines(spark, sf001).toPandas()
    for r in trends.dropna(subset=["slope"]).itertuples():
        sub = ev[(ev.asset == r.asset) & (ev.stance == r.stance)].dropna(subset=["net_hawk_score", "day0_ret"])
        slope, intercept = np.polyfit(sub.net_hawk_score, sub.day0_ret, 1)
        assert abs(r.slope - slope) < 1e-6 * max(1, abs(slope)) and abs(r.intercept - intercept) < 1e-6 * max(1, abs(intercept))
    stats = E.stance_return_stats(spark, sf001).toPandas()
    for r in stats.itertuples():
        v = ev[(ev.asset == r.asset) & (ev.stance == r.stance)].day0_ret.dropna()
        assert r.n == len(v) and abs(r.median - v.median()) < 1e-9 and abs(r.q1 - v.quantile(0.25)) < 1e-9
    sr = E.surprise_returns(spark, sf001).toPandas()
    assert set(sr.asset) <= set(E.SURPRISE_ASSETS)
    lag = E.lagged_signal_correlation(spark, sf001).toPandas()
    assert (lag.n >= 5).all()


def test_volatility_after_by_hand(spark):
    day = lambda n: dt.date(2024, 3, n)
    closes = [(day(1), 100.0), (day(4), 110.0), (day(5), None), (day(6), 99.0), (day(7), 0.0), (day(8), 99.0), (day(11), 120.0)]
    bars = spark.createDataFrame([("A", d, c) for d, c in closes], "asset string, date date, close double")
    got = {r.day: r.volatility for r in E.volatility_after(bars).collect()}
    # Usable closes lie on days 1, 4, 6, 8 and 11.
    first, second = np.std([0.1, -0.1, 0.0], ddof=1), np.std([-0.1, 0.0, 120 / 99 - 1], ddof=1)
    assert set(got) == {day(1), day(2), day(3), day(4)}
    assert np.isclose(got[day(1)], first, atol=1e-9) and all(np.isclose(got[day(n)], second, atol=1e-9) for n in (2, 3, 4))


def test_uncertainty_volatility_link_matches_pandas(spark, sf001):
    got = E.uncertainty_volatility_link(spark, sf001).toPandas().set_index("asset")
    docs = statements.statement_signals(spark, sf001).select("date", "uncertainty_count").toPandas().dropna(subset=["date"])
    bars = E._bars(spark, sf001).select("asset", "date", "close").toPandas()
    assert len(got) == 4
    for asset, g in bars[bars.close > 0].groupby("asset"):
        g, pairs = g.sort_values("date").reset_index(drop=True), []
        for date, count in zip(docs.date, docs.uncertainty_count):
            at = int(np.searchsorted(g.date.values, date))
            if date >= g.date[0] and at + 3 < len(g):
                pairs.append((count, round(g.close[at:at + 4].pct_change().dropna().std(), 10)))
        x, y = map(pd.Series, zip(*pairs))
        row = got.loc[asset]
        assert row.n == len(pairs)
        assert np.isclose(row.pearson_r, x.corr(y)) and np.isclose(row.spearman_r, x.rank().corr(y.rank()))
        assert row.significant_5pct == (min(row.pearson_p, row.spearman_p) < 0.05)
