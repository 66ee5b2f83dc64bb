import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from finlens.functions.stats import t_two_sided_p
from finlens.operators.indicators import cycle_phase, with_window_indicators
from finlens.operators.profiling import typed_profile
from finlens.plans import backtests as B
from finlens.plans import markets, statements

EXPOSURE = {"Accumulation": 0.8, "Markup": 0.9, "Distribution": 0.4, "Markdown": 0.1}


def test_phase_timing_matches_a_day_by_day_account(spark, sf001):
    got = B.phase_timing_backtest(spark, sf001).toPandas().set_index("asset")
    rounded = with_window_indicators(markets.merged_bars(spark, sf001)).withColumn("rsi", F.round("rsi", 9))
    labels = rounded.select("asset", "date", "close", cycle_phase("close", "sma_200", "sma_50", "rsi").alias("cycle_phase"))
    bars = labels.toPandas().sort_values(["asset", "date"])
    assert len(got) == bars[bars.close > 0].groupby("asset").size().ge(2).sum()
    for asset, g in bars[bars.close > 0].groupby("asset"):
        if len(g) < 2:
            continue
        exposure, last, values, rets = 0.0, None, {"held": [1.0], "timed": [1.0]}, {"held": [], "timed": []}
        for close, phase in zip(g.close, g.cycle_phase):
            if last is not None:
                r = close / last - 1
                for name, x in (("held", r), ("timed", exposure * r)):
                    rets[name].append(x)
                    values[name].append(values[name][-1] * (1 + x))
            last, exposure = close, EXPOSURE.get(phase, exposure)
        for name, v in values.items():
            row, r = got.loc[asset], np.array(rets[name])
            assert row.n_days == len(r)
            assert math.isclose(row[f"{name}_return"], (v[-1] - 1) * 100, rel_tol=1e-7, abs_tol=1e-7)
            assert math.isclose(row[f"{name}_drawdown"], (np.array(v) / np.maximum.accumulate(v) - 1).min() * 100, rel_tol=1e-7, abs_tol=1e-7)
            if len(r) > 1 and r.min() < r.max():
                assert math.isclose(row[f"{name}_ratio"], r.mean() / r.std(ddof=1) * 252**0.5, rel_tol=1e-7, abs_tol=1e-9)
            else:
                assert pd.isna(row[f"{name}_ratio"])


def test_trades_worked_by_hand(spark):
    day = lambda n: dt.date(2024, 1, n)
    closes = [(day(2), 100.0), (day(3), None), (day(4), 110.0), (day(5), 0.0), (day(8), 121.0), (day(9), 99.0), (day(10), 88.0)]
    bars = spark.createDataFrame([("BOND", d, c) for d, c in closes], "asset string, date date, close double")
    # Trading closes lie on days 2, 4, 8, 9 and 10.
    docs = [(1, "a", day(1), "Dovish"), (2, "a", day(2), "Dovish"), (3, "a", day(3), "Hawkish"), (4, "b", day(4), "Dovish"), (5, "b", day(5), "Dovish"), (6, "a", day(2), "Neutral"), (7, "a", None, "Dovish")]
    trades = B.stance_trades(spark.createDataFrame(docs, "doc_id long, issuer string, date date, stance string"), bars, hold=3, cost=0.1)
    got = {r.doc_id: (r.entry_date, r.exit_date, round(r.gross, 9), r.net) for r in trades.collect()}
    assert got == {2: (day(2), day(9), -1.0, -1.1), 3: (day(4), day(10), 20.0, 19.9), 4: (day(4), day(10), -20.0, -20.1)}
    rows = {r.issuer: r for r in B.trade_summary(trades).collect()}
    a, b = rows["a"], rows["b"]
    t = 9.4 / (21 / math.sqrt(2) / math.sqrt(2))
    assert (a.n_trades, a.n_short, a.hit_rate) == (2, 1, 0.5) and math.isclose(a.mean_net, 9.4) and math.isclose(a.t_stat, t)
    assert math.isclose(a.p_value, t_two_sided_p(t, 1), rel_tol=1e-9) and (b.n_trades, b.t_stat, b.p_value) == (1, None, None)


def test_typed_profile_counts_values_not_spellings_of_them(spark):
    rows = [(0.0, "a", 1), (-0.0, "A", 1), (float("nan"), "a ", None), (float("nan"), "", 2), (None, None, 2)]
    df = spark.createDataFrame(rows, "x double, `odd name.` string, n int")
    got = [tuple(r) for r in typed_profile(df).orderBy("position").collect()]
    assert got == [("x", 1, "double", 5, 1, 2, 2), ("odd name.", 2, "string", 5, 1, 0, 4), ("n", 3, "int", 5, 1, 0, 2)]
    assert [tuple(r)[3:] for r in typed_profile(df.limit(0)).collect()] == [(0, 0, 0, 0)] * 3


def test_passages_add_up_to_the_score(spark):
    terms = {"hawkish": ["raise rates"], "dovish": ["ease"]}
    text = "We will raise rates and raise rates again. Nothing else was said here. Some members would ease policy soon. We will raise rates and raise rates again."
    scored = statements.score_statements(spark.createDataFrame([(1, text), (2, "Nothing to report.")], "doc_id long, text string"), terms)
    got = statements.signal_passages(scored, terms).orderBy("sentence_no").collect()
    assert [(r.doc_id, r.sentence_no, r.hawk_count, r.dove_count, r.driver_rank) for r in got] == [(1, 1, 2, 0, 1), (1, 3, 0, 1, 2), (1, 4, 2, 0, 1)]
    score = scored.where("doc_id = 1").select((F.col("hawk_count") - F.col("dove_count")) / F.col("word_count") * 100).first()[0]
    assert math.isclose(sum(r.contribution for r in got), score)
