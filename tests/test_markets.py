import re
import tracemalloc
import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from helpers import assert_frames_match
from pyspark.sql import functions as F

from finlens.operators import indicators as I
from finlens.operators.correlation import _block_pair, pairwise_correlation
from finlens.plans import markets as M


def _series(spark, closes, volumes=None, asset="A"):
    start = dt.date(2020, 1, 1)
    volumes = volumes or [1.0] * len(closes)
    rows = [(asset, start + dt.timedelta(days=i), c, v) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "asset string, date date, close double, volume double")


def test_sma_needs_a_full_window(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0])
    w = I.series_window("asset", "date")
    got = [r[0] for r in df.select(I.sma("close", 3, w)).orderBy("date").collect()] if False else [
        r.s for r in df.withColumn("s", I.sma("close", 3, w)).orderBy("date").collect()
    ]
    assert got == [None, None, 2.0, 3.0]


def test_ema_and_gaps():
    assert list(I.ewm_mean(pd.Series([10.0, 12.0, 14.0]), 3)) == [10.0, 11.0, 12.5]
    x = pd.Series([10.0, np.nan, 14.0])
    got = I.ewm_mean(x, 3).tolist()
    a = 0.5
    w = (1 - a) ** 2
    assert got[1] == 10.0 and abs(got[2] - (w * 10 + a * 14) / (w + a)) < 1e-12
    # The same rule as the pandas recursive mean.
    y = pd.Series([5.0, np.nan, np.nan, 7.0, 1.0, np.nan, 3.0])
    assert np.allclose(I.ewm_mean(y, 4).to_numpy(), y.ewm(span=4, adjust=False).mean().to_numpy())


def test_rsi_simple_means(spark):
    df = _series(spark, [10.0, 12.0, 11.0]).withColumn("_d", F.col("close") - F.lag("close").over(I.series_window("asset", "date")))
    got = [r.rsi for r in df.withColumn("rsi", I.rsi("_d", 2, I.series_window("asset", "date"))).orderBy("date").collect()]
    assert got[:2] == [None, None] and abs(got[2] - 66.6666667) < 1e-6
    rising = _series(spark, [float(i) for i in range(1, 30)])
    out = I.with_window_indicators(rising).select("rsi").collect()
    assert all(r.rsi is None for r in out)


def test_obv_and_phase_rules(spark):
    df = _series(spark, [10.0, 11.0, 11.0, 9.0], [5.0, 6.0, 7.0, 8.0])
    assert [r.obv for r in I.with_window_indicators(df).orderBy("date").collect()] == [0.0, 6.0, 6.0, -2.0]
    rows = [(100.0, 120.0, 110.0, 35.0), (100.0, 120.0, 110.0, 45.0), (100.0, 120.0, 110.0, None), (130.0, 120.0, 125.0, 60.0), (130.0, 120.0, 125.0, 75.0)]
    ph = spark.createDataFrame(rows, "close double, sma_200 double, sma_50 double, rsi double")
    got = [r.p for r in ph.select(I.cycle_phase("close", "sma_200", "sma_50", "rsi").alias("p")).collect()]
    assert got == ["Markdown", "Accumulation", "Transition", "Markup", "Distribution"]


def test_kurtosis_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10)], "x double")
    from finlens.operators.aggregates import bias_corrected_kurtosis

    r = df.agg(bias_corrected_kurtosis(F.count("x"), F.kurtosis("x")).alias("k")).first().k
    assert round(r, 3) == 3.152


def test_merge_laws(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    once = I.merge_deliveries(raw)
    shuffled = I.merge_deliveries(raw.unionByName(raw).repartition(5))
    assert_frames_match(once, shuffled.toPandas())
    # Merging the output with its own input changes nothing.
    again = I.merge_deliveries(raw.unionByName(once.drop("versions")))
    assert_frames_match(once, again.toPandas())
    assert once.count() == raw.select("asset", "date").distinct().count()


def test_restated_close_wins_and_nan_is_null(spark):
    t0, t1 = dt.datetime(2020, 1, 2, 22), dt.datetime(2020, 2, 1, 22)
    rows = [
        ("A", dt.date(2020, 1, 1), 1.0, 2.0, 0.5, 1.5, 10.0, t0),
        ("A", dt.date(2020, 1, 1), 1.0, 2.0, 0.5, float("nan"), None, t1),
        ("A", dt.date(2020, 1, 1), 1.0, 2.0, 0.5, float("nan"), None, t1),
    ]
    df = spark.createDataFrame(rows, "asset string, date date, open double, high double, low double, close double, volume double, loaded_at timestamp")
    r = I.merge_deliveries(df).first()
    assert r.close is None and r.volume is None and r.versions == 2


def _phase_stats_pandas(data_dir):
    """Brute-force phase statistics, one asset at a time in pandas."""
    raw = pd.read_parquet(f"{data_dir}/daily_bars.parquet")
    raw["close"] = raw["close"].astype("float64")
    latest = raw.sort_values("loaded_at").groupby(["asset", "date"], as_index=False).last()
    # ``last`` skips NaN, so take the latest delivery's close explicitly.
    idx = raw.groupby(["asset", "date"])["loaded_at"].idxmax()
    latest = raw.loc[idx, ["asset", "date", "close"]]
    out = []
    for asset, g in latest.sort_values("date").groupby("asset"):
        c = g["close"].reset_index(drop=True)
        sma50, sma200 = c.rolling(50).mean(), c.rolling(200).mean()
        d = c.diff()
        gain, loss = d.clip(lower=0), (-d).clip(lower=0)
        G, L = gain.rolling(14).mean(), loss.rolling(14).mean()
        rsi = (100 - 100 / (1 + G / L)).where(L != 0)
        ret = c.ffill().pct_change(fill_method=None) * 100
        up = (c > sma200).fillna(False)
        phase = np.select(
            [~up & (rsi < 40), up & (rsi > 70), up & (sma50 > sma200) & rsi.between(50, 70), ~up & rsi.between(30, 50)],
            ["Markdown", "Distribution", "Markup", "Accumulation"],
            "Transition",
        )
        frame = pd.DataFrame({"asset": asset, "cycle_phase": phase, "r": ret.replace([np.inf, -np.inf], np.nan)})
        for ph, h in frame.groupby("cycle_phase"):
            v = h.r.dropna()
            out.append((asset, ph, np.round(v.mean(), 3) if len(v) else None, np.round(v.std(), 3) if len(v) > 1 else None, len(v)))
    return pd.DataFrame(out, columns=["asset", "cycle_phase", "mean_return", "std_return", "n_days"])


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_phase_return_stats_brute_force(spark, sf001, odd_dir, which):
    data = sf001 if which == "sf" else odd_dir
    assert_frames_match(M.phase_return_stats(spark, data), _phase_stats_pandas(data), rel=1e-9, abs_=1.01e-3)


def test_aligned_returns_brute_force(spark, sf001):
    merged = M.merged_bars(spark, sf001).select("asset", "date", "close").toPandas()
    wide = merged.pivot(index="date", columns="asset", values="close").sort_index()
    wide = wide[wide.notna().any(axis=1)]
    filled = wide.ffill()
    rets = filled / filled.shift(1) - 1
    rets = rets[rets.notna().all(axis=1)]
    expected = rets.stack().rename("ret").reset_index()
    got = M.aligned_daily_returns(spark, sf001)
    assert_frames_match(got, expected[["date", "asset", "ret"]], rel=1e-9, abs_=1e-12)
    corr = M.asset_return_correlation(spark, sf001).toPandas()
    exp_corr = rets.corr()
    for r in corr.itertuples():
        assert abs(r.r - exp_corr.loc[r.asset_a, r.asset_b]) < 1e-9
        assert r.n_dates == len(rets)


def test_rebase_starts_at_100(spark, sf001):
    df = M.rebased_prices(spark, sf001)
    first = df.groupBy("asset").agg(F.min_by("rebased", "date").alias("r")).collect()
    assert all(abs(r.r - 100.0) < 1e-9 for r in first)


@pytest.mark.parametrize("job", [M.aligned_daily_returns, M.rebased_prices])
def test_no_task_needs_all_assets_of_a_date(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and not re.search(r"windowspecdefinition\(date#", plan)


def test_histogram_bins_cover_all_values(spark, sf001):
    h = M.return_histogram(spark, sf001)
    per = h.groupBy("asset").agg(F.sum("count").alias("n"), F.count("*").alias("bins")).collect()
    base = M.labelled_bars(spark, sf001).where(F.col("daily_return").isNotNull()).groupBy("asset").count().collect()
    counts = {r.asset: r["count"] for r in base}
    assert all(r.bins == 150 and r.n == counts[r.asset] for r in per)


def test_box_stats_against_pandas(spark, sf001):
    got = M.phase_return_box_stats(spark, sf001).toPandas().set_index(["asset", "cycle_phase"])
    base = M.labelled_bars(spark, sf001).select("asset", "cycle_phase", "daily_return").toPandas().dropna()
    for key, g in base.groupby(["asset", "cycle_phase"]):
        v = g.daily_return
        q1, q3 = v.quantile(0.25), v.quantile(0.75)
        row = got.loc[key]
        assert abs(row.q1 - q1) < 1e-9 and abs(row["median"] - v.median()) < 1e-9
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert abs(row.whisker_lo - v[v >= lo].min()) < 1e-12 and row.n_outliers == ((v < lo) | (v > hi)).sum()


def test_phase_segments_cover_every_row(spark, sf001):
    seg = M.phase_segments(spark, sf001)
    total = seg.groupBy("asset").agg(F.sum("n_rows").alias("n")).collect()
    rows = M.merged_bars(spark, sf001).groupBy("asset").count().collect()
    counts = {r.asset: r["count"] for r in rows}
    assert all(r.n == counts[r.asset] for r in total)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = M.approx_return_quantiles(spark, sf001).toPandas()
    base = M.labelled_bars(spark, sf001).select("asset", "daily_return").toPandas().dropna()
    for r in got.itertuples():
        v = np.sort(base[base.asset == r.asset].daily_return.to_numpy())
        n = len(v)
        ranks = np.nonzero(v == r.value)[0] + 1
        assert r.n == n and any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks)


def test_load_bars_filters_reach_the_scan(spark, sf001):
    import contextlib
    import io

    df = M.load_bars(spark, sf001, assets=["EQ.CORE", "BD.LONG"], start="2020-01-01", end="2021-01-01")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "EQ.CORE" in plan and "2020-01-01" in plan
    rows = df.select("asset", "date").collect()
    assert {r.asset for r in rows} == {"EQ.CORE", "BD.LONG"}
    assert all(dt.date(2020, 1, 1) <= r.date < dt.date(2021, 1, 1) for r in rows)


def test_upsert_bars_is_incremental_and_idempotent(spark, sf001, tmp_out):
    raw = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    first = raw.where(F.col("loaded_at") < "2020-01-01")
    second = raw.where(F.col("loaded_at") >= "2020-01-01")
    table = f"{tmp_out}/bars"
    M.upsert_bars(spark, first, table)
    M.upsert_bars(spark, second, table)
    again = M.upsert_bars(spark, second, table)  # a rerun of the same deliveries
    expected = M.bars_restatement_merge(spark, sf001).toPandas()
    assert_frames_match(again.select(*expected.columns), expected)


def test_writer_jobs(spark, sf001, tmp_out):
    from finlens.plans import statements as S

    ind = M.indicators_job(spark, sf001, tmp_out)
    assert ind.count() == M.merged_bars(spark, sf001).count()
    sig = S.signals_job(spark, sf001, tmp_out)
    assert "sent_mean" in sig.columns and sig.select("doc_id").distinct().count() == sig.count()


def test_added_market_checks_brute_force(spark, sf001):
    bars = M.labelled_bars(spark, sf001).select("asset", "date", "close", "rsi", "sma_50", "sma_200").toPandas().sort_values(["asset", "date"])
    got = M.rsi_extreme_forward_returns(spark, sf001).toPandas().set_index("asset")
    for asset, g in bars.groupby("asset"):
        c = g.close.reset_index(drop=True)
        fwd = (c.shift(-30) / c - 1) * 100
        hit = (g.rsi.reset_index(drop=True) > 80) & fwd.notna()
        if not hit.any():
            assert asset not in got.index
            continue
        row = got.loc[asset]
        assert row.n_signals == hit.sum() and abs(row.share_negative - (fwd[hit] < 0).mean()) < 1e-12
        assert abs(row.mean_fwd_ret - fwd[hit].mean()) < 1e-9
    rets = M.aligned_daily_returns(spark, sf001).toPandas()
    rets["year"] = pd.to_datetime(rets.date).dt.year
    yearly = M.yearly_return_correlation(spark, sf001).toPandas()
    for r in yearly.sample(n=min(20, len(yearly)), random_state=1).itertuples():
        wide = rets[rets.year == r.year].pivot(index="date", columns="asset", values="ret")
        pair = wide[[r.asset_a, r.asset_b]].dropna()
        assert r.n_dates == len(pair) and abs(r.r - pair[r.asset_a].corr(pair[r.asset_b])) < 1e-9


def test_oversold_rebound_and_phase_beta_match_pandas(spark, sf001):
    bars = M.market_cycle_indicators(spark, sf001).select("asset", "date", "close", "rsi", "sma_50", "sma_200").toPandas().sort_values(["asset", "date"])
    bars["fwd"] = (bars.groupby("asset").close.shift(-30) / bars.close - 1) * 100
    low = bars[bars.rsi.round(9) < 25]
    got = M.rsi_oversold_rebound(spark, sf001).toPandas().set_index("asset").sort_index()
    groups = low.groupby("asset").fwd
    assert got.n_signals.tolist() == groups.size().tolist() and got.n_returns.tolist() == groups.count().tolist()
    assert np.allclose(got.median_return.astype(float), groups.median(), equal_nan=True)

    bench = bars[(bars.asset == "CX.MAJOR") & (bars.close > 0)].rename(columns={"close": "b"})
    up, rsi = bench.b > bench.sma_200, bench.rsi.round(9)
    rules = [~up & (rsi < 40), up & (rsi > 70), up & (bench.sma_50 > bench.sma_200) & rsi.between(50, 70), ~up & rsi.between(30, 50)]
    bench["cycle_phase"] = np.select(rules, ["Markdown", "Distribution", "Markup", "Accumulation"], "Transition")
    bench = bench[["date", "b", "cycle_phase"]]
    both = bars[bars.close > 0].merge(bench, on="date").sort_values(["asset", "date"])
    both[["r", "b"]] = both.groupby("asset")[["close", "b"]].pct_change()
    want = {k: (len(g), g.r.cov(g.b) / g.b.var()) for k, g in both.dropna(subset=["r"]).groupby(["asset", "cycle_phase"]) if len(g) > 2}
    rows = {(r.asset, r.cycle_phase): (r.n_days, r.beta) for r in M.phase_beta(spark, sf001).collect()}
    for key, (n, beta) in want.items():
        assert rows[key][0] == n and (np.isnan(beta) or abs(rows[key][1] - beta) < 1e-8), key
    assert all(b is None or abs(b - 1) < 1e-12 for (a, _), (_, b) in rows.items() if a == "CX.MAJOR")


def test_correlation_over_many_blocks_matches_pandas(spark):
    # Made-up series with gaps, a constant one and one that is never seen together with another.
    rng = np.random.default_rng(4)
    wide = pd.DataFrame(rng.normal(size=(60, 12)), columns=[f"s{k:02}" for k in range(12)])
    wide = wide.mask(rng.random(wide.shape) < 0.3).assign(flat=1.0, early=np.where(np.arange(60) < 5, 1.0 * np.arange(60), np.nan))
    wide.loc[wide.index < 5, "s00"] = np.nan
    long = wide.reset_index(names="day").melt("day", var_name="item", value_name="v").dropna()
    got = pairwise_correlation(spark.createDataFrame(long), "day", "item", "v", block=3).toPandas()
    assert not got.duplicated(["item_a", "item_b"]).any()
    there = wide.notna().astype(int)
    n = (there.T @ there).stack()
    assert got.set_index(["item_a", "item_b"]).n_obs.sort_index().to_dict() == n[n > 0].sort_index().to_dict()
    expected = wide.corr(min_periods=2)
    for row in got.itertuples():
        e = expected.loc[row.item_a, row.item_b]
        assert (np.isnan(e) and np.isnan(row.r)) or abs(e - row.r) < 1e-9, row


def test_asset_correlation_is_the_same_for_any_block_size(spark, sf001, monkeypatch):
    whole = M.asset_return_correlation(spark, sf001)
    monkeypatch.setattr(M, "pairwise_correlation", lambda *args, **named: pairwise_correlation(*args, **named, block=3))
    assert_frames_match(M.asset_return_correlation(spark, sf001), whole.toPandas())


def test_matrices_of_a_block_pair_cover_few_observations_at_a_time():
    x = np.random.default_rng(4).normal(size=(20, 50_000))
    days = pa.array([np.arange(x.shape[1])] * len(x))
    whole = {"_grp": pa.nulls(len(x), pa.string()), "_item": [str(k) for k in range(len(x))], "_obs": days, "_val": pa.array(list(x)), "_own": [0] * len(x), "_a": [0] * len(x), "_b": [0] * len(x)}
    tracemalloc.start()
    got = _block_pair(pa.table(whole)).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(got.r.to_numpy().reshape(len(x), -1), np.corrcoef(x)) and (got.n_obs == x.shape[1]).all()
    # All values as matrices, with the copies that the products need, took over 48 MB.
    assert peak < 24e6
