"""Market-cycle analysis over daily bar deliveries.

Raw deliveries are merged into one current bar per asset and day, enriched
with technical indicators and a market-cycle phase, aligned across assets
and summarised into return, risk and event statistics.

All series work is partitioned by asset; cross-asset work (alignment,
correlation, rebasing) is partitioned by date. A series is bounded by its
calendar (one row per day), while the number of assets grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.functions.exprs import div, nan_to_null, round_half_even
from finlens.operators.aggregates import bias_corrected_kurtosis, box_stats, equal_width_histogram
from finlens.operators.correlation import pairwise_correlation
from finlens.operators.indicators import (
    cycle_phase,
    merge_deliveries,
    running,
    series_window,
    with_ema_indicators,
    with_window_indicators,
)
from finlens.operators.ranking import dense_rank_by
from finlens.session import spread_by
from finlens.sources.tables import read_table

INDICATOR_COLUMNS = (
    "asset", "date", "close", "sma_50", "sma_200", "ema_21", "rsi", "macd", "macd_signal", "macd_hist",
    "bb_mid", "bb_upper", "bb_lower", "bb_width", "bb_pct", "obv", "vol_sma20", "vol_ratio", "drawdown",
    "daily_return",
)


# --- bars -----------------------------------------------------------------

def load_bars(spark: SparkSession, data_dir: str, assets=None, start=None, end=None) -> DataFrame:
    """Current bar per (asset, date) for chosen assets and dates (``end``
    exclusive). Filters reach the Parquet scan before the merge."""
    raw = read_table(spark, data_dir, "daily_bars")
    if assets is not None:
        raw = raw.where(F.col("asset").isin(*assets))
    if start is not None:
        raw = raw.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        raw = raw.where(F.col("date") < F.lit(end).cast("date"))
    return merge_deliveries(raw)


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bar per (asset, date): the latest delivery wins, NaN read as null."""
    return load_bars(spark, data_dir)


def bars_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_bars(spark, data_dir)


def _window_bars(spark, data_dir):
    return with_window_indicators(merged_bars(spark, data_dir))


def labelled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bars with window indicators and the cycle phase (no EMA pass)."""
    return _window_bars(spark, data_dir).withColumn("cycle_phase", cycle_phase("close", "sma_200", "sma_50", "rsi"))


def full_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = with_ema_indicators(merged_bars(spark, data_dir))
    out = with_window_indicators(bars)
    return out.withColumn("cycle_phase", cycle_phase("close", "sma_200", "sma_50", "rsi"))


def market_cycle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_indicators(spark, data_dir).select(*INDICATOR_COLUMNS)


def cycle_phase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_bars(spark, data_dir).select("asset", "date", "close", "rsi", "cycle_phase")


# --- per-phase and per-asset summaries -----------------------------------------

def phase_stats(bars: DataFrame) -> DataFrame:
    """Mean, sample std and count of daily returns per asset and phase (3 places)."""
    r = F.col("daily_return")
    return bars.groupBy("asset", "cycle_phase").agg(
        round_half_even(F.avg(r), 3).alias("mean_return"),
        round_half_even(F.stddev_samp(r), 3).alias("std_return"),
        F.count(r).alias("n_days"),
    )


def phase_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return phase_stats(labelled_bars(spark, data_dir))


def phase_return_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = labelled_bars(spark, data_dir)
    out = box_stats(bars, "daily_return", ["asset", "cycle_phase"])
    return out.select("asset", "cycle_phase", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def phase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of equal phase per asset; a run ends where the next starts."""
    bars = labelled_bars(spark, data_dir).select("asset", "date", "cycle_phase")
    w = series_window("asset", "date")
    whole = Window.partitionBy("asset")
    marked = bars.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_last_date": F.max("date").over(whole),
            "_n": F.count("*").over(whole),
            "_start": F.coalesce(F.lag("cycle_phase").over(w) != F.col("cycle_phase"), F.lit(True)),
        }
    )
    starts = marked.where("_start")
    return starts.select(
        "asset",
        F.col("date").alias("start_date"),
        F.coalesce(F.lead("date").over(w), F.col("_last_date")).alias("end_date"),
        "cycle_phase",
        (F.coalesce(F.lead("_rn").over(w), F.col("_n") + 1) - F.col("_rn")).cast("long").alias("n_rows"),
    )


def monthly_return_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _window_bars(spark, data_dir)
    return bars.groupBy("asset", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.coalesce(F.sum("daily_return"), F.lit(0.0)).alias("month_return")
    )


def deepest_drawdown(bars: DataFrame) -> DataFrame:
    dd = F.col("drawdown")
    return bars.groupBy("asset").agg(
        F.min(dd).alias("max_drawdown"),
        F.min_by(F.col("date"), F.when(dd.isNotNull(), F.struct(dd, F.col("date")))).alias("trough_date"),
    )


def max_drawdown_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return deepest_drawdown(_window_bars(spark, data_dir))


def latest_rows(bars: DataFrame) -> DataFrame:
    last = bars.groupBy("asset").agg(
        F.max_by(F.struct("date", "cycle_phase", "rsi", "bb_pct", "drawdown"), F.col("date")).alias("s")
    )
    return last.select(
        "asset", F.col("s.date").alias("last_date"), "s.cycle_phase", "s.rsi", "s.bb_pct", "s.drawdown"
    )


def latest_asset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(labelled_bars(spark, data_dir))


def direction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up/down per day; a missing value counts as 0 and therefore as up."""
    bars = full_indicators(spark, data_dir)
    return bars.select(
        "asset",
        "date",
        (F.coalesce(F.col("daily_return"), F.lit(0.0)) >= 0).alias("return_up"),
        (F.coalesce(F.col("macd_hist"), F.lit(0.0)) >= 0).alias("macd_up"),
    )


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 150) -> DataFrame:
    bars = _window_bars(spark, data_dir)
    return equal_width_histogram(bars, "daily_return", ["asset"], bins)


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, ps=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per asset from a mergeable sketch (rank error
    about n/accuracy), computed with partial aggregation."""
    bars = _window_bars(spark, data_dir)
    r = F.col("daily_return")
    agg = bars.where(r.isNotNull()).groupBy("asset").agg(
        F.count(r).alias("n"), F.percentile_approx(r, list(ps), accuracy).alias("_qs")
    )
    return agg.select(
        "asset",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_qs").alias("value"))).alias(
            "_i", "_z"
        ),
        "n",
    ).select("asset", F.col("_z.p").alias("p"), "n", F.col("_z.value").alias("value"))


# --- cross-asset alignment ------------------------------------------------------

def aligned_closes(merged: DataFrame) -> DataFrame:
    """Every asset on every date where at least one asset has a close.

    Each asset expands the global date range (bounded by the calendar) and a
    semi-join keeps the trading dates; the per-asset expansion parallelises
    over assets instead of pairing every asset with every date in one join.
    """
    bars = merged.select("asset", "date", "close")
    dates = bars.where(F.col("close").isNotNull()).select("date").distinct()
    first, last = dates.agg(F.min("date")).scalar(), dates.agg(F.max("date")).scalar()
    assets = bars.select("asset").distinct()
    grid = assets.select("asset", F.explode(F.sequence(first, last)).alias("date"))
    # One row per trading day of a fixed span: a bounded broadcast.
    grid = grid.join(F.broadcast(dates), "date", "left_semi")
    return grid.join(bars, ["asset", "date"], "left").select("date", "asset", "close")


def aligned_close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_closes(merged_bars(spark, data_dir))


def on_complete_dates(rows: DataFrame, value: str) -> DataFrame:
    """The rows of dates on which no asset lacks ``value``."""
    counts = rows.groupBy("date").agg(F.count(value).alias("_n"), F.count("*").alias("_all"))
    # One row per trading day of a fixed span: a bounded broadcast.
    return rows.join(F.broadcast(counts.where("_n = _all").select("date")), "date", "left_semi")


def aligned_returns(m: DataFrame) -> DataFrame:
    """Simple returns on forward-filled closes, only on dates complete for all assets."""
    w = series_window("asset", "date")
    filled = F.last("close", ignorenulls=True).over(running(w))
    rets = spread_by(m, "asset").withColumn("_f", filled).withColumn("ret", div(F.col("_f"), F.lag("_f").over(w)) - F.lit(1.0))
    return on_complete_dates(rets, "ret").select("date", "asset", "ret")


def aligned_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_returns(aligned_close_matrix(spark, data_dir))


def rebased_prices(spark: SparkSession, data_dir: str, base: float = 100.0) -> DataFrame:
    m = aligned_close_matrix(spark, data_dir)
    complete = on_complete_dates(m, "close")
    first = Window.partitionBy("asset").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return complete.select(
        "date", "asset", (F.col("close") / F.first("close").over(first) * F.lit(base)).alias("rebased")
    )


def rolling_vol(rets: DataFrame, window: int = 30, periods: int = 252) -> DataFrame:
    """Annualised rolling volatility per row and its mean per asset."""
    w = series_window("asset", "date")
    frame = w.rowsBetween(-(window - 1), 0)
    vol = F.when(F.count("ret").over(frame) == window, F.stddev_samp("ret").over(frame)) * F.lit(
        float(periods) ** 0.5 * 100.0
    )
    return spread_by(rets, "asset").withColumn("vol", vol).withColumn("mean_vol", F.avg("vol").over(Window.partitionBy("asset")))


def volatility(rets: DataFrame, window: int = 30, periods: int = 252) -> DataFrame:
    with_vol = rolling_vol(rets, window, periods)
    per_asset = with_vol.select("asset", "mean_vol").distinct()
    ranked = dense_rank_by(per_asset, "mean_vol", "vol_rank", descending=True).select("asset", "vol_rank")
    return with_vol.join(ranked, "asset").select("asset", "date", "vol", "mean_vol", "vol_rank")


def rolling_volatility(spark: SparkSession, data_dir: str, window: int = 30, periods: int = 252) -> DataFrame:
    return volatility(aligned_daily_returns(spark, data_dir), window, periods)


def kurtosis_moments(rets: DataFrame) -> DataFrame:
    """Bias-corrected excess kurtosis per asset (null below 4 values or for a constant series)."""
    per = rets.groupBy("asset").agg(
        F.count("ret").alias("n"), F.kurtosis("ret").alias("_g"), F.var_pop("ret").alias("_var")
    )
    return per.withColumn("kurtosis", F.when(F.col("_var") > 0, bias_corrected_kurtosis(F.col("n"), F.col("_g"))))


def kurtosis_by_asset(rets: DataFrame) -> DataFrame:
    per = kurtosis_moments(rets)
    return dense_rank_by(per, "kurtosis", "kurt_rank", descending=True).select("asset", "n", "kurtosis", "kurt_rank")


def return_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kurtosis_by_asset(aligned_daily_returns(spark, data_dir))


def asset_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rets = aligned_daily_returns(spark, data_dir)
    pairs = pairwise_correlation(rets, "date", "asset", "ret")
    return pairs.select(
        F.col("item_a").alias("asset_a"), F.col("item_b").alias("asset_b"), F.col("n_obs").alias("n_dates"), "r"
    )


def post_milestone_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over [milestone, milestone + 1 year] per asset, when more than 10 bars exist.

    The range join is written as an equi-join on calendar year (a milestone
    covers two years at most) plus a range filter, so it runs as a hash join.
    """
    bars = merged_bars(spark, data_dir).where(F.col("close").isNotNull()).select("asset", "date", "close")
    ms = read_table(spark, data_dir, "milestones").select(F.col("label"), F.col("date").alias("milestone_date"))
    ms = ms.withColumn("_end", F.add_months("milestone_date", 12)).withColumn(
        "_y", F.explode(F.sequence(F.year("milestone_date"), F.year("_end")))
    )
    joined = bars.withColumn("_y", F.year("date")).join(ms, "_y").where(
        (F.col("date") >= F.col("milestone_date")) & (F.col("date") <= F.col("_end"))
    )
    agg = joined.groupBy("label", "milestone_date", "asset").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_bars"),
        F.min_by("close", "date").alias("_c0"),
        F.max_by("close", "date").alias("_c1"),
    )
    return agg.where(F.col("n_bars") > 10).select(
        "label", "milestone_date", "asset", "first_date", "last_date", "n_bars",
        ((div(F.col("_c1"), F.col("_c0")) - F.lit(1.0)) * F.lit(100.0)).alias("ret_pct"),
    )


def asset_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk row per asset; every part is a per-asset table joined on asset.

    All parts derive from one merged-bar plan, so the scan and the merge
    shuffle are shared by the branches.
    """
    merged = merged_bars(spark, data_dir)
    labelled = with_window_indicators(merged).withColumn("cycle_phase", cycle_phase("close", "sma_200", "sma_50", "rsi"))
    rets = aligned_returns(aligned_closes(merged))
    assets = merged.select("asset").distinct()
    vol = rolling_vol(rets).groupBy("asset").agg(F.avg("vol").alias("mean_vol"))
    kurt = kurtosis_moments(rets).select("asset", "kurtosis")
    dd = deepest_drawdown(labelled).select("asset", "max_drawdown")
    last = latest_rows(labelled).select("asset", F.col("cycle_phase").alias("last_phase"))
    phase_means = phase_stats(labelled).groupBy("asset").agg(
        F.max(F.when(F.col("cycle_phase") == "Markup", F.col("mean_return"))).alias("markup_mean"),
        F.max(F.when(F.col("cycle_phase") == "Markdown", F.col("mean_return"))).alias("markdown_mean"),
    )
    out = assets
    for part in (vol, kurt, dd, last, phase_means):
        out = out.join(part, "asset", "left")
    return out.select("asset", "mean_vol", "kurtosis", "max_drawdown", "last_phase", "markup_mean", "markdown_mean")


# --- checks of published market findings -------------------------------------------

def rsi_extreme_forward_returns(spark: SparkSession, data_dir: str, level: float = 80.0, horizon: int = 30) -> DataFrame:
    """How often the close ``horizon`` rows after an RSI reading above ``level``
    is lower, per asset: the overbought-reversal finding, measured."""
    bars = _window_bars(spark, data_dir)
    w = series_window("asset", "date")
    fwd = (div(F.lead("close", horizon).over(w), F.col("close")) - F.lit(1.0)) * F.lit(100.0)
    hits = bars.withColumn("fwd_ret", fwd).where((F.col("rsi") > level) & F.col("fwd_ret").isNotNull())
    return hits.groupBy("asset").agg(
        F.count("*").alias("n_signals"),
        F.avg((F.col("fwd_ret") < 0).cast("double")).alias("share_negative"),
        F.avg("fwd_ret").alias("mean_fwd_ret"),
        F.percentile("fwd_ret", 0.5).alias("median_fwd_ret"),
    )


def rsi_oversold_rebound(spark: SparkSession, data_dir: str, level: float = 25.0, horizon: int = 30) -> DataFrame:
    """How often and how far the close rises over the ``horizon`` bars after an
    RSI reading below ``level``, per asset; every such bar is a signal."""
    w = series_window("asset", "date")
    fwd = (div(F.lead("close", horizon).over(w), F.col("close")) - F.lit(1.0)) * F.lit(100.0)
    signals = _window_bars(spark, data_dir).withColumn("fwd_ret", fwd).where(F.round("rsi", 9) < level)
    return signals.groupBy("asset").agg(
        F.count("*").alias("n_signals"),
        F.count("fwd_ret").alias("n_returns"),
        F.percentile("fwd_ret", 0.5).alias("median_return"),
        F.avg((F.col("fwd_ret") > 0).cast("double")).alias("share_positive"),
    )


def phase_beta(spark: SparkSession, data_dir: str, benchmark: str = "CX.MAJOR") -> DataFrame:
    """Beta of each asset's return against the benchmark's within each of the benchmark's cycle phases.

    Returns run between neighbouring dates on which both have a close above zero.
    """
    own = with_window_indicators(load_bars(spark, data_dir, assets=[benchmark])).withColumn("rsi", F.round("rsi", 9))
    bench = own.select("date", F.col("close").alias("_bench"), cycle_phase("close", "sma_200", "sma_50", "rsi").alias("cycle_phase"))
    bars = merged_bars(spark, data_dir).where("close > 0").select("asset", "date", "close")
    # The benchmark has one row per calendar day at most.
    both = bars.join(F.broadcast(bench.where("_bench > 0")), "date")
    w = series_window("asset", "date")
    rets = both.withColumns({
        "r": F.col("close") / F.lag("close").over(w) - 1,
        "b": F.col("_bench") / F.lag("_bench").over(w) - 1,
    }).where("r is not null")
    beta = F.try_divide(F.covar_samp("r", "b"), F.var_samp("b"))
    return rets.groupBy("asset", "cycle_phase").agg(F.count("*").alias("n_days"), F.when(F.min("b") < F.max("b"), beta).alias("beta"))


def yearly_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of aligned daily returns within each calendar year,
    to see how co-movement between assets changes between eras."""
    rets = aligned_daily_returns(spark, data_dir).withColumn("year", F.year("date"))
    pairs = pairwise_correlation(rets, "date", "asset", "ret", by="year")
    return pairs.select(
        F.col("year").cast("int").alias("year"), F.col("item_a").alias("asset_a"), F.col("item_b").alias("asset_b"),
        F.col("n_obs").alias("n_dates"), "r",
    ).where(F.col("asset_a") < F.col("asset_b"))


# --- persisted tables ----------------------------------------------------------------

def _complete_versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "bars/_SUCCESS")):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "log/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def upsert_bars(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge new deliveries into the bars table kept at ``table``.

    The table is a series of complete snapshots ``v=N``, each holding the
    merged bars and the log of distinct deliveries (asset, date, loaded_at)
    that ``versions`` counts. A new snapshot is written next to the last
    complete one and only counts once its files are committed, so a run that
    stops part-way leaves the previous snapshot current, and rerunning the
    same deliveries changes nothing (the log is a set, the latest delivery
    wins).
    """
    done = _complete_versions(spark, table)
    values = ["open", "high", "low", "close", "volume"]
    new = deliveries.select("asset", "date", "loaded_at", *[nan_to_null(c).alias(c) for c in values])
    if done:
        prev = f"{table}/v={done[-1]}"
        current = spark.read.parquet(f"{prev}/bars").select("asset", "date", "loaded_at", *values)
        log = spark.read.parquet(f"{prev}/log")
        new = new.unionByName(current)
        log = log.unionByName(new.select("asset", "date", "loaded_at"))
    else:
        log = new.select("asset", "date", "loaded_at")
    log = log.distinct()
    v = F.col("loaded_at")
    winners = new.groupBy("asset", "date").agg(*[F.max_by(F.col(c), v).alias(c) for c in values], F.max(v).alias("loaded_at"))
    counts = log.groupBy("asset", "date").agg(F.count("*").alias("versions"))
    merged = winners.join(counts, ["asset", "date"]).select(
        "asset", "date", *values, "loaded_at", "versions"
    )
    target = f"{table}/v={(done[-1] + 1) if done else 0}"
    merged.write.mode("overwrite").parquet(f"{target}/bars")
    log.write.mode("overwrite").parquet(f"{target}/log")
    return spark.read.parquet(f"{target}/bars")


def indicators_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the indicator table, partitioned by asset, keyed by asset and date."""
    path = f"{out_dir}/market_indicators"
    market_cycle_indicators(spark, data_dir).write.mode("overwrite").partitionBy("asset").parquet(path)
    return spark.read.parquet(path)
