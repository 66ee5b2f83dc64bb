"""Backtests: does trading on a signal earn more than holding, or than its own costs?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.functions.stats import correlation_p_value
from finlens.operators.indicators import cycle_phase, merge_deliveries, running, series_window, with_window_indicators
from finlens.plans.markets import merged_bars
from finlens.plans.statements import scored_statements
from finlens.session import materialize
from finlens.sources.tables import read_table, write_table

#: Share of the money that is invested after each market-cycle phase.
PHASE_EXPOSURE = {"Accumulation": 0.8, "Markup": 0.9, "Distribution": 0.4, "Markdown": 0.1}


# --- investing by market-cycle phase -------------------------------------------------

def phase_timing_values(merged: DataFrame, exposure: dict[str, float] = PHASE_EXPOSURE) -> DataFrame:
    """Value per asset and date of one unit held throughout and of one invested by phase.

    Exposure follows the latest phase of an earlier bar that has one in
    ``exposure``, and is 0 before there is any. Bars without a positive close
    are left out once phases are known. Returns asset, date, the daily returns
    ``held_r`` and ``timed_r`` (null on the first bar) and the values.
    """
    bars = with_window_indicators(merged).withColumn("rsi", F.round("rsi", 9))
    phase = cycle_phase("close", "sma_200", "sma_50", "rsi")
    share = F.coalesce(*[F.when(phase == name, F.lit(part)) for name, part in exposure.items()])
    bars = bars.select("asset", "date", "close", share.alias("share")).where("close > 0")
    w = series_window("asset", "date")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("close") / F.lag("close").over(w) - 1
    returns = bars.select("asset", "date", held.alias("held_r"), F.coalesce(F.last("share", ignorenulls=True).over(earlier), F.lit(0.0)).alias("exposure"))
    returns = returns.withColumn("timed_r", F.col("exposure") * F.col("held_r"))

    def value(r: str) -> Column:
        return F.exp(F.coalesce(F.sum(F.log1p(r)).over(running(w)), F.lit(0.0)))

    return returns.select("asset", "date", "held_r", "timed_r", value("held_r").alias("held_value"), value("timed_r").alias("timed_value"))


def compare_strategies(values: DataFrame, strategies: tuple[str, ...] = ("held", "timed"), periods: int = 252) -> DataFrame:
    """Return, risk-adjusted return and deepest drawdown per asset and strategy, for assets with a return."""
    w = running(series_window("asset", "date"))
    falls = {f"{s}_fall": F.col(f"{s}_value") / F.greatest(F.max(f"{s}_value").over(w), F.lit(1.0)) - 1 for s in strategies}
    out = [F.count(f"{strategies[0]}_r").alias("n_days")]
    for s in strategies:
        r = f"{s}_r"
        ratio = F.avg(r) / F.stddev_samp(r) * F.lit(float(periods) ** 0.5)
        out += [
            ((F.max_by(f"{s}_value", "date") - 1) * 100).alias(f"{s}_return"),
            F.when(F.min(r) < F.max(r), ratio).alias(f"{s}_ratio"), (F.min(f"{s}_fall") * 100).alias(f"{s}_drawdown"),
        ]
    measures = [f"{s}_{m}" for m in ("return", "ratio", "drawdown") for s in strategies]
    return values.withColumns(falls).groupBy("asset").agg(*out).where("n_days > 0").select("asset", "n_days", *measures)


def phase_timing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investing by market-cycle phase against holding, per asset."""
    return compare_strategies(phase_timing_values(merged_bars(spark, data_dir)))


def phase_timing_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write both values per asset and date, then the comparison made from them."""
    write_table(phase_timing_values(merged_bars(spark, data_dir)), f"{out_dir}/phase_timing_values")
    write_table(compare_strategies(spark.read.parquet(f"{out_dir}/phase_timing_values")), f"{out_dir}/phase_timing")
    return spark.read.parquet(f"{out_dir}/phase_timing")


# --- trading on statements -----------------------------------------------------------

def entry_and_exit(bars: DataFrame, hold: int) -> DataFrame:
    """Per asset and calendar ``day``: the first close on or after it (``entry``) and the close ``hold`` bars later (``exit``).

    Days before an asset's first bar have no row, and neither have days whose
    exit lies beyond the last bar. Every asset keeps its own trading dates. A
    series has one row a day, so the table is bounded by assets times days and
    joins events of any number without sorting them.
    """
    w = series_window("asset", "date")
    rows = bars.where("close > 0").select(
        "asset", F.col("date").alias("entry_date"), F.col("close").alias("entry"), F.lead("date", hold).over(w).alias("exit_date"),
        F.lead("close", hold).over(w).alias("exit"), F.coalesce(F.date_add(F.lag("date").over(w), 1), F.col("date")).alias("since"),
    )
    return rows.where("exit is not null").select("asset", F.explode(F.sequence("since", "entry_date")).alias("day"), "entry_date", "entry", "exit_date", "exit")


def stance_trades(statements: DataFrame, bars: DataFrame, hold: int = 3, cost: float = 0.1) -> DataFrame:
    """One trade per dated hawkish (short) or dovish (long) statement and asset of ``bars``, with its percent gross and net of ``cost``."""
    short = F.col("stance") == "Hawkish"
    move = (F.col("exit") / F.col("entry") - 1) * 100
    gross = F.when(short, -move).otherwise(move)
    traded = statements.where(F.col("stance").isin("Hawkish", "Dovish")).join(entry_and_exit(bars, hold), F.col("date") == F.col("day"))
    return traded.select("doc_id", "issuer", "date", "asset", short.cast("int").alias("short"), "entry_date", "entry", "exit_date", "exit", gross.alias("gross"), F.round(gross - F.lit(cost), 9).alias("net"))


def trade_summary(trades: DataFrame) -> DataFrame:
    """Per issuer, how often and how much its trades earn after costs, with a t-test of the mean against zero."""
    per = trades.groupBy("issuer").agg(
        F.count("*").alias("n_trades"), F.sum("short").alias("n_short"), F.avg("gross").alias("mean_gross"), F.avg("net").alias("mean_net"),
        F.avg((F.col("net") > 0).cast("double")).alias("hit_rate"), F.when(F.min("net") < F.max("net"), F.stddev_samp("net")).alias("s"),
    )
    t = F.col("mean_net") / (F.col("s") / F.sqrt("n_trades"))
    tested = per.withColumn("t_stat", t)
    # Student's t with n - 1 degrees of freedom is the test of a correlation over n + 1 pairs.
    r = F.col("t_stat") / F.sqrt(F.col("n_trades") - 1 + F.col("t_stat") ** 2)
    return tested.withColumn("p_value", correlation_p_value(r, F.col("n_trades") + 1)).drop("s")


def _bond_trades(spark: SparkSession, data_dir: str, asset: str, cost: float) -> DataFrame:
    bars = merge_deliveries(read_table(spark, data_dir, "daily_bars").where(F.col("asset") == asset))
    # Scored once: filters on the stance would otherwise repeat the whole text scoring.
    stances = materialize(scored_statements(spark, data_dir, sentiment=False).select("doc_id", "issuer", "date", "stance"))
    return stance_trades(stances, bars, cost=cost)


def statement_strategy_backtest(spark: SparkSession, data_dir: str, asset: str = "BD.LONG", cost: float = 0.1) -> DataFrame:
    """Trading the long bond on each policy statement's stance, per issuer."""
    return trade_summary(_bond_trades(spark, data_dir, asset, cost))


def statement_strategy_job(spark: SparkSession, data_dir: str, out_dir: str, asset: str = "BD.LONG", cost: float = 0.1) -> DataFrame:
    """Write the list of trades, then the summary made from it."""
    write_table(_bond_trades(spark, data_dir, asset, cost), f"{out_dir}/statement_trades")
    write_table(trade_summary(spark.read.parquet(f"{out_dir}/statement_trades")), f"{out_dir}/statement_strategy")
    return spark.read.parquet(f"{out_dir}/statement_strategy")
