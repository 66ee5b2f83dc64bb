"""Market reaction to policy statements: an event study and its tests.

Each dated statement is aligned forward to the first trading date of a
benchmark calendar, its day-0, forward and pre-event returns are read from
the calendar, and the statement's language signals are tested against them
(Pearson and Spearman with Student-t p-values, least-squares lines,
surprise classes).

The calendar holds one row per trading day of a fixed span, so ordering it
and broadcasting it stay bounded however many statements or assets there
are; the as-of alignment is an equi-join on a day-by-day expansion of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.functions.exprs import div, round_half_even
from finlens.functions.stats import correlation_p_value
from finlens.operators.aggregates import distributed_quantiles
from finlens.operators.indicators import merge_deliveries, series_window
from finlens.operators.ranking import prefix_sums
from finlens.plans.statements import issuer_order, scored_statements
from finlens.session import materialize
from finlens.sources.tables import read_table, write_table

# Benchmark assets whose closes define the event calendar.
BENCHMARK_ASSETS = ("EQ.CORE", "CX.MAJOR", "BD.LONG", "MT.GOLD")
SURPRISE_ASSETS = ("EQ.CORE", "CX.MAJOR", "BD.LONG")
SIGNALS = ("net_hawk_score", "sent_mean", "hawk_norm", "dove_norm", "uncertainty_count")
WINDOWS = ("day0_ret", "fwd_ret", "pre_ret")
EVENT_COLUMNS = (
    "doc_id", "issuer", "date", "event_date", "asset", "day0_ret", "fwd_ret", "pre_ret", "net_hawk_score",
    "hawk_norm", "dove_norm", "uncertainty_count", "stance", "sent_mean",
)


def calendar_returns(bars: DataFrame, assets: Sequence[str], window: int = 3) -> DataFrame:
    """Per benchmark asset and calendar position: the returns an event at that
    position would get. The calendar is every date where at least one of the
    assets has a close; prices are not filled."""
    closes = bars.where(F.col("asset").isin(*assets) & F.col("close").isNotNull()).select("asset", "date", "close")
    dates = closes.select("date").distinct()
    # One row per trading day of the span: a bounded, ordered calendar.
    cal = dates.withColumn("pos", F.row_number().over(Window.orderBy("date")) - 1)
    grid = cal.select("pos", "date", F.explode(F.array(*[F.lit(a) for a in assets])).alias("asset"))
    prices = grid.join(closes, ["asset", "date"], "left")
    w = Window.partitionBy("asset").orderBy("pos")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    p = F.col("close")
    last_pos = F.max("pos").over(whole)
    fwd = F.when(F.col("pos") + window <= last_pos, F.lead("close", window).over(w)).otherwise(F.last("close").over(whole))
    return prices.select(
        "asset", "pos", F.col("date").alias("event_date"),
        pct(p, F.lag("close", 1).over(w)).alias("day0_ret"),
        pct(fwd, p).alias("fwd_ret"),
        pct(p, F.lag("close", window).over(w)).alias("pre_ret"),
    )


def pct(a: Column, b: Column) -> Column:
    """Percent change from ``b`` to ``a``; null for a zero or missing base."""
    return (div(a, b) - F.lit(1.0)) * F.lit(100.0)


def day_to_position(bars: DataFrame, assets: Sequence[str]) -> DataFrame:
    """Every calendar day mapped to the position of the first trading date on
    or after it (the forward as-of lookup as a dense table)."""
    dates = bars.where(F.col("asset").isin(*assets) & F.col("close").isNotNull()).select("date").distinct()
    w = Window.orderBy("date")
    cal = dates.select("date", (F.row_number().over(w) - 1).alias("pos"), F.lag("date").over(w).alias("_prev"))
    start = F.coalesce(F.date_add("_prev", 1), F.col("date"))
    return cal.select(F.explode(F.sequence(start, F.col("date"))).alias("day"), "pos")


def event_study(statements: DataFrame, bars: DataFrame, assets: Sequence[str] = BENCHMARK_ASSETS, window: int = 3) -> DataFrame:
    """One row per statement and asset with the returns around its date."""
    lookup = day_to_position(bars, assets)
    rets = calendar_returns(bars, assets, window)
    # Both tables hold one row per calendar day (times the fixed asset list).
    aligned = statements.where(F.col("date").isNotNull()).join(
        F.broadcast(lookup), statements["date"] == lookup["day"]
    ).where(F.col("pos") >= window)
    out = aligned.join(F.broadcast(rets), "pos")
    return out.select(*EVENT_COLUMNS)


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_statements(spark, data_dir).select(
        "doc_id", "issuer", "date", "net_hawk_score", "hawk_norm", "dove_norm", "uncertainty_count", "stance", "sent_mean"
    )


def _bars(spark: SparkSession, data_dir: str, assets=BENCHMARK_ASSETS) -> DataFrame:
    raw = read_table(spark, data_dir, "daily_bars").where(F.col("asset").isin(*assets))
    return merge_deliveries(raw)


def policy_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_study(_signals(spark, data_dir), _bars(spark, data_dir))


def event_study_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    write_table(policy_event_study(spark, data_dir), f"{out_dir}/policy_events")
    return spark.read.parquet(f"{out_dir}/policy_events")


# --- correlation tests ------------------------------------------------------------

def average_ranks(pairs: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Rank of ``value`` within ``keys`` groups, ties sharing their mean rank.

    Counts per (group, value) and range-partitioned prefix sums give the rank,
    so a large group is not ranked in one task."""
    keys = list(keys)
    counts = pairs.groupBy(*keys, F.col(value).alias("_val")).agg(F.count("*").alias("_cnt"))
    ranked = prefix_sums(counts, keys, [F.col("_val").asc()], {"_cnt": "_before"})
    ranked = ranked.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_val",
        (F.col("_before") + (F.col("_cnt") + 1) / 2.0).alias(out),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col(value) == F.col("_val")]
    return pairs.join(ranked, cond).drop("_val", *[f"_k{i}" for i in range(len(keys))])


def _pearson(x: Column, y: Column) -> Column:
    return F.when(
        (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y))
    )


def correlation_tests(pairs: DataFrame, keys: Sequence[str], row_id: str = "doc_id", min_n: int = 5, places: int | None = 4) -> DataFrame:
    """Pearson and Spearman tests per group of complete (x, y) pairs with at
    least ``min_n`` pairs. Ranks are average ranks (ties share their mean
    rank); both sides are ranked in one pass and rejoined by ``row_id``. Results are
    rounded to ``places`` decimals, or left as they are without it."""
    keys = list(keys)
    complete = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))
    sides = complete.select(
        *keys, row_id, F.explode(F.array(F.struct(F.lit("x").alias("side"), F.col("x").alias("v")),
                                          F.struct(F.lit("y").alias("side"), F.col("y").alias("v")))).alias("s"),
    ).select(*keys, row_id, "s.side", "s.v")
    ranked = average_ranks(sides, [*keys, "side"], "v", "r")
    wide = ranked.groupBy(*keys, row_id).agg(
        F.max(F.when(F.col("side") == "x", F.col("v"))).alias("x"),
        F.max(F.when(F.col("side") == "y", F.col("v"))).alias("y"),
        F.max(F.when(F.col("side") == "x", F.col("r"))).alias("rx"),
        F.max(F.when(F.col("side") == "y", F.col("r"))).alias("ry"),
    )
    stats = wide.groupBy(*keys).agg(
        F.count("*").alias("n"), _pearson(F.col("x"), F.col("y")).alias("_pr"), _pearson(F.col("rx"), F.col("ry")).alias("_sr")
    ).where(F.col("n") >= min_n)
    stats = stats.withColumns({"_pp": correlation_p_value(F.col("_pr"), F.col("n")), "_sp": correlation_p_value(F.col("_sr"), F.col("n"))})
    sig = F.coalesce(F.col("_pp") < 0.05, F.lit(False)) | F.coalesce(F.col("_sp") < 0.05, F.lit(False))
    shown = lambda c: F.col(c) if places is None else round_half_even(F.col(c), places)
    return stats.select(
        *keys, "n",
        shown("_pr").alias("pearson_r"), shown("_pp").alias("pearson_p"),
        shown("_sr").alias("spearman_r"), shown("_sp").alias("spearman_p"),
        sig.alias("significant_5pct"),
    )


def signal_return_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    events = materialize(policy_event_study(spark, data_dir))
    outcomes = events.select(
        "doc_id", *SIGNALS,
        F.explode(
            F.array(*[F.struct(F.concat(F.col("asset"), F.lit(":" + w)).alias("outcome"), F.col(w).alias("y")) for w in WINDOWS])
        ).alias("o"),
    ).select("doc_id", *SIGNALS, "o.outcome", "o.y")
    long = outcomes.select(
        "doc_id", "outcome", "y",
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("x")) for s in SIGNALS])).alias("s"),
    ).select("s.signal", "outcome", "doc_id", "s.x", "y")
    tests = correlation_tests(long, ["signal", "outcome"])
    # One row per signal and outcome: a small, fixed ranking window.
    w = Window.orderBy(F.abs("pearson_r").desc_nulls_last())
    return tests.withColumn("abs_rank", F.dense_rank().over(w).cast("int"))


def volatility_after(bars: DataFrame) -> DataFrame:
    """Per asset and calendar ``day``: the volatility of the three returns that follow the first close on or after it.

    That is their sample standard deviation, rounded to 10 decimals so that equal ones tie. Closes that are missing or
    not above 0 are skipped. Days before an asset's first close, and days without three later closes, have no row.
    """
    w = series_window("asset", "date")
    closes = bars.where((F.col("close") > 0) & ~F.isnan("close")).select(
        "asset", "date", F.coalesce(F.date_add(F.lag("date").over(w), 1), F.col("date")).alias("since"),
        *[F.lead("close", k).over(w).alias(f"p{k}") for k in range(4)],
    ).where("p3 is not null")
    returns = closes.select("*", *[(F.col(f"p{k}") / F.col(f"p{k - 1}") - 1).alias(f"r{k}") for k in (1, 2, 3)])
    mean = (F.col("r1") + F.col("r2") + F.col("r3")) / 3
    spread = F.sqrt(sum((F.col(f"r{k}") - mean) ** 2 for k in (1, 2, 3)) / 2)
    return returns.select("asset", F.explode(F.sequence("since", "date")).alias("day"), F.round(spread, 10).alias("volatility"))


def uncertainty_volatility_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether uncertain wording in a statement goes with higher volatility in the days after it, per benchmark asset."""
    scored = scored_statements(spark, data_dir, sentiment=False).where("date is not null")
    # Written once, so that each statement keeps its row number.
    counted = materialize(scored.select("date", F.col("uncertainty_count").cast("double").alias("x"), F.monotonically_increasing_id().alias("row")))
    after = volatility_after(_bars(spark, data_dir))
    pairs = counted.join(after, F.col("date") == F.col("day")).select("asset", "row", "x", F.col("volatility").alias("y"))
    return correlation_tests(pairs, ["asset"], row_id="row", places=None)


def _lagged(events: DataFrame) -> DataFrame:
    docs = events.select("doc_id", "issuer", "date", "net_hawk_score").distinct()
    return docs.withColumn("lagged_hawk", F.lag("net_hawk_score").over(issuer_order())).select("doc_id", "lagged_hawk")


def lagged_signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    events = materialize(policy_event_study(spark, data_dir))
    pairs = events.join(_lagged(events), "doc_id").select(
        "asset", "doc_id", F.col("lagged_hawk").alias("x"), F.col("day0_ret").alias("y")
    )
    return correlation_tests(pairs, ["asset"])


def stance_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    events = policy_event_study(spark, data_dir)
    x, y = F.col("net_hawk_score"), F.col("day0_ret")
    ok = events.where(x.isNotNull() & y.isNotNull())
    agg = ok.groupBy("asset", "stance").agg(
        F.count("*").alias("n"), F.covar_pop(x, y).alias("_c"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
    )
    valid = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(valid, F.col("_c") / F.col("_vx"))
    r2 = F.when(valid, F.when(F.col("_vy") == 0, F.lit(1.0)).otherwise(F.col("_c") * F.col("_c") / (F.col("_vx") * F.col("_vy"))))
    return agg.select(
        "asset", "stance", "n", slope.alias("slope"), F.when(valid, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


def stance_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    events = policy_event_study(spark, data_dir).where(F.col("day0_ret").isNotNull())
    moments = events.groupBy("asset", "stance").agg(
        F.count("*").alias("n"),
        round_half_even(F.avg("day0_ret"), 3).alias("mean_return"),
        round_half_even(F.stddev_samp("day0_ret"), 3).alias("std_return"),
    )
    qs = distributed_quantiles(events, "day0_ret", ["asset", "stance"], [0.25, 0.5, 0.75])
    wide = qs.groupBy("asset", "stance").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    return moments.join(wide, ["asset", "stance"], "left").select(
        "asset", "stance", "n", "mean_return", "std_return", "q1", "median", "q3"
    )


def classify_surprises(docs: DataFrame) -> DataFrame:
    """Hawk-score change from the issuer's previous statement, beyond one
    sample standard deviation of the issuer's changes."""
    change = F.col("net_hawk_score") - F.lag("net_hawk_score").over(issuer_order())
    with_change = docs.withColumn("hawk_change", change)
    s = F.stddev_samp("hawk_change").over(Window.partitionBy("issuer"))
    labelled = with_change.withColumn("_s", s)
    hc = F.col("hawk_change")
    kind = (
        F.when(hc > F.col("_s"), "Hawkish Surprise").when(hc < -F.col("_s"), "Dovish Surprise").otherwise("No Change")
    )
    return labelled.select("doc_id", "issuer", "date", "hawk_change", kind.alias("surprise_type"))


def surprise_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    events = policy_event_study(spark, data_dir)
    docs = events.select("doc_id", "issuer", "date", "net_hawk_score").distinct()
    return classify_surprises(docs)


def surprise_returns(spark: SparkSession, data_dir: str, assets: Sequence[str] = SURPRISE_ASSETS) -> DataFrame:
    events = materialize(policy_event_study(spark, data_dir))
    docs = events.select("doc_id", "issuer", "date", "net_hawk_score").distinct()
    kinds = classify_surprises(docs).select("doc_id", "surprise_type")
    joined = events.where(F.col("asset").isin(*assets)).join(kinds, "doc_id")
    return joined.groupBy("surprise_type", "asset").agg(
        round_half_even(F.avg("day0_ret"), 3).alias("mean_day0"), F.count("day0_ret").alias("n")
    )
