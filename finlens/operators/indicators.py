"""Technical indicators over many price series at once.

Every series is a partition of a window ``partitionBy(key).orderBy(time)``,
so thousands of assets are processed in parallel and no asset's rows ever
leave its task. Frames count rows, not days, and a rolling value is null
until its frame holds ``n`` non-null inputs.

Only the exponential moving averages are recursive; they run as one grouped
Arrow pass per series (a series is bounded by its calendar: one row per
trading day).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlens.functions.exprs import div, nan_to_null
from finlens.session import spread_by


def series_window(key: str | Sequence[str], time: str):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(time)


def trailing(w, n: int):
    return w.rowsBetween(-(n - 1), 0)


def running(w):
    return w.rowsBetween(Window.unboundedPreceding, 0)


def sma(c: str | Column, n: int, w) -> Column:
    """Rolling mean over ``n`` rows, null unless all ``n`` values are present."""
    x = F.col(c) if isinstance(c, str) else c
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def rolling_std(c: str | Column, n: int, w) -> Column:
    """Sample standard deviation over ``n`` rows, with the same full-frame rule."""
    x = F.col(c) if isinstance(c, str) else c
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def rsi(delta: str | Column, n: int, w) -> Column:
    """Relative strength index from close changes with simple rolling means.

    ``100 - 100 / (1 + G/L)``; null until ``n`` changes exist and when the
    average loss is zero.
    """
    d = F.col(delta) if isinstance(delta, str) else delta
    frame = trailing(w, n)
    gain = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
    loss = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    full = F.count(d).over(frame) == n
    g = F.avg(gain).over(frame)
    ls = F.avg(loss).over(frame)
    return F.when(full & (ls != 0), F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / ls))


def cycle_phase(close: str, sma_long: str, sma_short: str, rsi_col: str) -> Column:
    """Market-cycle phase; rules are tested in order and the first match wins.

    ``up`` is close above its long average and false while either is null.
    """
    up = F.coalesce(F.col(close) > F.col(sma_long), F.lit(False))
    r = F.col(rsi_col)
    return (
        F.when(~up & (r < 40), "Markdown")
        .when(up & (r > 70), "Distribution")
        .when(up & (F.col(sma_short) > F.col(sma_long)) & (r >= 50) & (r <= 70), "Markup")
        .when(~up & (r >= 30) & (r <= 50), "Accumulation")
        .otherwise("Transition")
    )


def merge_deliveries(
    deliveries: DataFrame,
    keys: Sequence[str] = ("asset", "date"),
    version: str = "loaded_at",
    values: Sequence[str] = ("open", "high", "low", "close", "volume"),
) -> DataFrame:
    """Collapse repeated deliveries to the latest one per key.

    Every value is taken from the delivery with the greatest ``version``
    (``max_by`` keeps a null of the winner rather than falling back to an
    older delivery; rows sharing a version are exact copies, so the columns
    agree on one delivery). ``versions`` counts distinct delivery times.
    One ``max_by`` per column keeps the aggregation buffer fixed-width, so
    Spark uses a hash aggregate with map-side combining, and columns a
    caller does not use are pruned from the scan. Exact repeats and
    restatements collapse before the shuffle, so a key with many copies
    costs one shuffled row per task.
    """
    clean = deliveries.select(*keys, version, *[nan_to_null(c).alias(c) for c in values])
    v = F.col(version)
    return clean.groupBy(*keys).agg(
        *[F.max_by(F.col(c), v).alias(c) for c in values],
        F.max(v).alias(version),
        F.count_distinct(v).alias("versions"),
    )


def with_window_indicators(bars: DataFrame, key: str = "asset", time: str = "date", close: str = "close", volume: str = "volume") -> DataFrame:
    """Add every indicator that a window can express.

    sma_50, sma_200, rsi (14), bb_* (20, 2 std), obv, vol_sma20, vol_ratio,
    drawdown (percent below the running peak) and daily_return (percent change
    after carrying the last close forward). All share one partitioning and
    ordering, so the plan holds a single exchange and sort.
    """
    w = series_window(key, time)
    run = running(w)
    c = F.col(close)
    step1 = spread_by(bars, key).withColumns(
        {
            "_delta": c - F.lag(c).over(w),
            "_filled": F.last(c, ignorenulls=True).over(run),
        }
    )
    delta = F.col("_delta")
    mid = sma(close, 20, w)
    sd = rolling_std(close, 20, w)
    vol = F.col(volume)
    obv_term = F.coalesce(F.signum(delta), F.lit(0.0)) * vol
    step2 = step1.withColumns(
        {
            "sma_50": sma(close, 50, w),
            "sma_200": sma(close, 200, w),
            "rsi": rsi(delta, 14, w),
            "bb_mid": mid,
            "_bb_sd": sd,
            "obv": F.when(vol.isNotNull(), F.sum(obv_term).over(run)),
            "vol_sma20": sma(volume, 20, w),
            "drawdown": (div(c, F.max(c).over(run)) - F.lit(1.0)) * F.lit(100.0),
            "daily_return": (div(F.col("_filled"), F.lag("_filled").over(w)) - F.lit(1.0)) * F.lit(100.0),
        }
    )
    s = F.col("_bb_sd")
    m = F.col("bb_mid")
    return step2.withColumns(
        {
            "bb_upper": m + F.lit(2.0) * s,
            "bb_lower": m - F.lit(2.0) * s,
            "bb_width": div(F.lit(4.0) * s, m),
            "bb_pct": div(c - (m - F.lit(2.0) * s), F.lit(4.0) * s),
            "vol_ratio": div(vol, F.col("vol_sma20")),
        }
    ).drop("_delta", "_filled", "_bb_sd")


def ewm_mean(x: pd.Series, span: int) -> pd.Series:
    """Recursive EMA ``y = a*x + (1-a)*y_prev``, ``a = 2/(span+1)``, seeded with
    the first value. A missing input keeps the previous value; the first input
    after ``g`` gaps is weighted ``(w*y + a*x)/(w + a)`` with ``w = (1-a)^(g+1)``.
    """
    a = 2.0 / (span + 1.0)
    values = x.to_numpy(dtype="float64", na_value=np.nan)
    out = np.full(values.shape, np.nan)
    y = np.nan
    gap = 0
    for i, v in enumerate(values):
        if np.isnan(v):
            if not np.isnan(y):
                gap += 1
        elif np.isnan(y):
            y = v
        elif gap == 0:
            y = a * v + (1.0 - a) * y
        else:
            w = (1.0 - a) ** (gap + 1)
            y = (w * y + a * v) / (w + a)
            gap = 0
        out[i] = y
    return pd.Series(out, index=x.index)


def with_ema_indicators(
    bars: DataFrame,
    key: str = "asset",
    time: str = "date",
    close: str = "close",
    trend_span: int = 21,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Add ema_<trend_span>, macd, macd_signal and macd_hist.

    One grouped Arrow pass per series: the recursion has no window-frame
    form, and a series has at most one row per calendar day, so a group stays
    small however many assets there are.
    """
    trend_col = f"ema_{trend_span}"
    new_fields = [T.StructField(n, T.DoubleType()) for n in (trend_col, "macd", "macd_signal", "macd_hist")]
    schema = T.StructType(list(bars.schema.fields) + new_fields)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        x = pdf[close].astype("float64")
        pdf[trend_col] = ewm_mean(x, trend_span)
        macd = ewm_mean(x, fast) - ewm_mean(x, slow)
        sig = ewm_mean(macd, signal)
        pdf["macd"] = macd
        pdf["macd_signal"] = sig
        pdf["macd_hist"] = macd - sig
        return pdf

    return spread_by(bars, key).groupBy(key).applyInPandas(per_series, schema=schema)


def indicator_suite(bars: DataFrame, key: str = "asset", time: str = "date") -> DataFrame:
    """The full suite: windowed indicators, EMA/MACD and the cycle phase."""
    out = with_window_indicators(with_ema_indicators(bars, key, time), key, time)
    return out.withColumn("cycle_phase", cycle_phase("close", "sma_200", "sma_50", "rsi"))
