"""Forecasts of many daily series at once.

A series' model is its mean per weekday, in which a day counts half as much
for every ``half_life`` days of age. Weekday means lean towards the mean of
all days, the more the fewer days stand behind them. Each series takes the half
life that would have forecast the last days of its training best.

Only days with a value are rows; the days without one enter through the
calendar's weights. Fitting is therefore one grouped sum over the rows, and a
long or busy series is added up before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIVES = (28.0, 91.0, 364.0, 3640.0)
# Days of the overall mean that are added to each weekday's own days.
LEAN_DAYS = 8.0


def _calendar_weights(first: dt.date, last: dt.date, half_life: float) -> list[float]:
    """Summed weight of the days from ``first`` to ``last`` per weekday, Sunday first."""
    ages = np.arange(max((last - first).days + 1, 0))
    weekdays = (last.isoweekday() - ages) % 7
    return np.bincount(weekdays, 0.5 ** (ages / half_life), minlength=7).astype(float).tolist()


def fit_weekday_means(daily: DataFrame, key: str, first: dt.date, last: dt.date, half_lives: Sequence[float] = HALF_LIVES) -> DataFrame:
    """One row per series with a row from ``first`` to ``last`` and half life: ``weekday_means``, Sunday first.

    ``daily`` holds ``key``, ``date`` and ``value``; days without a row, and values that are null or not finite, count as 0.
    """
    value = F.when(F.abs("value") < float("inf"), F.col("value")).otherwise(0.0)
    aged = daily.where(F.col("date").between(first, last)).select(
        key, F.dayofweek("date").alias("weekday"), F.datediff(F.lit(last), "date").alias("age"), value.alias("value"),
        F.explode(F.array(*map(F.lit, half_lives))).alias("half_life"),
    )
    weighted = F.col("value") * F.pow(F.lit(0.5), F.col("age") / F.col("half_life"))
    sums = aged.groupBy(key, "half_life").agg(F.array(*[F.sum(F.when(F.col("weekday") == d, weighted).otherwise(0.0)) for d in range(1, 8)]).alias("sums"))
    calendar = daily.sparkSession.createDataFrame(
        [(float(h), _calendar_weights(first, last, h)) for h in half_lives], "half_life double, days array<double>"
    )
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    mean = total("sums") / total("days")
    leaning = F.zip_with("sums", "days", lambda s, n: F.greatest(F.lit(0.0), (s + LEAN_DAYS * F.col("mean")) / (n + LEAN_DAYS)))
    # One calendar row per half life.
    return sums.join(F.broadcast(calendar), "half_life").withColumn("mean", mean).select(key, "half_life", leaning.alias("weekday_means"))


def forecast_days(models: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """A row per model and day from ``first`` to ``last`` with its ``forecast``, never below 0."""
    days = models.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return days.withColumn("forecast", F.element_at("weekday_means", F.dayofweek("date"))).drop("weekday_means")


def fit_series(daily: DataFrame, key: str, first: dt.date, last: dt.date, tried_days: int = 28, half_lives: Sequence[float] = HALF_LIVES) -> DataFrame:
    """One model per series, with the half life whose forecast of the last ``tried_days`` days had the least absolute error.

    A series without earlier rows takes the longest half life. No row after ``last`` is used.
    """
    cut = last - dt.timedelta(tried_days)
    tried = forecast_days(fit_weekday_means(daily, key, first, cut, half_lives), cut + dt.timedelta(1), last)
    missed = F.abs(F.coalesce("value", F.lit(0.0)) - F.col("forecast"))
    errors = tried.join(daily.select(key, "date", "value"), [key, "date"], "left").groupBy(key, "half_life").agg(F.sum(missed).alias("error"))
    # Equal errors: the longer half life.
    best = errors.groupBy(key).agg(F.min_by("half_life", F.struct("error", -F.col("half_life"))).alias("best"))
    models = fit_weekday_means(daily, key, first, last, half_lives).join(best, key, "left")
    return models.where(F.col("half_life") == F.coalesce("best", F.lit(float(max(half_lives))))).drop("best")
