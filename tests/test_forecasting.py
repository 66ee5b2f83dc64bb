import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from finlens.operators.forecasting import LEAN_DAYS, fit_weekday_means
from finlens.plans import cafe

START = dt.date(2024, 1, 1)
SALES = "item string, transaction_date date, total_spent double"


def _sales(spark, values, item="Tea"):
    return spark.createDataFrame([(item, START + dt.timedelta(n), v) for n, v in values], SALES)


def test_weekday_means_match_a_dense_calendar(spark):
    rng = np.random.default_rng(3)
    rows = [(k, START + dt.timedelta(int(n)), float(rng.integers(1, 50))) for k in "ab" for n in rng.choice(60, 25, replace=False)]
    rows += [("c", START + dt.timedelta(70), 5.0), ("a", START + dt.timedelta(60), None), ("a", START + dt.timedelta(61), float("nan"))]
    daily = spark.createDataFrame(rows, "k string, date date, value double")
    last = START + dt.timedelta(62)
    got = {(r.k, r.half_life): r.weekday_means for r in fit_weekday_means(daily, "k", START, last, (14.0, 91.0)).collect()}
    assert {k for k, _ in got} == {"a", "b"}
    known = {(k, d): v for k, d, v in rows if v is not None and v == v}
    for (k, half_life), means in got.items():
        days = [START + dt.timedelta(n) for n in range(63)]
        w = np.array([0.5 ** ((last - d).days / half_life) for d in days])
        v = np.array([known.get((k, d), 0.0) for d in days])
        mean = (w * v).sum() / w.sum()
        for sunday_first, got_mean in enumerate(means):
            on = np.array([d.isoweekday() % 7 == sunday_first for d in days])
            assert np.isclose(got_mean, ((w * v)[on].sum() + LEAN_DAYS * mean) / (w[on].sum() + LEAN_DAYS))


def test_a_weekly_rhythm_is_learnt_and_reported(spark, tmp_out):
    weekend = [(n, 100.0 if (START + dt.timedelta(n)).isoweekday() > 5 else 10.0) for n in range(364)]
    out = cafe.forecast_revenue(_sales(spark, weekend), tmp_out).toPandas()
    assert len(out) == 56 and out.actual.isna().sum() == 28
    future = out[out.period == "future"]
    busy = pd.to_datetime(future.date).dt.dayofweek > 4
    assert future[busy].forecast.min() > 3 * future[~busy].forecast.max()
    error = spark.read.parquet(os.path.join(tmp_out, "errors")).first()
    assert error.model_error < 0.5 * error.constant_error
    assert {r.period for r in spark.read.parquet(os.path.join(tmp_out, "models")).collect()} == {"test", "future"}


def test_test_forecasts_do_not_see_the_test_days(spark, tmp_out):
    before = [(n, float(n % 9)) for n in range(100)]
    calm, wild = (_sales(spark, before + [(n, v) for n in range(100, 128)]) for v in (1.0, 900.0))
    a, b = (cafe.forecast_revenue(s, f"{tmp_out}/{i}").where("period = 'test'").toPandas().set_index("date") for i, s in enumerate((calm, wild)))
    assert np.allclose(a.forecast.sort_index(), b.forecast.sort_index())
    assert b.actual.min() == 900.0


def test_odd_sales(spark, tmp_out):
    assert cafe.forecast_revenue(_sales(spark, []), f"{tmp_out}/none").count() == 0
    # All sales within the test days: nothing to learn from.
    assert cafe.forecast_revenue(_sales(spark, [(0, 1.0), (5, 2.0)]), f"{tmp_out}/short").count() == 0
    old = _sales(spark, [(0, None), (1, -5.0), (40, 3.0)]).union(_sales(spark, [(39, 4.0)], "New")).union(_sales(spark, [(3, 1.0)], None))
    out = cafe.forecast_revenue(old, f"{tmp_out}/odd").toPandas()
    assert set(out.item) == {"Tea"} and len(out) == 56
    assert np.isfinite(out.forecast).all() and (out.forecast >= 0).all()
    assert out.actual.sum() == 3.0


def test_forecast_beats_the_bound_on_sales_tables(spark, sf001):
    out = cafe.cafe_revenue_forecast(spark, sf001)
    sales = cafe.cleaned_sales(spark, sf001).where("item is not null and transaction_date is not null")
    daily = sales.groupBy("item", F.col("transaction_date").alias("date")).agg(F.sum("total_spent").alias("value")).toPandas()
    daily["date"] = pd.to_datetime(daily.date)
    test = out.where("period = 'test'").toPandas()
    test["date"] = pd.to_datetime(test.date)
    cut = test.date.min()
    n_days = (cut - daily.date.min()).days
    constant = daily[daily.date < cut].groupby("item").value.sum() / n_days
    joined = test.merge(daily, on=["item", "date"], how="left")
    assert np.allclose(joined.actual, joined.value.fillna(0.0))
    assert (test.forecast - test.actual).abs().sum() <= 1.1 * (test.item.map(constant) - test.actual).abs().sum()
