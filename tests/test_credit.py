import numpy as np
import pandas as pd
import pytest
from helpers import assert_frames_match
from pyspark.sql import functions as F

from finlens.plans import credit as C


def _accounts(spark, rows):
    cols = ", ".join(
        [
            "id long", "credit_limit double", "sex int", "education int", "marriage int", "age int",
            *[f"pay_{m} int" for m in C.MONTHS], *[f"bill_{m} double" for m in C.MONTHS],
            *[f"paid_{m} double" for m in C.MONTHS], "default int",
        ]
    )
    return spark.createDataFrame(rows, cols)


def _row(i, limit, age, bills, paid, pays=(0, 0, 0, 0, 0, 0), default=0):
    return (i, limit, 1, 2, 1, age, *pays, *bills, *paid, default)


def test_feature_edge_cases(spark):
    rows = [
        _row(1, 0.0, 25, [100.0] * 6, [300.0] * 6),
        _row(2, 1000.0, 26, [0.0, 100.0, 100.0, 100.0, 100.0, 100.0], [50.0, 300.0, 0.0, 0.0, 0.0, 0.0], pays=(2, -1, 3, 0, 0, -2)),
        _row(3, 1000.0, 50, [None, 100.0, 100.0, 100.0, 100.0, 100.0], [0.0] * 6),
        _row(4, 1000.0, 51, [2500.0] * 6, [0.0] * 6),
        _row(5, 1000.0, None, [100.0] * 6, [0.0] * 6),
    ]
    out = {r.id: r for r in C.build_features(_accounts(spark, rows)).collect()}
    assert out[1].util_sep is None and out[1].avg_utilisation is None and out[1].pay_ratio_sep == 2.0
    assert out[2].pay_ratio_sep == 0.0 and out[2].pay_ratio_aug == 2.0
    assert out[2].n_late_payments == 2 and out[2].max_delay == 3 and out[2].delay_trend == 4 and out[2].paid_duly_last == 0
    assert out[3].util_sep is None and abs(out[3].avg_utilisation - 0.1) < 1e-12 and out[3].pay_ratio_sep == 0.0
    assert out[4].max_utilisation == 2.0
    groups = {i: (r.age_group_lt25, r.age_group_25_35, r.age_group_35_50, r.age_group_50_plus) for i, r in out.items()}
    assert groups == {1: (1, 0, 0, 0), 2: (0, 1, 0, 0), 3: (0, 0, 1, 0), 4: (0, 0, 0, 1), 5: (0, 0, 0, 0)}
    assert out[3].total_billed == 500.0 and out[3].avg_bill_amt == 100.0


def test_cleaning_recodes_clips_and_dedups(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/card_accounts.parquet")
    clean = C.clean_accounts(raw)
    pdf = clean.toPandas()
    assert set(pdf.education.unique()) <= {1, 2, 3, 4} and set(pdf.marriage.unique()) <= {1, 2, 3}
    assert pdf[[f"pay_{m}" for m in C.MONTHS]].min().min() >= -2 and pdf[[f"pay_{m}" for m in C.MONTHS]].max().max() <= 9
    others = [c for c in C.ACCOUNT_COLUMNS if c != "id"]
    assert not pdf.duplicated(others).any() and pdf.id.is_unique
    # Every dropped account copies a kept one with a smaller id.
    raw_pdf = raw.toPandas().rename(columns=C.RENAMES)
    kept = set(pdf.id)
    dropped = raw_pdf[~raw_pdf.id.isin(kept)]
    assert len(dropped) == len(raw_pdf) - len(pdf)
    assert all(i > pdf.id.min() for i in dropped.id)


def test_split_is_exact_stratified_and_stable(spark, sf001):
    feats = C.feature_table(spark, sf001)
    a = C.stratified_split(feats).toPandas()
    b = C.stratified_split(feats.repartition(7, "default")).toPandas()
    merged = a.merge(b, on=["id", "default"])
    assert (merged.split_x == merged.split_y).all() and len(merged) == len(a) == a.id.nunique()
    for cls, g in a.groupby("default"):
        assert (g.split == "test").sum() == int(np.round(0.2 * len(g)))
    other_seed = C.stratified_split(feats, seed=7).toPandas()
    assert (other_seed.sort_values("id").split.values != a.sort_values("id").split.values).any()


def test_scaling_uses_train_statistics(spark, sf001):
    scaled = C.credit_feature_scaling(spark, sf001).toPandas()
    feats = C.feature_table(spark, sf001).toPandas()
    split = C.credit_train_test_split(spark, sf001).toPandas()
    train = feats[feats.id.isin(split[split.split == "train"].id)]
    for f in ("avg_delay", "log_credit_limit", "age", "age_group_50_plus"):
        mean, std = train[f].astype(float).mean(), train[f].astype(float).std(ddof=0)
        std = std if std > 0 else 1.0
        rows = scaled[scaled.feature == f]
        assert np.allclose(rows["mean"], mean) and np.allclose(rows["std"], std)
        raw = feats.set_index("id")[f].astype(float)
        expect = (raw.loc[rows.id].to_numpy() - mean) / std
        assert np.allclose(rows.value.to_numpy(), expect, equal_nan=True)


def test_describe_numeric_matches_pandas(spark, sf001):
    got = C.credit_describe_numeric(spark, sf001).toPandas().set_index("column_name")
    acc = C.credit_account_cleaning(spark, sf001).toPandas().drop(columns=["id"]).astype(float)
    d = acc.describe().T
    for col in acc.columns:
        row = got.loc[col]
        assert row["count"] == d.loc[col, "count"]
        for a, b in (("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"), ("median", "50%"), ("q75", "75%"), ("max", "max")):
            assert abs(row[a] - d.loc[col, b]) <= 1e-9 * max(1.0, abs(d.loc[col, b])), (col, a)


def test_reports_match_pandas(spark, sf001):
    feats = C.feature_table(spark, sf001).toPandas()
    rates = C.credit_default_rates(spark, sf001).toPandas()
    overall = rates[rates.grouping == "overall"].iloc[0]
    assert abs(overall.default_rate - feats["default"].mean()) < 1e-12 and overall.n_accounts == len(feats)
    by_edu = feats.groupby("education")["default"].mean()
    for r in rates[rates.grouping == "education"].itertuples():
        assert abs(r.default_rate - by_edu[int(r.value)]) < 1e-12
    med = C.credit_limit_median_by_class(spark, sf001).toPandas().set_index("default")
    acc = C.credit_account_cleaning(spark, sf001).toPandas()
    for cls, g in acc.groupby("default"):
        assert med.loc[cls, "median_limit"] == g.credit_limit.median() and med.loc[cls, "n_accounts"] == len(g)
    corr = C.credit_feature_correlation(spark, sf001).toPandas().set_index("feature")
    for f in ("avg_delay", "util_sep", "age"):
        sub = feats[[f, "default"]].dropna().astype(float)
        assert abs(corr.loc[f, "r"] - sub[f].corr(sub["default"])) < 1e-9
    hist = C.credit_histograms(spark, sf001).toPandas()
    assert len(hist[hist.variable == "credit_limit"]) == 80 * 2 and len(hist[hist.variable == "age"]) == 40 * 2
    assert hist[hist.variable == "credit_limit"]["count"].sum() == acc.credit_limit.notna().sum()


def test_class_weights(spark, sf001):
    w = C.credit_class_weights(spark, sf001).toPandas().set_index("default")
    n0, n1 = w.loc[0, "n_rows"], w.loc[1, "n_rows"]
    assert abs(w.loc[1, "balanced_weight"] - (n0 + n1) / (2 * n1)) < 1e-12 and abs(w.loc[1, "pos_weight"] - n0 / n1) < 1e-12
    assert w.loc[0, "pos_weight"] == 1.0


def test_accounts_meet_their_split_before_they_become_long(spark):
    features = spark.createDataFrame([(1, 2.0, None), (2, 4.0, 1.0)], "id long, a double, b double")
    split = spark.createDataFrame([(1, "train"), (2, "test")], "id long, split string")
    stats = spark.createDataFrame([("a", 2.0, 1.0), ("b", 0.0, 2.0)], "feature string, mean double, std double")
    scaled = C.scale_long(features, split, stats, ["a", "b"])
    assert "Join" in scaled._jdf.queryExecution().optimizedPlan().toString().split("Expand")[1]
    got = {(r.id, r.split, r.feature): r.value for r in scaled.collect()}
    assert got == {(1, "train", "a"): 0.0, (1, "train", "b"): None, (2, "test", "a"): 2.0, (2, "test", "b"): 0.5}
