"""Credit-card default risk: account cleaning, behavioural features, a
stratified split, standardisation and the descriptive reports around them.

Months run newest first (September to April). Row-wise means, maxima and
sums skip missing values. Model training, scoring and attributions live in
``finlens.plans.credit_models``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.functions.exprs import clip, count_true, div, row_max, row_mean, row_sum
from finlens.operators.aggregates import distributed_quantiles, equal_width_histogram
from finlens.operators.profiling import describe_numeric
from finlens.operators.ranking import prefix_sums
from finlens.session import checkpoint_root, input_stamp
from finlens.sources.tables import cached_table, read_table, write_table

MONTHS = ("sep", "aug", "jul", "jun", "may", "apr")
# Raw column names of the card-account table and their readable names.
RENAMES = {
    "limit_bal": "credit_limit",
    "pay_0": "pay_sep", "pay_2": "pay_aug", "pay_3": "pay_jul", "pay_4": "pay_jun", "pay_5": "pay_may", "pay_6": "pay_apr",
    "bill_amt1": "bill_sep", "bill_amt2": "bill_aug", "bill_amt3": "bill_jul", "bill_amt4": "bill_jun",
    "bill_amt5": "bill_may", "bill_amt6": "bill_apr",
    "pay_amt1": "paid_sep", "pay_amt2": "paid_aug", "pay_amt3": "paid_jul", "pay_amt4": "paid_jun",
    "pay_amt5": "paid_may", "pay_amt6": "paid_apr",
    "default_next_month": "default",
}
ACCOUNT_COLUMNS = (
    "id", "credit_limit", "sex", "education", "marriage", "age",
    *[f"pay_{m}" for m in MONTHS], *[f"bill_{m}" for m in MONTHS], *[f"paid_{m}" for m in MONTHS], "default",
)
# Undocumented category codes and the documented code each is folded into.
EDUCATION_RECODE = {0: 4, 5: 4, 6: 4}
MARRIAGE_RECODE = {0: 3}
PAY_STATUS_RANGE = (-2, 9)
# Right-closed age bins: (0, 25], (25, 35], (35, 50], above 50.
AGE_GROUPS = (("age_group_lt25", 0, 25), ("age_group_25_35", 25, 35), ("age_group_35_50", 35, 50), ("age_group_50_plus", 50, None))
MODEL_FEATURES = (
    "n_late_payments", "max_delay", "avg_delay", "paid_duly_last", "delay_trend",
    "avg_utilisation", "max_utilisation", "util_sep", "util_aug", "util_jul",
    "avg_pay_ratio", "pay_ratio_sep", "pay_ratio_aug",
    "avg_bill_amt", "avg_paid_amt", "total_paid", "total_billed", "bill_trend", "log_credit_limit",
    "sex", "education", "marriage", "age", "pay_sep", "pay_aug", "pay_jul",
    "age_group_lt25", "age_group_25_35", "age_group_35_50", "age_group_50_plus",
)
FEATURE_COLUMNS = ("id", "default", *MODEL_FEATURES)


def recode(c: Column, mapping: dict) -> Column:
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Readable names, folded category codes, clipped payment status, and one
    row per distinct account (the smallest id of identical accounts)."""
    renamed = raw.withColumnsRenamed(RENAMES)
    fixed = renamed.withColumns(
        {
            "education": recode(F.col("education"), EDUCATION_RECODE),
            "marriage": recode(F.col("marriage"), MARRIAGE_RECODE),
            **{f"pay_{m}": clip(f"pay_{m}", *PAY_STATUS_RANGE).cast("int") for m in MONTHS},
        }
    )
    others = [c for c in ACCOUNT_COLUMNS if c != "id"]
    deduped = fixed.groupBy(*others).agg(F.min("id").alias("id"))
    return deduped.select(*ACCOUNT_COLUMNS)


def build_features(accounts: DataFrame) -> DataFrame:
    """Behavioural, utilisation, payment-ratio, magnitude and age-group features."""
    pays = [F.col(f"pay_{m}") for m in MONTHS]
    bills = [F.col(f"bill_{m}") for m in MONTHS]
    paid = [F.col(f"paid_{m}") for m in MONTHS]
    limit = F.col("credit_limit")
    util = {m: clip(F.when(limit != 0, div(F.col(f"bill_{m}"), limit)), 0.0, 2.0) for m in MONTHS}
    ratio = {
        m: F.coalesce(clip(div(F.col(f"paid_{m}"), F.col(f"bill_{m}")), 0.0, 2.0), F.lit(0.0)) for m in MONTHS
    }
    age = F.col("age")
    groups = {}
    for name, lo, hi in AGE_GROUPS:
        cond = age > lo if hi is None else (age > lo) & (age <= hi)
        groups[name] = F.coalesce(cond, F.lit(False)).cast("int")
    out = accounts.select(
        "id",
        "default",
        count_true([p > 0 for p in pays]).cast("int").alias("n_late_payments"),
        row_max(pays).cast("int").alias("max_delay"),
        row_mean(pays).alias("avg_delay"),
        F.when(F.col("pay_sep") <= 0, 1).otherwise(0).cast("int").alias("paid_duly_last"),
        (F.col("pay_sep") - F.col("pay_apr")).cast("int").alias("delay_trend"),
        row_mean(list(util.values())).alias("avg_utilisation"),
        row_max(list(util.values())).alias("max_utilisation"),
        util["sep"].alias("util_sep"),
        util["aug"].alias("util_aug"),
        util["jul"].alias("util_jul"),
        row_mean(list(ratio.values())).alias("avg_pay_ratio"),
        ratio["sep"].alias("pay_ratio_sep"),
        ratio["aug"].alias("pay_ratio_aug"),
        row_mean(bills).alias("avg_bill_amt"),
        row_mean(paid).alias("avg_paid_amt"),
        row_sum(paid).alias("total_paid"),
        row_sum(bills).alias("total_billed"),
        (F.col("bill_sep") - F.col("bill_apr")).alias("bill_trend"),
        F.log1p(limit).alias("log_credit_limit"),
        "sex",
        "education",
        "marriage",
        "age",
        "pay_sep",
        "pay_aug",
        "pay_jul",
        *[v.alias(k) for k, v in groups.items()],
    )
    return out.select(*FEATURE_COLUMNS)


def stratified_split(features: DataFrame, label: str = "default", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round(test_share * n) accounts of each class (half to even) go
    to the test set, chosen by a seeded hash of the id.

    The hash makes the choice independent of partitioning and reruns; the
    rank inside a class comes from range-partitioned prefix counts, so a
    large class is never ranked in one task.
    """
    keyed = features.select("id", label).withColumns(
        {"_h": F.xxhash64(F.lit(seed), F.col("id")), "_one": F.lit(1)}
    )
    ranked = prefix_sums(keyed, [label], [F.col("_h").asc(), F.col("id").asc()], {"_one": "_pos"})
    sizes = keyed.groupBy(label).agg(F.count("*").alias("_n"))
    k = F.bround(F.col("_n") * F.lit(test_share), 0)
    # One row per class.
    joined = ranked.join(F.broadcast(sizes.select(label, k.alias("_k"))), label)
    return joined.select("id", label, F.when(F.col("_pos") < F.col("_k"), "test").otherwise("train").alias("split"))


def fit_scaler(features: DataFrame, split: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature over train rows
    (nulls ignored); a zero deviation becomes 1. One row per feature."""
    train = features.join(split.where(F.col("split") == "train").select("id"), "id", "left_semi")
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std")) for c in cols]
    )
    long = wide.select(F.explode(pairs).alias("s")).select("s.*")
    return long.withColumn("std", F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0)).otherwise(F.col("std")))


def scale_long(features: DataFrame, split: DataFrame, stats: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    # Accounts meet their split before each becomes one row per feature.
    wide = features.select("id", *[F.col(c).cast("double").alias(c) for c in cols]).join(split.select("id", "split"), "id")
    long = wide.unpivot(["id", "split"], list(cols), "feature", "raw")
    # One row per feature: a bounded broadcast.
    joined = long.join(F.broadcast(stats), "feature")
    return joined.select(
        "id", "split", "feature", ((F.col("raw") - F.col("mean")) / F.col("std")).alias("value"), "mean", "std"
    )


def scale_wide(features: DataFrame, stats: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """Scaled features as columns, using fitted statistics."""
    # One map entry per feature, evaluated once as a scalar subquery.
    packed = stats.agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("mean", "std"))))).scalar()
    with_stats = features.withColumn("_m", packed)
    exprs = [((F.col(c).cast("double") - F.col("_m")[c]["mean"]) / F.col("_m")[c]["std"]).alias(c) for c in cols]
    return with_stats.select("id", "default", *exprs)


# --- queries ---------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")


def cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned accounts table, written once per input under the shared
    checkpoint folder and reused while complete."""
    stamp = input_stamp(spark, f"{data_dir.rstrip('/')}/card_accounts.parquet")
    key = hashlib.sha1(stamp.encode()).hexdigest()[:16]
    path = f"{checkpoint_root(spark)}/accounts_clean/{key}"
    return cached_table(spark, path, lambda: clean_accounts(_raw(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(cleaned_accounts(spark, data_dir))


def credit_account_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_accounts(spark, data_dir)


def accounts_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned accounts and the feature table, reusing complete ones."""
    accounts = cached_table(spark, f"{out_dir}/accounts_clean", lambda: cleaned_accounts(spark, data_dir))
    return cached_table(spark, f"{out_dir}/account_features", lambda: build_features(accounts))


def credit_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir)


def credit_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(cleaned_accounts(spark, data_dir), [c for c in ACCOUNT_COLUMNS if c != "id"])


def credit_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_table(spark, data_dir)
    groupings = ("pay_sep", "education", "marriage", "n_late_payments")
    long = feats.select(
        "default",
        F.explode(
            F.array(
                F.struct(F.lit("overall").alias("grouping"), F.lit(None).cast("string").alias("value")),
                *[F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("value")) for g in groupings],
            )
        ).alias("g"),
    )
    return long.groupBy("g.grouping", "g.value").agg(
        F.count("*").alias("n_accounts"), F.avg("default").alias("default_rate")
    )


def credit_limit_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = cleaned_accounts(spark, data_dir)
    med = distributed_quantiles(acc, "credit_limit", ["default"], [0.5])
    counts = acc.groupBy("default").agg(F.count("*").alias("n_accounts"))
    return counts.join(med.select("default", F.col("quantile").alias("median_limit")), "default", "left").select(
        "default", "median_limit", "n_accounts"
    )


def credit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = cleaned_accounts(spark, data_dir)
    parts = []
    for variable, bins in (("credit_limit", 80), ("age", 40)):
        vals = acc.select("default", F.lit(variable).alias("variable"), F.col(variable).cast("double").alias("value"))
        parts.append(equal_width_histogram(vals, "value", ["variable", "default"], bins, range_by=[]))
    out = parts[0].unionByName(parts[1])
    return out.select("variable", "default", "bin", "bin_lo", "bin_hi", "count")


def credit_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_table(spark, data_dir)
    cols = list(MODEL_FEATURES)
    long = feats.select(F.col("default").cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["y"], cols, "feature", "x"
    ).where(F.col("x").isNotNull())
    per = long.groupBy("feature").agg(
        F.covar_pop("x", "y").alias("_cov"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy")
    )
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    per = per.select("feature", r.alias("r"))
    # One row per feature: a small, fixed ranking window.
    w = Window.orderBy(F.abs("r").desc())
    ranked = per.withColumn("abs_rank", F.when(F.col("r").isNotNull(), F.dense_rank().over(w)).cast("int"))
    return ranked


def split_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return stratified_split(feature_table(spark, data_dir), seed=seed)


def credit_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir)


def credit_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_table(spark, data_dir)
    split = stratified_split(feats)
    return scale_long(feats, split, fit_scaler(feats, split))


def scaling_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Persist the fitted means and deviations, then the scaled table."""
    feats = feature_table(spark, data_dir)
    split = stratified_split(feats)
    write_table(fit_scaler(feats, split), f"{out_dir}/scaler")
    stats = spark.read.parquet(f"{out_dir}/scaler")
    write_table(scale_long(feats, split, stats), f"{out_dir}/scaled_features")
    return spark.read.parquet(f"{out_dir}/scaled_features")


def credit_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_table(spark, data_dir).where(F.col("split") == "train")
    counts = split.groupBy("default").agg(F.count("*").alias("n_rows"))
    whole = Window.partitionBy(F.lit(1))
    # One row per class.
    n = F.sum("n_rows").over(whole)
    n0 = F.max(F.when(F.col("default") == 0, F.col("n_rows"))).over(whole)
    n1 = F.max(F.when(F.col("default") == 1, F.col("n_rows"))).over(whole)
    return counts.select(
        "default", "n_rows", (n / (2 * F.col("n_rows"))).alias("balanced_weight"),
        F.when(F.col("default") == 1, n0 / n1).otherwise(F.lit(1.0)).alias("pos_weight"),
    )
