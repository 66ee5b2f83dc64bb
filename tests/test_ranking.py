import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finlens.operators.aggregates import distributed_quantiles
from finlens.operators.ranking import dense_rank_by, prefix_sums, rank_by, row_number_by


def _data(spark, n=500, seed=0):
    rng = np.random.default_rng(seed)
    v = rng.integers(0, 40, n).astype(float)
    v[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"id": np.arange(n), "g": rng.choice(["a", "b", "c"], n), "v": v})
    return pdf, spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_rank_and_dense_rank_match_pandas(spark, ranges):
    pdf, df = _data(spark)
    got = rank_by(df, "v", "r", partition_by=["g"], descending=True, ranges=ranges).toPandas().set_index("id").r
    expect = pdf.groupby("g").v.rank(method="min", ascending=False)
    both = pd.concat([got.rename("got"), expect.rename("exp")], axis=1)
    assert both.got.isna().equals(both.exp.isna()) and (both.dropna().got == both.dropna().exp).all()
    dense = dense_rank_by(df, "v", "d", ranges=ranges).toPandas().set_index("id").d
    exp_dense = pdf.v.rank(method="dense", ascending=False)
    ok = exp_dense.notna()
    assert (dense[ok.index[ok]] == exp_dense[ok]).all() and dense[~ok].isna().all()


def test_nulls_ranked_first_when_asked(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 5.0), (4, 1.0)], "id int, v double")
    got = {r.id: r.r for r in rank_by(df, "v", "r", descending=True, nulls_first=True, rank_nulls=True).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4}


@pytest.mark.parametrize("ranges", [1, 5])
def test_row_numbers_are_a_permutation_in_order(spark, ranges):
    pdf, df = _data(spark, 300, seed=2)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = row_number_by(df, order, "pos", ranges=ranges).toPandas().sort_values("pos")
    assert list(got.pos) == list(range(1, len(pdf) + 1))
    expect = pdf.sort_values(["v", "id"], ascending=[False, True], na_position="first").id.tolist()
    assert got.id.tolist() == expect


def test_prefix_sums_per_group(spark):
    pdf, df = _data(spark, 200, seed=3)
    pdf = pdf.dropna()
    table = spark.createDataFrame(pdf).withColumn("w", F.lit(1))
    got = prefix_sums(table, ["g"], [F.col("v").asc(), F.col("id").asc()], {"w": "before"}, ranges=4).toPandas()
    got = got.sort_values(["g", "v", "id"])
    expect = got.groupby("g").cumcount()
    assert (got.before.to_numpy() == expect.to_numpy()).all()


def test_distributed_quantiles_match_pandas(spark):
    pdf, df = _data(spark, 400, seed=4)
    got = distributed_quantiles(df, "v", ["g"], [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).toPandas()
    for r in got.itertuples():
        v = pdf[pdf.g == r.g].v.dropna()
        assert r.n == len(v) and abs(r.quantile - v.quantile(r.p)) < 1e-9


@pytest.fixture
def coarse_ranges(spark):
    """Range boundaries from one sampled row per partition, so that they differ whenever they are sampled anew."""
    conf = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "1", "spark.sql.exchange.reuse": "false"}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k in conf:
        spark.conf.unset(k)


def test_numbers_and_sums_hold_when_boundaries_are_sampled_again(spark, coarse_ranges):
    df = spark.range(4000, numPartitions=7).select((F.xxhash64("id") % 10**9).alias("v"), F.col("id").alias("other"), F.lit(1).alias("one"))
    numbered = row_number_by(df, [F.col("v"), F.col("other")], "n", ranges=9)
    assert [r.n for r in numbered.orderBy("v", "other").collect()] == list(range(1, 4001))
    sums = prefix_sums(df, [], [F.col("v"), F.col("other")], {"one": "before"}, 9)
    assert sorted(r.before for r in sums.collect()) == list(range(4000))
