import pytest
from helpers import assert_frames_match, duck
from finlens.plans import scores as S

CASES = [
    (S.model_comparison, S.MODEL_COMPARISON_SQL),
    (S.roc_curve_points, S.ROC_CURVE_POINTS_SQL),
    (S.precision_recall_points, S.PRECISION_RECALL_POINTS_SQL),
    (S.confusion_counts, S.CONFUSION_COUNTS_SQL),
    (S.threshold_cost_sweep, S.THRESHOLD_COST_SWEEP_SQL),
    (S.riskiest_accounts, S.RISKIEST_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf001, odd_dir, job, sql, which):
    data = sf001 if which == "sf" else odd_dir
    assert_frames_match(job(spark, data), duck(data, sql))


def _tiny(spark):
    return spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)], "model string, label int, probability double"
    )


def test_confusion_sums_and_report(spark, sf001):
    conf = S.confusion_counts(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/account_scores.parquet").groupBy("model").count().collect()
    sizes = {r.model: r["count"] for r in n}
    for r in conf:
        assert r.tn + r.fp + r.fn + r.tp == sizes[r.model]
    rep = S.classification_report(spark, sf001).collect()
    assert len(rep) == 4 * len(conf)
    for r in rep:
        if r.entry in ("macro avg", "weighted avg"):
            assert r.support == sizes[r.model]


def test_threshold_decision_picks_lowest_best(spark, sf001, tmp_out):
    chosen = {r.model: r for r in S.threshold_decision_job(spark, sf001, tmp_out).collect()}
    sweep = spark.read.parquet(f"{tmp_out}/threshold_sweep").toPandas()
    for model, g in sweep.groupby("model"):
        best = g[g.savings == g.savings.max()].threshold.min()
        assert chosen[model].threshold == best
