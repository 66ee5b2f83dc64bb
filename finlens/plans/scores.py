"""Evaluation of logged default-model scores.

``account_scores`` holds the positive-class probability each deployed model
gave each account, with the observed label. These jobs turn it into ranking
quality, curves, confusion matrices and a cost-optimal decision threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators.metrics import (
    best_threshold,
    classification_report as report_from_confusion,
    confusion,
    pr_points,
    ranking_quality,
    roc_points,
    score_counts,
    threshold_sweep,
)
from finlens.sources.tables import read_table, write_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_scores")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_quality(score_counts(_scores(spark, data_dir)))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_points(score_counts(_scores(spark, data_dir)))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_points(score_counts(_scores(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return confusion(_scores(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return report_from_confusion(confusion(_scores(spark, data_dir), threshold))


def threshold_cost_sweep(
    spark: SparkSession, data_dir: str, avg_loan: float = 50000.0, lgd: float = 0.45, cost: float = 200.0
) -> DataFrame:
    return threshold_sweep(_scores(spark, data_dir), avg_loan, lgd, cost).drop("_i", "_rows")


def credit_threshold_decision(
    spark: SparkSession,
    data_dir: str,
    avg_loan: float = 150000.0,
    lgd: float = 0.45,
    cost: float = 600.0,
    population: float = 30000.0,
) -> DataFrame:
    sweep = threshold_sweep(_scores(spark, data_dir), avg_loan, lgd, cost)
    return best_threshold(sweep, population).select(
        "model", "threshold", "precision", "recall", "tp", "fp", "fn", "savings", "est_population_savings"
    )


def threshold_decision_job(spark: SparkSession, data_dir: str, out_dir: str, **params) -> DataFrame:
    """Write the full sweep beside the chosen thresholds and return the choice."""
    avg_loan, lgd, cost = params.get("avg_loan", 150000.0), params.get("lgd", 0.45), params.get("cost", 600.0)
    sweep = threshold_sweep(_scores(spark, data_dir), avg_loan, lgd, cost)
    write_table(sweep.drop("_i", "_rows"), f"{out_dir}/threshold_sweep")
    chosen = credit_threshold_decision(spark, data_dir, avg_loan, lgd, cost, params.get("population", 30000.0))
    write_table(chosen, f"{out_dir}/threshold_choice")
    return spark.read.parquet(f"{out_dir}/threshold_choice")


def riskiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(spark, data_dir)
    best = s.groupBy("model").agg(
        F.max_by(
            F.struct("account_id", "label", "probability"),
            F.struct(F.col("probability"), (-F.col("account_id")).alias("_neg_id")),
        ).alias("b")
    )
    return best.select("model", "b.account_id", "b.label", "b.probability")


# --- DuckDB statements of the same results, used by the tests ---------------------

SCORE_COUNTS_SQL = """
WITH per AS (
  SELECT model, probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM account_scores GROUP BY ALL)
SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_above, coalesce(sum(neg) OVER w, 0) AS neg_above,
       sum(pos) OVER (PARTITION BY model) AS positives, sum(neg) OVER (PARTITION BY model) AS negatives
FROM per WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

MODEL_COMPARISON_SQL = f"""
WITH c AS ({SCORE_COUNTS_SQL}),
m AS (
  SELECT model, any_value(positives) AS n_pos, any_value(negatives) AS n_neg,
         sum(neg * (pos_above + 0.5 * pos)) AS auc_num,
         sum((pos_above + pos) / (pos_above + pos + neg_above + neg) * pos) AS ap_num
  FROM c GROUP BY model)
SELECT model, CAST(n_pos + n_neg AS BIGINT) AS n, CAST(n_pos AS BIGINT) AS n_pos,
       round(auc_num / (n_pos * n_neg), 4) AS auc, round(2 * auc_num / (n_pos * n_neg) - 1, 4) AS gini,
       round(ap_num / n_pos, 4) AS average_precision
FROM m
"""

ROC_CURVE_POINTS_SQL = f"""
SELECT model, threshold, CAST(pos_above + pos AS BIGINT) AS tp, CAST(neg_above + neg AS BIGINT) AS fp,
       (pos_above + pos) / positives AS tpr, (neg_above + neg) / negatives AS fpr
FROM ({SCORE_COUNTS_SQL})
"""

PRECISION_RECALL_POINTS_SQL = f"""
SELECT model, threshold, (pos_above + pos) / (pos_above + pos + neg_above + neg) AS precision,
       (pos_above + pos) / positives AS recall, positives / (positives + negatives) AS prevalence
FROM ({SCORE_COUNTS_SQL})
"""

CONFUSION_COUNTS_SQL = """
SELECT model, 0.5 AS threshold,
       count(*) FILTER (WHERE probability < 0.5 AND label <> 1) AS tn,
       count(*) FILTER (WHERE probability >= 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE probability < 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE probability >= 0.5 AND label = 1) AS tp
FROM account_scores GROUP BY model
"""

THRESHOLD_COST_SWEEP_SQL = """
WITH t AS (
  SELECT i, CASE WHEN i = 80 THEN 0.9 ELSE 0.1 + i * (0.8 / 80) END AS t FROM range(0, 81) r(i)),
c AS (
  SELECT s.model, t.i, t.t,
         count(*) FILTER (WHERE s.probability >= t.t AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.probability >= t.t AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE s.probability < t.t AND s.label = 1) AS fn,
         count(*) FILTER (WHERE s.probability < t.t AND s.label <> 1) AS tn
  FROM account_scores s, t GROUP BY s.model, t.i, t.t)
SELECT model, round(t, 2) AS threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       fn * 50000 * 0.45 + (fp + tp) * 200.0 AS total_cost,
       (tp + fn) * 50000 * 0.45 - (fn * 50000 * 0.45 + (fp + tp) * 200.0) AS savings
FROM c
"""

RISKIEST_ACCOUNTS_SQL = """
SELECT model, arg_max(account_id, (probability, -account_id)) AS account_id,
       arg_max(label, (probability, -account_id)) AS label, max(probability) AS probability
FROM account_scores GROUP BY model
"""
