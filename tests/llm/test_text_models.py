import numpy as np
import pytest
from pyspark.sql import functions as F

from finlens.llm.grading import fit_quality, grade_documents
from finlens.llm.mixing import mix_sources, poisson_steps, source_rates
from finlens.llm.toxicity import fit_toxicity, toxicity_scores


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: grade 0 is full of signs, 1 is shouted, 2 is plain; a rude word marks the toxic ones."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        grade, toxic = i % 3, int(rng.random() < 0.3)
        words = ["".join(rng.choice(list("aeioustrnl"), rng.integers(2, 8))) for _ in range(60)]
        if toxic:
            words[rng.integers(60)] = rng.choice(["blockhead,", "Nitwit", "buffoon."])
        text = " ".join(words)
        rows.append((i, [text.replace(" ", "*# "), text.upper(), text][grade], grade, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, toxic int").cache()


def test_toxicity_holds_out(rated):
    train = rated.where("doc_id % 4 != 2")
    model = fit_toxicity(rated.select("doc_id", "text"), train.select("doc_id", "toxic"))
    assert len(model) < 2000
    got = toxicity_scores(rated.withColumn("score", F.lit("x")), model).join(rated.select("doc_id", "toxic"), "doc_id").where("doc_id % 4 = 2").toPandas()
    assert ((got.score > 0.3) == got.predicted.astype(bool)).all() and (got.predicted == got.toxic).mean() > 0.97


def test_toxicity_of_odd_rows(spark, rated):
    odd = spark.createDataFrame([(None, "blockhead"), (1, None), (1, ""), (2, "  !! ")], "doc_id long, text string")
    scores = [r.score for r in toxicity_scores(odd, {-1: -2.0}).collect()]
    assert scores == pytest.approx([1 / (1 + np.e**2)] * 4)
    assert fit_toxicity(odd, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")) == {-1: 0.0}
    assert toxicity_scores(odd.limit(0), {-1: 0.0}).count() == 0


def test_grades_hold_out(rated):
    train = rated.where("doc_id % 4 != 2")
    model = fit_quality(rated.select("doc_id", "text"), train.select("doc_id", "grade"), top=2)
    assert (np.diff(model.thresholds) > 0).all()
    got = grade_documents(rated.withColumn("reach", F.lit(0)), model).where("doc_id % 4 = 2").toPandas()
    assert (got.expected_grade.round() == got.grade).mean() > 0.95
    assert (got.reach.map(lambda r: r[0] >= r[1])).all()


def test_grades_of_odd_rows(spark):
    odd = spark.createDataFrame([(None, "a"), (1, None), (1, ""), (2, "\n")], "doc_id long, text string")
    model = fit_quality(odd, spark.createDataFrame([(1, None), (1, 7)], "doc_id long, grade int"), top=2)
    assert [list(r.reach) for r in grade_documents(odd, model).collect()] == [[0.5, 0.5]] * 4
    assert grade_documents(odd.limit(0), model).count() == 0


def test_poisson_steps():
    assert poisson_steps(0.0) == [] and np.allclose(poisson_steps(1.0)[:3], [0.36788, 0.73576, 0.91970], atol=1e-5)
    steps = np.array(poisson_steps(2000.0))
    assert abs((1 - steps).sum() - 2000) < 1e-6


def test_mixture_reaches_target_weights(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "case when id % 10 < 7 then 'big' when id % 10 < 9 then 'mid' end as source", "'kept' as copy_no", "null as text")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("mid", 2.0), ("absent", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, source_rates(docs, weights), seed=3)
    assert mixed.columns == ["doc_id", "source", "text", "copy_no"]
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sum(n.values()) == pytest.approx(20_000, rel=0.03) and n["mid"] == pytest.approx(10_000, rel=0.05) and n[None] == pytest.approx(5_000, rel=0.06)
    again = mix_sources(docs.repartition(7), source_rates(docs, weights), seed=3)
    assert mixed.exceptAll(again).count() == 0 == again.exceptAll(mixed).count()
    order = [r.doc_id for r in mixed.limit(500).collect()]
    assert order != sorted(order)


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert mix_sources(docs, source_rates(docs)).count() == 0


def test_mixture_keeps_columns_named_like_its_own(spark):
    names = ["rated_source", "steps", "draw", "copies", "place", "_source", "_steps"]
    docs = spark.range(50).selectExpr("id as doc_id", "'a' as source", *[f"id as {n}" for n in names])
    rows = mix_sources(docs, source_rates(docs)).collect()
    assert rows and all(r[n] == r.doc_id for r in rows for n in names)
