import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stages_keep_columns_and_take_effect(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, data, "documents")
    # A repeated row, a null text and a null source, as damaged deliveries have them.
    extra = docs.limit(2).withColumns({"doc_id": F.lit(10**9), "text": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    docs = docs.union(docs.limit(1)).union(extra)
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data)
        docs.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{folder}")
        docs = spark.read.parquet(path)
        assert docs.columns[: len(columns)] == columns
        sizes.append(docs.count())
    assert docs.columns == [*columns, "token_ids"]
    assert sizes[1] < sizes[0] and sizes[2] < sizes[1] and sizes[3] <= sizes[2] and sizes[5] == sizes[4] > 0


def test_empty_table(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, data, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, data).collect(), stage(spark, docs, data).schema)
    assert docs.count() == 0
