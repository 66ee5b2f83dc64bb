"""Idempotent file sinks for Structured Streaming.

Each micro-batch is written to its own folder ``<table>/epoch=<id>`` with
overwrite. If a batch is replayed after a failure it rewrites the same
folder with the same rows, so the table never loses or duplicates a batch.

* Append tables: the union of all epochs.
* Upsert tables: each epoch holds the new state of the keys it changed; the
  current table keeps, per key, the row of the latest epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def epoch_writer(table_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch_id}")

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_appended(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(f"{table_path}/epoch=*").select(*schema.names)


def read_upserted(spark: SparkSession, table_path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current rows of an upsert table: per key, the row from the latest epoch."""
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(full).option("basePath", table_path).parquet(f"{table_path}/epoch=*")
    values = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]).select(*schema.names)


def run_until_caught_up(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q: StreamingQuery = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
