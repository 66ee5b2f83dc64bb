"""Table sources and sinks.

Every analysis reads landed tables from one folder (``<data_dir>/<name>.parquet``)
so that Parquet column pruning and filter pushdown reach the scan. Writers
go through Spark's commit protocol: a folder with ``_SUCCESS`` is complete,
anything else is an interrupted write that the next run replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a header CSV export with every column as text.

    Typed parsing happens afterwards with ``try_cast``-style expressions so a
    bad token becomes null instead of failing the job or shifting a column.
    With ``columns`` the header names are replaced positionally (raw exports
    often carry spaces and capitals).
    """
    df = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
    if columns is not None:
        df = df.toDF(*columns)
    return df


def _is_complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write a DataFrame as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def cached_table(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """Read ``path`` if a previous run finished writing it, else build and write it.

    The path is the cache key, so callers put every parameter that changes
    the content (year range, thresholds) into it.
    """
    if not _is_complete(spark, path):
        write_table(build(), path, partition_by)
    return spark.read.parquet(path)


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Copy a raw table to a staging location and return the staged copy.

    Cleaning then works on the copy, leaving the raw table untouched.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Export a table as header CSV (one folder of part files)."""
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out = out.withColumn(field.name, F.to_json(field.name))
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
