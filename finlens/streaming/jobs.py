"""Incremental intake jobs on Structured Streaming.

Every job reads new files of a raw table as they land, keeps the state it
needs in Spark's state store (keyed and partitioned like any shuffle) and
writes through an idempotent epoch sink, so a restart from the checkpoint
neither loses nor repeats input. No watermark evicts state: the tables
promise that late rows of any age still count, so deduplication state is
kept for every key ever seen.

Each ``*_stream`` function processes what is available and returns the
maintained table; calling it again with the same ``table`` and
``checkpoint`` resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlens.functions.exprs import nan_to_null, parse_date, parse_double, parse_whole_number
from finlens.operators.text import lexicon_terms, valence_map
from finlens.plans.cafe import SENTINELS
from finlens.plans.layoffs import RAW_COLUMNS as LAYOFF_COLUMNS
from finlens.plans.layoffs import standardize_layoffs
from finlens.plans.statements import score_statements
from finlens.session import work_dir
from finlens.sources.tables import read_table
from finlens.streaming.sinks import epoch_writer, read_appended, read_upserted, run_until_caught_up

BAR_VALUES = ("open", "high", "low", "close", "volume")


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None):
    """Stream the Parquet files of a landing folder; a single file path is
    read as its folder restricted to that file name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


# --- bars: latest delivery per asset and day ---------------------------------------

BARS_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("versions", T.LongType()),
    ]
)


def bars_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Continuous upsert of bar deliveries: exact repeats are dropped by their
    (asset, date, loaded_at) key, then a streaming aggregate keeps the
    latest delivery per (asset, date) and counts distinct deliveries."""
    schema = spark.read.parquet(source).schema
    raw = _source(spark, source, schema, files_per_batch)
    clean = raw.select("asset", "date", "loaded_at", *[nan_to_null(c).alias(c) for c in BAR_VALUES])
    unique = clean.dropDuplicates(["asset", "date", "loaded_at"])
    latest = unique.groupBy("asset", "date").agg(
        F.max_by(F.struct(*BAR_VALUES, "loaded_at"), F.col("loaded_at")).alias("_w"), F.count("*").alias("versions")
    )
    out = latest.select("asset", "date", *[F.col(f"_w.{c}").alias(c) for c in (*BAR_VALUES, "loaded_at")], "versions")
    run_until_caught_up(out.writeStream.outputMode("update").foreachBatch(epoch_writer(table)), checkpoint)
    return read_upserted(spark, table, BARS_SCHEMA, ["asset", "date"])


def bars_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "bars_stream")
    return bars_stream(spark, f"{data_dir}/daily_bars.parquet", f"{base}/table", f"{base}/checkpoint")


# --- cafe: daily revenue per location, each transaction once ---------------------------

CAFE_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("n_transactions", T.LongType()),
    ]
)


def cafe_revenue_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Row-level repair only (no lookups across rows), deduplication by
    transaction id in the state store, then a running aggregate per day and
    location."""
    schema = spark.read.parquet(source).schema
    raw = _source(spark, source, schema, files_per_batch)
    q, p, t = parse_whole_number("quantity"), parse_double("price_per_unit"), parse_double("total_spent")
    loc = F.col("location")
    rows = raw.select(
        "transaction_id",
        F.coalesce(t, q * p).alias("total"),
        parse_date("transaction_date").alias("sale_date"),
        F.when(loc.isNotNull() & (loc != "") & ~loc.isin(*SENTINELS), loc).alias("location"),
    )
    unique = rows.dropDuplicates(["transaction_id"]).where(F.col("sale_date").isNotNull())
    daily = unique.groupBy("sale_date", "location").agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue"), F.count("*").alias("n_transactions")
    )
    run_until_caught_up(daily.writeStream.outputMode("update").foreachBatch(epoch_writer(table)), checkpoint)
    return read_upserted(spark, table, CAFE_REVENUE_SCHEMA, ["sale_date", "location"])


def cafe_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "cafe_stream")
    return cafe_revenue_stream(spark, f"{data_dir}/cafe_txn_raw.parquet", f"{base}/table", f"{base}/checkpoint")


# --- layoffs: cleaned rows, each distinct row once ----------------------------------------

LAYOFFS_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("total_laid_off", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("percentage_laid_off", T.DecimalType(5, 2)),
        T.StructField("industry", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("funds_raised", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("date_added", T.DateType()),
    ]
)


def layoffs_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean each arriving report, drop rows without either metric and any
    row identical to one already kept (however late), append the rest."""
    schema = spark.read.parquet(source).schema
    raw = _source(spark, source, schema, files_per_batch)
    unique = standardize_layoffs(raw).dropDuplicates(list(LAYOFF_COLUMNS))
    run_until_caught_up(unique.writeStream.outputMode("append").foreachBatch(epoch_writer(table)), checkpoint)
    return read_appended(spark, table, LAYOFFS_SCHEMA)


def layoffs_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "layoffs_stream")
    return layoffs_stream(spark, f"{data_dir}/layoff_reports.parquet", f"{base}/table", f"{base}/checkpoint")


# --- statements: score each document once on arrival -----------------------------------------

SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("net_hawk_score", T.DoubleType()),
        T.StructField("stance", T.StringType()),
        T.StructField("uncertainty_count", T.IntegerType()),
        T.StructField("sent_mean", T.DoubleType()),
    ]
)


def statements_stream(
    spark: SparkSession, source: str, terms: DataFrame, valences: DataFrame, table: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keyword signals and sentence sentiment for each new document; a
    document delivered again is dropped by its id before scoring."""
    schema = spark.read.parquet(source).schema
    raw = _source(spark, source, schema, files_per_batch).where(F.col("text").isNotNull())
    unique = raw.dropDuplicates(["doc_id"])
    scored = score_statements(unique, lexicon_terms(terms), valence_map(valences))
    out = scored.select(*SIGNALS_SCHEMA.names)
    run_until_caught_up(out.writeStream.outputMode("append").foreachBatch(epoch_writer(table)), checkpoint)
    return read_appended(spark, table, SIGNALS_SCHEMA)


def statement_stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "statements_stream")
    return statements_stream(
        spark, f"{data_dir}/policy_texts.parquet", read_table(spark, data_dir, "stance_terms"),
        read_table(spark, data_dir, "valence_words"), f"{base}/table", f"{base}/checkpoint",
    )
