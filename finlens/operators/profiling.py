"""Column profiles of any table.

The profiles go through one table of (column, value, count): the table is
unpivoted and counted per distinct value with partial aggregation, so
low-cardinality columns collapse map-side and no column is ever held in one
task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.operators.aggregates import distributed_quantiles


#: Distinct values that a task may remember before a column's values are dealt out uncounted.
MANY = 500_000
#: Parts beyond this many would be sorted in memory on their way.
MOST_PARTS = 200


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(at, value, _cnt) per column and distinct value, nulls included; ``at``
    is the column's place in ``cols``, values are compared as text.

    Counting where the rows lie makes a task remember every distinct value it
    meets. Columns with very many are dealt by value first, so that a task's
    share of them does not depend on the size of files.
    """
    values = [F.col(c).cast("string") for c in cols]
    distinct = df.agg(*[F.approx_count_distinct(v) for v in values]).first()

    def counts(places: list[int], parts: int = 0) -> DataFrame:
        cells = df.select(F.inline(F.array(*[F.struct(F.lit(k).alias("at"), values[k].alias("value")) for k in places])))
        return (cells.repartition(parts, "at", "value") if parts else cells).groupBy("at", "value").agg(F.count("*").alias("_cnt"))

    few, many = ([k for k, n in enumerate(distinct) if (n > MANY) == large] for large in (False, True))
    dealt = [counts(many, min(MOST_PARTS, 1 + sum(distinct[k] for k in many) // MANY))] if many else []
    return reduce(DataFrame.union, [counts(few), *dealt] if few else dealt)


def _per_column(counts: DataFrame, cols: Sequence[str], measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per column with rows in ``counts``; each measure takes the condition that a row belongs to the column.

    All columns are measured in one ungrouped aggregate: it keeps one row per
    task, where grouping by column would sort all distinct values.
    """
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col("at") == k).alias("_values"), *[m(F.col("at") == k).alias(n) for n, m in measures.items()])
        for k, c in enumerate(cols)
    ]
    return counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).where("_values > 0").drop("_values")


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None, sentinels: Sequence[str] = ("ERROR", "UNKNOWN")) -> DataFrame:
    """Per column: rows, nulls, empty strings, each sentinel token and distinct
    non-null values."""
    cols = list(cols or df.columns)
    v, c = F.col("value"), F.col("_cnt")

    def rows_where(condition: Column) -> Callable[[Column], Column]:
        return lambda own: F.coalesce(F.sum(F.when(own & condition, c)), F.lit(0))

    measures = {"n_rows": rows_where(F.lit(True)), "n_null": rows_where(v.isNull()), "n_empty": rows_where(v == "")}
    measures |= {f"n_{s.lower()}": rows_where(v == s) for s in sentinels}
    return _per_column(value_counts(df, cols), cols, measures | {"n_distinct": lambda own: F.count_if(own & v.isNotNull())})


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value (ties to
    the smallest in binary order) and its frequency."""
    cols = list(cols or df.columns)
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    c = F.col("_cnt")
    return _per_column(counts, cols, {
        "count": lambda own: F.sum(F.when(own, c)),
        "unique": F.count_if,
        "top": lambda own: F.min(F.when(own, F.struct((-c).alias("_neg"), F.col("value"))))["value"],
        "freq": lambda own: F.max(F.when(own, c)),
    })


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles (linear
    interpolation, exact) and max; nulls ignored."""
    cols = list(cols)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    qs = distributed_quantiles(long, "v", ["column_name"], [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))]
    )
    out = moments.join(wide, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def typed_profile(df: DataFrame) -> DataFrame:
    """One row per column: its place, stored type and counts of rows, nulls, NaN and distinct values.

    Values are compared by 128-bit hashes, so long texts are never shuffled.
    NaN counts as one value and -0.0 equals 0.0. A table without rows gives
    zero counts.
    """
    cells, known = [], []
    for k, field in enumerate(df.schema.fields, 1):
        value, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
        nan = F.isnan(value) if kind in ("double", "float") else F.lit(False)
        if kind in ("double", "float"):
            value = F.when(nan, F.lit(float("nan"))).otherwise(value + F.lit(0.0))
        cells.append(F.struct(F.lit(k).alias("position"), value.isNull().alias("null"), F.coalesce(nan, F.lit(False)).alias("nan"), F.xxhash64(F.lit(1), value).alias("x"), F.xxhash64(F.lit(2), value).alias("y")))
        known.append((field.name, k, kind.removesuffix("_ntz")))
    values = df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.position", "c.null", "c.nan", "c.x", "c.y").agg(F.count("*").alias("n"))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("null"), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("nan"), F.col("n")).otherwise(0)).alias("n_nan"), F.count_if(~F.col("null")).alias("n_distinct"),
    )
    columns = df.sparkSession.createDataFrame(known, "column_name string, position int, column_type string")
    return columns.join(counts, "position", "left").fillna(0).select("column_name", "position", "column_type", "n_rows", "n_null", "n_nan", "n_distinct")
