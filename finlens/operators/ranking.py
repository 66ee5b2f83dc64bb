"""Ranks and row numbers over a whole table without a single-task window.

An ``orderBy`` window without ``partitionBy`` sends every row to one task.
These operators rank distinct values instead: the values are
range-partitioned, numbered inside each range in parallel, and each range
adds the count of the ranges before it, taken from a table with one row per
range. Group keys (``partition_by``) are carried through, so ranks restart
per group without putting a large group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.session import materialize


def _ranges(df: DataFrame, ranges: int | None) -> int:
    return ranges or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _sort_key(c: Column, descending: bool, nulls_first: bool) -> Column:
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def _in_ranges(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Rows with the number of their range as ``_rb``.

    Spark samples the range boundaries anew whenever a plan runs, so the
    result is written once: row numbers and range totals then agree.
    """
    return materialize(df.repartitionByRange(n, *order).withColumn("_rb", F.spark_partition_id()))


def prefix_sums(
    table: DataFrame, keys: Sequence[str], order: Sequence[Column], weights: dict[str, str], ranges: int | None = None
) -> DataFrame:
    """For each row add ``weights[w]``: the sum of column ``w`` over the rows
    ordered strictly before it within its ``keys`` group.

    Rows are range-partitioned on (keys, order), summed inside each range in
    parallel and shifted by the totals of the earlier ranges of the same
    group (a table with one row per range and group).
    """
    keys = list(keys)
    n = _ranges(table, ranges)
    bucketed = _in_ranges(table, n, *[F.col(k).asc_nulls_first() for k in keys], *order)
    local_w = Window.partitionBy("_rb", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumns(
        {f"_local_{w}": F.coalesce(F.sum(w).over(local_w), F.lit(0)) for w in weights}
    )
    sizes = local.groupBy("_rb", *keys).agg(*[F.sum(w).alias(f"_size_{w}") for w in weights])
    earlier = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_rb").alias("_ob"),
        *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"_size_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights],
    )
    cond = [F.col("_rb") == F.col("_ob")] + [F.col(k).eqNullSafe(F.col(f"_ok{i}")) for i, k in enumerate(keys)]
    joined = local.join(offsets, cond).drop("_ob", *[f"_ok{i}" for i in range(len(keys))])
    joined = joined.withColumns({out: F.col(f"_off_{w}") + F.col(f"_local_{w}") for w, out in weights.items()})
    return joined.drop("_rb", *[f"_off_{w}" for w in weights], *[f"_local_{w}" for w in weights])


def _prefix_within_ranges(table: DataFrame, keys: list[str], order: list[Column], weight: str, n: int) -> DataFrame:
    return prefix_sums(table, keys, order, {weight: "_before"}, n)


def rank_by(
    df: DataFrame,
    value: str,
    out: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    nulls_first: bool = False,
    dense: bool = False,
    rank_nulls: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add a rank of ``value`` within ``partition_by`` groups.

    ``dense`` gives equal values one rank and the next rank follows without
    a gap; otherwise ties share the lowest rank (SQL ``RANK``). Null values
    get no rank unless ``rank_nulls`` (then they sort by ``nulls_first``).
    """
    keys = list(partition_by)
    v = F.col("_rv")
    base = df.select(*keys, F.col(value).alias("_rv"))
    if not rank_nulls:
        base = base.where(v.isNotNull())
    per_value = base.groupBy(*keys, "_rv").agg(F.count("*").alias("_cnt"))
    per_value = per_value.withColumn("_w", F.lit(1) if dense else F.col("_cnt"))
    order = [_sort_key(v, descending, nulls_first)]
    ranked = _prefix_within_ranges(per_value, keys, order, "_w", _ranges(df, ranges))
    ranked = ranked.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], "_rv", (F.col("_before") + 1).cast("int").alias(out)
    )
    cond = [F.col(value).eqNullSafe(F.col("_rv"))] + [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)]
    return df.join(ranked, cond, "left").drop("_rv", *[f"_rk{i}" for i in range(len(keys))])


def dense_rank_by(df: DataFrame, value: str, out: str, descending: bool = True, ranges: int | None = None) -> DataFrame:
    """Dense rank over the whole table; null values get null."""
    return rank_by(df, value, out, descending=descending, dense=True, ranges=ranges)


def row_number_by(df: DataFrame, order: Sequence[Column], out: str, ranges: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` across the whole table.

    Rows are range-partitioned on the sort keys, numbered inside each range
    and shifted by the row counts of the ranges before.
    """
    n = _ranges(df, ranges)
    bucketed = _in_ranges(df, n, *order)
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy("_rb").orderBy(*order)))
    sizes = local.groupBy("_rb").agg(F.count("*").alias("_size"))
    # At most one row per range.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_size").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_size")
    return (
        local.join(F.broadcast(offsets), "_rb")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_rb", "_local", "_off")
    )
