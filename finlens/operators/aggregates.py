"""Grouped summaries: histograms, box-plot statistics, value shares, moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value: str, by: Sequence[str], bins: int, range_by: Sequence[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per ``by`` group, empty bins included.

    The range ``[lo, hi]`` is taken per ``range_by`` group (default: ``by``);
    bin ``b`` holds ``lo + (b-1)w <= v < lo + bw`` and the maximum falls in
    the last bin. When ``lo == hi`` every value is in bin 1. Output columns:
    ``*by, bin, bin_lo, bin_hi, count``.
    """
    by = list(by)
    range_by = list(by if range_by is None else range_by)
    v = F.col(value)
    vals = df.select(*dict.fromkeys(by + range_by), v.alias("_v")).where(F.col("_v").isNotNull())
    if range_by:
        ranges = vals.groupBy(*range_by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        vals = vals.join(ranges, range_by)
    else:
        # A single global range, evaluated once as scalar subqueries.
        vals = vals.withColumns({"_lo": vals.agg(F.min("_v")).scalar(), "_hi": vals.agg(F.max("_v")).scalar()})
    lo, hi = F.col("_lo"), F.col("_hi")
    w = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("_v") - lo) / w).cast("int") + 1
    # Correct the float edge cases so the bin matches the edge arithmetic.
    b = F.when(F.col("_v") < lo + (raw - 1) * w, raw - 1).when(F.col("_v") >= lo + raw * w, raw + 1).otherwise(raw)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(b, F.lit(1)), F.lit(bins)))
    counts = vals.withColumn("bin", b).groupBy(*by, "bin").agg(F.count("*").alias("count"))
    groups = vals.select(*dict.fromkeys(by + range_by), "_lo", "_hi").distinct()
    grid = groups.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    wd = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    grid = grid.withColumns(
        {"bin_lo": F.col("_lo") + (F.col("bin") - 1) * wd, "bin_hi": F.col("_lo") + F.col("bin") * wd}
    )
    out = grid.join(counts, [*by, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.select(*by, "bin", "bin_lo", "bin_hi", "count")


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts.

    A window over each group attaches its quartiles to every value and the
    following aggregate on the same keys reuses that partitioning, so the
    plan needs a single exchange.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    g = Window.partitionBy(*by)
    q = F.percentile(F.col("_v"), [0.25, 0.5, 0.75]).over(g)
    with_q = vals.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("_v")
    return with_q.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_hi"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"),
    )


def value_shares(df: DataFrame, column: str, allowed: Sequence[str] | None = None, count_name: str = "n_rows") -> DataFrame:
    """Count and share per value, optionally restricted to an allow-list.

    The total is taken from the per-value counts (a handful of rows), not
    from a second scan.
    """
    src = df.where(F.col(column).isin(list(allowed))) if allowed is not None else df
    counts = src.groupBy(column).agg(F.count("*").alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col(count_name) / total)


def bias_corrected_kurtosis(n: Column, g: Column) -> Column:
    """Sample excess kurtosis from the population value ``g`` (n >= 4)."""
    nd = n.cast("double")
    return F.when(n >= 4, (nd - 1) / ((nd - 2) * (nd - 3)) * ((nd + 1) * g + 6))


def distributed_quantiles(df: DataFrame, value: str, by: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """Exact linear-interpolation quantiles (position p*(n-1)) without holding
    a group in one task.

    Values are counted per (group, value), ranked with range-partitioned
    prefix sums, and the two order statistics around each position are
    picked by a join against a small table of wanted ranks. Returns one row
    per group and p: ``*by, p, n, quantile``.
    """
    from finlens.operators.ranking import prefix_sums

    by = list(by)
    gk = [f"_g{i}" for i in range(len(by))]
    vals = df.select(*[F.col(k).alias(g) for k, g in zip(by, gk)], F.col(value).cast("double").alias("_v"))
    vals = vals.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*gk, "_v").agg(F.count("*").alias("_c"))
    ranked = prefix_sums(counts, gk, [F.col("_v").asc()], {"_c": "_before"})
    sizes = counts.groupBy(*gk).agg(F.sum("_c").alias("n"))
    wanted = sizes.select(*gk, "n", F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p"))
    h = F.col("p") * (F.col("n") - 1)
    wanted = wanted.withColumns({"_h": h, "_lo": F.floor(h).cast("long"), "_hi": F.ceil(h).cast("long")})
    ranks = wanted.select(
        *[F.col(g).alias(f"_r{g}") for g in gk], F.col("p").alias("_rp"), F.explode(F.array("_lo", "_hi")).alias("_r")
    ).distinct()
    # One row per group, p and rank: small enough to broadcast beside the value table.
    hit = ranked.join(
        F.broadcast(ranks),
        [F.col(g).eqNullSafe(F.col(f"_r{g}")) for g in gk]
        + [(F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_before") + F.col("_c"))],
    )

    def pick(tag):
        return hit.select(
            *[F.col(f"_r{g}").alias(f"_{tag}{g}") for g in gk],
            F.col("_rp").alias(f"_{tag}p"),
            F.col("_r").alias(f"_{tag}r"),
            F.col("_v").alias(f"_{tag}v"),
        )

    def cond(tag, rank_col):
        return [F.col(g).eqNullSafe(F.col(f"_{tag}{g}")) for g in gk] + [
            F.col("p") == F.col(f"_{tag}p"),
            F.col(rank_col) == F.col(f"_{tag}r"),
        ]

    out = wanted.join(pick("a"), cond("a", "_lo")).join(pick("b"), cond("b", "_hi"))
    q = F.col("_av") + (F.col("_h") - F.col("_lo")) * (F.col("_bv") - F.col("_av"))
    return out.select(*[F.col(g).alias(k) for k, g in zip(by, gk)], "p", "n", q.alias("quantile"))
