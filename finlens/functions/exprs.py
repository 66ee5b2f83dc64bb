"""Column expressions shared by the operators.

These encode the numeric conventions the analyses depend on: a clip keeps
missing values missing, NaN is treated as missing, division by zero yields
null, and rounding can follow either NumPy (half to even on the scaled
binary value) or decimal half-away-from-zero rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so comparisons and aggregates skip it."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; null stays null (``least/greatest`` would not)."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNotNull(), out)


def div(num: str | Column, den: str | Column) -> Column:
    """Division returning null for a zero or null divisor."""
    return F.try_divide(col(num), col(den))


def round_half_even(c: str | Column, places: int) -> Column:
    """NumPy/pandas rounding: ``rint(x * 10^k) / 10^k``."""
    scale = float(10**places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def strip_space(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def parse_double(c: str | Column) -> Column:
    """Text to double; unparsable text, blanks and NaN become null."""
    x = F.trim(col(c)).try_cast("double")
    return F.when(~F.isnan(x), x)


def parse_whole_number(c: str | Column) -> Column:
    """Text to long, accepting ``2.0`` as 2; fractions and junk become null."""
    x = parse_double(c)
    return F.when(x == F.floor(x), x.cast("long"))


def parse_prefixed_id(c: str | Column, skip: int = 4) -> Column:
    """Drop a fixed-length prefix (``TRX-``) and read the rest as a long."""
    return F.substring(col(c), skip + 1, 1 << 20).try_cast("long")


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    return F.try_to_date(F.trim(col(c)), fmt)


def blank_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(x != F.lit(""), x)


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of the non-null values in a row; null when all are null."""
    xs = [col(c) for c in cols]
    total = sum((F.coalesce(x.cast("double"), F.lit(0.0)) for x in xs), F.lit(0.0))
    count = sum((x.isNotNull().cast("int") for x in xs), F.lit(0))
    return F.try_divide(total, count)


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum of the non-null values in a row; 0 when all are null."""
    return sum((F.coalesce(col(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))


def row_max(cols: Sequence[str | Column]) -> Column:
    """Largest non-null value in a row (``greatest`` skips nulls)."""
    return F.greatest(*[col(c) for c in cols])


def count_true(conds: Sequence[Column]) -> Column:
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in conds), F.lit(0))
