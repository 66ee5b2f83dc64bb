"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def positions(n: Column) -> Column:
    """0, 1, ..., n - 1; empty if n is below one."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
