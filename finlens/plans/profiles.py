"""Profiles of landed tables, taken before any of them is used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.operators.profiling import typed_profile
from finlens.sources.tables import read_table

LANDED_TABLES = (
    "cafe_txn_raw", "daily_bars", "milestones", "card_accounts", "account_scores", "policy_pages", "policy_texts",
    "layoff_reports", "stance_terms", "valence_words",
)


def landed_table_profile(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = LANDED_TABLES) -> DataFrame:
    """Type and counts of every column of every landed table."""
    profiles = [typed_profile(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return reduce(DataFrame.unionByName, profiles)
