"""Layoff-report cleaning and reporting.

The raw table is staged, cleaned as an immutable chain of projections
(trim names, unify country spellings, parse percentages, drop rows without
either metric, remove exact duplicates) and summarised into grouped totals,
rankings and a running monthly total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.functions.exprs import strip_space
from finlens.operators.ranking import rank_by, row_number_by
from finlens.sources.tables import read_table, stage_table, write_table

RAW_COLUMNS = (
    "company", "location", "total_laid_off", "date", "percentage_laid_off", "industry", "source", "stage",
    "funds_raised", "country", "date_added",
)
CATEGORICAL_COLUMNS = ("company", "industry", "country", "stage", "location")
# Spellings of one country that the cleaned table unifies.
COUNTRY_ALIASES = {"UAE": "United Arab Emirates"}


def parse_percentage(c: Column) -> Column:
    """'25%' -> 0.25, '0.25' -> 0.25, blank or junk -> null; 2 places, half away from zero."""
    t = F.trim(c)
    is_pct = t.endswith("%")
    body = F.when(is_pct, F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)
    number = F.trim(body).try_cast("decimal(38,18)")
    scaled = F.when(is_pct, number / F.lit(100)).otherwise(number)
    return F.when(t != "", F.round(scaled, 2)).cast("decimal(5,2)")


def standardize_layoffs(raw: DataFrame) -> DataFrame:
    """Row-level cleaning: trimmed names, one spelling per country, parsed
    percentages, blank industries as null; rows without either metric dropped."""
    pct = parse_percentage(F.col("percentage_laid_off"))
    country = F.col("country")
    for alias, name in COUNTRY_ALIASES.items():
        country = F.when(country == alias, F.lit(name)).otherwise(country)
    cleaned = raw.select(
        strip_space("company").alias("company"),
        "location",
        "total_laid_off",
        "date",
        pct.alias("percentage_laid_off"),
        F.when(F.col("industry") != "", F.col("industry")).alias("industry"),
        "source",
        "stage",
        "funds_raised",
        country.alias("country"),
        "date_added",
    )
    return cleaned.where(F.col("total_laid_off").isNotNull() | F.col("percentage_laid_off").isNotNull())


def clean_layoffs(raw: DataFrame) -> DataFrame:
    """Standardised rows, each distinct row once."""
    return standardize_layoffs(raw).dropDuplicates()


def cleaned_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_layoffs(read_table(spark, data_dir, "layoff_reports"))


def layoffs_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage the raw table, clean only the staged copy and write the result."""
    staged = stage_table(spark, read_table(spark, data_dir, "layoff_reports"), f"{out_dir}/layoffs_staging")
    write_table(clean_layoffs(staged), f"{out_dir}/layoffs_clean")
    return spark.read.parquet(f"{out_dir}/layoffs_clean")


# --- queries ---------------------------------------------------------------

def layoffs_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_layoffs(spark, data_dir)


def layoffs_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "layoff_reports")
    return raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def layoffs_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "layoff_reports").select(*CATEGORICAL_COLUMNS)
    long = raw.unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def layoffs_blank_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "layoff_reports")
    return raw.where(F.col("industry").isNull() | (F.col("industry") == "")).select(*RAW_COLUMNS)


def layoffs_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir)
    return df.agg(
        F.max("total_laid_off").alias("max_laid_off"),
        F.max("percentage_laid_off").alias("max_percentage"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def layoffs_full_shutdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir).where(F.col("percentage_laid_off") == F.lit(1).cast("decimal(5,2)"))
    order = [F.col("funds_raised").desc_nulls_first(), F.col("company").asc_nulls_first(), F.col("date").asc_nulls_first()]
    # The other output columns break remaining ties, so a recomputed task
    # numbers rows exactly as before.
    ties = [F.col(c).asc_nulls_first() for c in ("location", "total_laid_off", "industry", "stage", "country")]
    numbered = row_number_by(df, order + ties, "position")
    return numbered.select(
        "position", "company", "location", "total_laid_off", "date", "industry", "stage", "funds_raised", "country"
    )


def _sum_or_null(c: str) -> Column:
    return F.sum(c).cast("long")


def layoffs_ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir).select("company", "industry", "stage", "total_laid_off")
    long = df.unpivot(["total_laid_off"], ["company", "industry", "stage"], "dimension", "value")
    totals = long.groupBy("dimension", "value").agg(_sum_or_null("total_laid_off").alias("total"))
    ranked = rank_by(totals, "total", "rank", partition_by=["dimension"], descending=True, nulls_first=True, rank_nulls=True)
    return ranked.select("dimension", "value", "total", "rank")


def layoffs_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir)
    return df.groupBy("country").agg(
        _sum_or_null("total_laid_off").alias("total"),
        F.avg(F.col("percentage_laid_off").cast("double")).alias("avg_percentage"),
        F.count("*").alias("n_rows"),
    )


def layoffs_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir)
    return df.groupBy(F.year("date").alias("year")).agg(_sum_or_null("total_laid_off").alias("total"))


def layoffs_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir).where(F.col("date").isNotNull())
    return df.groupBy(F.month("date").alias("month")).agg(_sum_or_null("total_laid_off").alias("total"))


def layoffs_running_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned_layoffs(spark, data_dir).where(F.col("date").isNotNull())
    monthly = df.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        _sum_or_null("total_laid_off").alias("total")
    )
    # One row per observed month: the running window covers a calendar, not rows.
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_total", F.sum(F.coalesce("total", F.lit(0))).over(w).cast("long"))


def company_year_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("company", F.year("date").alias("year")).agg(_sum_or_null("total_laid_off").alias("total"))


def layoffs_company_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_year_totals(cleaned_layoffs(spark, data_dir))


def layoffs_top_companies_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Dense-ranked top ``k`` totals per year, ties kept.

    Filtering a rank window lets Spark cut each year to its top rows before
    the shuffle (a partial window group limit), so a busy year is not moved
    whole.
    """
    totals = company_year_totals(cleaned_layoffs(spark, data_dir)).where(
        F.col("year").isNotNull() & F.col("total").isNotNull()
    )
    w = Window.partitionBy("year").orderBy(F.col("total").desc())
    ranked = totals.withColumn("ranking", F.dense_rank().over(w))
    return ranked.where(F.col("ranking") <= k).select("year", "company", "total", F.col("ranking").cast("int"))


def approx_distinct_companies(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct companies per (industry, year) from mergeable HLL sketches.

    Sketches combine map-side, so the shuffle carries one small sketch per
    group and task instead of every company name.
    """
    df = cleaned_layoffs(spark, data_dir).where(F.col("date").isNotNull())
    agg = df.groupBy("industry", F.year("date").alias("year")).agg(
        F.hll_sketch_agg("company", lg_config_k).alias("_sk"), F.count("*").alias("n_rows")
    )
    return agg.select("industry", "year", F.hll_sketch_estimate("_sk").alias("n_companies"), "n_rows")


# --- DuckDB statements of the same results, used by the tests ---------------------

CLEANED_LAYOFFS_SQL = """
SELECT DISTINCT * FROM (
  SELECT trim(company) AS company, location, total_laid_off, date,
    CAST(CASE WHEN percentage_laid_off IS NULL OR trim(percentage_laid_off) = '' THEN NULL
              WHEN trim(percentage_laid_off) LIKE '%\\%' ESCAPE '\\'
                THEN round(TRY_CAST(trim(rtrim(trim(percentage_laid_off), '%')) AS DECIMAL(38,18)) / 100, 2)
              ELSE round(TRY_CAST(trim(percentage_laid_off) AS DECIMAL(38,18)), 2) END AS DECIMAL(5,2))
      AS percentage_laid_off,
    nullif(industry, '') AS industry, source, stage, funds_raised,
    CASE WHEN country = 'UAE' THEN 'United Arab Emirates' ELSE country END AS country, date_added
  FROM layoff_reports)
WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
"""

LAYOFFS_DUPLICATE_ROWS_SQL = """
SELECT company, location, total_laid_off, date, percentage_laid_off, industry, source, stage, funds_raised,
       country, date_added, count(*) AS copies
FROM layoff_reports GROUP BY ALL HAVING count(*) > 1
"""

LAYOFFS_DISTINCT_VALUES_SQL = """
SELECT 'company' AS column_name, company AS value, count(*) AS n_rows FROM layoff_reports GROUP BY 2
UNION ALL SELECT 'industry', industry, count(*) FROM layoff_reports GROUP BY 2
UNION ALL SELECT 'country', country, count(*) FROM layoff_reports GROUP BY 2
UNION ALL SELECT 'stage', stage, count(*) FROM layoff_reports GROUP BY 2
UNION ALL SELECT 'location', location, count(*) FROM layoff_reports GROUP BY 2
"""

LAYOFFS_BLANK_INDUSTRY_SQL = "SELECT * FROM layoff_reports WHERE industry IS NULL OR industry = ''"

LAYOFFS_EXTREMES_SQL = f"""
SELECT max(total_laid_off) AS max_laid_off, max(percentage_laid_off) AS max_percentage,
       min(date) AS first_date, max(date) AS last_date
FROM ({CLEANED_LAYOFFS_SQL})
"""

LAYOFFS_FULL_SHUTDOWNS_SQL = f"""
SELECT row_number() OVER (ORDER BY funds_raised DESC NULLS FIRST, company NULLS FIRST, date NULLS FIRST,
                          location NULLS FIRST, total_laid_off NULLS FIRST, industry NULLS FIRST,
                          stage NULLS FIRST, country NULLS FIRST) AS position,
       company, location, total_laid_off, date, industry, stage, funds_raised, country
FROM ({CLEANED_LAYOFFS_SQL}) WHERE percentage_laid_off = 1
"""

LAYOFFS_RANKED_TOTALS_SQL = f"""
WITH c AS ({CLEANED_LAYOFFS_SQL}),
t AS (
  SELECT 'company' AS dimension, company AS value, sum(total_laid_off)::BIGINT AS total FROM c GROUP BY 2
  UNION ALL SELECT 'industry', industry, sum(total_laid_off)::BIGINT FROM c GROUP BY 2
  UNION ALL SELECT 'stage', stage, sum(total_laid_off)::BIGINT FROM c GROUP BY 2)
SELECT dimension, value, total,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY total DESC NULLS FIRST) AS INTEGER) AS rank
FROM t
"""

LAYOFFS_COUNTRY_TOTALS_SQL = f"""
SELECT country, sum(total_laid_off)::BIGINT AS total, avg(CAST(percentage_laid_off AS DOUBLE)) AS avg_percentage,
       count(*) AS n_rows
FROM ({CLEANED_LAYOFFS_SQL}) GROUP BY country
"""

LAYOFFS_YEARLY_TOTALS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, sum(total_laid_off)::BIGINT AS total
FROM ({CLEANED_LAYOFFS_SQL}) GROUP BY 1
"""

LAYOFFS_MONTH_OF_YEAR_SQL = f"""
SELECT CAST(month(date) AS INTEGER) AS month, sum(total_laid_off)::BIGINT AS total
FROM ({CLEANED_LAYOFFS_SQL}) WHERE date IS NOT NULL GROUP BY 1
"""

LAYOFFS_RUNNING_MONTHLY_SQL = f"""
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(total_laid_off)::BIGINT AS total
  FROM ({CLEANED_LAYOFFS_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, total,
       CAST(sum(coalesce(total, 0)) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM m
"""

LAYOFFS_COMPANY_YEAR_TOTALS_SQL = f"""
SELECT company, CAST(year(date) AS INTEGER) AS year, sum(total_laid_off)::BIGINT AS total
FROM ({CLEANED_LAYOFFS_SQL}) GROUP BY 1, 2
"""

LAYOFFS_TOP_COMPANIES_PER_YEAR_SQL = f"""
SELECT year, company, total, ranking FROM (
  SELECT year, company, total,
         CAST(dense_rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS ranking
  FROM ({LAYOFFS_COMPANY_YEAR_TOTALS_SQL}) WHERE year IS NOT NULL AND total IS NOT NULL)
WHERE ranking <= 5
"""
