import pytest
from helpers import assert_frames_match, duck

from finlens.plans import layoffs as L

CASES = [
    (L.layoffs_cleaning, L.CLEANED_LAYOFFS_SQL),
    (L.layoffs_duplicate_rows, L.LAYOFFS_DUPLICATE_ROWS_SQL),
    (L.layoffs_distinct_values, L.LAYOFFS_DISTINCT_VALUES_SQL),
    (L.layoffs_blank_industry, L.LAYOFFS_BLANK_INDUSTRY_SQL),
    (L.layoffs_extremes, L.LAYOFFS_EXTREMES_SQL),
    (L.layoffs_full_shutdowns, L.LAYOFFS_FULL_SHUTDOWNS_SQL),
    (L.layoffs_ranked_totals, L.LAYOFFS_RANKED_TOTALS_SQL),
    (L.layoffs_country_totals, L.LAYOFFS_COUNTRY_TOTALS_SQL),
    (L.layoffs_yearly_totals, L.LAYOFFS_YEARLY_TOTALS_SQL),
    (L.layoffs_month_of_year, L.LAYOFFS_MONTH_OF_YEAR_SQL),
    (L.layoffs_running_monthly, L.LAYOFFS_RUNNING_MONTHLY_SQL),
    (L.layoffs_company_year_totals, L.LAYOFFS_COMPANY_YEAR_TOTALS_SQL),
    (L.layoffs_top_companies_per_year, L.LAYOFFS_TOP_COMPANIES_PER_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf001, odd_dir, job, sql, which):
    data = sf001 if which == "sf" else odd_dir
    assert_frames_match(job(spark, data), duck(data, sql))


def test_percentage_parsing(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("25%",), ("0.255",), ("1",), ("",), (" 100% ",), ("abc",), (None,), ("0.125",)], "p string")
    got = [r[0] for r in df.select(L.parse_percentage(F.col("p"))).collect()]
    assert [None if g is None else float(g) for g in got] == [0.25, 0.26, 1.0, None, 1.0, None, None, 0.13]


def test_approx_distinct_is_exact_for_small_groups(spark, sf001):
    approx = L.approx_distinct_companies(spark, sf001).toPandas()
    exact = duck(
        sf001,
        f"SELECT industry, CAST(year(date) AS INTEGER) AS year, count(DISTINCT company) AS n FROM ({L.CLEANED_LAYOFFS_SQL}) "
        "WHERE date IS NOT NULL GROUP BY ALL",
    )
    merged = approx.merge(exact, on=["industry", "year"], how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert (merged.n_companies == merged.n).all()


def test_cleaning_job_stages_and_writes(spark, sf001, tmp_out):
    out = L.layoffs_cleaning_job(spark, sf001, tmp_out)
    assert out.count() == L.layoffs_cleaning(spark, sf001).count()
    assert spark.read.parquet(f"{tmp_out}/layoffs_staging").count() == spark.read.parquet(f"{sf001}/layoff_reports.parquet").count()


def test_names_lose_white_space_of_any_kind(spark):
    from finlens.functions.exprs import strip_space

    df = spark.createDataFrame([("\tAcme  Co\u00a0\n",), ("",), (None,)], "company string")
    assert [r[0] for r in df.select(strip_space("company")).collect()] == ["Acme  Co", "", None]
