import pytest
from helpers import assert_frames_match, duck

from finlens.operators import profiling
from finlens.operators.profiling import describe_categorical, value_counts
from finlens.plans import cafe as C

CASES = [
    (C.cafe_sales_cleaning, C.CLEANED_SALES_SQL),
    (C.cafe_item_sales, C.CAFE_ITEM_SALES_SQL),
    (C.cafe_average_ticket, C.CAFE_AVERAGE_TICKET_SQL),
    (C.cafe_monthly_revenue, C.CAFE_MONTHLY_REVENUE_SQL),
    (C.cafe_payment_mix, C.CAFE_PAYMENT_MIX_SQL),
    (C.cafe_location_revenue, C.CAFE_LOCATION_REVENUE_SQL),
    (C.cafe_raw_profile, C.CAFE_RAW_PROFILE_SQL),
    (C.cafe_raw_categorical_summary, C.CAFE_RAW_CATEGORICAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf001, odd_dir, job, sql, which):
    data = sf001 if which == "sf" else odd_dir
    assert_frames_match(job(spark, data), duck(data, sql))


def _raw(spark, rows):
    cols = ", ".join(f"{c} string" for c in C.RAW_COLUMNS)
    return spark.createDataFrame(rows, cols)


def test_repair_rules_by_hand(spark):
    rows = [
        # Tea always costs 1.5; a Tea row with quantity 2 and nothing else.
        ("TRX-0000000001", "Tea", "1", "1.5", "1.5", "Cash", "In-store", "2023-01-01"),
        ("TRX-0000000002", "Tea", "2", "", "", "Card", "", "2023-01-02"),
        # Two items share price 2.0; an ERROR item at that price stays ambiguous.
        ("TRX-0000000003", "Cake", "1", "2.0", "2.0", "Cash", "Takeaway", "2023-01-03"),
        ("TRX-0000000004", "Bun", "1", "2.0", "2.0", "Cash", "Takeaway", "2023-01-03"),
        ("TRX-0000000005", "ERROR", "1", "2.0", "2.0", "Cash", "Takeaway", "2023-01-03"),
        # A unique price identifies the item of an UNKNOWN row.
        ("TRX-0000000006", "UNKNOWN", "2.0", "1.5", "3.0", "UNKNOWN", "ERROR", "bad"),
        # Total 5, price 2, no quantity: quantity 2, flagged as a mismatch.
        ("TRX-0000000007", "Mix", "", "2", "5", None, None, None),
        ("TRX-0000000008", "Mix", "1", "2", "2", None, None, None),
    ]
    out = {r.transaction_id: r for r in C.clean_transactions(_raw(spark, rows)).collect()}
    assert out[2].price_per_unit == 1.5 and out[2].total_spent == 3.0 and out[2].filled_price == 1.5
    assert out[2].location is None
    assert out[5].item is None and out[5].ambiguous_flag is True
    assert out[6].item == "Tea" and out[6].quantity == 2 and out[6].transaction_date is None
    assert out[7].quantity == 2 and out[7].qty_mismatch is True and out[7].total_mismatch is True
    assert out[8].qty_mismatch is False


def test_cleaning_job_writes_table_csv_and_summary(spark, sf001, tmp_out):
    # Export the raw parquet as a CSV file first, the shape the job reads.
    raw = spark.read.parquet(f"{sf001}/cafe_txn_raw.parquet")
    raw.toDF(*C.EXPORT_HEADER).coalesce(1).write.option("header", True).csv(f"{tmp_out}/raw_csv")
    summary = C.cafe_cleaning_job(spark, f"{tmp_out}/raw_csv", tmp_out).collect()[0]
    assert summary.rows == raw.count()
    assert spark.read.option("header", True).csv(f"{tmp_out}/cafe_sales_clean_csv").count() == raw.count()
    expected = C.cafe_cleaning_summary(spark, sf001).collect()[0]
    assert summary.asDict() == expected.asDict()


def test_column_summary_never_sorts_the_distinct_values(spark):
    rows = spark.range(100).selectExpr("cast(id as string) as a", "cast(id % 3 as string) as b", "cast(null as string) as c")
    summary = describe_categorical(rows)
    assert "Sort " not in summary._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, summary.collect())) == [("a", 100, 100, "0", 1), ("b", 100, 3, "0", 34)]


def test_values_are_counted_alike_where_a_column_has_very_many(spark, monkeypatch):
    rows = spark.range(300).selectExpr("cast(id as string) a", "if(id % 3 = 0, null, cast(id % 5 as string)) b")
    plain = {tuple(r) for r in value_counts(rows, ["a", "b"]).collect()}
    monkeypatch.setattr(profiling, "MANY", 50)
    dealt = value_counts(rows, ["a", "b"])
    assert {tuple(r) for r in dealt.collect()} == plain and dealt.count() == 306
    # Values of the first column move before they are counted.
    assert "RepartitionByExpression" in dealt._jdf.queryExecution().optimizedPlan().toString()
