"""Cafe point-of-sale cleaning and sales reports.

The raw export is all text. Parsing turns bad tokens into nulls, then a
fixed sequence of repairs restores missing values from each other:

1. an item with exactly one known price lends it to rows without a price;
2. a price still missing is total / quantity;
3. a price that belongs to exactly one clean item identifies a dirty item;
4. a dirty item whose price several items share is flagged ambiguous;
5. a missing total is quantity x price;
6. a missing quantity is total / price rounded half to even;
7. rows whose total disagrees with quantity x price are flagged;
8. the sentinels ERROR and UNKNOWN become null.

The lookups in steps 1 and 3 are small aggregates joined back to the rows;
adaptive execution measures them and broadcasts them, so a hot item never
concentrates in one join partition.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.functions.exprs import (
    blank_to_null,
    parse_date,
    parse_double,
    parse_prefixed_id,
    parse_whole_number,
    round_half_even,
)
from finlens.operators.aggregates import value_shares
from finlens.operators.forecasting import fit_series, forecast_days
from finlens.operators.profiling import describe_categorical, profile_columns
from finlens.session import materialize, work_dir
from finlens.sources.tables import read_raw_csv, read_table, write_csv, write_table

log = logging.getLogger(__name__)

RAW_COLUMNS = (
    "transaction_id", "item", "quantity", "price_per_unit", "total_spent", "payment_method", "location",
    "transaction_date",
)
# Header names of the point-of-sale export, in file order.
EXPORT_HEADER = (
    "Transaction ID", "Item", "Quantity", "Price Per Unit", "Total Spent", "Payment Method", "Location",
    "Transaction Date",
)
# Placeholder tokens the export writes instead of a value.
SENTINELS = ("ERROR", "UNKNOWN")
VALID_PAYMENT_METHODS = ("Cash", "Card", "Mobile Wallet")
VALID_LOCATIONS = ("In-store", "Takeaway")
CLEAN_COLUMNS = (
    "transaction_id", "item", "quantity", "price_per_unit", "total_spent", "payment_method", "location",
    "transaction_date", "filled_price", "ambiguous_flag", "qty_mismatch", "total_mismatch",
)


def is_dirty_item(c: Column) -> Column:
    return c.isNull() | c.isin(*SENTINELS)


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Typed columns from the text export; unparsable values become null."""
    return raw.select(
        parse_prefixed_id("transaction_id").alias("transaction_id"),
        blank_to_null(F.col("item")).alias("item"),
        parse_whole_number("quantity").alias("quantity"),
        parse_double("price_per_unit").alias("price_per_unit"),
        parse_double("total_spent").alias("total_spent"),
        blank_to_null(F.col("payment_method")).alias("payment_method"),
        blank_to_null(F.col("location")).alias("location"),
        parse_date("transaction_date").alias("transaction_date"),
    )


def item_price_lookup(parsed: DataFrame) -> DataFrame:
    """Items (as written, sentinels included) with exactly one distinct known price."""
    per_item = parsed.where(F.col("item").isNotNull()).groupBy("item").agg(
        F.count_distinct("price_per_unit").alias("_n"), F.min("price_per_unit").alias("_p")
    )
    return per_item.where(F.col("_n") == 1).select(F.col("item").alias("_item"), F.col("_p").alias("filled_price"))


def unique_price_lookup(priced: DataFrame) -> DataFrame:
    """Per price over clean items: how many items carry it, and the item if one."""
    clean = priced.where(~is_dirty_item(F.col("item")) & F.col("price_per_unit").isNotNull())
    per_price = clean.groupBy(F.col("price_per_unit").alias("price")).agg(
        F.count_distinct("item").alias("n_items"), F.min("item").alias("_only")
    )
    return per_price.select(
        "price",
        "n_items",
        F.when(F.col("n_items") == 1, F.col("_only")).alias("item"),
        (F.col("n_items") == 1).alias("is_unique"),
    )


def fill_prices(parsed: DataFrame) -> DataFrame:
    """Steps 1 and 2: the item's single price, else total / quantity."""
    lookup = item_price_lookup(parsed)
    joined = parsed.join(lookup, parsed["item"].eqNullSafe(lookup["_item"]), "left").drop("_item")
    price = F.coalesce(F.col("price_per_unit"), F.col("filled_price"))
    price = F.coalesce(price, F.try_divide(F.col("total_spent"), F.col("quantity")))
    return joined.withColumn("price_per_unit", price)


def repair_transactions(parsed: DataFrame) -> DataFrame:
    """Steps 1 to 7; sentinel items are still present (see ``finalize_items``)."""
    priced = fill_prices(parsed)
    lookup = unique_price_lookup(priced).select(
        F.col("price").alias("_price"), F.col("n_items").alias("_n_items"), F.col("item").alias("_only")
    )
    joined = priced.join(lookup, F.col("price_per_unit") == F.col("_price"), "left")
    dirty = is_dirty_item(F.col("item"))
    item = F.when(dirty & (F.col("_n_items") == 1), F.col("_only")).otherwise(F.col("item"))
    step3 = joined.withColumn("item", item)
    still_dirty = is_dirty_item(F.col("item"))
    step4 = step3.withColumn("ambiguous_flag", F.coalesce(still_dirty & (F.col("_n_items") > 1), F.lit(False))).drop(
        "_price", "_n_items", "_only"
    )
    q, p, t = F.col("quantity"), F.col("price_per_unit"), F.col("total_spent")
    step5 = step4.withColumn("total_spent", F.coalesce(t, q * p))
    t = F.col("total_spent")
    step6 = step5.withColumn("quantity", F.coalesce(q, F.rint(F.try_divide(t, p)).cast("long")))
    q = F.col("quantity")
    mismatch = F.coalesce(
        q.isNotNull() & p.isNotNull() & t.isNotNull() & (round_half_even(t, 2) != round_half_even(q * p, 2)),
        F.lit(False),
    )
    return step6.withColumns({"qty_mismatch": mismatch, "total_mismatch": mismatch})


def finalize_items(repaired: DataFrame) -> DataFrame:
    """Step 8: sentinel items become null."""
    item = F.when(~F.col("item").isin(*SENTINELS), F.col("item"))
    return repaired.withColumn("item", item).select(*CLEAN_COLUMNS)


def clean_transactions(raw: DataFrame) -> DataFrame:
    return finalize_items(repair_transactions(parse_transactions(raw)))


# --- queries ---------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cafe_txn_raw")


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(_raw(spark, data_dir))


def cafe_sales_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_sales(spark, data_dir)


def cafe_cleaning_job(spark: SparkSession, raw_csv: str, out_dir: str) -> DataFrame:
    """Read the text export, write the cleaned table and its CSV copy, and
    return the cleaning summary."""
    raw = read_raw_csv(spark, raw_csv, RAW_COLUMNS)
    parsed = parse_transactions(raw)
    repaired = repair_transactions(parsed)
    write_table(finalize_items(repaired), f"{out_dir}/cafe_sales_clean")
    cleaned = spark.read.parquet(f"{out_dir}/cafe_sales_clean")
    write_csv(cleaned, f"{out_dir}/cafe_sales_clean_csv")
    return _summary_from(parsed, repaired)


def _summary_from(parsed: DataFrame, repaired: DataFrame) -> DataFrame:
    lookup = unique_price_lookup(fill_prices(parsed))
    counts = repaired.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("price_per_unit").isNull()).alias("missing_prices"),
        F.count_if(F.col("total_spent").isNull()).alias("missing_totals"),
        F.count_if(F.col("quantity").isNull()).alias("missing_quantities"),
        F.count_if(F.col("ambiguous_flag")).alias("ambiguous_rows"),
        F.count_if(F.col("total_mismatch")).alias("mismatches"),
    )
    # One row per distinct price: bounded lists, attached as scalar subqueries.
    ambiguous = lookup.agg(F.array_sort(F.collect_list(F.when(~F.col("is_unique"), F.col("price"))))).scalar()
    unique = lookup.agg(F.array_sort(F.collect_list(F.when(F.col("is_unique"), F.col("price"))))).scalar()
    return counts.select("*", ambiguous.alias("ambiguous_prices"), unique.alias("unique_prices"))


def cafe_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_transactions(_raw(spark, data_dir))
    return _summary_from(parsed, repair_transactions(parsed))


def cafe_price_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_transactions(_raw(spark, data_dir)).where(F.col("item").isNotNull())
    return parsed.groupBy("item").agg(
        F.array_sort(F.collect_set("price_per_unit")).alias("prices"),
        F.count_distinct("price_per_unit").alias("n_prices"),
    )


def cafe_unique_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_price_lookup(fill_prices(parse_transactions(_raw(spark, data_dir))))


def cafe_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return profile_columns(raw, RAW_COLUMNS, SENTINELS).select(
        "column_name", "n_rows", "n_null", "n_empty", "n_error", "n_unknown", "n_distinct"
    )


def cafe_raw_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_categorical(_raw(spark, data_dir), RAW_COLUMNS)


def cafe_item_sales(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    sales = cleaned_sales(spark, data_dir).where(F.col("item").isNotNull())
    per_item = sales.groupBy("item").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("revenue"),
    )
    best = per_item.orderBy(F.col("units").desc(), F.col("item").asc()).limit(top)
    # ``top`` rows at most: the numbering window is tiny.
    w = Window.orderBy(F.col("units").desc(), F.col("item").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "item", "units", "revenue")


def cafe_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = cleaned_sales(spark, data_dir).where(F.col("transaction_id").isNotNull())
    per_txn = sales.groupBy("transaction_id").agg(F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("_spend"))
    return per_txn.agg(F.count("*").alias("n_transactions"), F.avg("_spend").alias("avg_ticket"))


def cafe_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = cleaned_sales(spark, data_dir).where(F.col("transaction_date").isNotNull())
    monthly = sales.groupBy(F.last_day("transaction_date").alias("month_end")).agg(
        F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("revenue"), F.count("*").alias("n_rows")
    )
    span = monthly.agg(
        F.trunc(F.min("month_end"), "month").alias("_lo"), F.trunc(F.max("month_end"), "month").alias("_hi")
    )
    calendar = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("_m")).select(
        F.last_day("_m").alias("month_end")
    )
    out = calendar.join(monthly, "month_end", "left")
    return out.select(
        "month_end",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def cafe_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = cleaned_sales(spark, data_dir)
    return value_shares(sales, "payment_method", VALID_PAYMENT_METHODS).select("payment_method", "n_rows", "share")


def cafe_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = cleaned_sales(spark, data_dir).where(F.col("location").isin(*VALID_LOCATIONS))
    return sales.groupBy("location").agg(
        F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("revenue"), F.count("*").alias("n_rows")
    )


# --- revenue forecast -------------------------------------------------------------

def forecast_revenue(sales: DataFrame, out_dir: str, days: int = 28) -> DataFrame:
    """Forecast each item's daily revenue for the last ``days`` days of sales, as a test, and for as many days after them.

    Test forecasts come from models fitted on the days before them, future ones from models fitted on all days. Below
    ``out_dir``, ``models`` holds both, ``forecast`` the returned rows, and ``errors`` each item's mean absolute test
    error beside that of its mean training revenue as a constant forecast. Items sold only in the test days are left out.
    """
    spark = sales.sparkSession
    sold = sales.where("item is not null and transaction_date is not null")
    daily = materialize(sold.groupBy("item", F.col("transaction_date").alias("date")).agg(F.coalesce(F.sum("total_spent"), F.lit(0.0)).alias("value")))
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if last is None:
        return spark.createDataFrame([], "item string, date date, period string, actual double, forecast double")
    trained = last - timedelta(days)
    tested = fit_series(daily, "item", first, trained).withColumn("period", F.lit("test"))
    future = fit_series(daily, "item", first, last).join(tested.select("item"), "item", "left_semi").withColumn("period", F.lit("future"))
    write_table(tested.unionByName(future), f"{out_dir}/models")
    models = spark.read.parquet(f"{out_dir}/models")

    coming = forecast_days(models.where("period = 'future'"), last + timedelta(1), last + timedelta(days))
    past = forecast_days(models.where("period = 'test'"), trained + timedelta(1), last).join(daily, ["item", "date"], "left")
    rows = past.withColumn("actual", F.coalesce("value", F.lit(0.0))).unionByName(coming, allowMissingColumns=True)
    write_table(rows.select("item", "date", "period", "actual", "forecast"), f"{out_dir}/forecast")
    forecast = spark.read.parquet(f"{out_dir}/forecast")

    n_days = (trained - first).days + 1
    constant = daily.where(F.col("date") <= trained).groupBy("item").agg((F.sum("value") / n_days).alias("constant"))
    errors = forecast.where("period = 'test'").join(constant, "item").groupBy("item").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("constant") - F.col("actual"))).alias("constant_error"),
    )
    write_table(errors, f"{out_dir}/errors")
    model, constant = spark.read.parquet(f"{out_dir}/errors").agg(F.avg("model_error"), F.avg("constant_error")).first()
    if model is not None:
        log.info("Revenue forecast: mean absolute test error %.4f, constant forecast %.4f", model, constant)
    return forecast


def cafe_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's daily revenue: forecast and actual for the last 28 days, forecast for the next 28."""
    return forecast_revenue(cleaned_sales(spark, data_dir), work_dir(spark, "revenue_forecast"))


# --- DuckDB statements of the same results, used by the tests ---------------------

CLEANED_SALES_SQL = """
WITH parsed AS (
  SELECT TRY_CAST(substr(transaction_id, 5) AS BIGINT) AS transaction_id,
         nullif(item, '') AS item,
         CASE WHEN NOT isnan(TRY_CAST(trim(quantity) AS DOUBLE))
                   AND TRY_CAST(trim(quantity) AS DOUBLE) = floor(TRY_CAST(trim(quantity) AS DOUBLE))
              THEN CAST(TRY_CAST(trim(quantity) AS DOUBLE) AS BIGINT) END AS quantity,
         CASE WHEN NOT isnan(TRY_CAST(trim(price_per_unit) AS DOUBLE)) THEN TRY_CAST(trim(price_per_unit) AS DOUBLE) END AS price,
         CASE WHEN NOT isnan(TRY_CAST(trim(total_spent) AS DOUBLE)) THEN TRY_CAST(trim(total_spent) AS DOUBLE) END AS total,
         nullif(payment_method, '') AS payment_method,
         nullif(location, '') AS location,
         CAST(TRY_STRPTIME(trim(transaction_date), '%Y-%m-%d') AS DATE) AS transaction_date
  FROM cafe_txn_raw),
item_price AS (
  SELECT item, min(price) AS filled_price FROM parsed WHERE item IS NOT NULL GROUP BY item
  HAVING count(DISTINCT price) = 1),
priced AS (
  SELECT p.transaction_id, p.item, p.quantity, p.total, p.payment_method, p.location, p.transaction_date,
         ip.filled_price,
         coalesce(p.price, ip.filled_price, CASE WHEN p.quantity <> 0 THEN p.total / p.quantity END) AS price
  FROM parsed p LEFT JOIN item_price ip ON p.item = ip.item),
lookup AS (
  SELECT price, count(DISTINCT item) AS n_items, min(item) AS only_item FROM priced
  WHERE item IS NOT NULL AND item NOT IN ('ERROR', 'UNKNOWN') AND price IS NOT NULL GROUP BY price),
step3 AS (
  SELECT pr.*, l.n_items,
         CASE WHEN (pr.item IS NULL OR pr.item IN ('ERROR', 'UNKNOWN')) AND l.n_items = 1 THEN l.only_item
              ELSE pr.item END AS item2
  FROM priced pr LEFT JOIN lookup l ON pr.price = l.price),
step5 AS (
  SELECT *, coalesce((item2 IS NULL OR item2 IN ('ERROR', 'UNKNOWN')) AND n_items > 1, false) AS ambiguous_flag,
         coalesce(total, quantity * price) AS total2
  FROM step3),
step6 AS (
  SELECT *, coalesce(quantity, CAST(CASE WHEN price <> 0 THEN round_even(total2 / price, 0) END AS BIGINT)) AS quantity2
  FROM step5)
SELECT transaction_id,
       CASE WHEN item2 IN ('ERROR', 'UNKNOWN') THEN NULL ELSE item2 END AS item,
       quantity2 AS quantity, price AS price_per_unit, total2 AS total_spent, payment_method, location,
       transaction_date, filled_price, ambiguous_flag,
       coalesce(quantity2 IS NOT NULL AND price IS NOT NULL AND total2 IS NOT NULL
                AND round_even(total2, 2) <> round_even(quantity2 * price, 2), false) AS qty_mismatch,
       coalesce(quantity2 IS NOT NULL AND price IS NOT NULL AND total2 IS NOT NULL
                AND round_even(total2, 2) <> round_even(quantity2 * price, 2), false) AS total_mismatch
FROM step6
"""

CAFE_ITEM_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, item) AS INTEGER) AS rank, item, units, revenue FROM (
  SELECT item, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(total_spent), 0.0) AS revenue
  FROM ({CLEANED_SALES_SQL}) WHERE item IS NOT NULL GROUP BY item ORDER BY units DESC, item LIMIT 5)
"""

CAFE_AVERAGE_TICKET_SQL = f"""
SELECT count(*) AS n_transactions, avg(spend) AS avg_ticket FROM (
  SELECT transaction_id, coalesce(sum(total_spent), 0.0) AS spend
  FROM ({CLEANED_SALES_SQL}) WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
"""

CAFE_MONTHLY_REVENUE_SQL = f"""
WITH s AS (SELECT * FROM ({CLEANED_SALES_SQL}) WHERE transaction_date IS NOT NULL),
m AS (SELECT last_day(transaction_date) AS month_end, coalesce(sum(total_spent), 0.0) AS revenue, count(*) AS n_rows
      FROM s GROUP BY 1),
cal AS (SELECT last_day(CAST(g AS DATE)) AS month_end
        FROM generate_series(CAST((SELECT date_trunc('month', min(month_end)) FROM m) AS TIMESTAMP),
                             CAST((SELECT date_trunc('month', max(month_end)) FROM m) AS TIMESTAMP),
                             INTERVAL 1 MONTH) t(g))
SELECT cal.month_end, coalesce(m.revenue, 0.0) AS revenue, CAST(coalesce(m.n_rows, 0) AS BIGINT) AS n_rows
FROM cal LEFT JOIN m USING (month_end)
"""

CAFE_PAYMENT_MIX_SQL = f"""
SELECT payment_method, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEANED_SALES_SQL}) WHERE payment_method IN ('Cash', 'Card', 'Mobile Wallet') GROUP BY payment_method
"""

CAFE_LOCATION_REVENUE_SQL = f"""
SELECT location, coalesce(sum(total_spent), 0.0) AS revenue, count(*) AS n_rows
FROM ({CLEANED_SALES_SQL}) WHERE location IN ('In-store', 'Takeaway') GROUP BY location
"""

CAFE_RAW_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty, count(*) FILTER (WHERE {c} = 'ERROR') AS n_error,
       count(*) FILTER (WHERE {c} = 'UNKNOWN') AS n_unknown, count(DISTINCT {c}) AS n_distinct FROM cafe_txn_raw"""
    for c in RAW_COLUMNS
)

CAFE_RAW_CATEGORICAL_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique,
       (SELECT {c} FROM cafe_txn_raw WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM cafe_txn_raw WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq
       FROM cafe_txn_raw"""
    for c in RAW_COLUMNS
)
