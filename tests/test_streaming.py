import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import assert_frames_match

from finlens.plans import cafe as C
from finlens.plans import layoffs as L
from finlens.plans import markets as M
from finlens.plans import statements as S
from finlens.streaming import jobs as J


def _land(table: pd.DataFrame, folder: str, parts: int, name: str, order=None):
    """Write ``table`` as ``parts`` files in arrival order, plus one replayed file."""
    os.makedirs(folder, exist_ok=True)
    t = table.sort_values(order, kind="mergesort") if order else table
    chunks = [t.iloc[i * len(t) // parts:(i + 1) * len(t) // parts] for i in range(parts)]
    for i, c in enumerate(chunks):
        pq.write_table(pa.Table.from_pandas(c, preserve_index=False), f"{folder}/{name}-{i:03d}.parquet")
    return chunks


def test_bars_stream_equals_batch_merge_and_resumes(spark, sf001):
    base = tempfile.mkdtemp(prefix="bars-stream-")
    raw = pd.read_parquet(f"{sf001}/daily_bars.parquet", dtype_backend="numpy_nullable")
    first, second = raw.iloc[: len(raw) // 2], raw.iloc[len(raw) // 2:]
    src = f"{base}/landing"
    _land(first, src, 3, "a", order="loaded_at")
    J.bars_stream(spark, src, f"{base}/table", f"{base}/ckpt")
    # A restart picks up only new files, including a replay of old rows.
    _land(pd.concat([second, first.iloc[:100]]), src, 2, "b", order="loaded_at")
    out = J.bars_stream(spark, src, f"{base}/table", f"{base}/ckpt")
    assert_frames_match(out, M.bars_restatement_merge(spark, sf001).toPandas())


def test_cafe_stream_counts_each_transaction_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="cafe-stream-")
    raw = pd.read_parquet(f"{sf001}/cafe_txn_raw.parquet", dtype_backend="numpy_nullable")
    src = f"{base}/landing"
    _land(pd.concat([raw, raw.iloc[:500]]), src, 4, "a")
    got = J.cafe_revenue_stream(spark, src, f"{base}/table", f"{base}/ckpt").toPandas()
    sales = raw.drop_duplicates("transaction_id").copy()

    def num(s):
        return pd.to_numeric(s.str.strip(), errors="coerce")

    q = num(sales.quantity)
    q = q.where(q == q.round())
    total = num(sales.total_spent).fillna(q * num(sales.price_per_unit))
    day = pd.to_datetime(sales.transaction_date, format="%Y-%m-%d", errors="coerce").dt.date
    loc = sales.location.where(~sales.location.isin(["", "ERROR", "UNKNOWN"]))
    frame = pd.DataFrame({"sale_date": day, "location": loc, "total": total}).dropna(subset=["sale_date"])
    expected = frame.groupby(["sale_date", "location"], dropna=False).agg(
        revenue=("total", lambda s: s.sum()), n_transactions=("total", "size")
    ).reset_index()
    assert_frames_match(got_df(spark, got), expected, rel=1e-9, abs_=1e-6)


def got_df(spark, pdf):
    return spark.createDataFrame(pdf, schema=J.CAFE_REVENUE_SCHEMA)


def test_layoffs_stream_equals_batch_cleaning(spark, sf001):
    base = tempfile.mkdtemp(prefix="layoffs-stream-")
    raw = pd.read_parquet(f"{sf001}/layoff_reports.parquet", dtype_backend="numpy_nullable")
    src = f"{base}/landing"
    _land(raw, src, 3, "a", order="date_added")
    J.layoffs_stream(spark, src, f"{base}/table", f"{base}/ckpt")
    _land(raw.iloc[:50], src, 1, "b")
    out = J.layoffs_stream(spark, src, f"{base}/table", f"{base}/ckpt")
    assert_frames_match(out, L.layoffs_cleaning(spark, sf001).toPandas())


def test_statement_stream_scores_each_document_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="stmt-stream-")
    raw = pd.read_parquet(f"{sf001}/policy_texts.parquet", dtype_backend="numpy_nullable")
    src = f"{base}/landing"
    _land(pd.concat([raw, raw.iloc[:5]]), src, 3, "a")
    terms = spark.read.parquet(f"{sf001}/stance_terms.parquet")
    val = spark.read.parquet(f"{sf001}/valence_words.parquet")
    out = J.statements_stream(spark, src, terms, val, f"{base}/table", f"{base}/ckpt")
    batch = S.scored_statements(spark, sf001).select(*J.SIGNALS_SCHEMA.names)
    assert_frames_match(out, batch.toPandas())
