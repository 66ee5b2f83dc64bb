"""Ready-made jobs over a folder of corpus tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm.bpe import bpe_encode
from finlens.llm.conversation_trie import conversation_trie, reopened
from finlens.llm.fingerprints import as_text, half_replaced, likeness, sketch
from finlens.llm.grading import fit_quality, grade_documents
from finlens.llm.line_dedup import drop_repeated_lines
from finlens.llm.main_text import extract_main_text, fit_weights
from finlens.llm.mixing import mix_sources, source_rates
from finlens.llm.near_duplicates import near_duplicates
from finlens.llm.quality_rules import apply_rules, default_rules, order_rules, sample_documents, text_measures
from finlens.llm.ranked_search import ranked_search
from finlens.llm.shingle_join import shingle_join
from finlens.llm.token_files import read_token_files, write_token_files
from finlens.llm.toxicity import fit_toxicity, toxicity_scores
from finlens.session import work_dir
from finlens.sources.tables import read_table

#: Documents whose probability of being sound text is lower are rejected.
SOUND = 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and return digests of ids and text."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe_encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, decoded_col="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def _crc32_of_ids(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in ids:
        yield batch.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as Huffman-coded token files, read them back, and return each one's place and checksum."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, path)
    checksum = F.pandas_udf(_crc32_of_ids, "long")
    return read_token_files(spark, path).select(
        "doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"), checksum("token_ids").alias("ids_crc32")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from a model that never sees the held-out quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4) == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from binary labels: 0 for poor text, 1 for sound but toxic text, 2 for sound and clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document and its probability of reaching each grade."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, label_grades(read_table(spark, data_dir, "labels")), top=2)
    return grade_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", F.col("reach")[0].alias("p_sound"), F.col("reach")[1].alias("p_clean"), (F.col("reach")[0] >= SOUND).alias("kept")
    )


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_rates(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = default_rules()
    order = order_rules(text_measures(sample_documents(docs)), rules)
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return apply_rules(text_measures(docs), rules, order).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("broken_rule").isNull()).alias("kept"), "broken_rule",
    )


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited copy's and to the next document's."""
    pairs = half_replaced(read_table(spark, data_dir, "documents"))
    sketched = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.col("sketch").alias("own"), sketch(F.col("edited")).alias("other"), F.col("next_sketch").alias("next"),
    )
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def lines_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus, exactly or nearly."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of all conversations, each reopened with the first turns of a neighbour."""
    return conversation_trie(reopened(read_table(spark, data_dir, "conversations")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document over links of four-word shingles at a similarity of 0.85."""
    return shingle_join(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def benchmark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), count=50)
