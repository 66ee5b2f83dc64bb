"""From raw documents to token ids for training.

``STAGES`` lists the steps in order. Each takes the documents that the one
before it kept and returns the same columns, except that the last one adds the
token ids. ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm.bpe import bpe_encode
from finlens.llm.expressions import WORD
from finlens.llm.grading import fit_quality, grade_documents
from finlens.llm.line_dedup import drop_repeated_lines
from finlens.llm.mixing import mix_sources, source_rates
from finlens.llm.near_duplicates import near_duplicates
from finlens.llm.queries import SOUND, label_grades
from finlens.llm.tables import join_small, written
from finlens.sources.tables import read_table


def keep_sound_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of graded quality finds unsound."""
    model = fit_quality(docs, label_grades(read_table(spark, data_dir, "labels")), top=2)
    return grade_documents(docs, model).where(F.col("reach")[0] >= SOUND).select(*docs.columns)


def keep_lines_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that have no word left; ``n_chars`` follows the shorter text."""
    shorter = drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    return shorter.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and one row of each id."""
    copies = near_duplicates(docs, shingle_words=5, percent=80).where("not kept").select("doc_id").distinct()
    kept = join_small(docs, copies, "doc_id", "left_anti")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that a source's share follows the square root of its size, in random order."""
    return mix_sources(docs, source_rates(docs)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text; the vocabulary comes from the folder that TOKENIZER_DIR names."""
    return bpe_encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("sound text", keep_sound_text),
    ("lines once", keep_lines_once),
    ("one of each group", keep_one_of_each_group),
    ("balanced sources", balance_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
