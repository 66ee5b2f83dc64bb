"""Token ids of a corpus as Huffman-coded files in document order.

A folder of token files holds two Parquet tables. ``codebook`` has the code
length of every id that occurs, from which the canonical code follows.
``blocks`` has runs of consecutive documents: their ids, how many token ids
each has, the coded bits, and the bit offset of every 256th token id, so that
any block can be decoded alone and in parallel.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.llm.bpe import shared_file
from finlens.llm.huffman import STEP, HuffmanCode, code_lengths
from finlens.llm.pieces import PieceCache, _spread, piece_runs, row_ids
from finlens.llm.tables import written
from finlens.llm.text_spans import LOWER, flat_bytes, row_groups

#: A block closes once it holds this many token ids.
BLOCK_IDS = 1 << 19
#: Documents are ordered in parts of at most about this many token ids each.
PART_IDS = 1 << 28


class WordTokenizer:
    """Ids of whole texts from a lower-casing word-level BPE file of the ``tokenizers`` library.

    The library encodes each distinct piece once; such tokenizers drop white
    space, so many pieces are passed as one line.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes], line: int = 2000) -> tuple[np.ndarray, np.ndarray]:
        words = [p.decode() for p in pieces]
        lines = [words[i : i + line] for i in range(0, len(words), line)]
        ids, counts = [], []
        for own, coded in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            begins = np.cumsum([0] + [len(w) + 1 for w in own])
            at = np.fromiter((o[0] for o in coded.offsets), np.int64, len(coded.ids))
            ids.append(np.array(coded.ids, np.int64))
            counts.append(np.diff(np.searchsorted(at, begins)))
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's first (with the total last)."""
        data, offsets = flat_bytes(texts)
        if b"<|" not in data.tobytes():  # special tokens are found by exact case
            data = LOWER[data]
        starts, ends = piece_runs(data, offsets, with_space=False)
        ids, counts = self.cache.lookup(data, starts, ends)
        return ids, row_ids(ids, counts, starts, offsets)


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _binary(data: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _tokenized(name: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(SparkFiles.get(name))
        for batch in row_groups(batches):
            ids, first = words.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            wide = ids.astype("<u2") if ids.max() < 1 << 16 else ids
            width = np.full(batch.num_rows, wide.itemsize, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(width), _binary(wide.view(np.uint8), first * wide.itemsize)], names=["id", "width", "ids"])

    return run


def _flat_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a tokenized batch and each row's first."""
    column = batch.column("ids").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    width = batch.column("width").to_numpy()
    ends = ends - ends[0]
    if (width == width[0]).all():
        return data.view(f"<u{width[0]}").astype(np.int64), ends // width[0]
    parts = [data[a:b].view(f"<u{w}").astype(np.int64) for a, b, w in zip(ends, ends[1:], width)]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(list(map(len, parts)))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            found = np.bincount(_flat_ids(batch.slice(k, 1000))[0], minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])


def _coded(lengths: np.ndarray, bounds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                ids, first = _flat_ids(batch)
                data, row_byte, own = code.encode(ids, first)
                counts = np.diff(first)
                stops = (counts + STEP - 1) // STEP
                at = _spread(np.zeros(len(counts), np.int64), stops) * STEP + np.repeat(first[:-1], stops)
                steps = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(stops)]).astype(np.int32)), pa.array(own[at]))
                doc = batch.column("id")
                part = np.searchsorted(bounds, doc.fill_null(np.iinfo(np.int64).min).to_numpy(), "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([doc, pa.array(part), pa.array(counts), steps, _binary(data, row_byte)], names=["id", "part", "n", "steps", "bits"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted rows into blocks; ``before`` counts the part's token ids ahead of a block."""
    rows: list[dict] = []
    part, held, before = None, 0, 0

    def close() -> pa.RecordBatch:
        sizes = np.cumsum([0] + [len(r["bits"]) for r in rows])[:-1] * 8
        steps = np.concatenate([np.array(r["steps"], np.int64) + s for r, s in zip(rows, sizes)])
        block = {"part": part, "before": before, "n": held, "ids": [r["id"] for r in rows], "counts": [r["n"] for r in rows], "steps": steps.tolist(), "bits": b"".join(r["bits"] for r in rows)}
        return pa.RecordBatch.from_pylist([block], schema=_BLOCK)

    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            for row in batch.slice(k, 500).to_pylist():
                if rows and (row["part"] != part or held >= BLOCK_IDS):
                    yield close()
                    before, rows, held = (before + held if row["part"] == part else 0), [], 0
                part = row["part"]
                rows.append(row)
                held += row["n"]
    if rows:
        yield close()


_BLOCK = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("steps", pa.list_(pa.int64())), ("bits", pa.binary())])
_BLOCK_DDL = "part int, before long, n long, ids array<long>, counts array<long>, steps array<long>, bits binary"


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in ascending ``id_col`` order.

    Null and empty texts hold the end id alone. Rows without an id come
    first, rows that repeat an id stand side by side. Other columns are
    ignored. The code comes from the counts of all ids.
    """
    spark = docs.sparkSession
    name = shared_file(docs, tokenizer_file)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tokens = written(rows.mapInArrow(_tokenized(name, end_id), "id long, width int, ids binary"), "tokens")
    # One row per id of the vocabulary at most.
    counts = tokens.select("width", "ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(max([end_id, *(r.token for r in counts)]) + 1, np.int64)
    for r in counts:
        table[r.token] = r.n
    lengths = code_lengths(table)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "token long, length int").coalesce(1).write.parquet(f"{path}/codebook")
    parts = max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), int(table.sum()) // PART_IDS)
    bounds = tokens.select(F.percentile_approx("id", [k / parts for k in range(1, parts)], 10 * parts)).first()[0]
    (
        tokens.mapInArrow(_coded(lengths, np.unique(np.array(bounds or [], np.int64))), "id long, part int, n long, steps array<long>, bits binary")
        .repartition("part").sortWithinPartitions("part", "id").mapInArrow(_blocks, _BLOCK_DDL)
        .write.option("compression", "none").parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode token files to one row per document: its id, ``start`` (token ids of all documents before it) and ``token_ids``."""
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max([0, *(r.token for r in book)]) + 1, np.int64)
    for r in book:
        lengths[r.token] = r.length
    blocks = spark.read.schema(_BLOCK_DDL).parquet(f"{path}/blocks")
    # One row per part.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    placed = blocks.join(F.broadcast(totals), "part").withColumn("before", F.col("before") + F.col("ahead")).select("before", "ids", "counts", "steps", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                ids, counts, steps = (batch.column(c)[k].values for c in ("ids", "counts", "steps"))
                counts = counts.to_numpy()
                stops = (counts + STEP - 1) // STEP
                size = np.full(int(stops.sum()), STEP)
                size[np.cumsum(stops) - 1] = counts - (stops - 1) * STEP
                found = code.decode(np.frombuffer(batch.column("bits")[k].as_buffer(), np.uint8), steps.to_numpy(), size)
                first = np.concatenate([[0], np.cumsum(counts)])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found))
                yield pa.RecordBatch.from_arrays([ids, pa.array(first[:-1] + batch.column("before")[k].as_py()), lists], names=[id_col, "start", "token_ids"])

    return placed.mapInArrow(run, f"`{id_col}` long, start long, token_ids array<int>")
