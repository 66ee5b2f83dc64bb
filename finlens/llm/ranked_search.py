"""Ranked lexical search with K2-treaps.

Documents and query terms span a grid whose cells hold a term's impact on a
document's score. A block of documents is kept as a compressed quadtree over
that grid: every non-empty cell has the largest impact below it. For a query,
the rows of its terms are descended together over ranges of documents. The sum
of their cells bounds every score in the range, so the best ranges are opened
first and the rest are dropped once enough documents score higher.

Only postings of query terms are indexed; all counts cover all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.tables import written
from finlens.llm.text_spans import LOWER, distinct_by_row, flat_bytes, hash_runs, row_groups, word_runs
from finlens.session import ship_package

#: Bytes that stand between terms: ASCII characters other than letters and digits.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Queries searched in one pass over the documents.
QUERIES = 5_000
#: Documents of one quadtree, and ranges opened at once.
BLOCK, OPENED = 1 << 14, 256


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and each text's first (with the total last)."""
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_runs(data, offsets, GAP)
    return hash_runs(data, starts, ends), first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_groups(batches):
        values, first = distinct_by_row(*_terms(batch.column("text")))
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "terms"])


def _postings(wanted):
    """Each document's number of terms, and how often it has each wanted one (by its place among them)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        for batch in row_groups(batches):
            words, first = _terms(batch.column("text"))
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = np.flatnonzero(known[at] == words)
            doc = np.searchsorted(first, hit, "right") - 1
            pairs, times = np.unique(doc * len(known) + at[hit], return_counts=True)
            begin = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(begin, pa.array(v.astype(np.int32))) for v in (pairs % len(known), times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), *lists], names=["id", "n", "terms", "times"])

    return run


def _spaced_bits(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a zero between any two."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """Compressed quadtree over (term, document) cells; cell 0 stands for all empty ones."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.height = max(1, int(max(terms.max(initial=0), docs.max(initial=0))).bit_length())
        codes = (_spaced_bits(terms) << np.uint64(1)) | _spaced_bits(docs)
        order = np.argsort(codes)
        codes, impacts = codes[order], impacts[order]
        most, children, base = [np.zeros(1, np.int64), impacts], [np.zeros((1 + len(codes), 4), np.int32)], 1
        for _ in range(self.height):
            begins = np.flatnonzero(np.diff(codes >> np.uint64(2), prepend=~codes[:1]) != 0)
            parent = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(codes))))
            below = np.zeros((len(begins), 4), np.int32)
            below[parent, (codes & np.uint64(3)).astype(np.int64)] = base + np.arange(len(codes))
            base += len(codes)
            codes, impacts = codes[begins] >> np.uint64(2), np.maximum.reduceat(impacts, begins)
            children.append(below)
            most.append(impacts)
        self.most, self.children = np.concatenate(most), np.concatenate(children)

    def best(self, terms: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose impacts over ``terms`` sum to at least ``least``, as far as they can be among the ``count`` highest; ties stay in."""
        level, doc = np.array([self.height]), np.array([0])
        cells = np.full((1, len(terms)), len(self.most) - 1)
        bound = self.most[cells].sum(axis=1)
        found_docs, found_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            open_ = bound >= least
            level, doc, cells, bound = level[open_], doc[open_], cells[open_], bound[open_]
            if not len(bound):
                return found_docs, found_scores
            taken = np.ones(len(bound), dtype=bool)
            if len(bound) > OPENED:
                taken[:] = False
                taken[np.argpartition(bound, -OPENED)[-OPENED:]] = True
            down = level[taken] - 1
            row = 2 * ((terms[None, :] >> down[:, None]) & 1)
            below = [self.children[cells[taken], row + side] for side in (0, 1)]
            new_cells, new_level = np.concatenate(below), np.tile(down, 2)
            new_doc, new_bound = np.concatenate([2 * doc[taken], 2 * doc[taken] + 1]), self.most[new_cells].sum(axis=1)
            done = (new_level == 0) & (new_bound >= least)
            if done.any():
                found_docs, found_scores = np.concatenate([found_docs, new_doc[done]]), np.concatenate([found_scores, new_bound[done]])
                if len(found_scores) >= count:
                    least = max(least, int(np.partition(found_scores, -count)[-count]))
                    kept = found_scores >= least
                    found_docs, found_scores = found_docs[kept], found_scores[kept]
            rest = new_level > 0
            level, doc = np.concatenate([level[~taken], new_level[rest]]), np.concatenate([doc[~taken], new_doc[rest]])
            cells, bound = np.concatenate([cells[~taken], new_cells[rest]]), np.concatenate([bound[~taken], new_bound[rest]])


def _search(shared, count: int):
    """The best documents of this task for every query."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(k, BLOCK))
                rows += held[-1].num_rows
                if rows >= BLOCK:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for block in blocks(batches):
            ids, n = block.column("id").to_numpy(), block.column("n").to_numpy()
            lists = block.column("terms").combine_chunks()
            terms, times = (block.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            if not len(terms):
                continue
            doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            length = 50 + 50 * n * n_docs // n_terms
            treap = Treap(terms, doc, weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[doc])))
            for q, rows in enumerate(queries):
                held_ids, held_scores = best[q]
                least = int(held_scores[-1]) if len(held_scores) == count else 1
                docs, scores = treap.best(rows, count, max(1, least))
                if len(docs):
                    all_ids, all_scores = np.concatenate([held_ids, ids[docs]]), np.concatenate([held_scores, scores])
                    order = np.lexsort((all_ids, -all_scores))[:count]
                    best[q] = (all_ids[order], all_scores[order])
        sizes = [len(x) for x, _ in best]
        if sum(sizes):
            columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([b[k] for b in best]) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return run


def _top(found: DataFrame, count: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def ranked_search(docs: DataFrame, queries: DataFrame, count: int = 50, query_id: str = "item_id") -> DataFrame:
    """The ``count`` documents that score highest for each query: (query_id, rank, doc_id, score), equal scores by ascending doc_id.

    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. A rare term weighs more, and repeats and long documents count
    less (a BM25 score in whole numbers). Documents that share no term are not
    returned. Null texts have no terms, rows without an id are left out, and
    queries that repeat an id count as one with all their terms. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    asked = queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).alias("id"), "text")
    id_type = asked.schema["id"].dataType.simpleString()
    asked = written(asked.mapInArrow(_query_terms, f"id {id_type}, terms array<long>"), "queries")
    passes = -(-asked.count() // QUERIES)
    out = spark.createDataFrame([], f"query long, rank int, doc_id long, score long, `{query_id}` {id_type}")
    for k in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).collect()
        hashed = [np.array(r.terms, np.int64).view(np.uint64) for r in rows]
        known = np.unique(np.concatenate([*hashed, np.empty(0, np.uint64)]))
        if not len(known):
            continue
        schema = "id long, n long, terms array<int>, times array<int>"
        postings = written(texts.mapInArrow(_postings(spark.sparkContext.broadcast(known)), schema), "postings")
        n_docs, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_terms:
            continue
        # One row per query term.
        frequency = np.zeros(len(known), np.int64)
        for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)
        shared = spark.sparkContext.broadcast(([np.searchsorted(known, h) for h in hashed], weights, n_docs, n_terms))
        found = postings.mapInArrow(_search(shared, count), "query long, doc_id long, score long")
        # Tasks are merged in two steps, so that no query gathers the finds of all tasks in one place.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
        best = _top(_top(found.withColumn("part", part), count, "query", "part").drop("rank"), count, "query").select("query", "rank", "doc_id", "score")
        names = spark.createDataFrame([(i, r.id) for i, r in enumerate(rows)], f"query long, `{query_id}` {id_type}")
        out = out.unionByName(best.join(names, "query"))
    return out.select(query_id, "rank", "doc_id", "score")
