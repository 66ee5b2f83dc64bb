"""Near-duplicate documents by b-bit MinHash.

Each document's distinct word shingles give ``MINIMA`` minima. The first ones,
hashed whole in bands, propose candidates; of each minimum only the lowest
``BITS`` bits are kept, packed into 64-bit words, and counting their equal
fields estimates the similarity after correction for chance matches. What
passes the estimate is confirmed on the full shingle sets. For short texts, a
bitmap with the parity of the shingles also rules pairs out for certain.

Documents with equal shingle sets form one class before any pair is made, and
a band's classes are tested against ``HEADS`` of its classes only. Classes that
share a band but stay apart after that are tested with each other, so no link
is lost, while a group of many near copies costs a few tests per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm.components import connected_components
from finlens.llm.tables import join_small, written
from finlens.llm.text_spans import LOWER, distinct_by_row, flat_bytes, hash_runs, mix, row_groups, shingle_hashes, word_runs

#: A pair of similarity 0.8 shares a band with probability 1 - (1 - 0.8**4)**24, or 0.999997.
BANDS, ROWS, BITS = 24, 4, 2
#: Minima behind an estimate; its standard deviation at a similarity of 0.8 is 0.02.
MINIMA = 384
HEADS = 3
PARITY_BITS = 512
_FIELDS = 0x5555555555555555

_seeds = np.random.default_rng(11)
_FACTORS = _seeds.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct lower-cased word shingles as sorted hashes, and each row's first."""
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_runs(data, offsets)
    return distinct_by_row(*shingle_hashes(hash_runs(data, starts, ends), first, size))


def set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per non-empty set, from the sum of its members' hashes."""
    return mix(np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first[:-1])) if len(first) > 1 else values[:0]


def minima(values: np.ndarray, first: np.ndarray, functions: int = MINIMA) -> np.ndarray:
    """The minima of so many hash functions over each non-empty set, one row per function."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * a + b, first[:-1]) for a, b in zip(_FACTORS[:functions], _SHIFTS)])


def pack_low_bits(mins: np.ndarray) -> np.ndarray:
    """The lowest BITS bits of the scrambled minima packed into 64-bit words, one row per set.

    Unscrambled, they would depend on the lowest bits of the smallest member
    only, and small sets would agree by chance in many functions at once or in none.
    """
    low = mix(mins.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    per_word = 64 // BITS
    words = [
        np.bitwise_or.reduce(low[w : w + per_word] << (np.arange(len(low[w : w + per_word]), dtype=np.uint64) * np.uint64(BITS))[:, None])
        for w in range(0, MINIMA, per_word)
    ]
    return np.stack(words, axis=1)


def band_keys(mins: np.ndarray) -> np.ndarray:
    """One hash per band of minima, one row per set."""
    wide = mins[: BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS, -1)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], mins.shape[1], axis=1)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, r])
    return keys.T


def parity_bits(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each set has an odd number of members per hashed place, packed into 64-bit words, one row per set.

    Two sets differ in at least as many members as their bitmaps in bits.
    """
    rows = len(first) - 1
    place = np.repeat(np.arange(rows) * PARITY_BITS, np.diff(first)) + (values % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(place, minlength=rows * PARITY_BITS) & 1).astype(bool)
    return np.packbits(odd).view(np.uint64).reshape(rows, -1)


def list_column(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    n, width = rows.shape
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), flat)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            values, first = shingle_sets(batch.column("text"), size)
            counts = np.diff(first)
            some = counts > 0
            begin = np.concatenate([first[:-1][some], first[-1:]])
            key, packed, bands = np.zeros(len(counts), np.uint64), np.zeros((len(counts), MINIMA * BITS // 64), np.uint64), np.zeros((len(counts), BANDS), np.uint64)
            parity = np.zeros((len(counts), PARITY_BITS // 64), np.uint64)
            if some.any():
                mins = minima(values, begin)
                key[some], packed[some], bands[some], parity[some] = set_keys(values, begin), pack_low_bits(mins), band_keys(mins), parity_bits(values, begin)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), pa.array(key.view(np.int64)), list_column(packed), list_column(bands), list_column(parity)],
                names=["id", "n", "node", "packed", "bands", "parity"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            values, first = shingle_sets(batch.column("text"), size)
            some = np.diff(first) > 0
            begin = np.concatenate([first[:-1][some], first[-1:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_keys(values, begin).view(np.int64)), pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))],
                names=["node", "shingles"],
            )

    return run


def most_unequal_fields(percent: int) -> int:
    """Packed fields that may differ in a pair of this similarity, five standard deviations above the mean."""
    equal = percent / 100 + (1 - percent / 100) / 2**BITS
    return int(MINIMA * (1 - equal) + 5 * (MINIMA * equal * (1 - equal)) ** 0.5)


def unequal_fields(a: Column, b: Column) -> Column:
    """How many packed fields of two signatures differ, by bit counts."""
    total = F.lit(0)
    for w in range(MINIMA * BITS // 64):
        x = a[w].bitwiseXOR(b[w])
        total = total + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_FIELDS)))
    return total


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for fields that are equal by chance."""
    chance = 1 / 2**BITS
    return F.greatest(F.lit(0.0), (1 - unequal_fields(a, b) / MINIMA - chance) / (1 - chance))


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether two classes can be similar enough by their estimate and their parity bitmaps."""
    a, b = F.col(f"{x}.parity"), F.col(f"{y}.parity")
    different = sum((F.bit_count(a[w].bitwiseXOR(b[w])) for w in range(PARITY_BITS // 64)), F.lit(0))
    close = unequal_fields(F.col(f"{x}.packed"), F.col(f"{y}.packed")) <= most_unequal_fields(percent)
    return (different * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)) & close


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left, right = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    # Sets whose sizes alone rule the pair out are not compared.
    fits = F.least(F.size("sa"), F.size("sb")) * 100 >= F.greatest(F.size("sa"), F.size("sb")) * percent
    return (
        pairs.join(left, "a").join(right, "b").where(fits)
        .where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether the id is
    that smallest one). Words are split at ASCII white space and A-Z is
    lower-cased. A text with fewer words than a shingle counts as one
    shingle; null and empty texts have none and are linked with nothing. Rows
    without an id are linked with nothing either: their ``component_id`` is
    null and they are kept. Rows that repeat an id and its text share one
    verdict. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = written(
        texts.mapInArrow(_signatures(shingle_words), f"id {id_type}, n long, node long, packed array<long>, bands array<long>, parity array<long>"), "signatures"
    )
    linkable = (F.col("n") > 0) & F.col("id").isNotNull()
    classes = rows.where(linkable).dropDuplicates(["node"])
    banded = classes.select("id", "node", "n", "packed", "parity", F.explode("bands").alias("band"))
    drawn = [F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(HEADS)]
    heads = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.array_distinct(F.array(*drawn)).alias("heads")).where("low != high").select("band", "heads")
    members = written(banded.join(heads, "band"), "bands")
    mates = members.select("id").distinct()
    sets = written(
        join_small(texts, mates, "id", "left_semi").mapInArrow(_sets(shingle_words), "node long, shingles array<long>").dropDuplicates(["node"]), "sets"
    )
    x, y = members.select(F.explode("heads").alias("head"), "node", "n", "packed", "parity").where("node != head").dropDuplicates(["head", "node"]).alias("x"), members.dropDuplicates(["node"]).alias("y")
    first_pairs = x.join(y, (F.col("x.head") == F.col("y.node")) & _may_match("x", "y", percent)).select(F.col("x.head").alias("a"), F.col("x.node").alias("b"))
    links = written(confirmed(first_pairs, sets, percent), "links")
    roots = connected_components(links)

    placed = members.join(roots, "node", "left").select("band", "node", "n", "packed", "parity", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
    apart = written(placed.join(mixed, "band", "left_semi"), "apart")
    x, y = apart.alias("x"), apart.alias("y")
    more_pairs = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.root") < F.col("y.root")) & _may_match("x", "y", percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    more = written(confirmed(more_pairs, sets, percent), "links")
    roots = connected_components(links.union(more))

    groups = rows.where(linkable).groupBy("node").agg(F.min("id").alias("id")).join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("id").alias("component"))
    named = groups.join(smallest, "root").select("node", "component")
    out = rows.select("id", "n", F.when(linkable, F.col("node")).alias("node")).join(named, "node", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
