"""Exact Jaccard join of documents' shingle sets by signature trees.

A document's signature is a bitmap that has a bit set for the hash of each of
its shingles. The documents of one bucket form a tree: its leaves are documents,
and a node holds the OR of the bitmaps below it, the range of their sizes and
the components that they belong to. Two nodes are descended together, and the
pair is dropped as soon as no two documents below them can share enough
shingles, or all of them are linked already. Pairs of leaves that remain are
compared on their full shingle sets.

Buckets come from bands of MinHash values: a pair of similarity 0.85 shares one
with a probability of 0.99999998. Before the trees are built, every document of
a bucket is compared with two of them, which links a large group of near copies
at a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm.components import connected_components
from finlens.llm.near_duplicates import confirmed, list_column, minima, set_keys, shingle_sets
from finlens.llm.tables import in_map, map_of, written
from finlens.llm.text_spans import mix, row_groups

BANDS, ROWS = 30, 5
DRAWS = 5
WORDS = 16  # 64-bit words of a bitmap
_BITS = [f"b{k}" for k in range(WORDS)]


def bitmaps(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which hashed places the members of each set take, packed into 64-bit words, one row per set."""
    rows, places = len(first) - 1, 64 * WORDS
    out = np.zeros(rows * places, dtype=bool)
    out[np.repeat(np.arange(rows) * places, np.diff(first)) + (values % np.uint64(places)).astype(np.int64)] = True
    return np.packbits(out).view(np.uint64).reshape(rows, -1)


def _bands(mins: np.ndarray) -> np.ndarray:
    wide = mins.astype(np.uint64).reshape(BANDS, ROWS, -1)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], mins.shape[1], axis=1)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, r])
    return keys.T


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            values, first = shingle_sets(batch.column("text"), size)
            counts = np.diff(first)
            some = counts > 0
            begin = np.concatenate([first[:-1][some], first[-1:]])
            key, bits, bands = np.zeros(len(counts), np.uint64), np.zeros((len(counts), WORDS), np.uint64), np.zeros((len(counts), BANDS), np.uint64)
            if some.any():
                key[some], bits[some], bands[some] = set_keys(values, begin), bitmaps(values, begin), _bands(minima(values, begin, BANDS * ROWS))
            spare = counts - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            columns = [batch.column("id"), pa.array(counts), pa.array(spare), pa.array(key.view(np.int64)), list_column(bands), *map(pa.array, bits.view(np.int64).T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "spare", "node", "bands", *_BITS])

    return run


def _wanted_sets(size: int, wanted):
    """(node, shingles) of the documents whose set has its bit in the map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            values, first = shingle_sets(batch.column("text"), size)
            some = np.diff(first) > 0
            begin = np.concatenate([first[:-1][some], first[-1:]])
            keys = set_keys(values, begin)
            sets = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), sets], names=["node", "shingles"]).filter(pa.array(in_map(wanted.value, keys)))

    return run


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether any two sets below two nodes can share enough shingles.

    Shared shingles fall on places that both bitmaps have, and a set has at
    most ``spare`` more shingles than places.
    """
    a, b = (lambda c: F.col(f"{x}.{c}")), (lambda c: F.col(f"{y}.{c}"))
    common = sum((F.bit_count(a(c).bitwiseAND(b(c))) for c in _BITS), F.lit(0))
    most = F.least(a("largest"), b("largest"), common + F.least(a("spare"), b("spare")))
    least = F.greatest((a("smallest") + b("smallest")) * percent / (100 + percent), F.greatest(a("smallest"), b("smallest")) * percent / 100)
    return most >= F.ceil(least - 1e-9)


def _nodes(leaves: DataFrame, level: Column, parent: Column) -> DataFrame:
    """Nodes of one level with the OR of the bitmaps below them."""
    return leaves.groupBy(level.alias("key"), parent.alias("parent")).agg(
        F.min("smallest").alias("smallest"), F.max("largest").alias("largest"), F.max("spare").alias("spare"),
        F.min("low_root").alias("low_root"), F.max("high_root").alias("high_root"), F.count("*").alias("members"), *[F.bit_or(c).alias(c) for c in _BITS],
    )


def tree_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of a bucket that are not linked yet and may be similar enough.

    ``placed`` has band, bands (all of the member's), node, n, its bitmap and ``spare`` (n less the places
    taken), group (a hash that similar members tend to share) and root, the
    component. A bucket's nodes are its size classes, below them groups, below
    these its members.
    """
    leaves = placed.withColumns({"smallest": F.col("n"), "largest": F.col("n"), "low_root": F.col("root"), "high_root": F.col("root")})
    size_class = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    upper, lower = F.xxhash64("band", size_class), F.xxhash64("band", size_class, "group")
    levels = [_nodes(leaves, upper, F.col("band")), _nodes(leaves, lower, upper), leaves.select(F.col("node").alias("key"), lower.alias("parent"), "smallest", "largest", "spare", "low_root", "high_root", F.lit(1).cast("long").alias("members"), "band", "bands", *_BITS)]
    pairs = leaves.select(F.col("band").alias("a"), F.col("band").alias("b")).distinct()
    for k, nodes in enumerate(levels):
        x, y = nodes.alias("x"), nodes.alias("y")
        linked = (F.col("x.low_root") == F.col("y.high_root")) & (F.col("x.high_root") == F.col("y.low_root"))
        # Below a node paired with itself every pair is made once.
        once = (F.col("a") != F.col("b")) | ((F.col("x.key") < F.col("y.key")) if k == 2 else (F.col("x.key") <= F.col("y.key")))
        # Members that share several buckets meet in the first of them.
        here = F.col("x.band") == F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) if k == 2 else F.lit(True)
        met = pairs.join(x, F.col("a") == F.col("x.parent")).join(y, (F.col("b") == F.col("y.parent")) & once & ~linked & _may_link("x", "y", percent) & here)
        # The next level opens a first, so a is the smaller node: a large one is not laid out for each small partner.
        one, other = F.struct("x.members", "x.key"), F.struct("y.members", "y.key")
        pairs = written(met.select(F.least(one, other)["key"].alias("a"), F.greatest(one, other)["key"].alias("b")), "node_pairs")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def shingle_join(docs: DataFrame, shingle_words: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links. Words are split at
    ASCII white space and A-Z is lower-cased; a text with fewer words than a
    shingle is one shingle. Null, empty and wordless texts have no shingles and
    no links, rows without an id have no component. Rows that repeat an id and
    its text share one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = written(texts.mapInArrow(_signatures(shingle_words), f"id {id_type}, n long, spare long, node long, bands array<long>, " + ", ".join(f"{c} long" for c in _BITS)), "signatures")
    linkable = (F.col("n") > 0) & F.col("id").isNotNull()
    # Documents with equal sets are one member.
    classes = rows.where(linkable).dropDuplicates(["node"])
    keys = classes.select("node", F.posexplode("bands").alias("at", "band"), F.col("bands").alias("all")).select("node", "band", F.get("all", (F.col("at") + 1) % BANDS).alias("group"))
    # A large group meets in many buckets; drawn anew in some of them, its first partners come from all over it.
    turn = F.xxhash64("node", F.pmod("band", F.lit(DRAWS)))
    heads = keys.groupBy("band").agg(F.min_by("node", turn).alias("low"), F.max_by("node", turn).alias("high")).where("low != high")
    members = written(keys.join(heads, "band"), "members")
    mates = written(classes.join(members.select("node").distinct(), "node"), "mates")
    wanted = docs.sparkSession.sparkContext.broadcast(map_of(mates.select("node")))
    sets = written(texts.mapInArrow(_wanted_sets(shingle_words, wanted), "node long, shingles array<long>").dropDuplicates(["node"]), "sets")

    ends = members.select("node", F.explode(F.array("low", "high")).alias("head")).where("node != head").distinct()
    leaves = mates.drop("bands").withColumns({"smallest": F.col("n"), "largest": F.col("n")})
    x, y = leaves.alias("x"), leaves.alias("y")
    near = ends.join(x, F.col("head") == F.col("x.node")).join(y, (ends["node"] == F.col("y.node")) & _may_link("x", "y", percent))
    links = written(confirmed(near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent), "links")
    roots = connected_components(links)

    placed = members.join(roots, "node", "left").select("band", "group", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
    apart = written(placed.join(mixed, "band", "left_semi").join(mates.drop("id"), "node"), "apart")
    more = written(confirmed(tree_pairs(apart, percent), sets, percent), "links")
    roots = connected_components(links.union(more))

    groups = rows.where(linkable).groupBy("node").agg(F.min("id").alias("id")).join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    named = groups.join(groups.groupBy("root").agg(F.min("id").alias("component")), "root").select("node", "component")
    out = rows.select("id", "n", F.when(linkable, F.col("node")).alias("node")).join(named, "node", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
