"""The trie of conversations that begin alike.

Whole conversations are collapsed first: identical ones become one sequence
with a weight, the smallest conversation id and a digest of all ids that end
there. Sequences that only begin others are found by an anti-join, which leaves
the leaves, and summing the weighted sequences over their prefixes gives every
node of the trie.

A node belongs to the sequence with the smallest id that runs through it, so
each sequence owns the last part of its path and nothing else. That makes sums
over distinct nodes of a subtree plain sums over sequences.

Prefixes are known by two 64-bit hashes; texts never leave the first step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.tables import written
from finlens.llm.text_spans import mix

_NODE = ["a", "b"]


def turn_sequences(turns: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` with its ``turns`` in order: hashes ``x`` and ``y`` of role and text, and the text's ``bytes``.

    Null turn numbers come first, rows that share a number are ordered by
    their hashes. A null role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"), F.octet_length(text).alias("bytes"))
    return turns.groupBy(*keys).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every prefix and the bytes up to its end, beginning with the empty prefix."""
    for batch in batches:
        for k in range(0, batch.num_rows, 4096):
            rows = batch.slice(k, 4096)
            flat, sizes = rows.column("turns").flatten(), rows.column("turns").value_lengths().to_numpy()
            first = np.concatenate([[0], np.cumsum(sizes)]) + np.arange(len(sizes) + 1)
            own = np.ones(first[-1], dtype=bool)
            own[first[:-1]] = False
            depth = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
            lists = []
            for name, seed in (("x", 1), ("y", 2), ("bytes", 0)):
                values = np.zeros(first[-1], np.uint64)
                values[own] = flat.field(name).to_numpy().astype(np.int64).view(np.uint64)
                if seed:  # every place has a factor of its own, so that the order of turns counts
                    values *= mix(depth.astype(np.uint64) * np.uint64(2) + np.uint64(seed << 40)) | np.uint64(1)
                sums = np.cumsum(values)
                sums -= np.repeat(sums[first[:-1]], np.diff(first))
                sums = mix(sums + depth.astype(np.uint64)) if seed else sums
                lists.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sums.view(np.int64))))
            yield pa.RecordBatch.from_arrays([rows.column("conv_id"), *lists], names=["conv_id", "a", "b", "upto"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal (a, b); rows are sorted, and ids are never held together."""
    last, digest = None, None
    out = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(a)]):
            if begin == end:
                continue
            text = ",".join(map(str, ids[begin:end].tolist()))
            if (a[begin], b[begin]) == last:
                digest.update(b"," + text.encode())
            else:
                if last is not None:
                    done.append((*last, digest.hexdigest()))
                last, digest = (a[begin], b[begin]), hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_pylist([{"a": int(x), "b": int(y), "ends_sha256": z} for x, y, z in done], schema=out)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"a": int(last[0]), "b": int(last[1]), "ends_sha256": digest.hexdigest()}], schema=out)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns as in ``turn_sequences``; each id once).

    A node is a distinct sequence of first turns; the root is the empty one.
    Returns per node: ``conv_id`` (smallest id of its members, the conversations
    that begin with it), ``depth``, ``parent_conv_id`` (the parent's; null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes of its subtree, itself included), ``saved_tokens`` (bytes of text that
    its subtree stores once instead of once per member) and ``ends_sha256``
    (digest of the ascending ids of the members that end there). Without
    conversations there is no node.
    """
    prefixes = written(conversations.select("conv_id", "turns").mapInArrow(_prefixes, "conv_id long, a array<long>, b array<long>, upto array<long>"), "prefixes")
    ended = prefixes.select(F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b"), "conv_id")
    ends = ended.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_digests, "a long, b long, ends_sha256 string")
    whole = prefixes.groupBy(F.element_at("a", -1).alias("end_a"), F.element_at("b", -1).alias("end_b")).agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first(F.struct("a", "b", "upto")).alias("path")
    )
    sequences = written(whole.select("end_a", "end_b", "weight", "conv_id", (F.size("path.a") - 1).alias("size"), "path.*"), "sequences")

    places = sequences.select("conv_id", "size", F.posexplode(F.arrays_zip("a", "b")).alias("depth", "node")).select("conv_id", "size", "depth", "node.*")
    tops = written(places.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("size").alias("longest")), "nodes")
    begun = tops.where("longest > depth").select(F.col("a").alias("end_a"), F.col("b").alias("end_b"))
    leaves = sequences.join(begun, ["end_a", "end_b"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Where the part of its path that a sequence owns begins, and whose node lies above.
    owned = tops.groupBy("conv_id").agg(F.min("depth").alias("own"))
    placed = written(sequences.drop("end_a", "end_b").join(leaves, "conv_id", "left").join(owned, "conv_id", "left"), "placed")
    up = placed.where("own > 0").select(F.col("conv_id").alias("below"), F.get("a", F.col("own") - 1).alias("a"), F.get("b", F.col("own") - 1).alias("b"))
    above = up.join(tops, _NODE).select(F.col("below").alias("conv_id"), F.col("conv_id").alias("above"))

    total = F.element_at("upto", -1)
    path = placed.join(above, "conv_id", "left").select("conv_id", "weight", "size", "leaf", "own", "above", "upto", total.alias("total"), F.posexplode(F.arrays_zip("a", "b")).alias("depth", "node"))
    from_here = F.col("total") - F.get("upto", F.greatest(F.col("depth") - 1, F.lit(0)))
    from_owned = F.when(F.col("own").isNotNull(), F.col("total") - F.get("upto", F.greatest(F.greatest("depth", "own") - 1, F.lit(0)))).otherwise(0)
    parts = path.select(
        "node.*", "conv_id", "depth", "weight", "size", "leaf", "own", "above",
        (F.col("weight") * from_here - from_owned).alias("saved"), F.coalesce(F.col("own") == F.col("depth") + 1, F.lit(False)).cast("int").alias("child"),
    )
    nodes = parts.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.sum("weight").alias("n_convs"), F.sum("child").alias("others"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.min_by("size", "conv_id").alias("size"), F.min_by("own", "conv_id").alias("own"), F.min_by(F.coalesce("above", F.lit(0)), "conv_id").alias("above"),
    )
    parent = F.when(F.col("depth") == 0, None).when(F.col("own") == F.col("depth"), F.col("above")).otherwise(F.col("conv_id"))
    # The owner's own next node is a child as well.
    children = F.col("others") + (F.col("size") > F.col("depth")).cast("long")
    return nodes.join(ends, _NODE, "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", children.alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def reopened(turns: DataFrame) -> DataFrame:
    """Conversations that take their first turns from the conversation whose id is the next lower multiple of five.

    Of that one the first h turns are taken (all if it has fewer, none if it
    is missing), followed by the conversation's own turns after its first h;
    h is the CRC-32 of the decimal id modulo 9. Returns (conv_id, turns).
    """
    family = (F.col("conv_id") - F.col("conv_id") % 5).alias("family")
    own = turn_sequences(turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").select("*", family).repartition("family"), "family", "conv_id")
    base = own.where("conv_id = family").select("family", F.col("turns").alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    opening = F.when(F.col("opening").isNotNull(), F.slice("opening", F.lit(1), taken)).otherwise(F.slice("turns", 1, 0))
    return own.join(base, "family", "left").select("conv_id", F.concat(opening, F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))
