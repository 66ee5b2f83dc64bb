"""Numpy helpers over the bytes of whole text columns.

An Arrow string column is one flat byte buffer with row offsets. The functions
here find and hash runs of bytes (words, shingles) for all rows at once, so a
task never loops over single words in Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Rows are worked on in groups of about this many bytes, which bounds the arrays that a task holds.
GROUP_BYTES = 1 << 20
_WINDOW = 1 << 20
#: Longer runs are hashed one by one: sums of powers modulo 2**64 can be equal for long runs of a regular pattern.
_LONG = 64
_MULTIPLIER = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_groups(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into groups of rows whose texts hold about GROUP_BYTES, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def word_runs(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes outside ``gap``, and each row's first run (with the total last)."""
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
    return _powers


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``data[start:end]``; equal runs have equal hashes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _WINDOW, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(max(high - low, _WINDOW) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * up[: high - low], out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = mix((sums[ends[i:j] - low] - sums[first]) * down[first])
        i = j
    for k in np.flatnonzero(ends - starts > _LONG).tolist():
        out[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    return out


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row, and each row's first shingle (with the total last).

    ``first`` holds each row's first word, with the total last. A row with
    fewer words gives one shingle of all its words, an empty row none.
    """
    counts = np.diff(first)
    full = np.maximum(counts - size + 1, 0)
    taken = np.where(counts > 0, np.maximum(full, 1), 0)
    begin = np.concatenate([[0], np.cumsum(taken)])
    at = np.repeat(first[:-1] - begin[:-1], taken) + np.arange(begin[-1])
    short = (counts > 0) & (full == 0)
    length = np.repeat(np.where(short, counts, size), taken)
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        step = out * np.uint64(_MULTIPLIER) + padded[at + k]
        out = step if not short.any() else np.where(k < length, step, out)
    return mix(out), begin


def distinct_by_row(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and each row's first (with the total last)."""
    rows = [np.unique(values[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    begin = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])
    return (np.concatenate(rows) if rows else values[:0]), begin
