"""Canonical length-limited Huffman codes over token ids, coded and decoded in bulk."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has 2**LIMIT entries.
LIMIT = 18
#: The bit offset of every STEP-th id is kept, so that decoding can start there.
STEP = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length of each symbol with none above ``limit``; 0 for symbols that never occur.

    Package-merge: ``limit`` times, the cheapest pairs of the list so far are
    merged with the symbols; how often a symbol stands among the cheapest
    entries is its length.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    merged, levels = weights[:0], []
    for _ in range(limit):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < len(weights))
    take = 2 * len(weights) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class HuffmanCode:
    """The canonical code of a table of lengths: codes ascend by length, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[self.lengths[order] > 0]
        spans = np.int64(1) << (LIMIT - self.lengths[order])
        begins = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (begins >> (LIMIT - self.lengths[order])).astype(np.uint64)
        self.table = np.zeros(1 << LIMIT, np.int32)
        self.table[: spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the non-empty rows that begin at ``first`` (with the total last), each row from a whole byte on.

        Returns the bytes, each row's first byte (with the total last), and
        every id's bit offset within its row.
        """
        length = self.lengths[ids]
        ends = np.cumsum(length)
        begins = ends - length
        counts = np.diff(first)
        own = begins - np.repeat(begins[first[:-1]], counts)
        size = (ends[first[1:] - 1] - begins[first[:-1]] + 7) // 8
        row_byte = np.concatenate([[0], np.cumsum(size)])
        at = own + np.repeat(row_byte[:-1] * 8, counts)
        # A code of at most LIMIT bits touches at most two 32-bit words.
        shifted = self.codes[ids] << (64 - length - (at & 31)).astype(np.uint64)
        word = at >> 5
        lead = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(row_byte[-1]) // 4 + 2, np.uint64)
        words[word[lead]] += np.add.reduceat(shifted >> np.uint64(32), lead)
        words[word[lead] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), lead)
        return words.astype(">u4").view(np.uint8)[: row_byte[-1]], row_byte, own

    def decode(self, data: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of independent stretches of ``counts[k]`` codes from bit ``begins[k]`` on, all advanced together."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        at = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        position, target, live = begins[order].astype(np.int64), at[order], counts[order]
        out = np.empty(int(counts.sum()), np.int32)
        for k in range(int(live[0]) if len(live) else 0):
            n = int(np.searchsorted(-live, -k))
            position, target = position[:n], target[:n]
            bits = (window[position >> 3] << (position & 7).astype(np.uint32)) >> np.uint32(32 - LIMIT)
            found = self.table[bits]
            out[target + k] = found
            position = position + self.lengths[found]
        return out
