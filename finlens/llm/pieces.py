"""Cut texts into pieces that a BPE tokenizer encodes independently.

Corpora repeat their words, so encoding each distinct piece once and looking
up the rest by hash costs a fraction of encoding every text. Cuts are made
only where the tokenizers' split patterns always begin a new token, whatever
surrounds them: before ASCII white space that follows an ASCII non-space
character, and between an ASCII letter and common ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from finlens.llm.text_spans import SPACE, hash_runs

_ASCII = np.arange(256) < 128
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Apostrophes begin contractions, and <|> occur in special tokens, so no cut is made beside them.
_MARK = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@[]^_{}~'))
_SOLID = _ASCII & ~SPACE


def piece_runs(data: np.ndarray, offsets: np.ndarray, with_space: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every piece, in order.

    With ``with_space`` the pieces cover the whole text, else ASCII white
    space is left out.
    """
    n = len(data)
    cut = np.zeros(n + 1, dtype=bool)
    letter, mark, space = _LETTER[data], _MARK[data], SPACE[data]
    if n:
        cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        cut[1:-1] |= (_ASCII[data[:-1]] & ~space[:-1] if with_space else ~space[:-1]) & space[1:]
    cut[offsets] = True
    if with_space:
        starts = np.flatnonzero(cut[:-1])
        return starts, np.append(starts[1:], n)[: len(starts)]
    cut[1:-1] |= space[:-1] & ~space[1:]
    return np.flatnonzero(cut[:-1] & ~space), np.flatnonzero(cut[1:] & ~space) + 1


class PieceCache:
    """Token ids of the pieces met so far in this Python process.

    ``encode`` maps a list of distinct pieces (bytes) to their ids, as one
    flat array and its offsets. The cache starts anew when it holds ``most``
    pieces or four times as many ids, which bounds its memory and changes no
    result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.begin = np.empty(0, np.int32), np.zeros(1, np.int64)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each piece has."""
        codes, distinct = pd.factorize(hash_runs(data, starts, ends))
        if len(self.keys) + len(distinct) > self.most or len(self.ids) > 4 * self.most:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            raw, here = data.tobytes(), first[new]
            ids, begin = self.encode([raw[a:b] for a, b in zip(starts[here].tolist(), ends[here].tolist())])
            order = np.argsort(distinct[new])
            keys, place = distinct[new][order], len(self.keys) + order
            at = np.searchsorted(self.keys, keys)
            self.keys, self.place = np.insert(self.keys, at, keys), np.insert(self.place, at, place)
            self.begin = np.concatenate([self.begin, self.begin[-1] + begin[1:]])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.keys, distinct)
        place = self.place[at]
        # Ids of this group's distinct pieces side by side, so that the long gather below stays in cache.
        size = self.begin[place + 1] - self.begin[place]
        near = np.cumsum(size) - size
        own = self.ids[_spread(self.begin[place], size)]
        counts = size[codes]
        return own[_spread(near[codes], counts)], counts


def _spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for counts[0] places, then the same for the next."""
    total = np.cumsum(counts)
    return np.repeat(begin - total + counts, counts) + np.arange(total[-1] if len(total) else 0)


def row_ids(ids: np.ndarray, counts: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets of each row's ids, given the pieces' id counts and starts."""
    total = np.concatenate([[0], np.cumsum(counts)])
    return total[np.searchsorted(starts, offsets)]
