"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Distinct pre-tokens are merged together: their symbols lie in one flat array,
and each round finds every pair's merge rank by binary search over the sorted
pair keys and applies the lowest-ranked pairs of every word at once. The
number of rounds follows the longest word, not the number of words.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.pieces import PieceCache, _spread, piece_runs, row_ids
from finlens.llm.text_spans import flat_bytes, row_groups
from finlens.session import ship_package

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The vocabulary file writes each byte as one printable letter: printable ones as themselves, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + k): b for k, b in enumerate(rest)}}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        special_ids = set(self.special.values())
        size = max([*vocabulary.values(), *special_ids]) + 1
        token_bytes = [b""] * size
        for token, i in vocabulary.items():
            if i not in special_ids:
                token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.pair_made = keys[order], order, made[order]
        self.split = regex.compile(SPLIT)
        self.special_split = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.cache = PieceCache(self.encode_pieces)

    def _find_pairs(self, symbols: np.ndarray, word: np.ndarray, pair: np.ndarray, here: np.ndarray) -> None:
        """Look up the pairs that begin at ``here``; only these can have changed."""
        pair[here] = -1
        here = here[here < len(symbols) - 1]
        here = here[word[here] == word[here + 1]]
        keys = (symbols[here] << 32) | symbols[here + 1]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        pair[here] = np.where(self.pair_keys[at] == keys, at, -1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and each word's first (with the total last)."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        pair = np.full(len(symbols), -1)  # place of (symbol, next symbol of the word) in the sorted pairs, or -1
        self._find_pairs(symbols, word, pair, np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = np.where(pair >= 0, self.pair_ranks[pair], _NONE)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            width = np.diff(np.append(begins, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), width)
            # Words without a pair left are finished and leave the arrays.
            stays = lowest != _NONE
            done_symbols.append(symbols[~stays])
            done_words.append(word[~stays])
            # In a run of one repeated symbol the pairs overlap; every second one is merged, from the left.
            here = np.flatnonzero((ranks == lowest) & stays)
            run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
            here = here[(np.arange(len(here)) - np.repeat(run, np.diff(np.append(run, len(here))))) % 2 == 0]
            symbols[here] = self.pair_made[pair[here]]
            stays[here + 1] = False
            merged = np.zeros(len(symbols), dtype=bool)
            merged[here] = True
            symbols, word, pair = symbols[stays], word[stays], pair[stays]
            here = np.flatnonzero(merged[stays])
            self._find_pairs(symbols, word, pair, np.concatenate([here, here[here > 0] - 1]))
        ids, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces of text, split into pre-tokens and at special tokens."""
        tokens: list[bytes] = []
        ends, find, special = [0], self.split.findall, {}
        for piece in pieces:
            text = piece.decode()
            for k, part in enumerate(self.special_split.split(text) if self.special_split and "<|" in text else [text]):
                if k % 2:
                    special[len(tokens)] = self.special[part]
                    tokens.append(b"")
                else:
                    tokens += [t.encode() for t in find(part)]
            ends.append(len(tokens))
        codes, distinct = pd.factorize(np.array(tokens, dtype=object)) if tokens else (np.empty(0, np.int64), [])
        ids, begin = self.merge_words(list(distinct))
        ids = np.append(ids, 0)
        counts = np.diff(begin)[codes] if tokens else np.empty(0, np.int64)
        if special:
            counts[list(special)] = 1
        total = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        at = np.repeat(begin[:-1][codes] - total[:-1], counts) + np.arange(total[-1]) if tokens else np.empty(0, np.int64)
        out = ids[at]
        for k, i in special.items():
            out[total[k]] = i
        return out, total[ends]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's first (with the total last)."""
        data, offsets = flat_bytes(texts)
        starts, ends = piece_runs(data, offsets)
        ids, counts = self.cache.lookup(data, starts, ends)
        return ids, row_ids(ids, counts, starts, offsets)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts that rows of ids stand for, given each row's first id (with the total last).

        Bytes that are no valid UTF-8 become U+FFFD.
        """
        sizes = self.lengths[ids]
        data = self.bytes[_spread(self.begins[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[first]
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([row.decode("utf-8", "replace") for row in raw.to_pylist()])


@functools.lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per Python process and vocabulary file."""
    return BytePairCodec(path)


def shared_file(df: DataFrame, path: str) -> str:
    """Ship a vocabulary file to all executors; returns the name to open it by with SparkFiles."""
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def bpe_encode(docs: DataFrame, vocabulary: str, text_col: str = "text", out_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """Add each whole text's token ids as ``out_col`` (array of int), replacing a column of that name.

    Null and empty texts get an empty array. Special tokens written out in a
    text get their own ids, and none are added. With ``decoded_col`` the text
    decoded from the ids is added too, in the same pass. All other columns and
    rows stay as they are.
    """
    name = shared_file(docs, vocabulary)
    made = [out_col] + ([decoded_col] if decoded_col else [])
    keep = [c for c in docs.columns if c.lower() not in [m.lower() for m in made]]
    rows = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", `{out_col}` array<int>" + (f", `{decoded_col}` string" if decoded_col else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(SparkFiles.get(name))
        for batch in row_groups(batches, text_col):
            ids, first = bpe.encode(batch.column(text_col))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            texts = [bpe.decode(ids, first)] if decoded_col else []
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, *texts], names=[*keep, *made])

    return rows.mapInArrow(run, schema)


def bpe_decode(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the text that each row's ``ids_col`` stands for as ``out_col``, replacing a column of that name.

    A null array gives null, an empty one the empty text.
    """
    name = shared_file(tokens, vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(SparkFiles.get(name))
        for ids in batches:
            yield ids.map(lambda x: None if x is None else bpe.decode(np.asarray(x, np.int64), np.array([0, len(x)]))[0].as_py())

    return tokens.withColumn(out_col, decode(F.col(ids_col)))
