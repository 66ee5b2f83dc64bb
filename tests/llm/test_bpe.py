import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from finlens.llm.bpe import BytePairCodec, bpe_decode, bpe_encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "\n\n", "a", "aaaaaaaaaaaaa", "Hello world, it's 12 o'clock!!", "  two  spaces \t tab\r\n\nend ", "x's 'll''s !'s",
    "café  non breaking em", "  lead", "你好　世界", "<|endoftext|>", "a<|endoftext|>b <|endoftext|> c<|endoftext|", "é ̈x",
    "\U0001f600 smile\U0001f600\U0001f600", "foo.\nBar (baz) [q]{z}", "1234567890 12,345.67", "\x00\x01\x7f", "tail   ", "a \u0085 b\u0085c", "___--- +=~", "Straße " * 50, "  x y",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(FILE)


def check(codec, texts):
    own, first = codec.encode(pa.array(texts, pa.string()))
    tokenizer = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert own[first[i] : first[i + 1]].tolist() == want, repr(text)
    for i, text in enumerate(codec.decode(own, first).to_pylist()):
        assert text == tokenizer.decode(own[first[i] : first[i + 1]].tolist(), skip_special_tokens=False), repr(texts[i])


def test_long_regular_words_keep_their_own_ids(codec):
    word = "a"
    while len(word) < 2048:  # each step appends the word with its two letters swapped
        word += word.translate(str.maketrans("ab", "ba"))
    check(codec, [word, word.translate(str.maketrans("ab", "ba"))])


def test_broken_characters_are_replaced(codec):
    ids, first = codec.encode(pa.array(["世界", "fine"]))
    cut = np.concatenate([ids[:1], ids[first[1] :]])
    want = Tokenizer.from_file(FILE).decode(ids[:1].tolist(), skip_special_tokens=False)
    assert codec.decode(cut, np.array([0, 1, len(cut)])).to_pylist() == [want, "fine"]


def test_ids_and_texts_match_the_tokenizers_library(codec):
    check(codec, TEXTS)


def test_random_texts_match_the_tokenizers_library(codec):
    rng = np.random.default_rng(5)
    letters = list("aaabetnsrTHE'  \n\t.,!<|>9é  ́世") + ["the", " and", "<|endoftext|>", "'s", "\r\n"]
    check(codec, ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(1500)])


def test_columns_rows_and_round_trip(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(1, "", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe_decode(bpe_encode(docs, FILE), FILE).collect()
    assert len(out) == len(rows) and out[0].asDict().keys() == {"doc_id", "text", "token_ids", "decoded"}
    assert all(r.decoded == (r.text or "") for r in out)
    assert bpe_encode(docs.limit(0), FILE).count() == 0
    both = bpe_encode(docs.withColumn("decoded", F.lit(1)), FILE, decoded_col="decoded").collect()
    assert [r.decoded for r in both] == [r.decoded for r in out] and [r.token_ids for r in both] == [r.token_ids for r in out]
