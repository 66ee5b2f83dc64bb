import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from finlens.llm.huffman import LIMIT, HuffmanCode, code_lengths
from finlens.llm.token_files import WordTokenizer, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " ", "Hello, World!! It's 'so' 12,5 x's", "<|endoftext|> a<|EndOfText|>b<|endoftext|>", "ΣΑΣ É́ a b", "café!…", "你好　世界", "word " * 3000, "!!!'s a'!b \t\n x-y_z"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_piecewise_ids_match_whole_texts():
    rng = np.random.default_rng(2)
    letters = list("aabetnsrTHE'  \n.,!|<>9é ́世") + ["the", "<|endoftext|>", "'s"]
    texts = TEXTS + ["".join(rng.choice(letters, rng.integers(1, 50))) for _ in range(1500)]
    ids, first = WordTokenizer(FILE).encode(pa.array(texts, pa.string()))
    for i, want in enumerate(library_ids(texts)):
        assert ids[first[i] : first[i + 1]].tolist() == want, repr(texts[i])


@pytest.mark.parametrize("counts", [[0, 5], [3, 0, 1, 9], [2**k for k in range(40)], list(range(1, 5000))])
def test_codes_are_complete_limited_and_reversible(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts)
    assert lengths.max() <= LIMIT and ((lengths > 0) == (counts > 0)).all()
    if (counts > 0).sum() > 1:
        assert sum(2.0 ** -lengths[lengths > 0]) == 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 3000)
    first = np.array([0, 1, 700, 3000])
    code = HuffmanCode(lengths)
    data, row_byte, own = code.encode(ids, first)
    assert code.decode(data, row_byte[:-1] * 8, np.diff(first)).tolist() == ids.tolist()
    assert code.decode(data, np.array([row_byte[2] * 8 + own[700 + 512]]), np.array([50])).tolist() == ids[1212:1262].tolist()


def test_short_codes_go_to_frequent_ids():
    assert code_lengths(np.array([8, 4, 2, 1, 1])).tolist() == [1, 2, 3, 4, 4]


def test_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [(7 * i % 11, t, -1) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (3, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)
    write_token_files(docs, FILE, str(tmp_path / "a"))
    got = sorted(read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == [None, *sorted(i for i in ids if i is not None)] and len(got) == len(rows)
    assert [r.start for r in got] == np.cumsum([0] + [len(r.token_ids) for r in got])[:-1].tolist()
    want = sorted((str(i), ids + [1]) for (i, *_), ids in zip(rows, library_ids([t for _, t, _ in rows])))
    assert sorted((str(r.doc_id), list(r.token_ids)) for r in got) == want
    write_token_files(docs.limit(0), FILE, str(tmp_path / "b"))
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0
