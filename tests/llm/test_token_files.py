"""Token files against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest

from mailflow.llm import token_files

TEXTS = [(5, "Hello world  again \n end "), (1, None), (3, ""), (3, " lead"), (None, "über naïve 你好 x"), (9, "a" * 3000 + " b"), (12, "a <|endoftext|> b<|endoftext|>c  <|endoftext|> ")]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_tokenizers_ids(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    got = token_files.token_report(spark.createDataFrame(TEXTS, "doc_id int, text string"), tokenizer_file).collect()
    want = []
    for doc_id, text in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], key=str) == sorted(want, key=str)
    in_order = sorted(got, key=lambda r: r.start)
    assert [r.start for r in in_order] == [sum(r.n_tokens for r in in_order[:i]) for i in range(len(got))]
    assert [r.doc_id for r in in_order] == [None, 1, 3, 3, 5, 9, 12]


def test_no_rows_no_files(spark, tokenizer_file):
    assert token_files.token_report(spark.createDataFrame([], "doc_id int, text string"), tokenizer_file).count() == 0
