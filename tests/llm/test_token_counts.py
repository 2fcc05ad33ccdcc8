"""Token counts against encoding every text whole."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tabml.llm.token_counts import count_long, count_tokens

PIECES = ["word", "Ünïcode", " ", " ", " ", "\n", "\t", "9", "'s", ".", "<|endoftext|>", "漢字", "é", " ", "\x1c", "\0", "Σ"]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_overlapping_chunks_count_like_the_whole(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    draw = random.Random(6)
    texts = ["".join(draw.choices(PIECES, k=400)) for _ in range(60)]
    texts += ["x" * 3000, "ab " * 900, "y" * 700 + " " + "z" * 900 + " end", " " * 2000]
    for text in texts:
        want = len(tokenizer.encode(text, add_special_tokens=False))
        for chunk, overlap in ((100, 10), (256, 64), (900, 3)):
            assert count_long(tokenizer, text, chunk, overlap) == want


def test_counts_of_a_table(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices(PIECES, k=draw.randrange(300)))) for i in range(200)] + [(5, ""), (5, ""), (None, "a b")]
    docs = spark.createDataFrame([*rows, (9, None)], "doc_id long, text string").selectExpr("*", "1 as n_tokens", "2 as id")
    got = count_tokens(docs, tokenizer_file, chunk_chars=500).collect()
    want = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in rows] + [(9, 0, 0)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), tokenizer_file).count() == 0
