"""Packed sequences: an exact round trip of the tokens, and sums against all subsets."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabml.llm.encoding import TextEncoder
from tabml.llm.packing import fullest_window, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


ODD = [
    "", " ", "  ", "a  b", "a   b", "a \n b", "a \n \n  b  ", "\n x", "x\n", "x   y", "tab\t \ty", "it's 's x",
    "<|endoftext|>", "a <|endoftext|> b", "Ärger é 漢字 \U0001f600", "nul\0 byte \0", "   lead", "12 345 %% ...",
]


def test_ids_are_those_of_the_library(tokenizer_file):
    encoder, plain = TextEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    draw = random.Random(2)
    texts = ODD + ["".join(draw.choices(["word", " ", "\n", "9", "é", "'s", ".", "\t"], k=30)) for _ in range(500)]
    texts += ["a" + blank * n + "b" for blank in " \n\u2003" for n in (19_999, 20_000, 300_000)] + ["x" * 100_000]
    for text in texts:
        assert encoder.encode(text, 7).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7], repr(text[:99])


def test_a_text_of_line_feeds_is_packed(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "\n" * 2_000_000)], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file).selectExpr("sum(length) = max(doc_tokens)").first()[0]


def test_fullest_window_against_all_subsets():
    draw = random.Random(1)
    for _ in range(200):
        sizes = [draw.randrange(1, 20) for _ in range(draw.randrange(9))]
        room = draw.randrange(60)
        chosen = fullest_window(Counter(sizes), room)
        assert not Counter(chosen) - Counter(sizes)
        assert sum(chosen) == max(s for k in range(len(sizes) + 1) for c in combinations(sizes, k) if (s := sum(c)) <= room)


def test_every_token_is_in_one_piece(spark, tokenizer_file):
    draw = random.Random(4)
    rows = [(i, "w%d " % i + "abc def. " * draw.randrange(900)) for i in range(150)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD)] + [(5000, None), (None, "no id"), (5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as id")
    pieces = pack_documents(docs, tokenizer_file).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    texts = {}
    for p in sorted((p for p in pieces if p.doc_id != 5000), key=lambda p: (str(p.doc_id), p.start)):
        ids = texts.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.length == len(p.ids) // 4
        ids += np.frombuffer(p.ids, "<u4").tolist()
    for key, text in rows:
        if key != 5000:
            assert texts[key] == [*plain.encode(text, add_special_tokens=False).ids, 0]
    assert sum(p.length for p in pieces if p.doc_id == 5000) == 2
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    padding = sum(1024 - n for n in filled.values() if n & (n - 1))
    assert max(filled.values()) <= 1024 and padding < 0.02 * sum(filled.values())
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0
