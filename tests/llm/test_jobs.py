"""Columns that the jobs derive from the operators' results, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabml.llm import jobs

# Invented credentials, with letters beyond the basic plane before them.
TEXTS = [
    "\U0001f600 my API_KEY: 'abcd1234efgh' and token=short", "AKIA" + "Z9" * 8 + " then " + "0a1b" * 9,
    "secret = " + "ab12" * 8 + "; passwd:\"q1w2e3r4t5\"", "plain words only", "", None, "word " * 3000,
]
ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(jobs.tokenizer_file(name))


def base_spans(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[1]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [span for *_, span in sorted(found)]


def test_secret_positions(spark, root):
    got = {r.doc_id: r for r in jobs.document_secrets(spark, root).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = base_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        counts = [sum(s.startswith(kind) for s in want) for kind in ("assign", "access", "hex")]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == counts
        assert set(want) <= set(got[i].spans.split(",")) | {""}


def test_words_taken(spark, root):
    got = {r.doc_id: r for r in jobs.mixed_documents(spark, root).collect()}
    for i, text in enumerate(TEXTS):
        size = len((text or "").split())
        assert got[i].size == size and got[i].taken in (0, size, 2 * size)


def test_token_counts_and_limit(spark, root):
    library = tokenizer("word_bpe_49k.json")
    got = {r.doc_id: r for r in jobs.document_tokens(spark, root).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048)
    assert got[6].over_limit


def test_checksums_of_packed_tokens(spark, root):
    library = tokenizer("byte_bpe_50k.json")
    for p in jobs.packed_documents(spark, root).collect():
        ids = np.array([*library.encode(TEXTS[p.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
