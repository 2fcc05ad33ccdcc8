"""Tokenizers, loaded once in each Python worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS = 800_000  # words remembered at a time; then the memory starts anew
RUN_CHARS = 2_000_000  # characters of text handled at a time
# The quicker library parts such texts with a stack that overflows.
LONG_BLANK = re.compile(r"\s{20000}")


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer file of the ``tokenizers`` library; it works in the calling thread alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def fast_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same byte-level tokenizer for a library that is quicker.

    It needs a vocabulary whose ids are in order of the merges.
    """
    model = json.loads(tokenizer.to_str())
    added = {token["content"]: token["id"] for token in model["added_tokens"]}
    # The vocabulary writes printable bytes as themselves and the others as letters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in added}
    merged = [model["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids are not in order of its merges")
    return tiktoken.Encoding("from_file", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=added)


class TextEncoder:
    """Token ids of whole texts for a byte-level tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.fast = fast_encoding(self.tokenizer)

    @staticmethod
    @lru_cache(maxsize=4)
    def of(path: str) -> TextEncoder:
        """The encoder of a file; a worker loads it once for all its tasks."""
        return TextEncoder(path)

    @staticmethod
    def runs(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
        """Whole texts in lists of about ``RUN_CHARS`` characters, with the first one's row."""
        first, run, size = 0, [], 0
        for row, text in enumerate(texts):
            run.append(text.as_py())
            size += len(run[-1])
            if size >= RUN_CHARS:
                yield first, run
                first, run, size = row + 1, [], 0
        if run:
            yield first, run

    def encode(self, text: str, end_id: int) -> np.ndarray:
        """Ids of a text, followed by ``end_id``."""
        if len(text) >= 20_000 and LONG_BLANK.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        return np.append(np.asarray(ids, np.uint32), np.uint32(end_id))
