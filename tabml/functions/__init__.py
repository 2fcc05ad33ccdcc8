"""Column expressions: missing-value tests, salted hashes, titles and score helpers."""

from tabml.functions.columns import (
    TITLE_PATTERN,
    extract_title,
    is_floating,
    is_missing,
    known,
    md5_hash32,
    safe_divide,
    salted_bucket,
    sigmoid,
)

__all__ = [
    "TITLE_PATTERN",
    "extract_title",
    "is_floating",
    "is_missing",
    "known",
    "md5_hash32",
    "safe_divide",
    "salted_bucket",
    "sigmoid",
]
