"""Quality of documents from their text and from the sites they come from.

A classifier trained on labelled documents gives each text its own evidence. Sites and
their sections get a rate of good documents from all their texts; rates of sites with few
documents are drawn towards the rate of all sites, and rates of sections towards their
site's. How strongly is estimated from how much the rates differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm import words
from tabml.llm.stored import stored
from tabml.llm.vectors import sample

FEATURES = (
    "log_words", "log_word_length", "upper", "digits", "marks", "odd_marks", "foreign",
    "distinct_words", "repeated_words", "marked_ends", "repeated_lines", "log_line_words",
)
TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_PLAIN_MARK = np.isin(_BYTES, list(b".,;:'\"-()"))
_FOREIGN = _BYTES >= 128
_MARK = (_BYTES > 32) & ~(_LETTER | _DIGIT | _FOREIGN | _PLAIN_MARK)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    section_column: str = "lang",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
    least_score: float = 0.5,
) -> DataFrame:
    """The chance that each document is good, and whether it is kept.

    ``labels`` has the ids of some documents with a label 0 or 1; other labels are left
    out. The classifier is fitted on about ``training_rows`` of them, picked by a hash; everything else covers all documents. Returns one row for each document: the id,
    ``text_score`` (from the text alone), ``site_rate``, ``section_rate``, ``score`` (both
    combined) and ``kept`` (``score`` is at least ``least_score``).

    Null and empty texts are scored as texts without words. Null sites and sections are
    groups of their own. Repeated rows are scored each. Without labels of both kinds every
    text scores 0.5 and is kept. An empty table gives no rows.
    """
    own = documents.select(
        F.col(id_column).alias("id"), F.struct(site_column).alias("site"), F.struct(section_column).alias("section"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema.fields[:3])
    features = stored(own.mapInArrow(_features, f"{kinds}, features array<double>"), "text_features")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label in (0, 1)")
    training = sample(features.join(known, "id").select("id", "features", "label"), training_rows)
    mean, spread, weights, base = _fit(np.array([(*r.features, r.label) for r in training.collect()], float))
    terms = [(F.col("features")[i] - float(m)) / float(s) * float(w) for i, (m, s, w) in enumerate(zip(mean, spread, weights[1:]))]
    evidence = sum(terms, F.lit(float(weights[0])))
    scored = features.select("id", "site", "section", evidence.alias("evidence"))
    scored = scored.withColumn("text_score", _chance(F.col("evidence")))
    rated = _rates(scored)
    # The own text's share of the rates is taken out again, so it doesn't count twice.
    good, rows, prior = F.col("site_good") - F.col("text_score"), F.col("site_rows") - 1, F.col("site_weight")
    site = (good + prior * F.col("rate")) / (rows + prior)
    good, rows, prior = F.col("section_good") - F.col("text_score"), F.col("section_rows") - 1, F.col("section_weight")
    section = (good + prior * F.col("site_rate")) / (rows + prior)
    limited = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.col("section_rate")))
    score = _chance(F.col("evidence") - float(base) + F.log(limited / (1 - limited)))
    return (
        scored.join(rated, ["site", "section"]).withColumn("site_rate", site).withColumn("section_rate", section)
        .withColumn("score", score)
        .select(F.col("id").alias(id_column), "text_score", "site_rate", "section_rate", "score",
                (F.col("score") >= least_score).alias("kept"))
    )


def _chance(evidence: Column) -> Column:
    return 1 / (1 + F.exp(-evidence))


def _rates(scored: DataFrame) -> DataFrame:
    """Sums of good chances for each site and section, with the weights of what they are drawn to."""
    sections = scored.groupBy("site", "section").agg(F.sum("text_score").alias("section_good"), F.count("*").alias("section_rows"))
    sections = stored(sections, "sections")
    sites = sections.groupBy("site").agg(F.sum("section_good").alias("site_good"), F.sum("section_rows").alias("site_rows"))
    total = sites.agg((F.sum("site_good") / F.sum("site_rows")).alias("rate"))
    sites = sites.crossJoin(F.broadcast(total))  # one row
    sections = sections.join(sites, "site")
    site_weight = sites.agg(_weight("site_good", "site_rows", F.col("rate")).alias("site_weight"))
    own = F.col("site_good") / F.col("site_rows")
    section_weight = sections.agg(_weight("section_good", "section_rows", own).alias("section_weight"))
    return sections.crossJoin(F.broadcast(site_weight)).crossJoin(F.broadcast(section_weight))  # one row each


def _weight(good: str, rows: str, expected: Column) -> Column:
    """How many documents the expected rate counts for, by the method of moments.

    The less the rates differ beyond what the number of documents explains, the larger it is.
    """
    chance = expected * (1 - expected)
    between = F.avg((F.col(good) / F.col(rows) - expected) ** 2 - chance / F.col(rows))
    weight = F.when(between > 0, F.avg(chance) / between - 1).otherwise(1000.0)
    return F.greatest(F.lit(2.0), F.least(F.lit(1000.0), weight))


def _fit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Logistic regression on standardised features by Newton's method with a small penalty.

    Returns means, spreads, weights (the constant first) and the log odds of the labels.
    """
    width = len(FEATURES)
    if len(rows) == 0 or len(np.unique(rows[:, -1])) < 2:
        return np.zeros(width), np.ones(width), np.zeros(width + 1), 0.0
    x, y = rows[:, :-1], rows[:, -1]
    mean, spread = x.mean(0), np.maximum(x.std(0), 1e-6)
    x = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    penalty = np.diag([1e-6] + [1.0] * width)
    weights = np.zeros(width + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return mean, spread, weights, float(np.log(y.mean() / (1 - y.mean())))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in words.chunks(batch.column("text")):
            made = text_features(data, offsets)
            ends = np.arange(last - first + 1, dtype=np.int32) * made.shape[1]
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(first, last - first) for c in ("id", "site", "section")), column],
                ["id", "site", "section", "features"],
            )


def _repeats(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Distinct keys of each text."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[fresh], minlength=texts)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    texts = len(offsets) - 1
    starts, ends, counts = words.word_bounds(data, offsets)
    hashes = words.word_hashes(data, starts, ends)
    owner = np.repeat(np.arange(texts), counts)
    n = np.maximum(counts, 1)
    inside = np.zeros(len(data) + 1, np.int64)

    def share(table: np.ndarray) -> np.ndarray:
        np.cumsum(table[data], out=inside[1:])
        return np.diff(inside[offsets]) / np.maximum(np.diff(offsets), 1)

    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    marked = _MARK[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    per_text = lambda flags: np.bincount(owner[flags], minlength=texts)
    # Lines: the words between two line feeds, with the sum of their hashes as key.
    line = np.concatenate([[0], np.cumsum(data == 10)])[starts] + owner
    first = np.flatnonzero(np.diff(line, prepend=-1)) if len(line) else np.zeros(0, np.int64)
    line_keys = np.add.reduceat(hashes, first) if len(first) else hashes
    lines = np.bincount(owner[first], minlength=texts)
    n_lines = np.maximum(lines, 1)
    return np.column_stack([
        np.log1p(counts),
        np.log1p(np.bincount(owner, ends - starts, texts) / n),
        share(_UPPER), share(_DIGIT), share(_MARK), np.sqrt(per_text(marked) / n), share(_FOREIGN),
        _repeats(hashes, owner, texts) / n**0.9,
        per_text(again) / n,
        per_text(marked) / n,
        1 - _repeats(line_keys, owner[first], texts) / n_lines,
        np.log1p(counts / n_lines),
    ]).astype(np.float64)
