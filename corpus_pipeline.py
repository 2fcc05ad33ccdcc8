"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept and returns documents with their columns,
the last one the pieces of the packed sequences. Run it with

    spark-submit corpus_pipeline.py <folder with the tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.jobs import tokenizer_file
from tabml.llm.mixing import mix_sources
from tabml.llm.near_duplicates import near_duplicates
from tabml.llm.packing import pack_documents
from tabml.llm.quality import score_quality
from tabml.llm.secret_scan import find_secrets, mask_secrets
from tabml.llm.stored import passing_tables, stored
from tabml.session import table_path


def _identified(docs: DataFrame, *contents: str) -> DataFrame:
    """Add ``_row``: the id and a hash of the ``contents``, as ids can be null or repeated.

    Rows without an id come last in its order.
    """
    flagged = (c for name in contents for c in (F.col(name).isNull(), F.col(name)))  # a hash alone skips nulls
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*flagged).alias("contents")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    rows = _identified(docs, "text", "source", "lang")
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    labels = rows.select("doc_id", "_row").join(labels, "doc_id").select("_row", "quality").distinct()
    scores = score_quality(rows, labels, id_column="_row")
    return rows.join(scores.where("kept").select("_row").distinct(), "_row", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; rows that repeat id and text count once."""
    rows = _identified(docs, "text")
    kept = near_duplicates(rows, id_column="_row").where("kept").select("_row").distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by placeholders."""
    masked = mask_secrets(find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target shares of words.

    Further copies of documents lie behind the first ones of many others, as packing takes
    neighbours into one sequence.
    """
    rows = _identified(docs, "text", "source", "lang")
    taken = mix_sources(rows, id_column="_row").where("repeats > 0").select("_row", "repeats").distinct()
    return (
        rows.join(taken, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
        .sortWithinPartitions("_copy").select(docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each stage's result is written once and stays; the tables that a stage needs on its
    way are removed when the stage is done.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), name, keep=True)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
