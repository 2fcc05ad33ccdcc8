"""The operators applied to whole stored tables, with the settings used in production.

Every job takes a session and the folder that holds ``<name>.parquet`` tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.embedding_duplicates import embedding_duplicates
from tabml.llm.exact_duplicates import exact_duplicates
from tabml.llm.main_text import TRAINING_PAGES, extract_main_text
from tabml.llm.mixing import mix_sources
from tabml.llm.near_duplicates import near_duplicates
from tabml.llm.neighbours import nearest_neighbours
from tabml.llm.packing import pack_documents
from tabml.llm.periodic_runs import periodic_runs
from tabml.llm.quality import score_quality
from tabml.llm.secret_scan import BASE_KINDS, find_secrets, listed
from tabml.llm.sharding import assign_shards
from tabml.llm.source_divergence import source_divergence
from tabml.llm.token_counts import count_tokens
from tabml.llm.vectors import sample
from tabml.session import table_path


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizers that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")), shingle_words=4)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where the secrets of each document are, with a hash of the positions of the plain patterns."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source"))
    base = F.filter("secrets", lambda one: one["kind"].isin(*BASE_KINDS))
    kinds = F.transform("secrets", lambda one: one["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    live = F.size(F.filter("secrets", lambda one: one["live"])).cast("long")
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        live.alias("n_live"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document."""
    mix = mix_sources(spark.read.parquet(table_path(root, "documents")))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good, from its text, its source and its language there."""
    documents, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return score_quality(documents, labels)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens."""
    pieces = pack_documents(spark.read.parquet(table_path(root, "documents")), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    counted = count_tokens(spark.read.parquet(table_path(root, "documents")), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates(spark.read.parquet(table_path(root, "embeddings")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    placed = assign_shards(spark.read.parquet(table_path(root, "documents")), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page.

    A page's address names the document that was made from it, so documents are the known
    main texts that the model is trained on.
    """
    pages, documents = (spark.read.parquet(table_path(root, name)) for name in ("pages", "documents"))
    some = sample(pages.select("page_id", "url"), TRAINING_PAGES).select("page_id").distinct()
    some = pages.join(some, "page_id", "left_semi").select("url", "html")
    some = some.withColumn("doc_id", F.regexp_extract("url", r"/(\d+)(?:\D*$|[.?#])", 1).try_cast("long"))
    # Few ids are wanted, so the documents are filtered where they are read.
    wanted = documents.join(F.broadcast(some.select("doc_id").distinct()), "doc_id", "left_semi")
    labelled = some.join(wanted.select("doc_id", F.col("text").alias("main_text")), "doc_id").select("html", "main_text")
    found = extract_main_text(pages.select("page_id", "url", "html"), labelled)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def source_word_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words stand out."""
    return source_divergence(spark.read.parquet(table_path(root, "documents")))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are the same apart from white space."""
    return exact_duplicates(spark.read.parquet(table_path(root, "documents")))


def repetition_report(documents: DataFrame) -> DataFrame:
    """The repeated stretches of each document: their number, the one that repeats most often,
    and hashes of all of them and of the text without the repeats."""
    found = periodic_runs(documents)
    # Runs are in order of start and period, so the first of those that repeat most wins.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run
    ).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.call_function("div", F.col("most.length") * 1000, F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
