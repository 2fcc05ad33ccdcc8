"""Column profiles from stored summaries that are merged instead of reading old rows again.

A summary holds exact counts and three sketches for each column: one of distinct values, one
of quantiles and one of frequent values. Summaries of any parts of a table, merged in any
order, give the profile of the whole within the stated errors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabml.functions import is_floating, is_missing
from tabml.session import path_exists

DISTINCT_BITS = 14  # distinct values: a standard error of 0.8 %
QUANTILE_SIZE = 2_000  # quantiles: ranks within 0.2 % of the values
FREQUENT_ITEMS = 20_000  # frequent values: counts within 0.02 % of the rows
QUANTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}


def _merged() -> list[Column]:
    return [
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double("numbers", QUANTILE_SIZE).alias("numbers"),
        F.expr(f"approx_top_k_combine(texts, {FREQUENT_ITEMS})").alias("texts"), F.max("some_text").alias("some_text"),
    ]


def summarize(rows: DataFrame, part: Column) -> DataFrame:
    """One summary for each ``part`` of the rows (a day, say) and column, in one pass."""
    cells = []
    for field in rows.schema.fields:
        value = F.col(f"`{field.name}`")
        missing = is_missing(value, field.dataType)
        if is_floating(field.dataType):
            value = value + 0.0  # 0 and -0 are one value
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"), missing.alias("missing"), F.when(~missing, F.xxhash64(value)).alias("hash"),
            F.when(~missing, value if isinstance(field.dataType, NumericType) else F.lit(None)).cast("double").alias("number"),
            (value if isinstance(field.dataType, StringType) else F.lit(None)).cast("string").alias("text"),
        ))
    return rows.select(part.alias("part"), F.inline(F.array(*cells))).groupBy("part", "column_name").agg(
        F.count("*").alias("rows"), F.count_if("missing").alias("missing"), F.hll_sketch_agg("hash", DISTINCT_BITS).alias("distinct"),
        F.kll_sketch_agg_double("number", QUANTILE_SIZE).alias("numbers"),
        F.expr(f"approx_top_k_accumulate(text, {FREQUENT_ITEMS})").alias("texts"), F.max("text").alias("some_text"),
    )


def add_summaries(spark: SparkSession, table: str, fresh: DataFrame, stage: str) -> None:
    """Merge fresh summaries into the table of summaries at ``table``, one row for each part and column.

    Only parts that the fresh summaries have are read and replaced. A load must be added once.
    """
    merged = f"{stage}/{uuid.uuid4().hex}"
    if path_exists(spark, table):
        stored = spark.read.parquet(table)
        fresh.write.parquet(f"{merged}-fresh")
        fresh = spark.read.parquet(f"{merged}-fresh")
        touched = stored.join(F.broadcast(fresh.select("part").distinct()), "part", "left_semi")
        fresh = touched.unionByName(fresh).groupBy("part", "column_name").agg(*_merged())
    fresh.write.parquet(merged)
    spark.read.parquet(merged).repartition("part").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("part").parquet(table)


def profile(summaries: DataFrame) -> DataFrame:
    """One row per column from its summaries: ``column_name, rows, missing, distinct_values``, the
    quantiles of numbers and the most frequent text; NULL where a column has no such value."""
    whole = summaries.groupBy("column_name").agg(*_merged())
    some = F.expr("kll_sketch_get_n_double(numbers)") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("numbers", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    # NULL counts as an item, so two are asked for. Where no value stands out, any one will do.
    frequent = F.filter(F.expr("approx_top_k_estimate(texts, 2)"), lambda one: one["item"].isNotNull())
    return whole.select(
        "column_name", "rows", "missing", F.hll_sketch_estimate("distinct").alias("distinct_values"), *quantiles,
        F.coalesce(F.get(frequent, F.lit(0))["item"], F.col("some_text")).alias("most_frequent"),
    )
