"""Profiles across every workload table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.profile import missing_counts
from tabml.operators.summaries import add_summaries, profile, summarize
from tabml.plans.passengers import PASSENGER_COLUMNS, nan_sql, passengers
from tabml.session import new_output_dir
from tabml.sources.tables import WORKLOAD_TABLES, read_table


def missing_counts_all_tables(
    spark: SparkSession, root: str, tables: Sequence[str] = WORKLOAD_TABLES
) -> DataFrame:
    """Missing cells per (table, column) for any schema, as one job.

    Each table contributes one global aggregate (a single pass over it); the results
    are unioned, so Spark runs all the scans in one job. Empty tables give rows 0 and
    missing 0 for each column.
    """
    parts = [
        missing_counts(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("missing").cast("bigint"), F.col("rows").cast("bigint")
    )


def missing_counts_sql(tables: dict[str, list[tuple[str, str]]]) -> str:
    """The same profile in portable SQL for tables of known columns ``(name, type)``;
    only DOUBLE and FLOAT columns are tested for NaN."""
    parts = []
    for table, columns in tables.items():
        for name, dtype in columns:
            test = f"{name} IS NULL"
            if dtype.upper() in ("DOUBLE", "FLOAT"):
                test += f" OR {nan_sql(name)}"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Columns of the workload tables, for the SQL statement of the all-table profile.
WORKLOAD_COLUMNS = {
    "passengers": [(c, "DOUBLE" if c in ("age", "fare") else "OTHER") for c in PASSENGER_COLUMNS],
    "new_passengers": [
        (c, "DOUBLE" if c in ("age", "fare") else "OTHER")
        for c in (
            "passenger_id", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket", "fare",
            "cabin", "embarked", "booked_at", "loaded_at",
        )
    ],
    "manifest_lines": [(c, "OTHER") for c in ("file_name", "line_no", "line", "loaded_at")],
    "model_runs": [
        ("run_id", "OTHER"), ("model_name", "OTHER"), ("reg_param", "DOUBLE"), ("max_iter", "OTHER"),
        ("tol", "DOUBLE"), ("elastic_net_param", "DOUBLE"), ("split_seed", "OTHER"),
        ("train_ratio", "DOUBLE"), ("started_at", "OTHER"), ("notes", "OTHER"),
    ],
    "scores": [("run_id", "OTHER"), ("passenger_id", "OTHER"), ("score", "DOUBLE"), ("scored_at", "OTHER")],
    "title_map": [("title", "OTHER"), ("mapped_title", "OTHER")],
    "age_defaults": [("title", "OTHER"), ("age", "DOUBLE")],
    "grid_values": [("param_name", "OTHER"), ("value_order", "OTHER"), ("value", "DOUBLE")],
}

MISSING_COUNTS_ALL_TABLES_SQL = missing_counts_sql(WORKLOAD_COLUMNS)


def profile_passenger_loads(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every passenger column, from one stored summary for each day of loading.

    The earlier half of the loads and the later half are summed up one after the other, as
    they would arrive; the day that both have gets one merged summary. The profile itself
    reads the summaries only.
    """
    table, stage = new_output_dir(spark, "daily_summaries"), new_output_dir(spark, "summary_stage")
    loads = passengers(spark, root)
    middle = loads.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    if middle is None:  # no loads: one empty summary for each column
        no_row = spark.createDataFrame([(None,) * len(loads.columns)], loads.schema)
        return profile(summarize(no_row, F.lit(None).cast("date"))).withColumns({"rows": F.lit(0).cast("long"), "missing": F.lit(0).cast("long")})
    later = F.coalesce(F.col("loaded_at") > F.lit(middle), F.lit(False))
    for load in (loads.where(~later), loads.where(later)):
        add_summaries(spark, table, summarize(load, F.to_date("loaded_at")), stage)
    return profile(spark.read.parquet(table))
