"""Reading the workload tables and headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabml.session import table_path

# The tables the passenger workload reads.
WORKLOAD_TABLES = (
    "passengers",
    "new_passengers",
    "manifest_lines",
    "model_runs",
    "scores",
    "title_map",
    "age_defaults",
    "grid_values",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``.

    Parquet keeps the scan columnar: later projections and filters are pushed into
    the reader, so a job reads only the columns and row groups it uses.
    """
    return spark.read.parquet(table_path(root, name))


# Timestamps travel through CSV text with all six fractional digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headed CSV files, with doubled quotes as the escape inside quoted fields.

    With an explicit ``schema`` no inference pass is made over the data, which is the
    form to use at scale; without one the types are inferred as a quick look would.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder (one file per partition) and return the path.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by default).
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table and return the path."""
    df.write.mode(mode).parquet(path)
    return path
