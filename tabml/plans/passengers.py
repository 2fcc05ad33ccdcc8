"""Jobs over the labelled passenger loads: merging, checks, profiles, titles and fills.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables, and returns a DataFrame. The SQL constants beside some jobs state the
same result in portable SQL over tables registered under their own names; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions import extract_title, is_missing, known
from tabml.operators.clean import (
    GroupMeanFill,
    ModeFill,
    fill_by_key_constants,
    fill_constant,
    normalize_titles,
)
from tabml.operators.columns import head
from tabml.operators.dedup import latest_per_key, one_per_key
from tabml.operators.features import derive_family_features
from tabml.operators.profile import missing_counts as profile_missing
from tabml.operators.profile import sparse_columns as profile_sparse
from tabml.operators.profile import value_counts
from tabml.session import new_output_dir, path_exists
from tabml.sources.tables import read_table

PASSENGER_COLUMNS = (
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch",
    "ticket", "fare", "cabin", "embarked", "loaded_at",
)
# Fields compared between the first and the latest version of a passenger.
VERSIONED_FIELDS = (
    "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket", "fare", "cabin", "embarked",
)
CATEGORICAL_COLUMNS = ("sex", "embarked", "pclass", "survived")
# Port given to passengers whose embarkation is missing.
DEFAULT_PORT = "S"

def nan_sql(column: str) -> str:
    """SQL test for NaN written through the text form of the value, which some engines
    evaluate reliably where a NaN test on a Parquet column is answered from statistics."""
    return f"CAST({column} AS VARCHAR) IN ('nan', '-nan')"


# Latest version of each passenger, in portable SQL.
CURRENT_PASSENGERS_SQL = """
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) AS __rn
  FROM passengers) WHERE __rn = 1
"""

# Current passengers with their extracted and mapped titles.
TITLED_PASSENGERS_SQL = f"""
SELECT c.*, regexp_extract(c.name, '([A-Za-z]+)\\.', 1) AS title,
       coalesce(m.mapped_title, regexp_extract(c.name, '([A-Za-z]+)\\.', 1)) AS mapped_title
FROM ({CURRENT_PASSENGERS_SQL}) c
LEFT JOIN title_map m ON m.title = regexp_extract(c.name, '([A-Za-z]+)\\.', 1)
"""


# ---------------------------------------------------------------- building blocks


def passengers(spark: SparkSession, root: str) -> DataFrame:
    """Every stored passenger load."""
    return read_table(spark, root, "passengers")


def current_of(loads: DataFrame) -> DataFrame:
    """Latest loaded version of each passenger (see :func:`latest_per_key`)."""
    return latest_per_key(loads, "passenger_id", "loaded_at")


def current_passengers(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every passenger."""
    return current_of(passengers(spark, root))


def with_titles(df: DataFrame, title_map: DataFrame) -> DataFrame:
    """Add ``title`` (extracted from ``name``) and ``mapped_title`` (through ``title_map``)."""
    return normalize_titles(df.withColumn("title", extract_title("name")), title_map)


def titled_current(spark: SparkSession, root: str) -> DataFrame:
    """Current passengers with ``title`` and ``mapped_title``."""
    return with_titles(current_passengers(spark, root), read_table(spark, root, "title_map"))


# ---------------------------------------------------------------- merging and checks


# Passengers in a hash bucket of a table that is upserted, on average.
BUCKET_ROWS = 1_000_000


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Add ``buckets``, the table's number of hash buckets, and ``bucket``, the passenger's own."""
    own = F.pmod(F.xxhash64("passenger_id"), F.lit(buckets)).cast("int")
    return rows.withColumn("buckets", F.lit(buckets)).withColumn("bucket", own)


def write_buckets(rows: DataFrame, path: str, dealt: bool = False) -> None:
    """Write rows of :func:`in_buckets`, replacing the buckets that they are in and no others.

    Rows that are ``dealt`` by bucket already, as those read from such a table, are not shuffled.
    """
    (
        (rows if dealt else rows.repartition("bucket"))  # one task writes a bucket's file
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("buckets", "bucket")
        .parquet(path)
    )


def upsert_current(
    spark: SparkSession, table: str, load: DataFrame, stage: str, bucket_rows: int = BUCKET_ROWS
) -> None:
    """Upsert one load of passenger records into the current table at ``table``.

    The table is partitioned by a hash bucket of ``passenger_id``. Its first load decides
    how many buckets of about ``bucket_rows`` rows it has; the number is stored with the
    table. Only the buckets the load touches are read, merged with the load (latest
    version per passenger) and staged under ``stage``; dynamic partition overwrite then
    swaps them in, leaving every other bucket untouched. Merging is order-free and
    idempotent, so loads may come in any order and a replayed load changes nothing. An empty
    load does nothing.
    """
    load = load.select(*PASSENGER_COLUMNS)
    if load.isEmpty():
        return
    if not path_exists(spark, table):
        write_buckets(in_buckets(current_of(load), load.count() // bucket_rows + 1), table)
        return
    current = spark.read.parquet(table)
    load = in_buckets(load, current.select("buckets").first()[0])
    old = current.join(load.select("bucket").distinct(), "bucket", "left_semi")
    stage = f"{stage}/{uuid.uuid4().hex}"  # a replay stages anew
    write_buckets(current_of(old.unionByName(load)), stage)
    write_buckets(spark.read.parquet(stage), table, dealt=True)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current passenger table written by :func:`upsert_current`."""
    return spark.read.parquet(table).select(*PASSENGER_COLUMNS)


def merge_passenger_loads(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the passenger loads into a fresh current table and return that table.

    The earlier half of the loads makes the table, the later half is merged into it. The
    table is written under the work folder; :func:`upsert_current` applies further loads.
    """
    table, stage = new_output_dir(spark, "current_passengers"), new_output_dir(spark, "current_stage")
    loads = passengers(spark, root)
    middle = loads.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    later = F.coalesce(F.col("loaded_at") > F.lit(middle), F.lit(False))
    for part in (loads.where(~later), loads.where(later)):
        upsert_current(spark, table, part, stage)
    return read_current(spark, table) if path_exists(spark, table) else loads.select(*PASSENGER_COLUMNS)


MERGE_PASSENGER_LOADS_SQL = CURRENT_PASSENGERS_SQL


def passenger_load_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Passengers with two or more versions and the fields that differ between their
    first and latest version (NULLs equal, NaNs equal, NULL differs from a value).

    Few passengers have several versions. They are found from the ids and load times
    alone, and only their rows are compared.
    """
    loads = passengers(spark, root)
    several = (
        loads.groupBy("passenger_id")
        .agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        .where("first < last")
        .select("passenger_id")
    )
    versions = loads.join(several, "passenger_id", "left_semi").dropDuplicates(["passenger_id", "loaded_at"])
    row = F.struct(*[F.col(c) for c in VERSIONED_FIELDS])
    agg = versions.groupBy("passenger_id").agg(
        F.count("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(row, "loaded_at").alias("__first"),
        F.max_by(row, "loaded_at").alias("__last"),
    )
    flags = F.array(
        *[
            F.when(~F.col(f"__first.{c}").eqNullSafe(F.col(f"__last.{c}")), F.lit(c))
            for c in VERSIONED_FIELDS
        ]
    )
    return agg.select(
        "passenger_id",
        F.col("versions").cast("bigint").alias("versions"),
        "first_loaded_at",
        "last_loaded_at",
        F.filter(flags, lambda x: x.isNotNull()).alias("changed_fields"),
    )


_CHANGED_FIELDS_SQL = ",\n".join(
    f"    CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in VERSIONED_FIELDS
)

PASSENGER_LOAD_CONFLICTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM passengers),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at) = 1),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT passenger_id, count(DISTINCT loaded_at) AS versions, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at
      FROM v GROUP BY passenger_id HAVING count(DISTINCT loaded_at) > 1)
SELECT n.passenger_id, n.versions, n.first_loaded_at, n.last_loaded_at,
  list_filter([
{_CHANGED_FIELDS_SQL}
  ], lambda x: x IS NOT NULL) AS changed_fields
FROM n JOIN f USING (passenger_id) JOIN l USING (passenger_id)
"""


def passenger_rule_checks(df: DataFrame) -> list[tuple[str, Column, Column]]:
    """(rule, fails, offending value as text) for the field rules the model needs."""
    def txt(c: str) -> Column:
        return F.col(c).cast("string")

    return [
        ("survived_missing", F.col("survived").isNull(), txt("survived")),
        ("survived_range", F.col("survived").isNotNull() & ~F.col("survived").isin(0, 1), txt("survived")),
        ("pclass_range", F.col("pclass").isNull() | ~F.col("pclass").isin(1, 2, 3), txt("pclass")),
        ("sex_value", F.col("sex").isNull() | ~F.col("sex").isin("male", "female"), txt("sex")),
        ("age_invalid", F.isnan("age") | (F.col("age") < 0), txt("age")),
        ("fare_invalid", F.isnan("fare") | (F.col("fare") < 0), txt("fare")),
        ("embarked_value", F.col("embarked").isNotNull() & ~F.col("embarked").isin("S", "C", "Q"), txt("embarked")),
        ("sib_sp_range", F.col("sib_sp").isNull() | (F.col("sib_sp") < 0), txt("sib_sp")),
        ("parch_range", F.col("parch").isNull() | (F.col("parch") < 0), txt("parch")),
        ("name_title", F.col("name").isNull() | ~F.col("name").rlike(r"[A-Za-z]\."), txt("name")),
    ]


def validate_rows(df: DataFrame) -> DataFrame:
    """One row per (passenger_id, rule) that fails; the input rows are left as they are."""
    checks = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.coalesce(fails, F.lit(False)).alias("fails"), value.alias("value"))
            for rule, fails, value in passenger_rule_checks(df)
        ]
    )
    return df.select("passenger_id", F.inline(checks)).where("fails").drop("fails")


def validate_passenger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the rule violations of the current passengers to a data-quality table and
    return it; the passenger tables are only read."""
    path = new_output_dir(spark, "passenger_violations")
    validate_rows(current_passengers(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def passenger_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` current passengers with the smallest ids, all columns."""
    return head(current_passengers(spark, root), n, ["passenger_id"])


PASSENGER_PREVIEW_SQL = f"SELECT * FROM ({CURRENT_PASSENGERS_SQL}) ORDER BY passenger_id LIMIT 10"


# ---------------------------------------------------------------- profiles


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column over every stored passenger row."""
    return profile_missing(passengers(spark, root))


def _missing_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for c, floating in columns:
        test = f"{c} IS NULL OR {nan_sql(c)}" if floating else f"{c} IS NULL"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS missing, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_PASSENGER_TYPES = [(c, c in ("age", "fare")) for c in PASSENGER_COLUMNS]
MISSING_COUNTS_SQL = _missing_sql("passengers", _PASSENGER_TYPES)


def sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the current passengers that are more than half missing."""
    return profile_sparse(current_passengers(spark, root), 0.5)


SPARSE_COLUMNS_SQL = (
    "SELECT column_name, missing, rows, missing / rows AS share FROM ("
    + _missing_sql(f"({CURRENT_PASSENGERS_SQL})", _PASSENGER_TYPES)
    + ") WHERE rows > 0 AND missing / rows > 0.5"
)


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current passengers per value of sex, embarked, pclass and survived (NULL is a value)."""
    return value_counts(current_passengers(spark, root), CATEGORICAL_COLUMNS)


CATEGORY_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count "
    f"FROM ({CURRENT_PASSENGERS_SQL}) GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)


# ---------------------------------------------------------------- titles


def extract_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each current passenger's title as written in the name."""
    return current_passengers(spark, root).select("passenger_id", "name", extract_title("name").alias("title"))


EXTRACT_TITLES_SQL = f"""
SELECT passenger_id, name, regexp_extract(name, '([A-Za-z]+)\\.', 1) AS title
FROM ({CURRENT_PASSENGERS_SQL})
"""


def normalize_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Each current passenger's title and its mapped title."""
    return titled_current(spark, root).select("passenger_id", "title", "mapped_title")


NORMALIZE_TITLES_SQL = f"SELECT passenger_id, title, mapped_title FROM ({TITLED_PASSENGERS_SQL})"


def title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current passengers per (title, mapped title)."""
    return titled_current(spark, root).groupBy("title", "mapped_title").agg(F.count(F.lit(1)).alias("passengers"))


TITLE_COUNTS_SQL = f"""
SELECT title, mapped_title, count(*) AS passengers FROM ({TITLED_PASSENGERS_SQL}) GROUP BY title, mapped_title
"""


def mean_age_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Mean known age per mapped title: the statistic behind the age constants."""
    age = known("age")
    return titled_current(spark, root).groupBy("mapped_title").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(age).alias("known_ages"),
        F.avg(age).alias("mean_age"),
    )


MEAN_AGE_BY_TITLE_SQL = f"""
SELECT mapped_title, count(*) AS passengers,
       count(*) FILTER (WHERE age IS NOT NULL AND NOT CAST(age AS VARCHAR) IN ('nan', '-nan')) AS known_ages,
       avg(age) FILTER (WHERE age IS NOT NULL AND NOT CAST(age AS VARCHAR) IN ('nan', '-nan')) AS mean_age
FROM ({TITLED_PASSENGERS_SQL}) GROUP BY mapped_title
"""


def with_constant_age_fill(df: DataFrame, age_defaults: DataFrame, out: str = "age_filled") -> DataFrame:
    """Missing ages (NULL or NaN) take the constant of the mapped title, else stay NULL."""
    return fill_by_key_constants(df, "age", "mapped_title", age_defaults, "title", "age", out)


def title_age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per mapped title and their mean age once missing ages are filled."""
    filled = with_constant_age_fill(titled_current(spark, root), read_table(spark, root, "age_defaults"))
    return filled.groupBy("mapped_title").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(is_missing("age", filled.schema["age"].dataType)).alias("missing_before"),
        F.count_if(F.col("age_filled").isNull()).alias("missing_after"),
        F.avg("age_filled").alias("mean_age"),
    )


AGE_FILLED_SQL = f"""
SELECT t.*, CASE WHEN t.age IS NOT NULL AND NOT CAST(t.age AS VARCHAR) IN ('nan', '-nan') THEN t.age ELSE d.age END AS age_filled
FROM ({TITLED_PASSENGERS_SQL}) t LEFT JOIN age_defaults d ON d.title = t.mapped_title
"""

TITLE_AGE_SUMMARY_SQL = f"""
SELECT mapped_title, count(*) AS passengers,
       count(*) FILTER (WHERE age IS NULL OR CAST(age AS VARCHAR) IN ('nan', '-nan')) AS missing_before,
       count(*) FILTER (WHERE age_filled IS NULL) AS missing_after,
       avg(age_filled) AS mean_age
FROM ({AGE_FILLED_SQL}) GROUP BY mapped_title
"""


def embarked_counts_before_after_fill(spark: SparkSession, root: str) -> DataFrame:
    """Rows per port before and after NULL ports become 'S', from one aggregate: each
    row adds one to its stored value's ``before`` and one to its filled value's ``after``."""
    cur = current_passengers(spark, root)
    contributions = F.array(
        F.struct(F.col("embarked").alias("embarked"), F.lit(1).alias("b"), F.lit(0).alias("a")),
        F.struct(F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)).alias("embarked"), F.lit(0).alias("b"), F.lit(1).alias("a")),
    )
    return cur.select(F.inline(contributions)).groupBy("embarked").agg(
        F.sum("b").cast("bigint").alias("before"), F.sum("a").cast("bigint").alias("after")
    )


EMBARKED_COUNTS_BEFORE_AFTER_FILL_SQL = f"""
WITH c AS ({CURRENT_PASSENGERS_SQL}),
b AS (SELECT embarked, count(*) AS n FROM c GROUP BY embarked),
a AS (SELECT coalesce(embarked, 'S') AS embarked, count(*) AS n FROM c GROUP BY 1),
k AS (SELECT embarked FROM b UNION SELECT embarked FROM a)
SELECT k.embarked, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after
FROM k LEFT JOIN b ON b.embarked IS NOT DISTINCT FROM k.embarked
LEFT JOIN a ON a.embarked IS NOT DISTINCT FROM k.embarked
"""


def survival_rate_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per mapped title, class and sex among labelled passengers."""
    labelled = titled_current(spark, root).where(F.col("survived").isin(0, 1))
    return labelled.groupBy("mapped_title", "pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("survived") == 1).alias("survivors"),
        F.avg(F.col("survived").cast("double")).alias("survival_rate"),
    )


SURVIVAL_RATE_BY_GROUP_SQL = f"""
SELECT mapped_title, pclass, sex, count(*) AS passengers,
       count(*) FILTER (WHERE survived = 1) AS survivors,
       (count(*) FILTER (WHERE survived = 1)) / count(*) AS survival_rate
FROM ({TITLED_PASSENGERS_SQL}) WHERE survived IN (0, 1) GROUP BY mapped_title, pclass, sex
"""


# ---------------------------------------------------------------- fills


def fill_age_by_title_constants(spark: SparkSession, root: str) -> DataFrame:
    """Ages filled with the constant of the passenger's mapped title."""
    filled = with_constant_age_fill(titled_current(spark, root), read_table(spark, root, "age_defaults"))
    return filled.select("passenger_id", "mapped_title", "age_filled")


FILL_AGE_BY_TITLE_CONSTANTS_SQL = f"SELECT passenger_id, mapped_title, age_filled FROM ({AGE_FILLED_SQL})"


def fit_age_group_means(df: DataFrame) -> GroupMeanFill:
    """Learn the rounded mean known age per mapped title (and overall) from ``df``."""
    return GroupMeanFill.fit(df, "age", ["mapped_title"], digits=0)


def fill_age_by_group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Fill ages from the rounded group means, keeping the fitted means as a table."""
    titled = titled_current(spark, root)
    fill = fit_age_group_means(titled)
    path = new_output_dir(spark, "age_group_means")
    fill.table().write.parquet(path)
    means = spark.read.parquet(path)
    saved = GroupMeanFill(
        fill.keys,
        fill.col,
        means.where(~F.col("is_overall")).select("mapped_title", F.col("mean").alias("__mean")),
        means.where(F.col("is_overall")).select(F.col("mean").alias("__overall")),
    )
    return saved.transform(titled, out="age_filled").select("passenger_id", "mapped_title", "age_filled")


FILL_AGE_BY_GROUP_MEAN_SQL = f"""
WITH t AS ({TITLED_PASSENGERS_SQL}),
g AS (SELECT mapped_title, round(avg(age) FILTER (WHERE age IS NOT NULL AND NOT CAST(age AS VARCHAR) IN ('nan', '-nan'))) AS m
      FROM t GROUP BY mapped_title),
o AS (SELECT round(avg(age) FILTER (WHERE age IS NOT NULL AND NOT CAST(age AS VARCHAR) IN ('nan', '-nan'))) AS m FROM t)
SELECT t.passenger_id, t.mapped_title,
       CASE WHEN t.age IS NOT NULL AND NOT CAST(t.age AS VARCHAR) IN ('nan', '-nan') THEN t.age ELSE coalesce(g.m, o.m) END AS age_filled
FROM t LEFT JOIN g ON g.mapped_title IS NOT DISTINCT FROM t.mapped_title CROSS JOIN o
"""


def fill_embarked_constant(spark: SparkSession, root: str) -> DataFrame:
    """Ports filled with 'S' where missing."""
    cur = current_passengers(spark, root)
    return fill_constant(cur, {"embarked": DEFAULT_PORT}, out={"embarked": "embarked_filled"}).select(
        "passenger_id", "embarked_filled"
    )


FILL_EMBARKED_CONSTANT_SQL = f"""
SELECT passenger_id, coalesce(embarked, 'S') AS embarked_filled FROM ({CURRENT_PASSENGERS_SQL})
"""


def fill_embarked_mode(spark: SparkSession, root: str) -> DataFrame:
    """Fill ports with the most frequent port, keeping the fitted mode as a table."""
    cur = current_passengers(spark, root)
    path = new_output_dir(spark, "embarked_mode")
    ModeFill.fit(cur, "embarked").mode.write.parquet(path)
    fill = ModeFill("embarked", spark.read.parquet(path))
    return fill.transform(cur, out="embarked_filled").select("passenger_id", "embarked_filled")


FILL_EMBARKED_MODE_SQL = f"""
WITH c AS ({CURRENT_PASSENGERS_SQL}),
m AS (SELECT embarked FROM c WHERE embarked IS NOT NULL GROUP BY embarked
      ORDER BY count(*) DESC, embarked ASC LIMIT 1)
SELECT c.passenger_id, coalesce(c.embarked, (SELECT embarked FROM m)) AS embarked_filled FROM c
"""


def derive_family_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Family size and the travelling-alone flag of every current passenger."""
    return derive_family_features(current_passengers(spark, root)).select("passenger_id", "family_size", "alone")


DERIVE_FAMILY_FEATURES_SQL = f"""
SELECT passenger_id, sib_sp + parch AS family_size,
       CASE WHEN sib_sp + parch = 0 THEN 1 ELSE 0 END AS alone
FROM ({CURRENT_PASSENGERS_SQL})
"""


# ---------------------------------------------------------------- unlabelled passengers


def current_new_passengers(spark: SparkSession, root: str) -> DataFrame:
    """One row per unlabelled passenger; rows sharing an id are exact copies."""
    return one_per_key(read_table(spark, root, "new_passengers"), ["passenger_id"])


def dedup_new_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Write the current unlabelled passenger table and return it."""
    path = new_output_dir(spark, "current_new_passengers")
    current_new_passengers(spark, root).write.parquet(path)
    return spark.read.parquet(path)


DEDUP_NEW_PASSENGERS_SQL = "SELECT DISTINCT * FROM new_passengers"
