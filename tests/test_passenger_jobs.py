"""Passenger jobs against SQL statements of the same results, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, same_frames
from tabml.plans import passengers as P

CASES = [
    (P.merge_passenger_loads, P.MERGE_PASSENGER_LOADS_SQL),
    (P.dedup_new_passengers, P.DEDUP_NEW_PASSENGERS_SQL),
    (P.passenger_preview, P.PASSENGER_PREVIEW_SQL),
    (P.missing_counts, P.MISSING_COUNTS_SQL),
    (P.sparse_columns, P.SPARSE_COLUMNS_SQL),
    (P.category_value_counts, P.CATEGORY_VALUE_COUNTS_SQL),
    (P.extract_titles, P.EXTRACT_TITLES_SQL),
    (P.normalize_titles_job, P.NORMALIZE_TITLES_SQL),
    (P.title_counts, P.TITLE_COUNTS_SQL),
    (P.mean_age_by_title, P.MEAN_AGE_BY_TITLE_SQL),
    (P.title_age_summary, P.TITLE_AGE_SUMMARY_SQL),
    (P.embarked_counts_before_after_fill, P.EMBARKED_COUNTS_BEFORE_AFTER_FILL_SQL),
    (P.survival_rate_by_group, P.SURVIVAL_RATE_BY_GROUP_SQL),
    (P.fill_age_by_title_constants, P.FILL_AGE_BY_TITLE_CONSTANTS_SQL),
    (P.fill_age_by_group_mean, P.FILL_AGE_BY_GROUP_MEAN_SQL),
    (P.fill_embarked_constant, P.FILL_EMBARKED_CONSTANT_SQL),
    (P.fill_embarked_mode, P.FILL_EMBARKED_MODE_SQL),
    (P.derive_family_features_job, P.DERIVE_FAMILY_FEATURES_SQL),
    (P.passenger_load_conflicts, P.PASSENGER_LOAD_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, any_root, job, sql):
    assert_same_rows(job(spark, any_root), duck(any_root), sql)


def test_current_table_has_one_row_per_passenger(spark, odd):
    current = P.current_passengers(spark, odd)
    loads = P.passengers(spark, odd)
    assert current.count() == loads.select("passenger_id").distinct().count()


def test_upsert_is_order_free_and_idempotent(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    loads = P.passengers(spark, odd)
    cut = loads.approxQuantile("passenger_id", [0.5], 0.0)[0]
    first, second = loads.where(F.col("passenger_id") < cut), loads.where(F.col("passenger_id") >= cut)
    early, late = loads.where(F.dayofyear("loaded_at") < 200), loads.where(F.dayofyear("loaded_at") >= 200)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    P.upsert_current(spark, a, late, str(tmp_path / "sa1"))
    P.upsert_current(spark, a, early, str(tmp_path / "sa2"))
    P.upsert_current(spark, a, early, str(tmp_path / "sa3"))  # replayed load
    P.upsert_current(spark, b, first, str(tmp_path / "sb1"), bucket_rows=first.count() // 3)
    P.upsert_current(spark, b, second, str(tmp_path / "sb2"))
    want = P.current_of(loads)
    cols = sorted(want.columns)
    for table in (a, b):
        got = P.read_current(spark, table)
        assert same_frames(got.select(cols), want.select(cols))
    layout = spark.read.parquet(b).select("buckets", "bucket").distinct().collect()
    assert {row.buckets for row in layout} == {len(layout)} and len(layout) > 1


def test_conflicts_report_changed_fields(spark, odd):
    conflicts = P.passenger_load_conflicts(spark, odd).collect()
    assert conflicts, "the odd tables carry corrected loads"
    for r in conflicts:
        assert r.versions >= 2 and r.first_loaded_at < r.last_loaded_at
        assert set(r.changed_fields) <= set(P.VERSIONED_FIELDS)


def test_conflicts_match_a_direct_comparison(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        """
        WITH v AS (SELECT DISTINCT * FROM passengers),
        f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at) = 1),
        l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) = 1),
        n AS (SELECT passenger_id, count(DISTINCT loaded_at) AS versions FROM v GROUP BY 1 HAVING count(DISTINCT loaded_at) > 1)
        SELECT n.passenger_id, n.versions,
          list_filter([CASE WHEN f.survived IS DISTINCT FROM l.survived THEN 'survived' END,
                       CASE WHEN f.pclass IS DISTINCT FROM l.pclass THEN 'pclass' END,
                       CASE WHEN f.name IS DISTINCT FROM l.name THEN 'name' END,
                       CASE WHEN f.sex IS DISTINCT FROM l.sex THEN 'sex' END,
                       CASE WHEN f.age IS DISTINCT FROM l.age THEN 'age' END,
                       CASE WHEN f.sib_sp IS DISTINCT FROM l.sib_sp THEN 'sib_sp' END,
                       CASE WHEN f.parch IS DISTINCT FROM l.parch THEN 'parch' END,
                       CASE WHEN f.ticket IS DISTINCT FROM l.ticket THEN 'ticket' END,
                       CASE WHEN f.fare IS DISTINCT FROM l.fare THEN 'fare' END,
                       CASE WHEN f.cabin IS DISTINCT FROM l.cabin THEN 'cabin' END,
                       CASE WHEN f.embarked IS DISTINCT FROM l.embarked THEN 'embarked' END], lambda x: x IS NOT NULL)
        FROM n JOIN f USING (passenger_id) JOIN l USING (passenger_id)
        """
    ).fetchall()
    want = sorted((r[0], r[1], tuple(r[2])) for r in rows)
    got = sorted(
        (r.passenger_id, r.versions, tuple(r.changed_fields))
        for r in P.passenger_load_conflicts(spark, sf001).collect()
    )
    assert got == want


def test_validation_rules(spark):
    from pyspark.sql import Row

    # Invented passenger rows, one per rule, made up for this test.
    rows = [
        Row(passenger_id=1, survived=None, pclass=1, name="A, Mr. B", sex="male", age=1.0, sib_sp=0, parch=0, fare=1.0, embarked="S"),
        Row(passenger_id=2, survived=2, pclass=0, name="A, Mr. B", sex=" male", age=float("nan"), sib_sp=-1, parch=None, fare=-1.0, embarked="s"),
        Row(passenger_id=3, survived=1, pclass=2, name="Ab Cd", sex="female", age=None, sib_sp=0, parch=0, fare=None, embarked=None),
        Row(passenger_id=4, survived=0, pclass=3, name=None, sex=None, age=-0.5, sib_sp=0, parch=0, fare=float("nan"), embarked=""),
    ]
    df = spark.createDataFrame(rows)
    got = sorted((r.passenger_id, r.rule) for r in P.validate_rows(df).collect())
    assert got == sorted([
        (1, "survived_missing"),
        (2, "survived_range"), (2, "pclass_range"), (2, "sex_value"), (2, "age_invalid"),
        (2, "fare_invalid"), (2, "embarked_value"), (2, "sib_sp_range"), (2, "parch_range"),
        (3, "name_title"),
        (4, "name_title"), (4, "sex_value"), (4, "age_invalid"), (4, "fare_invalid"), (4, "embarked_value"),
    ])


def test_profile_of_every_table(spark, any_root):
    from tabml.plans import profiles

    assert_same_rows(
        profiles.missing_counts_all_tables(spark, any_root), duck(any_root), profiles.MISSING_COUNTS_ALL_TABLES_SQL
    )


def test_validation_matches_row_by_row_rules(spark, odd):
    import math
    import re

    def fails(r):
        out = []
        if r.survived is None:
            out.append("survived_missing")
        elif r.survived not in (0, 1):
            out.append("survived_range")
        if r.pclass not in (1, 2, 3):
            out.append("pclass_range")
        if r.sex not in ("male", "female"):
            out.append("sex_value")
        for col, rule in (("age", "age_invalid"), ("fare", "fare_invalid")):
            v = r[col]
            if v is not None and (math.isnan(v) or v < 0):
                out.append(rule)
        if r.embarked is not None and r.embarked not in ("S", "C", "Q"):
            out.append("embarked_value")
        for col in ("sib_sp", "parch"):
            if r[col] is None or r[col] < 0:
                out.append(f"{col}_range")
        if r.name is None or not re.search(r"[A-Za-z]\.", r.name):
            out.append("name_title")
        return out

    want = sorted((r.passenger_id, rule) for r in P.current_passengers(spark, odd).collect() for rule in fails(r))
    got = sorted((r.passenger_id, r.rule) for r in P.validate_passenger_rows(spark, odd).collect())
    assert got == want


def test_buckets_are_copied_without_a_shuffle(spark, tmp_path):
    rows = P.in_buckets(spark.range(200).select(F.col("id").alias("passenger_id")), 5)
    P.write_buckets(rows, str(tmp_path / "staged"))
    staged = spark.read.parquet(str(tmp_path / "staged"))
    P.write_buckets(staged.where("bucket > 1"), str(tmp_path / "table"), dealt=True)
    P.write_buckets(staged.where("bucket < 3"), str(tmp_path / "table"), dealt=True)
    copied = spark.read.parquet(str(tmp_path / "table"))
    assert same_frames(copied, rows)
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 5
