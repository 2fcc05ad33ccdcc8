"""Profiles from merged summaries against the whole table, within their stated errors."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabml.operators.summaries import add_summaries, profile, summarize
from tabml.plans.profiles import profile_passenger_loads
from tabml.sources.tables import read_table


def check(rows, schema, got):
    got = {r.column_name: r for r in got.collect()}
    assert set(got) == {f.name for f in schema.fields}
    for i, field in enumerate(schema.fields):
        made, kind = got[field.name], field.dataType.simpleString()
        values = [r[i] for r in rows if r[i] is not None and not (kind == "double" and math.isnan(r[i]))]
        assert (made.rows, made.missing) == (len(rows), len(rows) - len(values))
        assert abs(made.distinct_values - len(set(values))) <= 0.05 * len(set(values))
        for q, name in ((0.05, "p05"), (0.5, "median"), (0.95, "p95")):
            if kind in ("int", "bigint", "double") and values:
                place, reach = math.ceil(q * len(values)), math.ceil(0.01 * len(values))
                first = sum(v < made[name] for v in values) + 1
                assert made[name] in values and first - reach <= place <= first + values.count(made[name]) - 1 + reach
            else:
                assert made[name] is None
        counts = Counter(values)
        if kind == "string" and values:
            assert counts[made.most_frequent] >= max(counts.values()) - 0.001 * len(rows) and made.most_frequent in counts
        else:
            assert made.most_frequent is None


def test_passenger_profile(spark, any_root):
    loads = read_table(spark, any_root, "passengers")
    check(loads.collect(), loads.schema, profile_passenger_loads(spark, any_root))


@pytest.mark.parametrize("loads", [1, 4])
def test_any_loads_give_the_profile_of_the_whole(spark, tmp_path, loads):
    df = spark.range(30_000).selectExpr(
        "id", "cast(id % 9 as int) day", "if(id % 50 = 0, 'often', concat('v', id)) text", "cast(null as string) nothing",
        "if(id % 3 = 0, double('nan'), id * id % 977 / 7D) value", "cast('' as string) blank", "if(id % 2 = 0, 0D, -0D) zero",
    ).repartition(8)
    for part in range(loads):
        add_summaries(spark, str(tmp_path / "table"), summarize(df.where(F.col("id") % loads == part), F.col("day")), str(tmp_path / "stage"))
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert stored.count() == 9 * len(df.columns)
    check(df.collect(), df.schema, profile(stored))
