"""Tables between steps last as long as they are needed."""

from __future__ import annotations

import os

import pytest

from tabml.llm.stored import passing_tables, stored


def folder(table) -> str:
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_passing_tables_are_removed_and_results_stay(spark):
    before = stored(spark.range(3), "before")
    with passing_tables(spark):
        step = folder(passing := stored(before.selectExpr("id + 1 AS id"), "step"))
        result = stored(passing.selectExpr("id * 2 AS id"), "result", keep=True)
        assert os.path.exists(step)
    assert not os.path.exists(step)
    assert sorted(r.id for r in result.collect()) == [2, 4, 6]
    assert before.count() == 3


def test_a_failed_block_leaves_no_tables(spark):
    with pytest.raises(ZeroDivisionError), passing_tables(spark):
        step = folder(stored(spark.range(3), "step"))
        1 / 0
    assert not os.path.exists(step)
