"""Manifest parsing against a plain-Python statement of the line rules."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from manifest_rules import NAMES, classify
from tabml.plans import manifest as M
from tabml.sources.manifest import classify_lines, file_summary, parsed_rows, rejected_lines

LABELLED = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
UNLABELLED = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"



def record(number, header=LABELLED, **fields):
    """A made-up manifest line: plain values but for the fields that the case is about."""
    plain = dict.fromkeys(LABELLED.split(","), 1) | {"Name": "N", "Sex": "male", "Ticket": "T", "Embarked": "S"}
    values = plain | {"PassengerId": number} | fields
    return ",".join(str(values[column]) for column in header.split(","))


def unlabelled(number, **fields):
    return record(number, UNLABELLED, **fields)


# One line for each dirty case, made up for this test.
LINES = [
    ("a.csv", 1, "\ufeff" + LABELLED + "\r"),
    ("a.csv", 2, record(1, Cabin="") + "\r"),
    ("a.csv", 3, record(2, Name='"Last, Mrs. First ""Nick"" (Other)"', Age=0.5, Cabin="C1 C2") + "\r"),
    ("a.csv", 4, "   \r"),
    ("a.csv", 5, "\r"),
    ("a.csv", 6, LABELLED + "\r"),
    ("a.csv", 7, record(3, Age="unknown") + "\r"),
    ("a.csv", 8, record(4, Name='"Last, First"').split(" ")[0]),
    ("a.csv", 9, record(5) + ",extra\r"),
    ("a.csv", 10, record("") + "\r"),
    ("a.csv", 11, record(6, Fare="N/A") + "\r"),
    ("a.csv", 12, record(7, Name="Ö", Age="") + "\r"),
    ("a.csv", 12, record(7, Name="Ö", Age="") + "\r"),
    ("a.csv", 13, record(8, Name="\u0001\u0002") + "\r"),
    ("b_unlabelled.csv", 1, UNLABELLED),
    ("b_unlabelled.csv", 2, unlabelled(11)),
    ("b_unlabelled.csv", 3, unlabelled(12, Name='"Last, First"')),
    ("b_unlabelled.csv", 4, unlabelled(13) + ","),
    ("b_unlabelled.csv", 5, unlabelled(14, Pclass="x2")),
    ("b_unlabelled.csv", 6, unlabelled(99999999999)),
]


def _frame(spark, lines):
    when = dt.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(f, n, line, when) for f, n, line in lines],
        "file_name string, line_no int, line string, loaded_at timestamp_ntz",
    )


def _compare(classified, lines):
    ref = classify(lines)
    want_rows = {k: v[2] for k, v in ref.items() if v[0] == "data"}
    want_rej = {k: v[1] for k, v in ref.items() if v[0] == "rejected"}
    got_rows = {(r.file_name, r.line_no): {n: r[n] for n in NAMES} for r in parsed_rows(classified).collect()}
    got_rej = {(r.file_name, r.line_no): r.reason for r in rejected_lines(classified).collect()}
    assert got_rows == want_rows
    assert got_rej == want_rej


def test_invented_lines(spark):
    df = _frame(spark, LINES)
    classified = classify_lines(df)
    _compare(classified, LINES)
    rows = {(r.file_name, r.line_no): r for r in parsed_rows(classified).collect()}
    assert rows[("a.csv", 3)].name == 'Last, Mrs. First "Nick" (Other)'
    assert rows[("a.csv", 2)].cabin is None and rows[("b_unlabelled.csv", 2)].survived is None
    rejected = {(r.file_name, r.line_no): r.reason for r in rejected_lines(classified).collect()}
    assert rejected[("a.csv", 7)] == "bad_number" and rejected[("a.csv", 8)] == "field_count"
    assert rejected[("a.csv", 10)] == "bad_number"
    assert rejected[("b_unlabelled.csv", 4)] == "field_count"


def test_summary_law(spark):
    df = _frame(spark, LINES)
    summary = {r.file_name: r for r in file_summary(df, classify_lines(df)).collect()}
    a = summary["a.csv"]
    assert (a.lines, a.header_lines, a.blank_lines) == (13, 2, 2)
    assert a.deliveries == 1 and a.labelled and not summary["b_unlabelled.csv"].labelled
    for r in summary.values():
        assert r.parsed_rows + r.rejected_lines + r.header_lines + r.blank_lines == r.lines


def test_table_matches_plain_python_rules(spark, any_root):
    table = M.read_table(spark, any_root, "manifest_lines")
    raw = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{any_root}/manifest_lines.parquet')"
    ).fetchall()
    _compare(classify_lines(table), raw)


def test_ingest_skips_processed_files_and_is_idempotent(spark, tmp_path):
    out = str(tmp_path / "ingest")
    first = [l for l in LINES if l[0] == "a.csv"]
    key_a = M.ingest(spark, _frame(spark, first), out)
    M.ingest(spark, _frame(spark, LINES), out)  # a.csv is skipped, b is added
    assert M.ingest(spark, _frame(spark, LINES), out) is None  # nothing left to do
    M.write_batch(spark, _frame(spark, first), out, key_a)  # a replayed batch overwrites
    loads = M.read_loads(spark, out)
    keys = [(r.file_name, r.line_no) for r in loads.collect()]
    assert len(keys) == len(set(keys))
    ref = classify(LINES)
    assert set(keys) == {k for k, v in ref.items() if v[0] == "data"}


def test_uncommitted_batch_is_invisible(spark, tmp_path):
    out = str(tmp_path / "ingest")
    classified = classify_lines(_frame(spark, LINES))
    # A batch that wrote its rows but crashed before committing.
    parsed_rows(classified).write.parquet(os.path.join(out, "passenger_loads", "batch=crashed"))
    M.ingest(spark, _frame(spark, LINES), out)
    keys = [(r.file_name, r.line_no) for r in M.read_loads(spark, out).collect()]
    assert len(keys) == len(set(keys)) == len(parsed_rows(classified).collect())


def test_many_quotes_in_one_line(spark):
    lines = [("q.csv", 1, LABELLED), ("q.csv", 2, '"' * 100_000 + ",x")]
    kinds = {r.line_no: r.kind for r in classify_lines(_frame(spark, lines)).collect()}
    assert kinds == {1: "header", 2: "rejected"}


def test_file_in_two_batches_is_ingested_whole(spark, tmp_path):
    out = str(tmp_path / "ingest")
    for part in (LINES[:9] + LINES[14:16], LINES[9:14] + LINES[16:], LINES):
        M.ingest(spark, _frame(spark, part), out)
    _compare_tables(M.read_loads(spark, out), M.read_quarantine(spark, out), LINES)


def _compare_tables(loads, rejected, lines):
    """Each well-formed and each rejected line is stored once."""
    want = classify(lines)
    for rows, kind in ((loads, "data"), (rejected, "rejected")):
        got = sorted((r.file_name, r.line_no) for r in rows.collect())
        assert got == sorted(key for key, found in want.items() if found[0] == kind)


def test_nothing_ingested_yet(spark, tmp_path):
    out = str(tmp_path / "ingest")
    assert M.ingest(spark, _frame(spark, LINES).limit(0), out) is None
    before = M.read_loads(spark, out), M.read_quarantine(spark, out)
    assert [table.count() for table in before] == [0, 0]
    M.ingest(spark, _frame(spark, LINES), out)
    assert [table.schema for table in before] == [M.read_loads(spark, out).schema, M.read_quarantine(spark, out).schema]
