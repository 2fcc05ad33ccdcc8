"""The manifest line rules written as plain Python, used to check the Spark parser."""

from __future__ import annotations

import re

LABELLED = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
UNLABELLED = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
TYPES = ["bigint", "int", "int", "str", "str", "double", "int", "int", "str", "double", "str", "str"]
NAMES = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch",
         "ticket", "fare", "cabin", "embarked"]


def clean(line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    return line


def split(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if f == "":
            out.append(None)
        elif len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(f)
    return out


def classify(lines):
    """lines: iterable of (file_name, line_no, line). Returns {(file, no): (kind, reason, row)}."""
    distinct = {}
    for f, n, line in lines:
        distinct[(f, n)] = line
    labelled = {f: clean(line) == LABELLED for (f, n), line in distinct.items() if n == 1}
    result = {}
    for (f, n), line in distinct.items():
        text = clean(line)
        lab = labelled.get(f, False)
        if text in (LABELLED, UNLABELLED):
            result[(f, n)] = ("header", None, None)
            continue
        if re.fullmatch(" *", text):
            result[(f, n)] = ("blank", None, None)
            continue
        fields = split(text)
        expected = 12 if lab else 11
        if len(fields) != expected:
            result[(f, n)] = ("rejected", "field_count", None)
            continue
        if not lab:
            fields = [fields[0], None] + fields[1:]
        ok = fields[0] is not None
        row = {}
        for name, typ, v in zip(NAMES, TYPES, fields):
            if v is None:
                row[name] = None
            elif typ in ("int", "bigint"):
                if INT.fullmatch(v) and (typ == "bigint" or -2**31 <= int(v) < 2**31):
                    row[name] = int(v)
                else:
                    ok = False
            elif typ == "double":
                if DEC.fullmatch(v):
                    row[name] = float(v)
                else:
                    ok = False
            else:
                row[name] = v
        result[(f, n)] = ("data", None, row) if ok else ("rejected", "bad_number", None)
    return result
