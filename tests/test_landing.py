"""Landing discovery, CSV parsing, classification and inference against
plain-Python versions built on the csv module."""

from __future__ import annotations

import csv
import os
import re
from datetime import date

import duckdb
import pytest
from tests.conftest import data_dir

FOLDERS = os.environ.get("LANDING_FOLDERS", "sf0.001,sf0.01,odd").split(",")


def _listing_and_lines(folder):
    con = duckdb.connect()
    root = data_dir(folder)
    files = con.execute(f"SELECT file_id, path FROM '{root}/landing_files.parquet'").fetchall()
    lines = con.execute(f"SELECT file_id, line_no, line FROM '{root}/landing_lines.parquet'").fetchall()
    return files, lines


def _read(spark, folder):
    root = data_dir(folder)
    return (
        spark.read.parquet(f"{root}/landing_files.parquet"),
        spark.read.parquet(f"{root}/landing_lines.parquet"),
    )


def py_fields(line: str) -> list:
    line = line[:-1] if line.endswith("\r") else line
    row = next(csv.reader([line])) if line != "" else [""]
    return [v if v != "" else None for v in row]


def py_manifest(files):
    out = {}
    for fid, path in files:
        parts = path.split("/")
        if path.endswith(".csv") and len(parts) >= 3:
            out[fid] = (parts[1], f"{parts[1]}_{parts[-1][:-4]}".lower(), path)
    return out


def py_scan(lines):
    heads = {}
    for fid, no, line in lines:
        if no == 1:
            text = line[:-1] if line.endswith("\r") else line
            heads[fid] = py_fields(text.lstrip("﻿") if text.startswith("﻿") else text)
    out = {}
    for fid, no, line in lines:
        if no == 1 or fid not in heads:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text.strip() == "":
            continue
        fields = py_fields(text)
        for i, name in enumerate(heads[fid]):
            out[(fid, no, i + 1)] = (name, fields[i] if i < len(fields) else None)
    return out


def py_date(t):
    for pat, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"),
                       (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")):
        m = re.fullmatch(pat, t)
        if m:
            a, b, c = map(int, m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c, a, b)
            try:
                date(y, mo, d)
                return True
            except ValueError:
                return False
    return False


def py_type(v):
    if v is None or v.strip(" ") == "":
        return "string"
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?\d+", t):
        return "int"
    if re.fullmatch(r"[+-]?(\d+\.\d*|\.\d+|\d+)([eE][+-]?\d+)?", t):
        return "double"
    if py_date(t):
        return "date"
    return "string"


def test_classify_rules(spark):
    values = ["12", "20240315", "1.5", "1e3", ".5", "2024/03/15", "3/5/2024", "15/03/2024", "2023-02-30", "", None,
              "nan", "inf", "1_000", " 7 ", "-3", "+4", "2024-3-5"]
    want = ["int", "int", "double", "double", "double", "date", "date", "string", "string", "string", "string",
            "string", "string", "string", "int", "int", "int", "date"]
    from strata.functions.parse import value_type

    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(value_type("v")).collect()] == want


def py_infer(lines):
    by_file = {}
    for fid, no, line in lines:
        by_file.setdefault(fid, {})[no] = line
    out = {}
    for fid, rows in by_file.items():
        if 1 not in rows:
            continue
        head = py_fields(rows[1])
        for i, name in enumerate(head):
            typ = "string"
            for no in range(2, 52):
                if no not in rows:
                    continue
                f = py_fields(rows[no])
                if i < len(f) and f[i] is not None and f[i].strip() != "":
                    typ = py_type(f[i])
                    break
            clean = (name or "").strip(" \t\n\r\x0b\x0c")
            out[(fid, i + 1)] = (clean, typ)
    return out
