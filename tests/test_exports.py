"""The export-file parser against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb
import pytest

from lastmile import jobs
from lastmile.schema import EVENT_COLUMNS, EVENT_LINE_SCHEMA
from lastmile.sources.exports import event_file_rejects, load_event_files

_TS = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)$")


def brute_force(lines):
    files = {}
    for f, n, text in lines:
        files.setdefault(f, []).append((n, text))
    good, bad = [], []
    for f, ls in files.items():
        ls.sort()
        header_no, header = ls[0]
        h = header[:-1] if header.endswith("\r") else header
        h = h[1:] if h.startswith("﻿") else h
        names = [x.lower() for x in next(csv.reader([h]))] if h else []
        ok = sorted(names) == sorted(c.lower() for c in EVENT_COLUMNS)
        for n, text in ls:
            t = text[:-1] if text.endswith("\r") else text
            if t == "":
                continue
            if not ok:
                bad.append((f, n, text, "bad_header"))
                continue
            if n == header_no:
                continue
            fields = next(csv.reader([t]))
            if len(fields) != 6:
                bad.append((f, n, text, "field_count"))
                continue
            rec = dict(zip(names, fields))
            ts = rec["timestamp"]
            if ts and not _TS.match(ts):
                bad.append((f, n, text, "bad_timestamp"))
                continue
            value = dt.datetime.fromisoformat(ts.replace("T", " ")) if ts else None
            good.append((f, n) + tuple(rec[c.lower()] for c in EVENT_COLUMNS[:5]) + (value,))
    return sorted(good), sorted(bad)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_parser_matches_brute_force(spark, data_root, sample):
    d = f"{data_root}/{sample}"
    lines = duckdb.sql(f"SELECT FileName, LineNo, Line FROM '{d}/event_lines.parquet'").fetchall()
    good, bad = brute_force(lines)
    assert sorted(tuple(r) for r in jobs.load_event_files(spark, d).collect()) == good
    assert sorted(tuple(r) for r in jobs.event_file_rejects(spark, d).collect()) == bad


def test_odd_lines(spark):
    # Made-up export lines covering the awkward cases.
    lines = [
        ("a.csv", 1, "﻿timestamp,orderid,status,orderrequestorid,pincode,partnerid\r"),
        ("a.csv", 2, '2024-10-01 10:00:00,"O,1",Accepted,R1,500001,P1\r'),
        ("a.csv", 3, ",O2,PendingAssignment,R1,500001,"),
        ("a.csv", 4, "01/10/2024 10:00:00,O3,Accepted,R1,500001,P1"),
        ("a.csv", 5, "2024-10-01T10:00:00.5,O4,Accepted,R1,500001"),
        ("a.csv", 6, "\r"),
        ("a.csv", 7, '2024-10-01T10:00:00.123456,"O""5",Accepted,R1,500001,P1'),
        ("b.csv", 1, "OrderID,Status"),
        ("b.csv", 2, "O6,Accepted"),
    ]
    df = spark.createDataFrame(lines, EVENT_LINE_SCHEMA)
    good = {r["LineNo"]: tuple(r)[2:] for r in load_event_files(df).collect()}
    assert good[2] == ("O,1", "R1", "P1", "500001", "Accepted", dt.datetime(2024, 10, 1, 10))
    assert good[3] == ("O2", "R1", "", "500001", "PendingAssignment", None)
    assert good[7][0] == 'O"5' and good[7][5] == dt.datetime(2024, 10, 1, 10, 0, 0, 123456)
    rejects = {(r["FileName"], r["LineNo"]): r["reason"] for r in event_file_rejects(df).collect()}
    assert rejects == {
        ("a.csv", 4): "bad_timestamp",
        ("a.csv", 5): "field_count",
        ("b.csv", 1): "bad_header",
        ("b.csv", 2): "bad_header",
    }


def test_quoted_fields_of_any_length(spark):
    """Made-up lines: long, unclosed and partly quoted fields keep their text."""
    from pyspark.sql import functions as F

    from lastmile.sources.exports import _strip_cr, split_csv_line

    long, escaped = "x" * 200_000, '""' * 20_000
    lines = ['"P"x,b', f'"{long}",b', f'"{escaped}",b', '"open,b', "a,b\r\r"]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    got = [r[0] for r in df.orderBy("n").select(split_csv_line(_strip_cr(F.col("line")))).collect()]
    assert got == [['"P"x', "b"], [long, "b"], ['"' * 20_000, "b"], ['"open', "b"], ["a", "b\r"]]
