"""Append-only sync to the destination sheet, the key ledger and result dumps."""

from __future__ import annotations

import os

import pytest
from tidemark.schemas import AUDIT_SHEET, SHEET_COLUMNS
from tidemark.sources.dumps import dump_rows, rejected_lines


def _batch(spark, keys):
    rows = [tuple(["x"] * 11 + [k]) for k in keys]
    return spark.createDataFrame(rows, AUDIT_SHEET)


def _sheet(spark, path, keys, last_name="conversation_id"):
    schema = AUDIT_SHEET if last_name == "conversation_id" else ", ".join(
        [f"{c} string" for c in SHEET_COLUMNS[:-1]] + [f"{last_name} string"])
    spark.createDataFrame([tuple(["y"] * 11 + [k]) for k in keys], schema).write.parquet(path)


def _keys(df):
    return sorted(r["conversation_id"] for r in df.collect())


DUMP = [
    " call_id | actual_skill | conversation_id",
    "---------+--------------+-----------------",
    "       1 | B            | c1",
    "         | a---b        | c2",
    "       3 | x|y          | c3",
    "(3 rows)",
    "",
    "Time: 12.5 ms",
]


def test_dump_parsing(spark):
    lines = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(DUMP)],
                                  "dump_id bigint, line_no int, line string")
    cols = ["call_id", "actual_skill", "conversation_id"]
    rows = [tuple(r)[2:] for r in dump_rows(lines, cols).orderBy("line_no").collect()]
    assert rows == [("1", "B", "c1"), ("", "a---b", "c2")]
    rejected = [r["line_no"] for r in rejected_lines(lines, cols).orderBy("line_no").collect()]
    assert rejected == [5, 8]
