"""Sentence fields, heading dates and whitespace rules, evaluated as Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.metadata import metadata_columns
from tidemark.functions.text import (action_type, collapse_whitespace, has_date, heading_date, issuer_company,
                                     issuer_ticker, ratio, strip_whitespace, valid_iso_date)

# (sentence, company, ticker, action_type, ratio); issuers and sentences are invented.
SENTENCES = [
    ("United (UNC) performed a 10 for 1 stock split...", "United", "UNC", "Stock Split", "10 for 1"),
    ("Example Corp (EXAM) performed a 2 for 1 stock split.", "Example Corp", "EXAM", "Stock Split", "2 for 1"),
    ("Test Industries (TEST) performed a 1:8 consolidation", "Test Industries", "TEST", "Consolidation", "1:8"),
    ("Birch Inc. (Class A) (BIR.A) performed a 1-for-8 consolidation", "Birch Inc", "BIR.A", "Consolidation", "1-for-8"),
    ("Cedar Ltd. ( CDR ) announced a spin-off at 1 TO 2.5", "Cedar Ltd", "CDR", "Spinoff", "1 TO 2.5"),
    ("Delta (USA) (DLT) performed a merger", "Delta", "DLT", "Merger", ""),
    ("Delta (USA) (DLT) announced a merger", "Delta", "USA", "Merger", ""),
    ("Elm Fund (Series 2) units (ELM) face redemption", "Elm Fund", "ELM", "Redemption", ""),
    ("Fir Holdings performed a name change", "Fir Holdings", "", "Name Change", ""),
    ("Gum Trust (GUM.UN) performed a rights distribution", "Gum Trust", "", "Rights Distribution", ""),
    ("Hazel Acquisition Corp (HAZ) performed a liquidation", "Hazel Acquisition Corp", "HAZ", "Acquisition", ""),
    ("Ivy Co. (IVY) performed a 1 for 1,000 reverse stock split", "Ivy Co", "IVY", "Stock Split", "1 for 1"),
    ("Juniper (JUN) performed a 1-for-4 reorganization at 9:30", "Juniper", "JUN", "Reorganization", "9:30"),
    ("Kauri (KAU) paid dividends from 2024 to 2025", "Kauri", "KAU", "Other", "2024 to 2025"),
    ("Larch LLC (LAR)\n performed a stock dividend", "Larch LLC", "LAR", "Dividend", ""),
    ("Maple Fund (MPL) performed a liquidation", "Maple Fund", "MPL", "Liquidation", ""),
    ("X (X) performed a merger with another issuer", "X", "X", "Merger", ""),
    ("Trading resumes next week for all affected holders", "", "", "Other", ""),
    ("Oak Corp. (OAK) performed a forward split", "Oak Corp", "OAK", "Stock Split", ""),
]


def test_sentence_fields(spark):
    df = spark.createDataFrame([(s,) for s, *_ in SENTENCES], "t string")
    t = collapse_whitespace(F.col("t"))
    got = df.select(issuer_company(t), issuer_ticker(t), action_type(t), ratio(t)).collect()
    for (sentence, company, ticker, kind, r), row in zip(SENTENCES, got):
        assert tuple(row) == (company, ticker, kind, r), sentence


def test_null_sentence_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(issuer_company(F.col("t")), issuer_ticker(F.col("t")),
                    action_type(F.col("t")), ratio(F.col("t"))).first()
    assert tuple(row) == (None, None, None, None)


HEADINGS = [
    ("July 10, 2025", "2025-07-10"),
    ("Week of march 3rd 2025", "2025-03-03"),
    ("August 1st, 2024 to August 9th, 2024", "2024-08-01"),
    ("February 30, 2025", "2025-02-30"),
    ("JULY 4TH, 2025", "JULY 4TH, 2025"),
    ("Jul 10, 2025", None),
    ("July 10,2025", None),
    ("April 9,\n  2025", "2025-04-09"),
    ("", None),
    (None, None),
]


def test_heading_dates(spark):
    df = spark.createDataFrame(HEADINGS, "h string, want string")
    for row in df.select(heading_date(F.col("h")).alias("got"), "want", "h", has_date(F.col("h")).alias("has")).collect():
        assert row["got"] == row["want"], row["h"]
        assert bool(row["has"]) == (row["want"] is not None), row["h"]


@pytest.mark.parametrize("text,collapsed,stripped", [
    ("  a \t b\n", "a b", "a \t b"),
    (" x y ", "x y", "x y"),
    ("\x1ckey\x1f", "key", "key"),
    ("", "", ""),
])
def test_whitespace(spark, text, collapsed, stripped):
    row = spark.createDataFrame([(text,)], "t string").select(
        collapse_whitespace(F.col("t")), strip_whitespace(F.col("t"))).first()
    assert tuple(row) == (collapsed, stripped)


def test_valid_iso_date(spark):
    df = spark.createDataFrame([("2025-02-28",), ("2025-02-30",), ("JULY 4TH, 2025",), ("2025-2-3",)], "d string")
    got = [r[0] for r in df.select(valid_iso_date(F.col("d")).cast("string")).collect()]
    assert got == ["2025-02-28", None, None, None]


@pytest.mark.parametrize("text,number,session", [
    ('{"From": 1.50, "session_id": "1.50 is 1e3"}', "1.50", "1.50 is 1e3"),
    ('{"From":1e3,"session_id":-0.10E+2}', "1e3", "-0.10E+2"),
    ('{"From": 12345678901234567890123, "session_id": "a\\"2.0"}', "12345678901234567890123", 'a"2.0'),
    ('{"From": "first", "session_id": null, "From": 2.0}', "2.0", None),
    ('{"From": {"a": 1.5, "a": "2"}, "session_id": [1, 2.5]}', '{"a":1.5,"a":"2"}', "[1,2.5]"),
    ('{"From": 1.50', None, None), ("", None, None), (None, None, None),
    ('{"session_id": "' + "x 1.0 " * 5000 + '"}', None, "x 1.0 " * 5000),
    ("{" + ", ".join(f'"k{i}": {i}.0' for i in range(5000)) + ', "From": 7.10}', "7.10", None),
])
def test_metadata_values_as_written(spark, text, number, session):
    row = metadata_columns(spark.createDataFrame([(text,)], "metadata string")).first()
    assert (row["from_number"], row["session_id"]) == (number, session)
