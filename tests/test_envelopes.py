"""Saved envelopes: parsing, validation, field checks, CSV round trip and statistics."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans.envelopes import (envelope_field_check, envelope_notices, envelope_quarantine,
                                      envelope_validation, export_csv, notice_previews,
                                      read_csv_export)
from tidemark.plans.notice_history import company_name_groups, merge_batch, read_history
from tidemark.plans.notice_stats import (action_type_share, monthly_action_counts, notice_report,
                                         top_companies, top_ratios)
from tidemark.schemas import ENVELOPES, NOTICE_FIELDS


def _notice(date, company, ticker, kind, ratio, details):
    return dict(zip(NOTICE_FIELDS, [date, company, ticker, kind, ratio, details]))


# Invented issuers and sentences.
N1 = _notice("2025-07-10", "Birch Inc", "BIR.A", "Consolidation", "1-for-8",
             "Birch Inc. (Class A) (BIR.A) performed a 1-for-8 consolidation")
N2 = _notice("2025-07-11", "Cedar Ltd", "CDR", "Spinoff", "2:1",
             "Cedar Ltd. ( CDR ) announced a spin-off at 1 TO 2.5")
N3 = _notice("2025-02-30", "Delta", "DLT", "Stock Split", "2 for 1",
             "Delta (DLT) performed a 2 for 1 stock split, \"quoted\"\nsecond line")


def _body(notices, status="success", total=None, scraped="2025-10-01T10:00:00.5", indent=None):
    meta = {"total_actions": len(notices) if total is None else total, "scraped_at": scraped,
            "source_url": "https://broker.example/en/corporate-actions",
            "scraper_version": "1.4", "status": status, "method_used": "plain_http"}
    return json.dumps({"corporate_actions": notices, "metadata": meta}, indent=indent)


def _envelopes(spark):
    rows = [
        (1, "a.json", _body([N1, N2, N3], indent=2)),
        (2, "b.json", _body([N1], total=3)),
        (3, "c.json", _body([], status="error", total=0)),
        (4, "d.json", _body([N1])[:40]),          # truncated file
        (5, "e.json", "[1, 2, 3]"),                # valid JSON but not an object
    ]
    return spark.createDataFrame(rows, ENVELOPES)


def test_notices_and_quarantine(spark):
    env = _envelopes(spark)
    rows = envelope_notices(env).orderBy("envelope_id", "pos").collect()
    assert [(r["envelope_id"], r["pos"]) for r in rows] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert rows[2]["action_details"] == N3["action_details"]
    assert sorted(r["envelope_id"] for r in envelope_quarantine(env).collect()) == [4, 5]


def test_validation(spark):
    got = {r["envelope_id"]: r for r in envelope_validation(_envelopes(spark)).collect()}
    assert (got[1]["valid"], got[1]["declared"], got[1]["actual"], got[1]["consistent"]) == (True, 3, 3, True)
    assert (got[2]["declared"], got[2]["actual"], got[2]["consistent"]) == (3, 1, False)
    assert (got[3]["status"], got[3]["actual"], got[3]["consistent"]) == ("error", 0, True)
    assert (got[4]["valid"], got[4]["actual"], got[4]["consistent"]) == (False, None, False)


def test_field_check_flags_stored_ratio(spark):
    got = {(r["envelope_id"], r["pos"]): r for r in envelope_field_check(_envelopes(spark)).collect()}
    cedar = got[(1, 1)]
    assert cedar["ratio"] == "1 TO 2.5" and cedar["ratio_ok"] is False
    assert cedar["company_ok"] and cedar["ticker_ok"] and cedar["type_ok"]


def test_previews(spark):
    got = sorted((r["envelope_id"], r["pos"], r["preview"]) for r in notice_previews(_envelopes(spark)).collect())
    assert got[0] == (1, 0, "Birch Inc (BIR.A) - Consolidation")
    assert len(got) == 4


def test_csv_round_trip(spark, tmp_path):
    notices = envelope_notices(_envelopes(spark)).select(*NOTICE_FIELDS)
    extra = spark.createDataFrame([("", " padded ", None, "Other", "", "comma, \"quote\"")],
                                  ", ".join(f"{f} string" for f in NOTICE_FIELDS))
    data = notices.unionByName(extra)
    export_csv(data, str(tmp_path / "csv"))
    back = read_csv_export(spark, str(tmp_path / "csv"))
    key = lambda r: tuple("" if v is None else v for v in r)  # NULL may come back as ''
    assert sorted(map(key, back.collect())) == sorted(map(key, data.collect()))
    header = open(next((tmp_path / "csv").glob("part-*.csv")), encoding="utf-8").readline().strip()
    assert header == ",".join(NOTICE_FIELDS)


def _stat_notices(spark):
    rows = [("2025-07-10", "A", "AA", "Consolidation", "1 for 10")] * 3 + \
           [("2025-07-20", "B", "BB", "Stock Split", "1:10")] * 2 + \
           [("2024-01-31", "B", "BB", "Merger", "1 for 10")] + \
           [("JULY 4TH, 2025", "C", "", None, "")] + \
           [("2025-02-30", "", None, "Consolidation", None)]
    return spark.createDataFrame([(*r, "text") for r in rows],
                                 ", ".join(f"{f} string" for f in NOTICE_FIELDS))


def test_report(spark):
    r = notice_report(_stat_notices(spark)).first()
    assert r["total_notices"] == 8
    assert (r["top_action_type"], r["top_action_type_pct"]) == ("Consolidation", 50.0)
    assert (str(r["first_date"]), str(r["last_date"]), r["span_days"]) == ("2024-01-31", "2025-07-20", 536)
    assert (r["top_company"], r["top_company_notices"]) == ("A", 3)
    assert (r["top_ratio"], r["top_ratio_notices"]) == ("1 for 10", 4)
    assert r["splits_to_consolidations"] == "1:2.0"


def test_report_of_nothing(spark):
    empty = spark.createDataFrame([], ", ".join(f"{f} string" for f in NOTICE_FIELDS))
    r = notice_report(empty).first()
    assert r["total_notices"] == 0 and r["top_action_type"] is None and r["splits_to_consolidations"] is None


def test_shares_tops_and_months(spark):
    n = _stat_notices(spark)
    share = [(r["action_type"], r["notices"], r["pct"]) for r in action_type_share(n).collect()]
    assert share == [("Consolidation", 4, 50.0), ("Stock Split", 2, 25.0), (None, 1, 12.5), ("Merger", 1, 12.5)]
    assert [(r["place"], r["company"], r["notices"]) for r in top_companies(n).collect()] == \
        [(1, "A", 3), (2, "B", 3), (3, "C", 1)]
    assert [(r["ratio"], r["notices"]) for r in top_ratios(n, 1).collect()] == [("1 for 10", 4)]
    months = {(str(r["notice_month"]), r["action_type"]): r["notices"] for r in monthly_action_counts(n).collect()}
    assert months[("2025-07-01", "Consolidation")] == 3 and months[("None", "Consolidation")] == 1


def test_history_merge_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "history")
    first = spark.createDataFrame([(1, "a.json", _body([N1, N2], scraped="2025-10-01T10:00:00"))], ENVELOPES)
    second = spark.createDataFrame([(2, "b.json", _body([N1], scraped="2025-10-05T10:00:00")),
                                    (3, "bad.json", "{")], ENVELOPES)
    merge_batch(spark, first, root)
    merge_batch(spark, second, root)
    merge_batch(spark, first, root)          # merging the same envelope again changes nothing
    hist = {r["company"]: r for r in read_history(spark, root).collect()}
    assert hist["Birch Inc"]["files"] == 2 and hist["Cedar Ltd"]["files"] == 1
    assert str(hist["Birch Inc"]["first_seen"]) == "2025-10-01 10:00:00"
    assert str(hist["Birch Inc"]["last_seen"]) == "2025-10-05 10:00:00"
    # one batch of everything gives the same table
    other = str(tmp_path / "history2")
    merge_batch(spark, first.unionByName(second), other)
    strip = lambda rows: sorted(tuple(r) for r in rows)
    assert strip(read_history(spark, other).collect()) == strip(read_history(spark, root).collect())


def test_company_groups_follow_chains(spark):
    rows = [("A", "T1"), ("B", "T1"), ("B", "T2"), ("C", "T2"), ("D", "T3"), ("E", ""), ("F", None),
            ("", "T3"), ("C", "T4"), ("G", "T4")]
    notices = spark.createDataFrame([(None, c, t, None, None, None) for c, t in rows],
                                    ", ".join(f"{f} string" for f in NOTICE_FIELDS))
    got = {r["company"]: (r["group_id"], r["group_size"]) for r in company_name_groups(notices).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "G": ("A", 4),
                   "D": ("D", 1), "E": ("E", 1), "F": ("F", 1)}


def test_company_groups_along_a_long_chain(spark):
    pairs = [(f"c{i + side:04d}", f"t{i:04d}") for i in range(600) for side in (0, 1)]
    groups = company_name_groups(spark.createDataFrame([*pairs, ("alone", None)], "company string, ticker string"))
    assert {(r["group_id"], r["group_size"]) for r in groups.collect()} == {("c0000", 601), ("alone", 1)}


def test_odd_elements_and_loose_json(spark):
    odd = '{"corporate_actions": [{"company": "A"}, 7, {"company": "B"}], "metadata": {"total_actions": 3}}'
    # Deliberately malformed texts that lenient readers accept.
    loose = ["{'a': 1}", '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": "x\ny"}', '{"a": 1}, {"b": 2}']
    rows = [(i, "f", b) for i, b in enumerate([odd, *loose])]
    table = spark.createDataFrame(rows, "envelope_id long, file_name string, body string")
    assert [r["company"] for r in envelope_notices(table).orderBy("pos").collect()] == ["A", None, "B"]
    checked = {r["envelope_id"]: r for r in envelope_validation(table).collect()}
    assert checked[0]["actual"] == 3 and checked[0]["consistent"]
    assert [checked[i]["valid"] for i in range(1, 6)] == [False] * 5
