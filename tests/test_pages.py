"""Captured pages to notices, envelopes, profiles and run outcomes, on pages built here."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa

from tidemark.plans.envelopes import envelope_notices, envelope_validation
from tidemark.plans.notice_history import merge_batch
from tidemark.plans.pages import (capture_envelopes, fetch_method_outcomes, heading_dates,
                                  list_items, new_main_page_notices, notice_extraction,
                                  notice_rejects, page_profiles, parse_batches, parse_captures, run_best_capture,
                                  write_envelopes)
from tidemark.schemas import CAPTURES
from tidemark.sources.files import read_envelope_files

MAIN = "https://broker.example/en/corporate-actions"
ARCHIVE = "https://broker.example/en/corporate-actions/archive/2025-07"

# Invented issuers; the second list item is too short, the third names no company.
PAGE_A = """<html><head><title>Corporate actions</title></head><body>
<h3>July 10, 2025</h3>
<ul>
<li>Birch Inc. (Class A) (BIR.A) performed a 1-for-8 consolidation</li>
<li>See above</li>
<li>(XX) performed a merger with another issuer today</li>
</ul>
<h3>No date here</h3><ul><li>Elm Fund (ELM) performed a 1 for 4 redemption</li></ul>
<h3>Week of march 3rd 2025</h3>
<div><ol><li>Cedar Ltd. ( CDR ) announced a spin-off at 1 TO 2.5</li></ol></div>
</body></html>"""
PAGE_B = PAGE_A.replace("Cedar Ltd. ( CDR ) announced a spin-off at 1 TO 2.5",
                        "Gum Trust (GUM) performed a 2 for 1 stock split today")
CHALLENGE = "<html><head><title>Just a moment...</title></head><body><h3>Checking</h3></body></html>"


def _captures(spark):
    t = dt.datetime(2025, 11, 8, 23, 0)
    rows = [
        (1, MAIN, "", "r1", 1, "plain_http", 503, t),
        (2, MAIN, PAGE_A, "r1", 2, "challenge_client", 200, t + dt.timedelta(seconds=9)),
        (3, ARCHIVE, CHALLENGE, "r1", 1, "plain_http", 200, t + dt.timedelta(seconds=20)),
        (4, ARCHIVE, None, "r1", 2, "headless_browser", None, t + dt.timedelta(seconds=30)),
        (5, MAIN, PAGE_B, "r2", 1, "headless_browser", None, t + dt.timedelta(days=1)),
        (6, MAIN, PAGE_A, "r0", 1, "plain_http", 200, t - dt.timedelta(days=1)),
    ]
    return parse_captures(spark.createDataFrame(rows, CAPTURES))


def test_items_dates_and_notices(spark):
    parsed = _captures(spark)
    items = [(r["heading_pos"], r["item_pos"], r["item_text"]) for r in
             list_items(parsed.where("page_id = 2")).orderBy("heading_pos", "item_pos").collect()]
    assert items[0] == (0, 0, "Birch Inc. (Class A) (BIR.A) performed a 1-for-8 consolidation")
    assert len(items) == 5
    dates = [(r["heading_pos"], r["date"]) for r in heading_dates(parsed.where("page_id = 2")).collect()]
    assert sorted(dates) == [(0, "2025-07-10"), (2, "2025-03-03")]
    notices = [tuple(r) for r in notice_extraction(parsed.where("page_id = 2")).orderBy("heading_pos").collect()]
    assert notices == [
        (2, 0, 0, "2025-07-10", "Birch Inc", "BIR.A", "Consolidation", "1-for-8",
         "Birch Inc. (Class A) (BIR.A) performed a 1-for-8 consolidation"),
        (2, 2, 0, "2025-03-03", "Cedar Ltd", "CDR", "Spinoff", "1 TO 2.5",
         "Cedar Ltd. ( CDR ) announced a spin-off at 1 TO 2.5"),
    ]
    rejects = [(r["heading_pos"], r["item_pos"]) for r in notice_rejects(parsed.where("page_id = 2")).collect()]
    assert rejects == [(0, 2)]


def test_best_capture_and_methods(spark):
    parsed = _captures(spark)
    best = {(r["run_id"], r["url"]): r for r in run_best_capture(parsed).collect()}
    assert (best[("r1", MAIN)]["page_id"], best[("r1", MAIN)]["status"], best[("r1", MAIN)]["notices"]) == (2, "success", 2)
    assert (best[("r1", ARCHIVE)]["page_id"], best[("r1", ARCHIVE)]["status"]) == (4, "error")
    assert best[("r2", MAIN)]["status"] == "success"
    methods = {r["method"]: tuple(r)[1:] for r in fetch_method_outcomes(parsed).collect()}
    assert methods["plain_http"] == (3, 1, 1, 1)
    assert methods["headless_browser"] == (2, 1, 1, 1)
    assert methods["challenge_client"] == (1, 1, 1, 0)


def test_envelopes_and_profiles(spark, tmp_path):
    parsed = _captures(spark)
    env = {r["page_id"]: r for r in capture_envelopes(parsed).collect()}
    assert env[1]["status"] == "error" and env[1]["error_message"] and env[1]["corporate_actions"] == []
    assert env[2]["status"] == "success" and env[2]["total_actions"] == 2
    assert [a["company"] for a in env[2]["corporate_actions"]] == ["Birch Inc", "Cedar Ltd"]
    assert env[3]["status"] == "no_data_found" and env[3]["error_message"] is None
    import pathlib
    first = write_envelopes(capture_envelopes(parsed), str(tmp_path / "env"))
    second = write_envelopes(capture_envelopes(parsed), str(tmp_path / "env"))
    assert first != second and second.endswith("v=00000002")
    lines = [json.loads(line) for p in pathlib.Path(second).glob("part-*.json") for line in p.open(encoding="utf-8")]
    assert len(lines) == 6 and all("corporate_actions" in x for x in lines)
    saved = read_envelope_files(spark, f"{second}/*.json")
    checked = envelope_validation(saved).collect()
    assert len({r["envelope_id"] for r in checked}) == 6 and all(r["valid"] and r["consistent"] for r in checked)
    assert envelope_notices(saved).count() == sum(e["total_actions"] for e in env.values()) > 0
    assert merge_batch(spark, saved, str(tmp_path / "history")).where("first_seen is not null").count() > 0
    prof = {r["page_id"]: r for r in page_profiles(parsed).collect()}
    assert tuple(prof[2])[1:7] == ("Corporate actions", 3, 3, 2, 5, 2) and prof[2]["preview"] is None
    assert prof[3]["title"] == "Just a moment..." and prof[3]["preview"].startswith("Just a moment")
    assert prof[4]["title"] == "No title found" and prof[4]["headings"] == 0


def test_new_main_page_notices(spark):
    got = sorted((r["run_id"], r["company"]) for r in new_main_page_notices(_captures(spark), MAIN).collect())
    assert got == [("r0", "Birch Inc"), ("r0", "Cedar Ltd"), ("r2", "Gum Trust")]


def test_pages_with_long_items_are_handed_on_one_by_one():
    """Headings that share a list repeat its items, so a few kilobytes of HTML give megabytes of text."""
    long_page = "<h3>July 10, 2025</h3>" * 300 + "<ul>" + f"<li>{'x' * 100}</li>" * 200 + "</ul>"
    pages = [long_page, None, PAGE_A, long_page, "", long_page, PAGE_B]
    batch = pa.record_batch({"page_id": list(range(7)), "html": pages})
    parsed = list(parse_batches(iter([batch])))
    assert [b["page_id"].to_pylist() for b in parsed] == [[0], [1, 2, 3], [4, 5], [6]]
    assert [len(items) for b in parsed for items in b["items"].to_pylist()] == [60_000, 0, 5, 60_000, 0, 60_000, 5]
    assert parsed[1]["html_empty"].to_pylist() == [True, False, False]
    assert parsed[1]["items"][1].as_py()[4] == {"heading_pos": 2, "item_pos": 0, "heading": "Week of march 3rd 2025",
                                                "item_text": "Cedar Ltd. ( CDR ) announced a spin-off at 1 TO 2.5"}
