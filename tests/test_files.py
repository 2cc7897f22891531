"""Raw file readers: HTML pages, envelope files and printed dumps, read back from a folder."""

from __future__ import annotations

import json

from tidemark.plans.envelopes import envelope_notices
from tidemark.plans.pages import notice_extraction, parse_captures
from tidemark.sources.dumps import dump_rows
from tidemark.sources.files import read_dump_files, read_envelope_files, read_pages


def test_pages_from_files(spark, tmp_path):
    # an invented broker page
    (tmp_path / "p1.html").write_text(
        "<h3>July 10, 2025</h3><ul><li>Birch Inc. (BIR) performed a 1 for 8 consolidation</li></ul>",
        encoding="utf-8")
    pages = read_pages(spark, str(tmp_path / "*.html"))
    notices = notice_extraction(parse_captures(pages)).collect()
    assert [(n["company"], n["ticker"], n["ratio"]) for n in notices] == [("Birch Inc", "BIR", "1 for 8")]


def test_envelope_files(spark, tmp_path):
    body = {"corporate_actions": [{"date": "2025-07-10", "company": "Birch Inc", "ticker": "BIR",
                                   "action_type": "Consolidation", "ratio": "1 for 8",
                                   "action_details": "Birch Inc. (BIR) performed a 1 for 8 consolidation"}],
            "metadata": {"total_actions": 1, "status": "success", "scraper_version": "1.4"}}
    (tmp_path / "a.json").write_text(json.dumps(body, indent=2), encoding="utf-8")
    (tmp_path / "b.json").write_text(json.dumps(body), encoding="utf-8")
    env = read_envelope_files(spark, str(tmp_path / "*.json"))
    assert sorted(r["file_name"] for r in env.collect()) == ["a.json", "b.json"]
    assert envelope_notices(env).count() == 2
    again = read_envelope_files(spark, str(tmp_path / "*.json"))
    assert sorted(r[0] for r in env.collect()) == sorted(r[0] for r in again.collect())


def test_dump_files(spark, tmp_path):
    text = " a | b \n---+---\n 1 | x\n 2 | y|z\n(2 rows)\n"
    (tmp_path / "d.txt").write_text(text, encoding="utf-8")
    lines = read_dump_files(spark, str(tmp_path / "d.txt"))
    assert [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()] == \
        [(1, " a | b "), (2, "---+---"), (3, " 1 | x"), (4, " 2 | y|z"), (5, "(2 rows)")]
    rows = dump_rows(lines, ["a", "b"]).collect()
    assert [(r["line_no"], r["a"], r["b"]) for r in rows] == [(3, "1", "x")]
