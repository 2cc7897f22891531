"""Sheet repair, the nightly run and the history refresh over small and given tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans.nightly import nightly_audit_run
from tidemark.plans.notice_history import scrape_history_refresh_job
from tidemark.plans.pages import notice_extraction_job, run_best_capture_job
from tidemark.plans.voice import routing_audit_job
from tidemark.schemas import AUDIT_SHEET
from tidemark.sources.tables import read_table


def _rows(spark, *rows):
    return spark.createDataFrame([(value, *["x"] * 10, key) for value, key in rows], AUDIT_SHEET)


def _short(df):
    return sorted((r[0], r["conversation_id"]) for r in df.collect())


def test_history_refresh(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    history = scrape_history_refresh_job(spark, sf0001, out)
    best = run_best_capture_job(spark, sf0001)
    files = [f for f in os.listdir(f"{out}/results/v=00000001") if f.endswith(".json")]
    assert len(files) == best.count()
    saved = [json.load(open(f"{out}/results/v=00000001/{f}", encoding="utf-8")) for f in files]
    assert all(s["metadata"]["total_actions"] == len(s["corporate_actions"]) for s in saved)

    fields = ["date", "company", "ticker", "action_type", "ratio", "action_details"]
    seen = read_table(spark, sf0001, "captures").select("page_id", "scraped_at")
    kept = notice_extraction_job(spark, sf0001).join(best.where("status = 'success'").select("page_id"), "page_id").join(seen, "page_id")
    want = kept.groupBy(*fields).agg(F.min("scraped_at"), F.max("scraped_at"), F.count_distinct("page_id"))
    new_only = history.where("stored_files = 0").drop("stored_files")
    assert history.where("new_files > 0").count() == want.count() > 0
    assert new_only.exceptAll(want).count() == 0
    again = scrape_history_refresh_job(spark, sf0001, out)
    assert again.exceptAll(history).count() == 0 and again.count() == history.count()
