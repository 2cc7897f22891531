"""Feed payloads: eight string-or-null JSON fields, text kept exactly, outbox round trip."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tidemark.plans.payloads import PAYLOAD_FIELDS, feed_payloads, write_outbox
from tidemark.plans.voice import recent_voice_feed
from tidemark.sources.tables import read_table

FEED_DDL = ("conversation_id string, conversation_url string, csat string, deflected string, "
            "summary string, created_at_utc timestamp_ntz, created_at_est string, tags string, "
            "metadata string")


def _expected(row) -> dict:
    out = {}
    for f in PAYLOAD_FIELDS:
        if f == "created_at":
            ts = row["created_at_utc"]
            out[f] = None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S.%f")
        else:
            out[f] = row[f]
    return out


def test_odd_rows_keep_text_and_nulls(spark):
    # Made-up feed rows for the test: quotes, backslashes, newlines, non-ASCII text,
    # embedded JSON kept as a string, and NULLs in every nullable field.
    rows = [
        ("c-1", "https://support.example.com/c/1", "5", "Yes",
         'He said "hi"\\ and left.\nSecond line\ttab', dt.datetime(2025, 9, 5, 19, 7, 0, 123456),
         "x", '["billing","voice"]', '{"call": {"id": 42}}'),
        ("c-2", None, None, "No", "Ünïcödé – 日本語 😀", dt.datetime(2025, 9, 5, 19, 7, 1),
         "x", None, None),
        ("c-3", "u", "1", None, None, None, None, "", ""),
    ]
    feed = spark.createDataFrame(rows, FEED_DDL)
    got = {r["conversation_id"]: r["payload"] for r in feed_payloads(feed).collect()}
    assert set(got) == {"c-1", "c-2", "c-3"}
    for r in feed.collect():
        obj = json.loads(got[r["conversation_id"]])
        assert list(obj) == PAYLOAD_FIELDS
        assert all(v is None or isinstance(v, str) for v in obj.values())
        assert obj == _expected(r)
    assert json.loads(got["c-1"])["created_at"] == "2025-09-05 19:07:00.123456"
    assert json.loads(got["c-2"])["created_at"] == "2025-09-05 19:07:01.000000"
    assert json.loads(got["c-3"])["created_at"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payloads_parse_back_to_the_feed(spark, data_root, scale, tmp_path):
    source = os.path.join(data_root, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no tables at {source}")
    feed = recent_voice_feed(read_table(spark, source, "support_conversation"))
    payloads = feed_payloads(feed)
    outbox = str(tmp_path / "outbox")
    write_outbox(payloads, outbox)
    lines = [r["value"] for r in spark.read.text(outbox).collect()]
    want = sorted((json.dumps(_expected(r), sort_keys=True) for r in feed.collect()))
    got = sorted(json.dumps(json.loads(x), sort_keys=True) for x in lines)
    assert got == want
    assert len(lines) == payloads.count()
