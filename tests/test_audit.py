"""Routing audit on hand-built rows, and the as-of join against a brute-force pairing."""

from __future__ import annotations

import datetime as dt
import json
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidemark.operators.asof import busy_time_cuts, nearest_join
from tidemark.plans.voice import (eastern_time_labels, first_queued_segments, nearest_call,
                                  recent_voice_feed, routing_audit, routing_audit_detail)
from tidemark.schemas import CALL_LOG, CALL_SEGMENT, SKILL_MAP, SUPPORT_CONVERSATION

T = dt.datetime


def _conv(spark, rows):
    out = []
    for cid, number, created, dept, undeflected in rows:
        meta = {"session_id": f"s-{cid}", "ticket_id": 40225390}
        if number is not None:
            meta["From"] = number
        if dept is not None:
            meta["department_name"] = dept
        out.append((cid, f"https://c/{cid}", "u", None, undeflected, "summary", created, "[]",
                    json.dumps(meta), "VOICE", "resolved", created))
    return spark.createDataFrame(out, SUPPORT_CONVERSATION)


def _calls(spark):
    log = [
        (1, "n1", "IVR", T(2025, 9, 12, 10, 2), "3rd party transfer", 0),
        (2, "n1", "IVR", T(2025, 9, 12, 10, 10), "3rd party transfer", 1),
        (3, "n2", "IVR", T(2025, 9, 13, 0, 0, 5), "3rd party transfer", 0),
        (4, "n3", "IVR", T(2025, 9, 12, 12, 0), "Inbound", 1),
        (4, "n3", "IVR", T(2025, 9, 12, 12, 0), "Inbound", 1),
    ]
    seg = [
        (1, 10, "T", T(2025, 9, 12, 10, 2, 1), 0),
        (1, 11, "B", T(2025, 9, 12, 10, 2, 2), 5),
        (1, 12, "T", T(2025, 9, 12, 10, 2, 3), 9),
        (1, 12, "T", T(2025, 9, 12, 10, 2, 3), 9),
        (2, 20, "T", T(2025, 9, 12, 10, 10, 1), 4),
        (3, 30, "B", T(2025, 9, 13, 0, 0, 6), 3),
        (4, 40, "B", T(2025, 9, 12, 12, 0, 1), 3),
        (9, 90, "B", T(2025, 9, 12, 12, 0, 1), 3),
    ]
    skills = [("billing", "B"), ("tax", "T")]
    return (spark.createDataFrame(log, CALL_LOG), spark.createDataFrame(seg, CALL_SEGMENT),
            spark.createDataFrame(skills, SKILL_MAP))


CONVERSATIONS = [
    ("c1", "n1", T(2025, 9, 12, 10, 0), "billing", True),
    ("c2", "n1", T(2025, 9, 12, 10, 11), "billing", False),
    ("c3", "n1", T(2025, 9, 12, 10, 6), "tax", None),
    ("c4", "n2", T(2025, 9, 12, 23, 59, 55), "billing", True),
    ("c5", "n3", T(2025, 9, 12, 12, 0), None, True),
    ("c6", None, T(2025, 9, 12, 12, 0), "legal", True),
    ("c7", "n1", T(2025, 9, 10, 10, 0), "billing", True),
]


def test_routing_audit_cases(spark):
    log, seg, skills = _calls(spark)
    conv = _conv(spark, CONVERSATIONS)
    conv = conv.unionByName(conv.where("conversation_id = 'c1'"))  # an exact repeated export row
    rows = {r["conversation_id"]: r for r in routing_audit(conv, log, seg, skills).collect()}
    assert set(rows) == {"c1", "c2", "c3", "c4", "c5", "c6"}
    want = {
        "c1": (1, "B", "B", 1, "No", 0),
        "c2": (2, "T", "B", 0, "Yes", 1),
        "c3": (1, "B", "T", 0, "No", 1),
        "c4": (None, None, "B", 0, "No", 0),
        "c5": (None, None, None, 1, "No", 0),
        "c6": (None, None, None, 0, "No", 0),
    }
    for cid, (call, actual, expected, match, abandoned, deflected) in want.items():
        r = rows[cid]
        assert (r["call_id"], r["actual_skill"], r["expected_skill"], r["is_match"],
                r["abandoned"], r["is_deflected"]) == (call, actual, expected, match, abandoned,
                                                         deflected), cid
    assert rows["c1"]["ticket_link"].endswith("/40225390")
    assert rows["c1"]["chat_created_ts_est"] == "2025-09-12 6:00 am"


def test_detail_keeps_raw_fields(spark):
    log, seg, skills = _calls(spark)
    rows = {r["conversation_id"]: r for r in
            routing_audit_detail(_conv(spark, CONVERSATIONS), log, seg, skills).collect()}
    assert rows["c2"]["abandoned"] == 1 and rows["c4"]["abandoned"] is None
    assert rows["c2"]["call_created_ts"] == T(2025, 9, 12, 10, 10)
    assert rows["c6"]["department"] is None and rows["c1"]["department"] == "billing"
    assert rows["c1"]["ticket_id"] == "40225390"


def test_department_listed_twice_doubles_rows(spark):
    log, seg, _ = _calls(spark)
    skills = spark.createDataFrame([("billing", "B"), ("billing", "B2")], SKILL_MAP)
    rows = routing_audit(_conv(spark, CONVERSATIONS[:1]), log, seg, skills).collect()
    assert sorted((r["expected_skill"], r["is_match"]) for r in rows) == [("B", 1), ("B2", 0)]


def test_first_queued_segment(spark):
    log, seg, _ = _calls(spark)
    rows = {r["call_id"]: r for r in first_queued_segments(log, seg).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["segment_id"] == 11 and rows[1]["actual_skill"] == "B"


def test_nearest_call_distance_floors_to_millisecond(spark):
    log = spark.createDataFrame([(1, "n", "s", T(2025, 9, 12, 17, 26, 36, 229888), "3rd party transfer", 0)], CALL_LOG)
    seg = spark.createDataFrame([(1, 1, "B", T(2025, 9, 12, 17, 26, 37), 5)], CALL_SEGMENT)
    conv = _conv(spark, [("c", "n", T(2025, 9, 12, 21, 19, 19, 530348), "x", True)])
    row = nearest_call(conv, log, seg).first()
    assert row["distance_ms"] == 13963301


def test_eastern_labels(spark):
    cases = [
        (T(2025, 9, 5, 19, 7), "September 05, 2025 3:07 pm", "2025-09-05 3:07 pm"),
        (T(2025, 9, 12, 4, 5), "September 12, 2025 12:05 am", "2025-09-12 12:05 am"),
        (T(2025, 9, 12, 2, 0), "September 11, 2025 10:00 pm", "2025-09-11 10:00 pm"),
        (T(2025, 3, 9, 7, 0), "March 09, 2025 3:00 am", "2025-03-09 3:00 am"),
        (T(2025, 11, 2, 5, 30), "November 02, 2025 1:30 am", "2025-11-02 1:30 am"),
        (T(2025, 11, 2, 6, 30, 59, 999999), "November 02, 2025 1:30 am", "2025-11-02 1:30 am"),
    ]
    conv = _conv(spark, [(f"c{i}", "n", ts, "d", True) for i, (ts, _, _) in enumerate(cases)])
    got = {r["conversation_id"]: r for r in eastern_time_labels(conv).collect()}
    for i, (_, feed, audit) in enumerate(cases):
        assert (got[f"c{i}"]["feed_style"], got[f"c{i}"]["audit_style"]) == (feed, audit)


def test_recent_feed_limits_and_orders(spark):
    base = T(2025, 11, 14, 12, 0)
    rows = [(f"c{i}", "n", base - dt.timedelta(hours=i), "d", [True, False, None][i % 3]) for i in range(6)]
    conv = _conv(spark, rows)
    conv = conv.unionByName(conv.where("conversation_id = 'c0'"))
    feed = recent_voice_feed(conv, as_of="2025-11-15 00:00:00", minutes=2880, n=4).collect()
    assert [r["conversation_id"] for r in feed] == ["c0", "c0", "c1", "c2"]
    assert [r["deflected"] for r in feed] == ["False", "False", "True", None]


def _brute_force(lefts, rights):
    out = {}
    for lid, key, lt in lefts:
        best = None
        for rid, rkey, rt in rights:
            if key is None or rkey != key or rt.date() != lt.date():
                continue
            d = abs(_ms(lt) - _ms(rt))
            cand = (d, rt, rid)
            if best is None or cand < best:
                best = cand
        out[lid] = None if best is None else (best[2], best[0])
    return out


def _ms(t):
    return int((t - T(1970, 1, 1)) / dt.timedelta(microseconds=1)) // 1000


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), n_left=st.integers(1, 30), n_right=st.integers(0, 40),
       bucket=st.sampled_from([1, 7, 60, 1440]), busy=st.sampled_from([0, 3, None]))
def test_nearest_join_matches_brute_force(spark, seed, n_left, n_right, bucket, busy):
    rnd = random.Random(seed)
    base = T(2025, 9, 12)

    def when():
        # a few distinct instants so that ties in time and in milliseconds occur
        return base + dt.timedelta(minutes=rnd.choice([0, 1, 59, 60, 61, 1439, 1441]),
                                   microseconds=rnd.choice([0, 1, 999, 1000, 500_000]))

    keys = ["a", "b", None]
    lefts = [(i, rnd.choice(keys), when()) for i in range(n_left)]
    rights = [(100 + i, rnd.choice(keys), when()) for i in range(n_right)]
    ldf = spark.createDataFrame([Row(lid=i, k=k, lt=t) for i, k, t in lefts], "lid int, k string, lt timestamp_ntz") \
        .withColumn("day", F.to_date("lt"))
    rdf = spark.createDataFrame([Row(rid=i, k=k, rt=t) for i, k, t in rights], "rid int, k string, rt timestamp_ntz") \
        .withColumn("day", F.to_date("rt"))
    times = ldf.select("k", "day", "lt").union(rdf.select("k", "day", "rt"))
    cuts = None if busy is None else busy_time_cuts(times, ["k", "day"], "lt", busy, bucket)
    got = nearest_join(ldf, rdf, ["k", "day"], "lt", "rt", "rid", ["rid"], bucket_minutes=bucket, cuts=cuts).collect()
    want = _brute_force(lefts, rights)
    assert len(got) == len(lefts)
    for r in got:
        w = want[r["lid"]]
        assert (None if r["rid"] is None else (r["rid"], r["distance_ms"])) == w


def test_busy_hours_are_cut_at_observed_times(spark, sf001):
    from tidemark.plans.voice import pair_nearest_calls, pairing_cuts, voice_conversations
    from tidemark.sources.tables import read_table

    conv, log, seg = (read_table(spark, sf001, name) for name in ("support_conversation", "call_log", "call_segment"))
    assert pairing_cuts(conv, log) is None  # no hour can be that busy
    cuts = pairing_cuts(conv, log, busy_rows=2, share=1.0)
    pieces = cuts.select("__number", F.size("__cuts").alias("cuts")).collect()
    assert "Anonymous" in {r["__number"] for r in pieces} and max(r["cuts"] for r in pieces) >= 3
    convs = voice_conversations(conv).select("conversation_id", "from_number", "created_at")
    calls = first_queued_segments(log, seg)
    whole, cut = (sorted(map(tuple, pair_nearest_calls(convs, calls, cuts=c).select("conversation_id", "call_id", "distance_ms").distinct()
                             .collect())) for c in (None, cuts))
    assert whole == cut


def test_pairing_does_not_depend_on_partitioning(spark, sf001):
    from tidemark.plans.voice import pair_nearest_calls, voice_conversations
    from tidemark.sources.tables import read_table

    conv = read_table(spark, sf001, "support_conversation")
    calls = first_queued_segments(read_table(spark, sf001, "call_log"),
                                  read_table(spark, sf001, "call_segment"))
    convs = voice_conversations(conv).select("conversation_id", "from_number", "created_at")

    def run(bucket, partitions):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            rows = pair_nearest_calls(convs.repartition(partitions), calls, bucket_minutes=bucket) \
                .select("conversation_id", "call_id", "distance_ms").distinct().collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
        return sorted(tuple(r) for r in rows)

    base = run(60, 4)
    assert run(5, 7) == base
    assert run(24 * 60, 1) == base
