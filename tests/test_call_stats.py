"""Queue and caller statistics against exact computations on the same rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.plans import call_stats
from tidemark.plans.voice import first_queued_segments, nearest_call
from tidemark.schemas import CALL_SEGMENT
from tidemark.sources.tables import read_table


def test_queue_wait_percentiles_within_rank_bound(spark, sf001):
    seg = read_table(spark, sf001, "call_segment")
    got = {r["called_party"]: r for r in call_stats.queue_wait_percentiles(seg).collect()}
    rows = seg.where("queue_wait_time > 0").dropDuplicates(["segment_id"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["called_party"], []).append(r["queue_wait_time"])
    assert set(got) == set(groups)
    for party, values in groups.items():
        values.sort()
        assert got[party]["segments"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = max(math.ceil(q * len(values)), 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[party][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(0.01 * len(values), 1)


def test_daily_callers_and_heavy_callers(spark, sf001):
    log = read_table(spark, sf001, "call_log")
    calls = log.dropDuplicates(["call_id"])
    exact = {r["d"]: (r["calls"], r["callers"]) for r in calls.groupBy(F.to_date("call_ts").alias("d")).agg(
        F.count("*").alias("calls"), F.count_distinct("caller_number").alias("callers")).collect()}
    for r in call_stats.approx_daily_callers(log).collect():
        calls_n, callers_n = exact[r["call_day"]]
        assert r["calls"] == calls_n and abs(r["callers"] - callers_n) <= 0.05 * callers_n
    total = calls.count()
    heavy = {r["caller_number"]: r["calls"] for r in call_stats.heavy_callers(log).collect()}
    per = {r["caller_number"]: r["count"] for r in calls.groupBy("caller_number").count().collect()}
    for number, n in per.items():
        if number is not None and n >= 0.001 * total:
            assert heavy[number] == n
    assert "Anonymous" in heavy


def test_distance_quantiles_and_unpaired_reasons(spark, sf001):
    conv, log, seg = (read_table(spark, sf001, t) for t in ("support_conversation", "call_log", "call_segment"))
    paired = nearest_call(conv, log, seg)
    d = sorted(r[0] for r in paired.where("call_id is not null").select("distance_ms").collect())
    q = call_stats.call_distance_quantiles(paired).first()
    assert q["paired"] == len(d)
    for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        exact_rank = max(math.ceil(p * len(d)), 1)
        ranks = [i + 1 for i, v in enumerate(d) if v == q[col]]
        assert min(abs(r - exact_rank) for r in ranks) <= max(0.005 * len(d), 1)
    reasons = call_stats.unpaired_conversation_reasons(paired, first_queued_segments(log, seg))
    counts = {r["reason"]: r["count"] for r in reasons.groupBy("reason").count().collect()}
    assert sum(counts.values()) == paired.where("call_id is null").count()
    assert reasons.where("reason <> 'other_day_only' and other_day_calls <> 0").count() == 0


def test_source_checks_shape(spark, sf001):
    checks = call_stats.voice_source_checks_job(spark, sf001).collect()
    assert len(checks) == 8 and all(r["issues"] >= 0 for r in checks)
    found = {(r["table_name"], r["check_name"]): r["issues"] for r in checks}
    assert found[("skill_map", "repeated_departments")] >= 1
    with pytest.raises(ValueError):
        call_stats.enforce_checks(call_stats.voice_source_checks_job(spark, sf001),
                                  fail_on={("call_log", "repeated_rows"): -1})


def test_daily_pairing_coverage(spark, sf001):
    conv, log, seg = (read_table(spark, sf001, t) for t in ("support_conversation", "call_log", "call_segment"))
    paired = nearest_call(conv, log, seg)
    fqs = first_queued_segments(log, seg)
    rows = call_stats.daily_pairing_coverage(paired, fqs).collect()
    assert sum(r["transfers"] for r in rows) == fqs.count()
    assert sum(r["conversations"] for r in rows) == paired.count()
    assert sum(r["paired_conversations"] for r in rows) == paired.where("call_id is not null").count()
    for r in rows:
        assert r["paired_calls"] <= r["transfers"]
        assert r["gap"] == (r["transfers"] > 0 and r["paired_calls"] == 0)


def test_queue_transfer_paths_hand_built(spark):
    T = dt.datetime
    seg = spark.createDataFrame([
        (1, 11, "A", T(2025, 9, 12, 9, 0), 5),
        (1, 12, "B", T(2025, 9, 12, 9, 5), 3),
        (1, 12, "B", T(2025, 9, 12, 9, 5), 3),      # repeated leg row
        (1, 13, "C", T(2025, 9, 12, 9, 6), 0),      # no wait: not a queued leg
        (2, 21, None, T(2025, 9, 12, 10, 0), 2),    # queue name missing
        (2, 22, "B", T(2025, 9, 12, 10, 1), 2),
        (3, 31, "B", T(2025, 9, 10, 8, 0), 4),      # before the cut-off
        (3, 32, "A", T(2025, 9, 12, 8, 0), 4),
    ], CALL_SEGMENT)
    paths = {r["call_id"]: (r["queue_path"], r["legs"]) for r in call_stats.call_queue_paths(seg).collect()}
    assert paths == {1: ("A > B", 2), 2: ("(none) > B", 2), 3: ("A", 1)}

    detail = spark.createDataFrame(
        [("c1", 1, "A", "B"), ("c2", 1, "A", "B"), ("c3", 2, None, "B"),
         ("c4", 3, "A", "A"), ("c5", None, None, "A")],
        "conversation_id string, call_id long, actual_skill string, expected_skill string")
    rows = {(r["expected_skill"], r["queue_path"]): r for r in
            call_stats.queue_transfer_paths(detail, call_stats.call_queue_paths(seg)).collect()}
    assert set(rows) == {("B", "A > B"), ("B", "(none) > B"), ("A", "A")}
    r = rows[("B", "A > B")]
    assert (r["conversations"], r["calls"], r["first_queue_hits"], r["reached_expected"]) == (2, 1, 0, 2)
    r = rows[("B", "(none) > B")]
    assert (r["conversations"], r["calls"], r["first_queue_hits"], r["reached_expected"]) == (1, 1, 0, 1)
    r = rows[("A", "A")]
    assert (r["conversations"], r["calls"], r["first_queue_hits"], r["reached_expected"]) == (1, 1, 1, 1)


def test_repeat_contacts_within_seven_days(spark):
    start = dt.datetime(2025, 9, 1)
    week = dt.timedelta(days=7)
    # Invented callers: (conversation, number, created, call, match)
    rows = [("a1", "+1", start, 1, 0), ("a2", "+1", start + week, 2, 1), ("a3", "+1", start + 2 * week + dt.timedelta(microseconds=1), 3, 1),
            ("b1", "+2", start, 4, 0), ("b2", "+2", start, 5, 0), ("c1", "Anonymous", start, None, None),
            ("c2", "Anonymous", start + week, None, None), ("d1", None, start, 6, 0), ("e1", " ", start, 7, 1)]
    detail = spark.createDataFrame([(c, "S", t, i, m) for c, _, t, i, m in rows] * 2,
                                   "conversation_id string, expected_skill string, chat_created_ts timestamp_ntz, call_id long, is_match int")
    callers = spark.createDataFrame([(c, n) for c, n, *_ in rows] * 2, "conversation_id string, from_number string")
    got = {r["misrouted"]: tuple(r)[2:] for r in call_stats.repeat_voice_contacts(detail, callers).collect()}
    assert got == {True: (4, 3, 1, 1 / 3), False: (3, 2, 0, 0.0), None: (2, 0, 0, None)}
