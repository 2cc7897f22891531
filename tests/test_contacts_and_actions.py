"""Episodes, queue peaks, misroute causes and corporate actions over small invented rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.action_master import corporate_actions, with_known_tickers
from tidemark.plans.contacts import queue_congestion, support_episodes
from tidemark.plans.misroutes import phone_number, routing_change_days


def _at(day, hour=0, minute=0):
    return dt.datetime(2025, 10, day, hour, minute)


def test_episodes_end_after_more_than_a_week(spark):
    # Invented conversations: id, user, time, channel, undeflected
    rows = [("b", "u", _at(1, 9), "VOICE", True), ("a", "u", _at(1, 9), "chat", None), ("c", "u", _at(8, 9), None, False),
            ("d", "u", _at(15, 9, 1), "VOICE", True), ("e", " ", _at(1), "VOICE", True), ("f", None, _at(1), "VOICE", True),
            ("g", "anonymous-voice", _at(1), "VOICE", True), ("h", "U", _at(2), "EMAIL", None)]
    conv = spark.createDataFrame(rows * 2, "conversation_id string, user_id string, created_at timestamp_ntz, flow_type string, undeflected boolean")
    assert sorted(tuple(r) for r in support_episodes(conv).collect()) == [
        ("U", _at(2), _at(2), 1, ["EMAIL"], None),
        ("u", _at(1, 9), _at(8, 9), 3, ["CHAT", "VOICE", ""], True),
        ("u", _at(15, 9, 1), _at(15, 9, 1), 1, ["VOICE"], False)]


def test_waits_count_until_they_end(spark):
    minute = 60_000
    # Invented waits: id, queue, start, milliseconds
    rows = [(1, "q", _at(1, 23, 50), 30 * minute), (2, "q", _at(1, 23, 55), 5 * minute), (3, "q", _at(2, 0, 0), minute),
            (4, "q", _at(2, 0, 20), minute), (5, None, _at(1, 1), 1), (6, "q", _at(1), -1), (7, "q", _at(1), 0), (8, "q", _at(1), None),
            (9, None, _at(1, 1), 5)]
    segments = spark.createDataFrame(rows * 2, "segment_id long, called_party string, segment_ts timestamp_ntz, queue_wait_time long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in queue_congestion(segments).collect()}
    assert got == {("q", dt.date(2025, 10, 1)): (2, 2, _at(1, 23, 55)), ("q", dt.date(2025, 10, 2)): (2, 2, _at(2, 0, 0)),
                   (None, dt.date(2025, 10, 1)): (2, 2, _at(1, 1))}


def test_long_waits_and_odd_rows_of_a_queue(spark):
    hour = 3_600_000
    # Invented waits: id, queue, start, milliseconds. The first runs over two midnights; one has no start, one id comes with no queue.
    rows = [(1, "q", _at(1, 22), 30 * hour), (2, "q", _at(2, 3), hour), (3, "q", _at(2, 3), hour), (4, "q", _at(2, 4), hour),
            (5, "q", _at(3, 3, 59), 1), (6, "q", _at(3, 4), 1), (7, "q", _at(3, 5), 1), (8, "q", None, hour), (None, None, _at(1), hour)]
    segments = spark.createDataFrame(rows * 2, "segment_id long, called_party string, segment_ts timestamp_ntz, queue_wait_time long")
    found = queue_congestion(segments)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        ("q", dt.date(2025, 10, 1), 1, 1, _at(1, 22)), ("q", dt.date(2025, 10, 2), 3, 3, _at(2, 3)),
        ("q", dt.date(2025, 10, 3), 3, 2, _at(3, 3, 59)), (None, dt.date(2025, 10, 1), 1, 1, _at(1))], key=str)
    assert queue_congestion(segments.limit(0)).count() == 0


def test_waits_are_shuffled_twice_and_hours_once(spark):
    segments = spark.createDataFrame([(1, "q", _at(1), 1)], "segment_id long, called_party string, segment_ts timestamp_ntz, queue_wait_time long")
    plan = queue_congestion(segments)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_phone_numbers_are_compared_by_digits(spark):
    texts = ["+1 (514) 555-0100", "5145550100", "15145550100", "25145550100", "Anonymous", "", None, "514555010"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(phone_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["5145550100"] * 3 + [None] * 5


def test_the_day_that_divides_best(spark):
    # Invented audit rows: department a gets better on the 3rd, b never changes, c has one day.
    rows = [(f"a{d}{i}", "a", _at(d), i < (1 if d < 3 else 9)) for d in range(1, 6) for i in range(10)]
    rows += [(f"b{d}{i}", "b", _at(d), i < 5) for d in (1, 2) for i in range(10)] + [("c", "c", _at(1), True)]
    audit = spark.createDataFrame([(k, 1, dep, t, int(m)) for k, dep, t, m in rows],
                                  "conversation_id string, call_id long, routed_department string, chat_created_ts timestamp_ntz, is_match int")
    (found,) = routing_change_days(audit).drop("gain").collect()
    assert tuple(found) == ("a", dt.date(2025, 10, 3), 20, 30, 0.1, 0.9)


def test_corporate_actions(spark):
    # Invented notices: date, company, ticker, type, ratio, details, first and last seen
    rows = [("2025-01-02", "Acme Inc.", "ACM", "Stock Split", "2 for 1", "x", _at(1), _at(3)),
            ("2025-01-02", " ACME INC", "", "Stock Split", "4:2", "b", _at(2), _at(5)),
            ("2025-01-02", "acme inc..", None, "Stock Split", "3 for 1", None, _at(2), _at(5)),
            ("2025-01-02", "Acme Inc", None, None, None, "a", _at(2), _at(4)),
            ("2025-02-30", "Acme Inc", "ACM", "Merger", None, "a", _at(2), _at(4)),
            ("2025-01-02", "Two", "T1", "Merger", "", "a", _at(2), _at(4)), ("2025-01-03", "Two", "T2", "Merger", "", "a", _at(2), _at(4)),
            ("2025-01-03", "Two", None, "Merger", "", "a", _at(2), _at(4)), ("2025-01-03", " . ", None, "Merger", "", "a", _at(2), _at(4))]
    notices = with_known_tickers(spark.createDataFrame(
        rows, "date string, company string, ticker string, action_type string, ratio string, action_details string, "
              "first_seen timestamp_ntz, last_seen timestamp_ntz"))
    assert notices.where("ticker is null").count() == 2
    placed = notices.where("ticker = 'ACM' and date = '2025-01-02'").selectExpr("*", "cast(date as date) as event_date")
    got = {r.action_type: tuple(r)[3:] for r in corporate_actions(placed).collect()}
    assert got == {"Stock Split": (" ACME INC", "4:2", "b", _at(1), _at(5), 3, 2),
                   None: ("Acme Inc", None, "a", _at(2), _at(4), 1, 0)}
