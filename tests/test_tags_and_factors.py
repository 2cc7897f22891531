"""Tag outcomes and share adjustment factors over small invented rows."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.conversation_tags import tag_outcomes
from tidemark.plans.share_factors import share_adjustment_factors, share_events


def test_tag_outcomes(spark):
    # Invented conversations: id, channel, undeflected, rating, tags
    rows = [("a", "VOICE", False, "5", '["x", "y", "x"]'), ("b", "VOICE", True, "N/A", '["x"]'),
            ("c", "VOICE", None, "2", "[]"), ("d", "VOICE", False, None, None), ("e", "VOICE", True, "4", '["x"'),
            ("f", "VOICE", True, "6", '["x"] ["y"]'), ("g", "VOICE", None, None, '{"x": 1}'),
            ("h", "VOICE", None, "1", '["X", 7, null]'), ("i", "CHAT", False, "1", '["x"]')]
    conv = spark.createDataFrame(rows * 2, "conversation_id string, flow_type string, undeflected boolean, csat string, tags string")
    got = {r["tag"]: tuple(r)[1:] for r in tag_outcomes(conv).collect()}
    assert got == {"x": (2, 2, 1, 0.5, 1, 5.0), "y": (1, 1, 1, 1.0, 1, 5.0), "X": (1, 0, 0, None, 1, 1.0),
                   None: (5, 3, 1, 1 / 3, 2, 3.0)}


def test_share_adjustment_factors(spark):
    # Invented notices: ticker, date, ratio, type
    rows = [("A", "2025-01-02", "10 for 1", "Stock Split"), ("A", "2025-01-02", "10:1", "Stock Split"),
            ("A", "2025-01-02", "1 FOR 4", "Consolidation"), ("A", "2025-03-01", "1-for-8", "Consolidation"),
            ("B", "2025-01-02", "0.1 to 0.3", "Stock Split"), ("B", "2025-01-02", " 1 for 3 ", "Stock Split")]
    unusable = [("A", "2025-02-30", "2 for 1", "Stock Split"), ("", "2025-01-02", "2 for 1", "Stock Split"),
                (None, "2025-01-02", "2 for 1", "Stock Split"), ("A", "2025-01-02", "0 for 1", "Stock Split"),
                ("A", "2025-01-02", "2 for 1 share", "Stock Split"), ("A", "2025-01-02", None, "Stock Split"),
                ("A", None, "2 for 1", "Consolidation")]
    other = [("A", "2025-01-02", "2 for 1", "Merger"), ("A", "2025-01-02", "2 for 1", None)]
    events = share_events(spark.createDataFrame(rows + unusable + other, "ticker string, date string, ratio string, action_type string"))
    assert events.where("not usable").count() == len(unusable)
    got = sorted(tuple(r) for r in share_adjustment_factors(events).collect())
    assert got == [("A", dt.date(2025, 1, 2), 2, 2.5, 0.3125), ("A", dt.date(2025, 3, 1), 1, 0.125, 0.125),
                   ("B", dt.date(2025, 1, 2), 1, 1 / 3, 1 / 3)]
