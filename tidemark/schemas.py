"""Declared schemas of the source tables and of the layouts the jobs produce.

Reading with a declared schema keeps scans cheap (no inference) and makes a
drifting upstream file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUPPORT_CONVERSATION = _struct(
    ("conversation_id", S), ("conversation_url", S), ("user_id", S), ("csat", S),
    ("undeflected", B), ("summary", S), ("created_at", TS), ("tags", S),
    ("metadata", S), ("flow_type", S), ("destination", S), ("loaded_at", TS))

CALL_LOG = _struct(
    ("call_id", L), ("caller_number", S), ("skill", S), ("call_ts", TS),
    ("call_type", S), ("abandoned", I))

CALL_SEGMENT = _struct(
    ("call_id", L), ("segment_id", L), ("called_party", S), ("segment_ts", TS),
    ("queue_wait_time", L))

SKILL_MAP = _struct(("department", S), ("expected_skill", S))

# Column order of the destination sheet that audit rows are appended to.
SHEET_COLUMNS = [
    "conversation_link", "ticket_link", "call_id", "routed_department", "actual_skill",
    "expected_skill", "is_match", "abandoned", "chat_created_ts_est", "chat_created_ts",
    "is_deflected", "conversation_id",
]
AUDIT_SHEET = _struct(*[(c, S) for c in SHEET_COLUMNS])

DUMP_LINES = _struct(("dump_id", L), ("line_no", I), ("line", S))

KEY_LEDGER = _struct(("processed_key", S), ("processed_at", TS), ("run_id", S))

CAPTURES = _struct(
    ("page_id", L), ("url", S), ("html", S), ("run_id", S), ("attempt", I),
    ("method", S), ("http_status", I), ("scraped_at", TS))

ENVELOPES = _struct(("envelope_id", L), ("file_name", S), ("body", S))

SOURCE_SCHEMAS = {
    "support_conversation": SUPPORT_CONVERSATION,
    "call_log": CALL_LOG,
    "call_segment": CALL_SEGMENT,
    "skill_map": SKILL_MAP,
    "audit_sheet": AUDIT_SHEET,
    "dump_lines": DUMP_LINES,
    "key_ledger": KEY_LEDGER,
    "captures": CAPTURES,
    "envelopes": ENVELOPES,
}

NOTICE_FIELDS = ["date", "company", "ticker", "action_type", "ratio", "action_details"]
NOTICE_STRUCT = _struct(*[(c, S) for c in NOTICE_FIELDS])

ENVELOPE_METADATA = _struct(
    ("total_actions", L), ("scraped_at", S), ("source_url", S), ("scraper_version", S),
    ("status", S), ("method_used", S), ("error_message", S))

ENVELOPE_BODY = T.StructType([
    # Elements stay text until each is parsed, so that an odd one does not void the others.
    T.StructField("corporate_actions", T.ArrayType(S, True), True),
    T.StructField("metadata", ENVELOPE_METADATA, True),
])
