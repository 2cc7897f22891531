"""Voice-support routing: conversation metadata, call pairing and the routing audit.

The routing audit answers one question per voice conversation: did the phone
call that followed (or preceded) the assistant's conversation reach the queue
that the conversation's department should reach?  It pairs each conversation
with the nearest same-day transferred call from the same caller number, takes
the first queue that call waited in, and looks up the expected queue in the
skill map.

All functions here take DataFrames and return DataFrames; the ``*_job``
functions at the end read a folder of source tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.metadata import metadata_columns
from tidemark.functions.timefmt import audit_style, feed_style
from tidemark.operators.asof import busy_time_cuts, nearest_join
from tidemark.operators.sizing import broadcast_if_small
from tidemark.sources.tables import read_table

# Audit parameters: conversations and queue segments from this time on.
AUDIT_SINCE = "2025-09-11 00:00:00"
# Channel audited and call type that counts as a transfer to a queue.
VOICE_CHANNEL = "VOICE"
TRANSFER_CALL_TYPE = "3rd party transfer"
# Link prefixes of the conversation console and of the ticket desk.
CONVERSATION_LINK_PREFIX = "https://support.example.com/admin/conversations#"
TICKET_LINK_PREFIX = "https://helpdesk.example.com/agent/tickets/"
# Recent feed: newest rows at this time, within this many minutes, at most this many.
FEED_AS_OF = "2025-11-15 00:00:00"
FEED_WINDOW_MINUTES = 2880
FEED_LIMIT = 1000
# Time bucket that spreads one caller number's day over several tasks in the pairing.
PAIRING_BUCKET_MINUTES = 60
#: Conversations and calls of one number in an hour that a task takes at once.
BUSY_HOUR_ROWS = 500_000


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Row filters (each keeps rows; none reorders or de-duplicates)


def filter_channel(df: DataFrame, channel: str = VOICE_CHANNEL) -> DataFrame:
    """Rows of one channel, compared exactly (case matters)."""
    return df.where(F.col("flow_type") == channel)


def filter_summarised(df: DataFrame) -> DataFrame:
    """Rows whose summary is neither NULL nor '' (a blank-only summary stays)."""
    return df.where(F.col("summary").isNotNull() & (F.col("summary") != ""))


def filter_since(df: DataFrame, ts: str, since: str) -> DataFrame:
    """Rows at or after a fixed time (inclusive)."""
    return df.where(F.col(ts) >= _ts(since))


def filter_trailing(df: DataFrame, ts: str, as_of: str, minutes: int) -> DataFrame:
    """Rows at or after ``as_of`` minus ``minutes``; no upper bound."""
    return df.where(F.col(ts) >= _ts(as_of) - F.make_dt_interval(mins=F.lit(minutes)))


def filter_queued_segments(segments: DataFrame, since: str) -> DataFrame:
    """Segments since the cut-off that waited in a queue (wait > 0; NULL and -1 fail)."""
    return filter_since(segments, "segment_ts", since).where(F.col("queue_wait_time") > 0)


def filter_transfers(calls: DataFrame, call_type: str = TRANSFER_CALL_TYPE) -> DataFrame:
    """Calls of the transfer type, compared exactly (case matters)."""
    return calls.where(F.col("call_type") == call_type)


# ---------------------------------------------------------------------------
# Conversations


def distinct_conversations(conv: DataFrame) -> DataFrame:
    """One row per conversation id; repeated export rows are exact copies."""
    return conv.dropDuplicates(["conversation_id"])


def conversation_metadata(conv: DataFrame) -> DataFrame:
    """Caller number, session id, ticket id and routed department from the JSON metadata."""
    return (metadata_columns(distinct_conversations(conv).select("conversation_id", "metadata"))
            .select("conversation_id", "from_number", "session_id", "ticket_id", "department_name"))


def deflected_label(undeflected):
    """Feed label: 'False' when the assistant did not deflect, 'True' when it did, NULL unknown."""
    return F.when(undeflected, F.lit("False")).when(~undeflected, F.lit("True"))


def deflected_flag(undeflected):
    """Audit flag: 0 when not deflected, otherwise 1 (unknown counts as deflected)."""
    return F.when(undeflected, F.lit(0)).otherwise(F.lit(1))


def deflection_labels(conv: DataFrame) -> DataFrame:
    return (distinct_conversations(conv)
            .select("conversation_id", "undeflected",
                    deflected_label(F.col("undeflected")).alias("deflected"),
                    deflected_flag(F.col("undeflected")).alias("is_deflected")))


def eastern_time_labels(conv: DataFrame) -> DataFrame:
    return (distinct_conversations(conv)
            .select("conversation_id", "created_at",
                    feed_style(F.col("created_at")).alias("feed_style"),
                    audit_style(F.col("created_at")).alias("audit_style")))


# Conversation columns the audit carries through the pairing.
AUDIT_CONVERSATION_COLUMNS = ["conversation_id", "created_at", "undeflected", "user_id",
                              "destination", "metadata"]


def voice_conversations(conv: DataFrame, since: str = AUDIT_SINCE,
                        columns=AUDIT_CONVERSATION_COLUMNS) -> DataFrame:
    """Voice conversations created at or after ``since``, with metadata columns.

    Repeated export rows are kept here: they are exact copies, so they pair
    identically and are removed once after pairing (one shuffle instead of a
    shuffle before every use of the conversations).
    """
    picked = filter_since(filter_channel(conv), "created_at", since)
    return metadata_columns(picked.select(*columns))


# ---------------------------------------------------------------------------
# Calls


def first_queued_segments(call_log: DataFrame, call_segment: DataFrame,
                          since: str = AUDIT_SINCE) -> DataFrame:
    """Each transferred call with its earliest queued segment since ``since``.

    A partial ``min`` over (time, segment id) replaces a sort-based row number:
    it combines map-side, so a call with many legs never needs a full sort.
    Both sides end up hash-partitioned on ``call_id``, so the join adds no
    exchange.
    """
    first = (filter_queued_segments(call_segment, since)
             .groupBy("call_id")
             .agg(F.min(F.struct("segment_ts", "segment_id", "called_party")).alias("s")))
    calls = (filter_transfers(call_log)
             .select("call_id", "caller_number", "call_ts", "abandoned")
             .dropDuplicates(["call_id"]))
    return (first.join(calls, "call_id")
            .select("call_id", F.col("s.segment_id").alias("segment_id"),
                    F.col("s.called_party").alias("actual_skill"),
                    F.col("s.segment_ts").alias("segment_ts"),
                    "caller_number", "call_ts", "abandoned"))


def pairing_calls(call_log: DataFrame, call_segment: DataFrame, since: str = AUDIT_SINCE) -> DataFrame:
    """First queued segments of the calls that can pair with an audited conversation.

    Pairing is same-day only and conversations start at ``since``, so calls
    before the start of that day can never pair; bounding ``call_ts`` lets the
    bound reach the call-log scan.  Which segment is first is unaffected: the
    segment side keeps its own cut-off.
    """
    day_start = _dt.datetime.fromisoformat(since).date().isoformat() + " 00:00:00"
    return first_queued_segments(call_log.where(F.col("call_ts") >= _ts(day_start)),
                                 call_segment, since)


# ---------------------------------------------------------------------------
# Pairing


def pair_nearest_calls(conversations: DataFrame, calls: DataFrame,
                       bucket_minutes: int = PAIRING_BUCKET_MINUTES, cuts: DataFrame | None = None) -> DataFrame:
    """Attach to each conversation the nearest same-day call from its caller number.

    ``conversations`` needs ``from_number`` and ``created_at``; ``calls`` is the
    output of :func:`first_queued_segments`.  Numbers are compared as written,
    days are calendar dates of the stored times (no zone shift), and ties go to
    the earlier call, then the lower call id.  Adds ``call_id``, ``call_ts``,
    ``actual_skill``, ``abandoned`` and ``distance_ms`` (NULL without a call).
    ``cuts`` (see :func:`pairing_cuts`) spread a number's busiest hours over tasks.
    """
    left = (conversations
            .withColumn("__number", F.col("from_number"))
            .withColumn("__day", F.to_date("created_at")))
    right = (calls.select(F.col("caller_number").alias("__number"),
                          F.to_date("call_ts").alias("__day"),
                          "call_id", "call_ts", "actual_skill", "abandoned"))
    paired = nearest_join(left, right, keys=["__number", "__day"], left_time="created_at",
                          right_time="call_ts", right_id="call_id",
                          payload=["call_id", "call_ts", "actual_skill", "abandoned"],
                          bucket_minutes=bucket_minutes, cuts=cuts)
    return paired.drop("__number", "__day")


def pairing_cuts(conv: DataFrame, call_log: DataFrame, since: str = AUDIT_SINCE,
                 busy_rows: int = BUSY_HOUR_ROWS, share: float = 0.01) -> DataFrame | None:
    """Where to cut the hours in which one caller number has more than ``busy_rows`` conversations and calls.

    A ``share`` of both tables tells; which rows pair with which doesn't depend on it.  Tables that
    are too small for such an hour are not read.
    """
    if sum(t.limit(busy_rows + 1).count() for t in (conv, call_log)) <= busy_rows:
        return None
    conversations = filter_since(filter_channel(conv), "created_at", since).sample(share, seed=0)
    times = (voice_conversations(conversations, since, ["created_at", "metadata"])
             .select(F.col("from_number").alias("__number"), F.col("created_at").alias("at"))
             .union(filter_transfers(filter_since(call_log, "call_ts", since)).sample(share, seed=0).select("caller_number", "call_ts")))
    return busy_time_cuts(times.withColumn("__day", F.to_date("at")), ["__number", "__day"], "at",
                          busy_rows * share, PAIRING_BUCKET_MINUTES)


def nearest_call(conv: DataFrame, call_log: DataFrame, call_segment: DataFrame,
                 since: str = AUDIT_SINCE) -> DataFrame:
    convs = voice_conversations(conv, since, ["conversation_id", "created_at", "metadata"]) \
        .select("conversation_id", "from_number", "created_at")
    paired = pair_nearest_calls(convs, pairing_calls(call_log, call_segment, since), cuts=pairing_cuts(conv, call_log, since))
    return (paired.dropDuplicates(["conversation_id"])
            .select("conversation_id", "from_number", "created_at", "call_id", "call_ts",
                    "distance_ms"))


# ---------------------------------------------------------------------------
# Audit


def routing_match(actual_skill, expected_skill, routed_department):
    """1 when the reached queue equals the expected one, or no department was routed."""
    return F.when((actual_skill == expected_skill) | routed_department.isNull(), F.lit(1)) \
        .otherwise(F.lit(0))


def routing_audit_detail(conv: DataFrame, call_log: DataFrame, call_segment: DataFrame,
                         skill_map: DataFrame, since: str = AUDIT_SINCE) -> DataFrame:
    """Fifteen-column working layout: one row per voice conversation and expected skill."""
    convs = voice_conversations(conv, since).drop("metadata", "session_id")
    paired = pair_nearest_calls(convs, pairing_calls(call_log, call_segment, since), cuts=pairing_cuts(conv, call_log, since)) \
        .dropDuplicates(["conversation_id"])
    # The skill map holds no row twice; a department listed with two skills gives two rows.
    skills = broadcast_if_small(skill_map.select("department", "expected_skill"))
    joined = paired.join(skills, paired["department_name"] == skills["department"], "left")
    return joined.select(
        "conversation_id", "call_id", "ticket_id",
        F.col("call_ts").alias("call_created_ts"),
        audit_style(F.col("created_at")).alias("chat_created_ts_est"),
        F.col("created_at").alias("chat_created_ts"),
        "user_id", "destination",
        F.col("department_name").alias("routed_department"),
        "actual_skill", "department", "expected_skill",
        deflected_flag(F.col("undeflected")).alias("is_deflected"),
        "abandoned",
        routing_match(F.col("actual_skill"), F.col("expected_skill"),
                      F.col("department_name")).alias("is_match"))


def audit_layout(detail: DataFrame, conversation_prefix: str = CONVERSATION_LINK_PREFIX,
                 ticket_prefix: str = TICKET_LINK_PREFIX) -> DataFrame:
    """The twelve audit columns in the destination's order, with links built."""
    return detail.select(
        F.concat(F.lit(conversation_prefix), F.col("conversation_id")).alias("conversation_link"),
        F.concat(F.lit(ticket_prefix), F.col("ticket_id")).alias("ticket_link"),
        "call_id", "routed_department", "actual_skill", "expected_skill", "is_match",
        F.when(F.col("abandoned") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("abandoned"),
        "chat_created_ts_est", "chat_created_ts", "is_deflected", "conversation_id")


def routing_audit(conv: DataFrame, call_log: DataFrame, call_segment: DataFrame,
                  skill_map: DataFrame, since: str = AUDIT_SINCE) -> DataFrame:
    return audit_layout(routing_audit_detail(conv, call_log, call_segment, skill_map, since))


# ---------------------------------------------------------------------------
# Recent feed


def summarised_voice(conv: DataFrame) -> DataFrame:
    """Voice conversations with a summary that is neither NULL nor ''."""
    return filter_summarised(filter_channel(conv))


def feed_layout(df: DataFrame) -> DataFrame:
    return df.select(
        "conversation_id", "conversation_url", "csat",
        deflected_label(F.col("undeflected")).alias("deflected"),
        "summary", F.col("created_at").alias("created_at_utc"),
        feed_style(F.col("created_at")).alias("created_at_est"),
        "tags", "metadata")


def recent_voice_feed(conv: DataFrame, as_of: str = FEED_AS_OF,
                      minutes: int = FEED_WINDOW_MINUTES, n: int = FEED_LIMIT) -> DataFrame:
    """Newest ``n`` summarised voice conversations of the trailing window, newest first.

    Sort plus limit plans as a top-k (each task keeps only ``n`` rows).
    """
    recent = filter_trailing(summarised_voice(conv), "created_at", as_of, minutes)
    top = recent.orderBy(F.col("created_at").desc(), F.col("conversation_id").asc()).limit(n)
    return feed_layout(top).orderBy(F.col("created_at_utc").desc(), F.col("conversation_id").asc())


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def _voice(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "support_conversation"),
            read_table(spark, source_dir, "call_log"),
            read_table(spark, source_dir, "call_segment"),
            read_table(spark, source_dir, "skill_map"))


def routing_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    conv, log, seg, skills = _voice(spark, source_dir)
    return routing_audit(conv, log, seg, skills)


def routing_audit_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    conv, log, seg, skills = _voice(spark, source_dir)
    return routing_audit_detail(conv, log, seg, skills)


def nearest_call_job(spark: SparkSession, source_dir: str) -> DataFrame:
    conv, log, seg, _ = _voice(spark, source_dir)
    return nearest_call(conv, log, seg)


def first_queued_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_queued_segments(read_table(spark, source_dir, "call_log"),
                                 read_table(spark, source_dir, "call_segment"))


def conversation_metadata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversation_metadata(read_table(spark, source_dir, "support_conversation"))


def deflection_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return deflection_labels(read_table(spark, source_dir, "support_conversation"))


def eastern_time_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return eastern_time_labels(read_table(spark, source_dir, "support_conversation"))


def recent_voice_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_voice_feed(read_table(spark, source_dir, "support_conversation"))
