"""Operational statistics over calls, queues and audit results, and source data checks.

Percentiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``), which combine per task
before the shuffle; exact counts ride along in the same aggregate.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.metadata import is_json_object, parse_metadata
from tidemark.functions.text import strip_whitespace
from tidemark.functions.timefmt import epoch_micros
from tidemark.plans.voice import (AUDIT_SINCE, filter_queued_segments, first_queued_segments,
                                  nearest_call, routing_audit, routing_audit_detail, routing_audit_detail_job,
                                  voice_conversations)
from tidemark.sources.tables import read_table

# Rank accuracy of percentile sketches: rank error at most size / accuracy.
PERCENTILE_ACCURACY = 20_000
# Relative standard deviation of the distinct-caller sketch.
CALLER_RSD = 0.01
# Share of all calls from which a caller number counts as heavy.
HEAVY_SHARE = 0.001
# Text between queues in a transfer path, and the label of a leg without a queue name.
PATH_SEPARATOR = " > "
UNNAMED_QUEUE = "(none)"
# What stands in place of a caller number that was withheld.
WITHHELD_NUMBER = "Anonymous"


def queue_abandonment(fqs: DataFrame) -> DataFrame:
    return (fqs.groupBy("actual_skill")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.count_if(F.col("abandoned") == 1).alias("abandoned"),
                 F.count_if(F.col("abandoned").isNull()).alias("unknown"))
            .withColumn("abandon_rate", F.col("abandoned") / F.col("transfers"))
            .select("actual_skill", "transfers", "abandoned", "unknown", "abandon_rate"))


def queue_wait_percentiles(call_segment: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    waits = (call_segment.where(F.col("queue_wait_time") > 0)
             .dropDuplicates(["segment_id"]))
    p = F.percentile_approx("queue_wait_time", [0.5, 0.9, 0.99], accuracy)
    return (waits.groupBy("called_party")
            .agg(F.count(F.lit(1)).alias("segments"), p.alias("p"))
            .select("called_party", "segments", F.col("p")[0].cast("long").alias("p50"),
                    F.col("p")[1].cast("long").alias("p90"), F.col("p")[2].cast("long").alias("p99")))


def approx_daily_callers(call_log: DataFrame, rsd: float = CALLER_RSD) -> DataFrame:
    calls = call_log.dropDuplicates(["call_id"])
    return (calls.groupBy(F.to_date("call_ts").alias("call_day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct("caller_number", rsd).alias("callers")))


def heavy_callers(call_log: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Caller numbers with at least ``share`` of all calls, with exact call counts.

    Counting per number is a partial aggregate; the total is one scalar read
    back to the driver and used as a literal threshold.
    """
    calls = call_log.select("call_id", "caller_number").dropDuplicates(["call_id"])
    per_number = calls.groupBy("caller_number").agg(F.count(F.lit(1)).alias("calls"))
    total = per_number.agg(F.sum("calls")).first()[0] or 0
    return (per_number.where(F.col("caller_number").isNotNull()
                             & (F.col("calls") >= F.lit(share * total)))
            .select("caller_number", F.col("calls").cast("long")))


def call_distance_quantiles(paired: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    with_call = paired.where(F.col("call_id").isNotNull())
    p = F.percentile_approx("distance_ms", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (with_call.agg(F.count(F.lit(1)).alias("paired"), p.alias("p"))
            .select("paired", *[F.col("p")[i].cast("long").alias(n)
                                for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def daily_routing_match_rate(audit: DataFrame) -> DataFrame:
    return (audit.groupBy(F.to_date("chat_created_ts").alias("chat_day"), "routed_department")
            .agg(F.count(F.lit(1)).alias("audit_rows"),
                 F.count_if(F.col("call_id").isNotNull()).alias("with_call"),
                 F.count_if(F.col("is_match") == 1).alias("matches"))
            .withColumn("match_rate", F.col("matches") / F.col("audit_rows")))


def skill_mismatch_matrix(audit: DataFrame) -> DataFrame:
    return (audit.where(F.col("call_id").isNotNull() & (F.col("is_match") == 0))
            .groupBy("expected_skill", "actual_skill")
            .agg(F.count(F.lit(1)).alias("mismatches")))


def unpaired_conversation_reasons(paired: DataFrame, fqs: DataFrame) -> DataFrame:
    """Why a conversation found no call.

    An unpaired conversation has no same-day call from its number, so every
    call from that number lies on another date: one count per number is all
    that is needed (a many-to-one join, never pairs).
    """
    unpaired = paired.where(F.col("call_id").isNull()).select("conversation_id", "from_number")
    per_number = (fqs.where(F.col("caller_number").isNotNull())
                  .groupBy("caller_number").agg(F.count(F.lit(1)).alias("n")))
    j = unpaired.join(per_number, unpaired["from_number"] == per_number["caller_number"], "left")
    reason = (F.when(F.col("from_number").isNull(), F.lit("no_number"))
              .when(F.col("n") > 0, F.lit("other_day_only"))
              .otherwise(F.lit("no_call")))
    return j.select("conversation_id", "from_number", reason.alias("reason"),
                    F.when(F.col("from_number").isNotNull(), F.coalesce("n", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("other_day_calls"))


def repeat_voice_contacts(detail: DataFrame, callers: DataFrame, days: int = 7) -> DataFrame:
    """Per expected skill and misrouted or not: conversations, and how many were followed by another.

    ``detail`` is the audit's working layout; ``callers`` holds the ``from_number`` of
    each ``conversation_id``.  A follower comes from the same number, later, within
    ``days``.  Withheld and missing numbers name nobody and have no followers.

    Time is cut into spans of ``days``.  A later conversation of the same span always
    follows, one of the next span follows if that span's earliest does, and none
    further on can.  So the first and last time of each number and span are enough,
    and a number shared by many callers never has to be sorted in one task.
    """
    span = days * 86_400_000_000
    created = epoch_micros(F.col("chat_created_ts"))
    named = callers.where((strip_whitespace(F.col("from_number")) != "") & (F.col("from_number") != WITHHELD_NUMBER))
    contacts = (detail.select("conversation_id", created.alias("created")).distinct()
                .join(named.dropDuplicates(["conversation_id"]), "conversation_id")
                .withColumn("span", F.col("created") - F.pmod("created", F.lit(span))))
    ends = contacts.groupBy("from_number", "span").agg(F.min("created").alias("first"), F.max("created").alias("last"))
    following = ends.select("from_number", (F.col("span") - span).alias("span"), F.col("first").alias("next_first"))
    ends = ends.join(following, ["from_number", "span"], "left")
    follows = (F.col("created") < F.col("last")) | F.coalesce(F.col("next_first") - F.col("created") <= span, F.lit(False))
    followed = contacts.join(ends, ["from_number", "span"]).select("conversation_id", follows.alias("followed"))
    misrouted = F.when(F.col("call_id").isNotNull(), F.col("is_match") == 0)
    return (detail.select("conversation_id", "expected_skill", misrouted.alias("misrouted")).distinct()
            .join(followed, "conversation_id", "left").groupBy("expected_skill", "misrouted")
            .agg(F.count(F.lit(1)).alias("conversations"), F.count("followed").alias("identified"),
                 F.count_if("followed").alias("repeated"))
            .withColumn("repeat_rate", F.try_divide("repeated", "identified")))


def daily_pairing_coverage(paired: DataFrame, fqs: DataFrame) -> DataFrame:
    """Per day: transferred calls, voice conversations, how many paired, and call coverage.

    A day with transfers but no paired call points at a broken conversation feed
    or a changed caller-number format.  Built from two per-day aggregates joined
    on the day (one row per day on each side).
    """
    convs = (paired.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("conversations"),
                  F.count_if(F.col("call_id").isNotNull()).alias("paired_conversations"),
                  F.count_distinct("call_id").alias("paired_calls")))
    calls = fqs.groupBy(F.to_date("call_ts").alias("day")).agg(F.count(F.lit(1)).alias("transfers"))
    j = calls.join(convs, "day", "full_outer")
    transfers = F.coalesce("transfers", F.lit(0))
    paired_calls = F.coalesce("paired_calls", F.lit(0))
    return j.select("day", transfers.alias("transfers"),
                    F.coalesce("conversations", F.lit(0)).alias("conversations"),
                    F.coalesce("paired_conversations", F.lit(0)).alias("paired_conversations"),
                    paired_calls.alias("paired_calls"),
                    F.try_divide(paired_calls, transfers).alias("call_coverage"),
                    ((transfers > 0) & (paired_calls == 0)).alias("gap"))


def call_queue_paths(call_segment: DataFrame, since: str = AUDIT_SINCE) -> DataFrame:
    """Every call's queued legs since ``since``, in time order, as a list and as one text.

    Exact repeated leg rows are dropped first.  Only the legs of one call are
    gathered into a group (a transfer has a handful), never a caller's or a
    day's rows; the first queue of the path is the call's first queued segment.
    """
    legs = (filter_queued_segments(call_segment, since)
            .select("call_id", "segment_id", "called_party", "segment_ts", "queue_wait_time")
            .dropDuplicates())
    leg = F.struct("segment_ts", "segment_id",
                   F.coalesce("called_party", F.lit(UNNAMED_QUEUE)).alias("queue"))
    ordered = legs.groupBy("call_id").agg(F.array_sort(F.collect_list(leg)).alias("legs"))
    queues = F.transform("legs", lambda x: x["queue"])
    return ordered.select("call_id", queues.alias("queues"),
                          F.array_join(queues, PATH_SEPARATOR).alias("queue_path"),
                          F.size("legs").alias("legs"))


def queue_transfer_paths(detail: DataFrame, paths: DataFrame) -> DataFrame:
    """Per expected skill and queue path of the paired calls: how often the path met the skill.

    ``detail`` is the audit's working layout, ``paths`` the output of
    :func:`call_queue_paths`.  Conversations are first counted per call and
    expected skill, so a call that many conversations paired with (a withheld
    number) reaches the join as one row; the join and the final grouping then
    move only per-call counts.  ``first_queue_hits`` counts conversations whose
    first queue was the expected one, ``reached_expected`` those whose call
    waited in the expected queue at any leg.
    """
    per_call = (detail.where(F.col("call_id").isNotNull())
                .groupBy("call_id", "expected_skill", "actual_skill")
                .agg(F.count(F.lit(1)).alias("n")))
    j = per_call.join(paths, "call_id")
    n = F.col("n")
    first_hit = F.coalesce(F.col("actual_skill") == F.col("expected_skill"), F.lit(False))
    reached = F.coalesce(F.array_contains("queues", F.col("expected_skill")), F.lit(False))
    return (j.groupBy("expected_skill", "queue_path", "legs")
            .agg(F.sum(n).alias("conversations"),
                 F.count(F.lit(1)).alias("calls"),
                 F.sum(F.when(first_hit, n).otherwise(F.lit(0))).alias("first_queue_hits"),
                 F.sum(F.when(reached, n).otherwise(F.lit(0))).alias("reached_expected")))


def voice_source_checks(conv: DataFrame, call_log: DataFrame, call_segment: DataFrame,
                        skill_map: DataFrame) -> DataFrame:
    """Eight data-quality counts, one row per table and check (zeros included)."""
    meta = conv.select(
        F.col("conversation_id"),
        F.col("metadata").isNotNull().alias("has_meta"),
        F.coalesce(is_json_object(F.col("metadata")), F.lit(False)).alias("valid"),
        parse_metadata(F.col("metadata"))["From"].alias("from_number"))
    conv_counts = meta.agg(
        (F.count(F.lit(1)) - F.count_distinct("conversation_id")).alias("repeated_rows"),
        F.count_if(F.col("has_meta") & ~F.col("valid")).alias("invalid_metadata"),
        F.count_if(F.col("valid") & F.col("from_number").isNull()).alias("missing_from"))
    log_counts = call_log.agg(
        (F.count(F.lit(1)) - F.count_distinct("call_id")).alias("repeated_rows"),
        F.count_if(F.col("caller_number").isNull()).alias("null_caller"))
    seg_counts = call_segment.agg(
        (F.count(F.lit(1)) - F.count_distinct("segment_id")).alias("repeated_rows"))
    orphans = (call_segment.join(call_log.select("call_id").distinct(), "call_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_segments")))
    repeated_departments = (skill_map.groupBy("department").agg(F.count(F.lit(1)).alias("n"))
                            .agg(F.count_if(F.col("n") > 1).alias("repeated_departments")))

    def rows(df, table, checks):
        stack = ", ".join(f"'{table}', '{c}', {c}" for c in checks)
        return df.selectExpr(f"stack({len(checks)}, {stack}) as (table_name, check_name, issues)")

    return (rows(conv_counts, "support_conversation", ["repeated_rows", "invalid_metadata", "missing_from"])
            .unionByName(rows(log_counts, "call_log", ["repeated_rows", "null_caller"]))
            .unionByName(rows(seg_counts, "call_segment", ["repeated_rows"]))
            .unionByName(rows(orphans, "call_segment", ["orphan_segments"]))
            .unionByName(rows(repeated_departments, "skill_map", ["repeated_departments"]))
            .select("table_name", "check_name", F.col("issues").cast("long")))


def enforce_checks(checks: DataFrame, fail_on: dict | None = None, warn_on: dict | None = None) -> DataFrame:
    """Fail or warn when a check's issues exceed its configured limit; else return the counts.

    ``fail_on`` and ``warn_on`` map ``(table_name, check_name)`` to the largest
    tolerated count; a limit for an unknown check is an error.  The eight rows are
    tiny, so they are read to the driver, and the returned ones are not counted again.
    """
    rows = checks.collect()
    found = {(r["table_name"], r["check_name"]): r["issues"] for r in rows}
    unknown = sorted({*(fail_on or {}), *(warn_on or {})} - set(found))
    if unknown:
        raise ValueError(f"limits for unknown source checks: {unknown}")
    for key, limit in (warn_on or {}).items():
        if found[key] > limit:
            warnings.warn(f"{key[0]}.{key[1]}: {found[key]} issues (limit {limit})")
    failed = [f"{k[0]}.{k[1]}: {found[k]} > {limit}" for k, limit in (fail_on or {}).items() if found[k] > limit]
    if failed:
        raise ValueError("source checks failed: " + "; ".join(failed))
    return checks.sparkSession.createDataFrame(rows, checks.schema)


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def _t(spark, d, name):
    return read_table(spark, d, name)


def queue_abandonment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return queue_abandonment(first_queued_segments(_t(spark, source_dir, "call_log"),
                                                   _t(spark, source_dir, "call_segment")))


def queue_wait_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return queue_wait_percentiles(_t(spark, source_dir, "call_segment"))


def approx_daily_callers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_callers(_t(spark, source_dir, "call_log"))


def heavy_callers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_callers(_t(spark, source_dir, "call_log"))


def call_distance_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_distance_quantiles(nearest_call(_t(spark, source_dir, "support_conversation"),
                                                _t(spark, source_dir, "call_log"),
                                                _t(spark, source_dir, "call_segment")))


def _audit(spark, d):
    return routing_audit(_t(spark, d, "support_conversation"), _t(spark, d, "call_log"),
                         _t(spark, d, "call_segment"), _t(spark, d, "skill_map"))


def daily_routing_match_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_routing_match_rate(_audit(spark, source_dir))


def skill_mismatch_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return skill_mismatch_matrix(_audit(spark, source_dir))


def unpaired_conversation_reasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log, seg = _t(spark, source_dir, "call_log"), _t(spark, source_dir, "call_segment")
    paired = nearest_call(_t(spark, source_dir, "support_conversation"), log, seg)
    return unpaired_conversation_reasons(paired, first_queued_segments(log, seg))


def daily_pairing_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log, seg = _t(spark, source_dir, "call_log"), _t(spark, source_dir, "call_segment")
    paired = nearest_call(_t(spark, source_dir, "support_conversation"), log, seg)
    return daily_pairing_coverage(paired, first_queued_segments(log, seg))


def voice_source_checks_job(spark: SparkSession, source_dir: str, fail_on: dict | None = None,
                            warn_on: dict | None = None) -> DataFrame:
    """Problem counts of the voice sources; limits as in :func:`enforce_checks` stop the run or warn."""
    checks = voice_source_checks(_t(spark, source_dir, "support_conversation"),
                                 _t(spark, source_dir, "call_log"),
                                 _t(spark, source_dir, "call_segment"),
                                 _t(spark, source_dir, "skill_map"))
    return enforce_checks(checks, fail_on, warn_on) if fail_on or warn_on else checks


def queue_transfer_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    seg = _t(spark, source_dir, "call_segment")
    detail = routing_audit_detail(_t(spark, source_dir, "support_conversation"),
                                  _t(spark, source_dir, "call_log"), seg,
                                  _t(spark, source_dir, "skill_map"))
    return queue_transfer_paths(detail, call_queue_paths(seg))


def repeat_voice_contacts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    callers = voice_conversations(_t(spark, source_dir, "support_conversation")).select("conversation_id", "from_number")
    return repeat_voice_contacts(routing_audit_detail_job(spark, source_dir), callers)
