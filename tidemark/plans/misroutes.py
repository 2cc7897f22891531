"""Misrouted conversations: what lies behind each, and since when a department's routing changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.operators.asof import nearest_join
from tidemark.operators.sizing import broadcast_if_small
from tidemark.plans.voice import (AUDIT_SINCE, first_queued_segments, routing_audit_detail, routing_audit_job,
                                  voice_conversations)
from tidemark.sources.tables import read_table

DAY_MS = 24 * 60 * 60 * 1000
#: Gains closer than this are equal; a department with a smaller one never changed.
LEAST_GAIN = 1e-9


def phone_number(text: Column) -> Column:
    """Ten digits however a number is written, without a leading 1; NULL for anything else."""
    return F.nullif(F.regexp_extract(F.regexp_replace(text, "[^0-9]", ""), "^1?([0-9]{10})$", 1), F.lit(""))


def misroute_triage(conv: DataFrame, call_log: DataFrame, call_segment: DataFrame, skill_map: DataFrame,
                    since: str = AUDIT_SINCE) -> DataFrame:
    """Each conversation that the routing audit calls a mismatch, with the ``cause``.

    The audit compares numbers and departments as written and looks for calls of the same
    date only.  Here numbers are compared by their digits, departments without regard to case and
    surrounding space, and a call may be on any date less than 24 hours away.  Causes, the first that
    applies: ``no_number``, ``no_call``, ``no_skill`` (the department has no expected skill),
    ``audit_fault`` (the call did reach an expected skill) and ``misrouted``.
    """
    mismatches = (routing_audit_detail(conv, call_log, call_segment, skill_map, since)
                  .groupBy("conversation_id").agg(F.max("is_match").alias("matched")).where("matched = 0"))
    found = (voice_conversations(conv, since, ["conversation_id", "created_at", "metadata"])
             .select("conversation_id", "created_at", F.col("department_name").alias("routed_department"),
                     phone_number(F.col("from_number")).alias("number"))
             .join(mismatches.select("conversation_id"), "conversation_id", "left_semi").dropDuplicates(["conversation_id"]))
    calls = (first_queued_segments(call_log, call_segment, since)
             .select(phone_number(F.col("caller_number")).alias("number"), "call_id", "call_ts", "actual_skill"))
    paired = nearest_join(found, calls, keys=["number"], left_time="created_at", right_time="call_ts",
                          right_id="call_id", payload=["call_id", "actual_skill"])
    near = F.col("distance_ms") < DAY_MS

    def department(name):
        return F.lower(strip_whitespace(F.col(name)))

    skills = (skill_map.groupBy(department("department").alias("department"))
              .agg(F.array_sort(F.collect_set("expected_skill")).alias("skills")))
    expected = F.coalesce("skills", F.array().cast("array<string>"))
    cause = (F.when(F.col("number").isNull(), "no_number").when(F.col("call_id").isNull(), "no_call")
             .when(F.size("expected_skills") == 0, "no_skill")
             .when(F.array_contains("expected_skills", F.col("actual_skill")), "audit_fault").otherwise("misrouted"))
    return (paired.withColumn("call_id", F.when(near, F.col("call_id")))
            .withColumn("actual_skill", F.when(near, F.col("actual_skill")))
            .withColumn("department", department("routed_department"))
            .join(broadcast_if_small(skills), "department", "left")
            .withColumn("expected_skills", expected)
            .select("conversation_id", "routed_department", "call_id", "actual_skill", "expected_skills", cause.alias("cause")))


def _log_likelihood(count: Column, matched: Column) -> Column:
    def term(part):
        return F.when(part > 0, part * F.log(part / count)).otherwise(0.0)
    return term(matched) + term(count - matched)


def routing_change_days(audit: DataFrame) -> DataFrame:
    """The day that best divides a department's audited conversations into two match rates.

    The best day has the greatest ``gain`` in log-likelihood of two rates over one.  Departments
    whose rate never changed have no row.  The windows hold one row for each day of a department.
    """
    conversations = (audit.where(F.col("call_id").isNotNull() & F.col("routed_department").isNotNull())
                     .groupBy("conversation_id", "routed_department")
                     .agg(F.min(F.to_date("chat_created_ts")).alias("change_day"), F.max("is_match").alias("matched")))
    days = (conversations.groupBy("routed_department", "change_day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("matched").alias("m")))
    department = Window.partitionBy("routed_department")
    earlier = department.orderBy("change_day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "routed_department", "change_day", F.sum("n").over(earlier).alias("n0"), F.sum("m").over(earlier).alias("m0"),
        F.sum("n").over(department).alias("n"), F.sum("m").over(department).alias("m")).where("n0 is not null")
    n0, m0, n, m = (F.col(c) for c in ("n0", "m0", "n", "m"))
    gain = _log_likelihood(n0, m0) + _log_likelihood(n - n0, m - m0) - _log_likelihood(n, m)
    best = (split.withColumn("gain", gain).withColumn("most", F.max("gain").over(department))
            .where((F.col("most") >= LEAST_GAIN) & (F.col("gain") > F.col("most") - LEAST_GAIN))
            .groupBy("routed_department").agg(F.min(F.struct("change_day", "gain", "n0", "m0", "n", "m")).alias("b"))
            .select("routed_department", "b.*"))
    return best.select("routed_department", "change_day", "gain", n0.alias("conversations_before"),
                       (n - n0).alias("conversations_from"), (m0 / n0).alias("rate_before"),
                       ((m - m0) / (n - n0)).alias("rate_from"))


def misroute_triage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return misroute_triage(*(read_table(spark, source_dir, t)
                             for t in ("support_conversation", "call_log", "call_segment", "skill_map")))


def routing_change_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return routing_change_days(routing_audit_job(spark, source_dir))
