"""Text models against their labels, saved queries, and sheet and queue checks on invented rows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemark.plans import call_stats, models, saved_query
from tidemark.plans.envelopes import envelope_notices
from tidemark.schemas import AUDIT_SHEET, SHEET_COLUMNS
from tidemark.sources.tables import read_table


def test_action_type_model_learns_the_labels(spark, sf001):
    notices = envelope_notices(read_table(spark, sf001, "envelopes"))
    scored = models.action_type_model_job(spark, sf001)
    per_type = (notices.where("action_type is not null").join(scored, ["envelope_id", "pos"]).groupBy("action_type")
                .agg(F.count("*").alias("n"), F.count_if(F.col("predicted") == F.col("action_type")).alias("hits"))
                .orderBy(F.desc("n")).collect())
    assert sum(r.n for r in per_type) == notices.where("action_type is not null").count()
    assert sum(r.hits for r in per_type) >= 0.9 * sum(r.n for r in per_type)
    assert all(r.hits >= 0.85 * r.n for r in per_type[:4])


def test_deflection_model_ranks_undeflected_higher(spark, sf001):
    conv = read_table(spark, sf001, "support_conversation").dropDuplicates(["conversation_id"])
    scored = models.deflection_model_job(spark, sf001)
    labelled = scored.join(conv.where("undeflected is not null"), "conversation_id").withColumn("label", F.col("undeflected").cast("double"))
    summarised = sum(bool((r.summary or "").strip()) for r in conv.select("summary").collect())
    assert scored.where("p_undeflected between 0 and 1").count() == summarised
    assert BinaryClassificationEvaluator(rawPredictionCol="p_undeflected", labelCol="label").evaluate(labelled) >= 0.7


def test_saved_query_from_a_file(spark, sf0001, tmp_path):
    path = tmp_path / "calls.sql"
    path.write_text("SELECT count(*) AS calls FROM call_log WHERE call_ts >= :since", encoding="utf-8")
    since = dt.datetime(2025, 10, 1)
    got = saved_query.saved_query_run_job(spark, sf0001, str(path), {"since": since}).first()["calls"]
    assert got == read_table(spark, sf0001, "call_log").where(F.col("call_ts") >= F.lit(since).cast("timestamp_ntz")).count() > 0
    assert saved_query.saved_query_run_job(spark, sf0001).count() > 0


def _sheet(spark, *rows):
    """Sheet rows from the cells that matter to a check; the others are ''."""
    return spark.createDataFrame([tuple(r.get(c, "") for c in SHEET_COLUMNS) for r in rows], AUDIT_SHEET)


def test_abandonment_and_mismatches(spark):
    segments = spark.createDataFrame([("A", 1), ("A", 0), ("A", None), ("A", 1), (None, 0)], "actual_skill string, abandoned int")
    assert {tuple(r) for r in call_stats.queue_abandonment(segments).collect()} == {("A", 4, 2, 1, 0.5), (None, 1, 0, 0, 0.0)}
    audit = spark.createDataFrame([(1, 0, "X", "A"), (2, 0, "X", "A"), (3, 1, "A", "A"), (None, 0, "X", None), (4, 0, None, "A")],
                                  "call_id long, is_match int, expected_skill string, actual_skill string")
    assert {tuple(r) for r in call_stats.skill_mismatch_matrix(audit).collect()} == {("X", "A", 2), (None, "A", 1)}
