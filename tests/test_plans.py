"""Physical plan properties: pushed filters, pruned scans, no Python outside page parsing, no pairs."""

from __future__ import annotations

from tidemark.plans import call_stats, envelopes, notice_stats, pages, voice


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_audit_plan(spark, sf001):
    plan = _plan(voice.routing_audit_job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(flow_type), IsNotNull(created_at), EqualTo(flow_type,VOICE)" in plan
    # the conversation scan reads only the columns the audit needs
    assert "summary" not in plan.split("support_conversation.parquet")[0].split("FileScan parquet")[-1]


def test_feed_is_a_top_k(spark, sf001):
    plan = _plan(voice.recent_voice_feed_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_python_only_parses_pages(spark, sf001):
    plan = _plan(pages.notice_extraction(pages.parsed_captures_job(spark, sf001)))
    assert plan.count("MapInArrow") == 1 and "BatchEvalPython" not in plan
    for df in (envelopes.envelope_field_check_job(spark, sf001),
               notice_stats.action_type_share_job(spark, sf001),
               call_stats.queue_wait_percentiles_job(spark, sf001)):
        p = _plan(df)
        assert "Python" not in p and "MapInArrow" not in p


def test_first_segment_is_a_partial_aggregate(spark, sf001):
    plan = _plan(voice.first_queued_segments_job(spark, sf001))
    assert "partial_min" in plan and "Window" not in plan
