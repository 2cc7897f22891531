"""Routing audit as voice conversations stream in, appended to the destination sheet.

A conversation is audited against its nearest call of the day, which may come after
it.  So it waits until no later call can be nearer: the call records must reach as
far past it as its nearest call lies from it, or to the end of its day.  Then its
rows are appended, once, with the same rule as in the nightly job, and never revised.

What waits lies in ``waiting`` in the work folder and is audited again with each batch
and at the end of each run.  A batch that is repeated after a failure appends
nothing twice.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.sync import sync_to_sheet
from tidemark.plans.voice import AUDIT_SINCE, audit_layout, filter_channel, filter_since, routing_audit_detail
from tidemark.schemas import SHEET_COLUMNS, SUPPORT_CONVERSATION
from tidemark.sources.commits import WHOLE, commit_rows, read_committed


def settled(calls_until: _dt.datetime | None) -> Column:
    """Whether calls recorded after ``calls_until`` can't change an audit row; None: no more will come."""
    if calls_until is None:
        return F.lit(True)
    created, call = F.col("chat_created_ts"), F.col("call_created_ts")
    next_day = F.date_add(F.to_date(created), 1).cast("timestamp_ntz")
    mirrored = F.when(call <= created, created + (created - call)).otherwise(call)
    return F.least(next_day, mirrored) <= F.lit(calls_until).cast("timestamp_ntz")


def _audit(spark: SparkSession, conversations: DataFrame, call_log: DataFrame, call_segment: DataFrame, skill_map: DataFrame,
           destination: str, work_dir: str, since: str, calls_until: _dt.datetime | None) -> None:
    """Audit new ``conversations`` and those that waited; append what is settled and let the others wait."""
    waiting = read_committed(spark, f"{work_dir}/waiting", SUPPORT_CONVERSATION)
    new = filter_since(filter_channel(conversations), "created_at", since)
    due = (new if waiting is None else new.unionByName(waiting)).dropDuplicates(["conversation_id"])
    # Only calls on the days of these conversations can pair with them, which bounds the scan of the calls.
    days = due.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    if days[0] is None:
        return
    first, last = (F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz") for d in (days[0], days[1] + _dt.timedelta(days=1)))
    calls = call_log.where((F.col("call_ts") >= first) & (F.col("call_ts") < last))
    segments = call_segment.join(calls.select("call_id").distinct(), "call_id", "left_semi")

    run_dir = f"{work_dir}/batches/batch={time.time_ns():020d}"
    routing_audit_detail(due, calls, segments, skill_map, since).withColumn("settled", settled(calls_until)) \
        .write.mode("errorifexists").parquet(f"{run_dir}/audited")
    audited = spark.read.parquet(f"{run_dir}/audited")
    sync_to_sheet(spark, audit_layout(audited.where("settled")), destination, run_dir)
    still = due.join(audited.where("not settled").select("conversation_id").distinct(), "conversation_id", "left_semi")
    commit_rows(still.select(*SUPPORT_CONVERSATION.names), f"{work_dir}/waiting", replace=[WHOLE])


def run_streaming_audit_sync(spark: SparkSession, conversations_path: str, call_log: DataFrame,
                             call_segment: DataFrame, skill_map: DataFrame, destination: str,
                             work_dir: str, since: str = AUDIT_SINCE,
                             max_files_per_trigger: int | None = None,
                             calls_until: _dt.datetime | None = None) -> None:
    """Audit all conversations that have arrived since the last run, and those that still wait.

    ``calls_until`` is the time up to which ``call_log`` is complete; without it the
    calls count as complete, and nothing waits.
    """
    reader = spark.readStream.schema(SUPPORT_CONVERSATION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def audit(batch: DataFrame) -> None:
        _audit(batch.sparkSession, batch, call_log, call_segment, skill_map, destination, work_dir, since, calls_until)

    (reader.parquet(conversations_path).writeStream.foreachBatch(lambda batch, number: audit(batch))
     .option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    if read_committed(spark, f"{work_dir}/waiting", SUPPORT_CONVERSATION) is not None:
        audit(spark.createDataFrame([], SUPPORT_CONVERSATION))


def appended_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows appended by every batch of the stream so far.

    A batch that failed is staged again when it is repeated; of each key, only the
    rows of the last attempt were appended.
    """
    staged = (spark.read.parquet(f"{work_dir}/batches/*/batch").where(F.col("__new"))
              .withColumn("__attempt", F.regexp_extract(F.col("_metadata.file_path"), r"/(batch=[^/]+)/", 1)))
    last = F.max("__attempt").over(Window.partitionBy("conversation_id"))
    return staged.withColumn("__last", last).where("__attempt = __last").select(*SHEET_COLUMNS)
