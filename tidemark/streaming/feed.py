"""Incremental feed: summarised voice conversations streamed once each to an outbox.

Files of the conversation table are read as a stream.  The outbox is split by day
of creation.  A micro-batch opens only the days of its own rows, leaves out the
conversations they hold already, and adds the rest in one commit.  So files may land
in any order, however late, and a batch that broke off or comes again after a
restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.voice import feed_layout, summarised_voice
from tidemark.schemas import SUPPORT_CONVERSATION
from tidemark.session import run_folder
from tidemark.sources.commits import commit_rows, read_committed

FEED_DDL = ("conversation_id string, conversation_url string, csat string, deflected string, summary string, "
            "created_at_utc timestamp_ntz, created_at_est string, tags string, metadata string")


def table_glob(source_dir: str, name: str) -> str:
    """A glob matching exactly the ``<name>.parquet`` file or folder (stream sources need one)."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame | None:
    """The feed so far; None before the first batch."""
    return read_committed(spark, outbox, FEED_DDL)


def _add_batch(batch: DataFrame, outbox: str) -> None:
    day = F.coalesce(F.to_date("created_at_utc").cast("string"), F.lit("undated"))
    rows = feed_layout(summarised_voice(batch).dropDuplicates(["conversation_id"])).withColumn("day", day)
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    earlier = read_committed(batch.sparkSession, outbox, FEED_DDL, days)
    if earlier is not None:
        rows = rows.join(earlier.select("conversation_id"), "conversation_id", "left_anti").select(*rows.columns)
    commit_rows(rows, outbox, part="day")


def run_incremental_feed(spark: SparkSession, source_path: str, outbox: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process everything available now, append new rows to the outbox, then stop."""
    reader = spark.readStream.schema(SUPPORT_CONVERSATION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream
             .foreachBatch(lambda batch, number: _add_batch(batch, outbox))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_feed_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "incremental_feed")
    run_incremental_feed(spark, table_glob(source_dir, "support_conversation"),
                         f"{work}/outbox", f"{work}/checkpoint")
    rows = read_outbox(spark, f"{work}/outbox")
    return spark.createDataFrame([], FEED_DDL) if rows is None else rows
