"""Feed rows as JSON payloads of eight string fields, saved as an outbox of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import micros_text
from tidemark.plans.voice import recent_voice_feed
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

PAYLOAD_FIELDS = ["conversation_id", "conversation_url", "csat", "deflected", "summary",
                  "created_at", "tags", "metadata"]


def feed_payloads(feed: DataFrame) -> DataFrame:
    """One JSON object per feed row; NULL values are written as null, never dropped."""
    fields = [F.col(c).cast("string").alias(c) if c != "created_at"
              else micros_text(F.col("created_at_utc")).alias("created_at")
              for c in PAYLOAD_FIELDS]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return feed.select("conversation_id", payload.alias("payload"))


def write_outbox(payloads: DataFrame, path: str) -> None:
    """One payload per line, UTF-8 text files."""
    payloads.select("payload").write.mode("errorifexists").text(path)


def feed_payloads_job(spark: SparkSession, source_dir: str, outbox: str | None = None) -> DataFrame:
    payloads = feed_payloads(recent_voice_feed(read_table(spark, source_dir, "support_conversation")))
    write_outbox(payloads, outbox or f"{run_folder(spark, 'feed_payloads')}/outbox")
    return payloads
