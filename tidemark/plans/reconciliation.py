"""What was audited, delivered and recorded, compared key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.plans.voice import routing_audit_job
from tidemark.sources.dumps import dump_rows
from tidemark.sources.tables import read_table

HELD = ["audit_rows", "sheet_rows", "ledger_runs", "dump_rows"]


def delivery_reconciliation(audit: DataFrame, sheet: DataFrame, ledger: DataFrame, dumps: DataFrame) -> DataFrame:
    """One row for each conversation key: how often each place holds it, and the ``state`` that follows.

    ``lost`` keys matter most: the ledger calls them processed, so no later sync delivers
    them, but the sheet lacks them.  Others are ``delivered``, ``unrecorded`` (in the sheet, not in the
    ledger), ``pending`` (audited only) or ``dump_only``.
    """
    def held(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select(strip_whitespace(F.col(key)).alias("conversation_id"),
                           *[F.lit(int(name == n)).alias(n) for n in HELD])

    runs = ledger.select(strip_whitespace(F.col("processed_key")).alias("processed_key"), "run_id").distinct()
    every = (held(audit, "conversation_id", "audit_rows").unionByName(held(sheet, "conversation_id", "sheet_rows"))
             .unionByName(held(runs, "processed_key", "ledger_runs")).unionByName(held(dumps, "conversation_id", "dump_rows")))
    sheet_has, ledger_has = F.col("sheet_rows") > 0, F.col("ledger_runs") > 0
    state = (F.when(sheet_has & ledger_has, "delivered").when(ledger_has, "lost").when(sheet_has, "unrecorded")
             .when(F.col("audit_rows") > 0, "pending").otherwise("dump_only"))
    return (every.where("conversation_id != ''").groupBy("conversation_id").agg(*[F.sum(n).alias(n) for n in HELD])
            .withColumn("state", state))


def delivery_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_reconciliation(routing_audit_job(spark, source_dir), read_table(spark, source_dir, "audit_sheet"),
                                   read_table(spark, source_dir, "key_ledger"),
                                   dump_rows(read_table(spark, source_dir, "dump_lines")))
