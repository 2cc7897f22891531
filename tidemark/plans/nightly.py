"""One night's routing audit from source checks to a compacted ledger."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.plans.call_stats import enforce_checks, voice_source_checks_job
from tidemark.plans.sync import KEY, LEDGER_KEY, compact_ledger_parts, ledger_sync
from tidemark.plans.voice import routing_audit_job
from tidemark.sources.key_filters import filter_files


def nightly_audit_run(spark: SparkSession, source_dir: str, destination: str, ledger: str, run_dir: str,
                      run_id: str, run_time: _dt.datetime, limits: dict | None = None) -> DataFrame:
    """Check the sources, append unseen audit rows, record their keys and compact the ledger.

    New files of the destination and the ledger get key filters, so the next night opens only those it needs.

    ``limits`` maps ``(table_name, check_name)`` of the source checks to the largest
    tolerated count; a higher one raises before anything is written.  Returns the
    ledger, one row per key, with the rows this run appended for it.  After a run
    that stopped between its writes, the next one records the missing keys and
    appends nothing twice.
    """
    checks = enforce_checks(voice_source_checks_job(spark, source_dir), fail_on=limits)
    checks.write.mode("errorifexists").parquet(f"{run_dir.rstrip('/')}/source_checks")
    appended, _ = ledger_sync(spark, routing_audit_job(spark, source_dir), destination, ledger, run_dir, run_id, run_time)
    filter_files(spark, destination)
    keys = compact_ledger_parts(spark, ledger)
    filter_files(spark, ledger, LEDGER_KEY)
    per_key = (appended.groupBy(strip_whitespace(F.col(KEY)).alias("processed_key"))
               .agg(F.count(F.lit(1)).alias("appended_rows")))
    return (keys.join(per_key, "processed_key", "left")
            .withColumn("appended_rows", F.coalesce("appended_rows", F.lit(0)).cast("long")))
