"""Rebuild the destination sheet from a fresh audit, keeping what the audit no longer covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.plans.sync import KEY, usable_key
from tidemark.schemas import SHEET_COLUMNS
from tidemark.sources.sheet import as_sheet_text, read_sheet, sheet_keys
from tidemark.sources.versioned import write_next


def older_rows(sheet: DataFrame, audit: DataFrame) -> DataFrame:
    """Sheet rows of conversations that ``audit`` lacks, keys trimmed, equal rows once."""
    kept = as_sheet_text(sheet.where(usable_key(F.col(KEY)))).withColumn(KEY, strip_whitespace(F.col(KEY)))
    audited = sheet_keys(audit).withColumnRenamed("sheet_key", KEY)
    return kept.join(audited, KEY, "left_anti").select(*SHEET_COLUMNS).distinct()


def repair_sheet(spark: SparkSession, audit: DataFrame, destination: str, run_dir: str) -> DataFrame:
    """Replace the sheet at ``destination`` and return it.

    Every audited conversation gets exactly its audit rows, which puts stale,
    repeated and missing rows right; other conversations keep theirs.  Rows
    without a key go to ``quarantine`` in the run folder.  The sheet is written as
    a new version, so readers and later syncs see the old one until it is whole.
    """
    staged = f"{run_dir.rstrip('/')}/audit"
    as_sheet_text(audit).where(usable_key(F.col(KEY))).write.mode("errorifexists").parquet(staged)
    rows = fresh = spark.read.parquet(staged)
    sheet = read_sheet(spark, destination, schema=None)
    if sheet is not None:
        if KEY not in sheet.columns:  # the last column holds the keys, whatever its name
            sheet = sheet.withColumnRenamed(sheet.columns[-1], KEY)
        sheet.where(~usable_key(F.col(KEY))).write.mode("errorifexists").parquet(f"{run_dir.rstrip('/')}/quarantine")
        rows = fresh.unionByName(older_rows(sheet, fresh))
    write_next(spark, destination, rows)
    return read_sheet(spark, destination)
