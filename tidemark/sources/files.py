"""Readers for raw files: saved HTML pages, saved envelope files and printed result dumps.

Each file becomes one row (``wholetext``), keyed by a stable id derived from
its path, so the same file always gets the same id across runs.  A file is
read by one task; files are spread over tasks by the file source as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_rows(spark: SparkSession, path: str, id_col: str, text_col: str) -> DataFrame:
    raw = spark.read.text(path, wholetext=True)
    file_path = F.col("_metadata.file_path")
    return raw.select(F.xxhash64(file_path).alias(id_col),
                      F.element_at(F.split(file_path, "/"), -1).alias("file_name"),
                      file_path.alias("file_path"),
                      F.col("value").alias(text_col))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved HTML files as ``page_id, url, html`` (the URL is the file path)."""
    rows = _file_rows(spark, path, "page_id", "html")
    return rows.select("page_id", F.col("file_path").alias("url"), "html")


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved envelope JSON files as ``envelope_id, file_name, body``.

    A file holds one envelope, indented or on one line, or one envelope on each
    of several lines; those get an id of their own each.
    """
    files = _file_rows(spark, path, "envelope_id", "body")
    lines = F.filter(F.split("body", r"\r?\n"), lambda line: F.trim(line) != "")
    each = (F.size(lines) > 1) & F.forall(lines, lambda line: F.trim(line).like("{%}"))
    bodies = F.when(each, lines).otherwise(F.array("body"))
    return (files.select("envelope_id", "file_name", F.posexplode(bodies).alias("line", "body"))
            .select(F.when(F.col("line") == 0, F.col("envelope_id"))
                    .otherwise(F.xxhash64("envelope_id", "line")).alias("envelope_id"), "file_name", "body"))


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Printed result dumps as ``dump_id, line_no, line`` (1-based lines, line breaks removed)."""
    rows = _file_rows(spark, path, "dump_id", "text")
    parts = F.split(F.col("text"), r"\r?\n", -1)
    lines = rows.select("dump_id", F.size(parts).alias("n"), F.col("text").endswith("\n").alias("ends"),
                        F.posexplode(parts).alias("i", "line"))
    # A final line break leaves one empty trailing element, which is not a line.
    return (lines.where(~(F.col("ends") & (F.col("i") == F.col("n") - 1)))
            .select("dump_id", (F.col("i") + 1).cast("int").alias("line_no"), "line"))
