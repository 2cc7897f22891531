"""Notice extraction as new page captures land.

Four exactly-once streams chained through Parquet file sinks:

1. captures -> parsed pages (the HTML is parsed once);
2. parsed pages -> candidates (items exploded, fields computed once);
3. candidates -> notices;
4. candidates -> rejected items.

A file sink commits each batch in its metadata log, and a stream (or batch
read) over a sink folder sees only committed files, so a stop at any point
followed by a restart neither loses nor repeats rows, and nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.pages import PAGE_ROW_GROUPS, notice_candidates, parse_captures
from tidemark.schemas import CAPTURES
from tidemark.session import run_folder
from tidemark.sources.versioned import file_system
from tidemark.streaming.feed import table_glob


def _run(df: DataFrame, path: str, checkpoint: str, **options: str) -> None:
    (df.writeStream.format("parquet").options(**options).option("path", path)
     .option("checkpointLocation", checkpoint).outputMode("append")
     .trigger(availableNow=True).start().awaitTermination())


def _begun(spark: SparkSession, checkpoint: str) -> bool:
    fs, path, _ = file_system(spark, checkpoint)
    return fs.exists(path)


def run_streaming_notice_extraction(spark: SparkSession, source_path: str, work_dir: str,
                                    max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = parse_captures(reader.parquet(source_path)).select("page_id", "parse_error", "items")
    _run(pages, f"{work_dir}/pages", f"{work_dir}/checkpoints/pages", **PAGE_ROW_GROUPS)
    parsed = spark.readStream.schema(spark.read.parquet(f"{work_dir}/pages").schema).parquet(f"{work_dir}/pages")
    candidates, checkpoints = notice_candidates(parsed), f"{work_dir}/checkpoints"
    # Work folders from before candidates were stored go on from the pages, or their notices would come again.
    if _begun(spark, f"{checkpoints}/candidates") or not _begun(spark, f"{checkpoints}/notices"):
        _run(candidates, f"{work_dir}/candidates", f"{checkpoints}/candidates")
        candidates = spark.readStream.schema(candidates.schema).parquet(f"{work_dir}/candidates")
    for side, accepted in (("notices", True), ("rejects", False)):
        rows = candidates.where(F.col("has_company") == accepted).drop("has_company")
        _run(rows, f"{work_dir}/{side}", f"{checkpoints}/{side}")


def read_output(spark: SparkSession, work_dir: str, side: str = "notices") -> DataFrame:
    return spark.read.parquet(f"{work_dir}/{side}")


def streaming_notice_extraction_job(spark: SparkSession, source_dir: str,
                                    work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_folder(spark, "streaming_notice_extraction")
    run_streaming_notice_extraction(spark, table_glob(source_dir, "captures"), work)
    return read_output(spark, work).select(
        "page_id", F.col("heading_pos").cast("int"), F.col("item_pos").cast("int"),
        "date", "company", "ticker", "action_type", "ratio", "action_details")
