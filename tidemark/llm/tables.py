"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``source_dir``, whole."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs a re-read and never a second run of what came before.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
