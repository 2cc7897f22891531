"""Scans of the source tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of ``source_dir`` with its declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / pruned ``ReadSchema``) because nothing here forces a read.
    """
    return spark.read.schema(schema or SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def register_views(spark: SparkSession, source_dir: str, names) -> None:
    """Register tables as temporary views under their own names (for saved SQL)."""
    for name in names:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
