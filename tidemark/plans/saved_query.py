"""Run a user-editable SQL file over the registered source tables.

The file is plain Spark SQL with named parameters (``:since``); the tables it
may read are registered as temporary views under their own names.  Spark
parses, optimises and runs it like any other plan.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.voice import AUDIT_SINCE
from tidemark.sources.tables import read_table

VOICE_TABLES = ["support_conversation", "call_log", "call_segment", "skill_map"]
DEFAULT_QUERY = "daily_voice_volume.sql"


def load_query_text(path: str | None = None) -> str:
    """Text of a saved query file, or of the query shipped with the library."""
    if path is None:
        return resources.files("tidemark.plans.saved").joinpath(DEFAULT_QUERY).read_text("utf-8")
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def run_saved_query(spark: SparkSession, text: str, tables: dict[str, DataFrame],
                    args: dict | None = None) -> DataFrame:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def saved_query_run_job(spark: SparkSession, source_dir: str, query_path: str | None = None,
                        args: dict | None = None) -> DataFrame:
    tables = {name: read_table(spark, source_dir, name) for name in VOICE_TABLES}
    params = args if args is not None else {
        "since": _dt.datetime.fromisoformat(AUDIT_SINCE)}
    return run_saved_query(spark, load_query_text(query_path), tables, params)
