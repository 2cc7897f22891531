"""Counts of stored notices that grow with each batch of result files.

Each batch leaves how many notices it has per action type, company and ratio, and
the ids of its files, in one commit (see ``tidemark.sources.commits``).  A report adds
up these counts and never reads the notices again.  Files that were counted before
are left out, so a batch may come again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.envelopes import envelope_notices
from tidemark.plans.notice_stats import TOP_K, shares, top_values
from tidemark.session import run_folder
from tidemark.sources.commits import commit_rows, current_folders, read_committed
from tidemark.sources.tables import read_table

COUNTED_FIELDS = ("action_type", "company", "ratio")
_FILES = "files"
_COUNTS_DDL = "value string, notices long"


def count_batch(spark: SparkSession, envelopes: DataFrame, root: str, most_folders: int = 30) -> None:
    """Add the notices of ``envelopes`` (``envelope_id``, ``body``) to the counts at ``root``.

    A field whose counts lie in more than ``most_folders`` folders is added up first.
    """
    folders = current_folders(spark, root)
    for field in [f for f, held in folders.items() if len(held) > most_folders]:
        commit_rows(_added_up(read_committed(spark, root, _COUNTS_DDL, [field])).withColumn("field", F.lit(field)),
                    root, part="field", replace=[field])
    counted = read_committed(spark, root, _COUNTS_DDL, [_FILES])
    if counted is not None:
        known = counted.select(F.col("value").cast("long").alias("envelope_id"))
        envelopes = envelopes.join(known, "envelope_id", "left_anti")
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in COUNTED_FIELDS]))
    counts = (envelope_notices(envelopes).select(values.alias("one")).groupBy("one.field", "one.value")
              .agg(F.count(F.lit(1)).alias("notices")))
    files = envelopes.select(F.lit(_FILES).alias("field"), F.col("envelope_id").cast("string").alias("value"),
                             F.lit(1).cast("long").alias("notices"))
    commit_rows(counts.unionByName(files), root, part="field")


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("value").agg(F.sum("notices").alias("notices"))


def stored_counts(spark: SparkSession, root: str, field: str) -> DataFrame:
    """``field`` and ``notices``: how many counted notices have each value of one of ``COUNTED_FIELDS``."""
    counts = read_committed(spark, root, _COUNTS_DDL, [field])
    counts = spark.createDataFrame([], _COUNTS_DDL) if counts is None else counts
    return _added_up(counts).withColumnRenamed("value", field)


def notice_leaders_job(spark: SparkSession, source_dir: str, counts_dir: str | None = None) -> DataFrame:
    """The commonest action types, companies and ratios after counting the files that are new.

    ``field``, ``place`` (from 1), ``value``, ``notices``, and ``pct`` of all notices for action
    types.  With a ``counts_dir`` of earlier runs, only files that it lacks are read.
    """
    root = counts_dir or f"{run_folder(spark, 'notice_leaders')}/counts"
    count_batch(spark, read_table(spark, source_dir, "envelopes"), root)
    rows = [top_values(stored_counts(spark, root, field), field, TOP_K).select(
        F.lit(field).alias("field"), "place", F.col(field).alias("value"), "notices") for field in COUNTED_FIELDS]
    types = shares(stored_counts(spark, root, "action_type")).select(F.lit("action_type").alias("field"), F.col("action_type").alias("value"), "pct")
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).join(F.broadcast(types), ["field", "value"], "left") \
        .select("field", "place", "value", "notices", "pct").orderBy("field", "place")
