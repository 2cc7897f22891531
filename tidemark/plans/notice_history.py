"""Notice history across repeated scrapes, and company-name groups linked by tickers.

History store
-------------
A row for each distinct notice: when it was first and last seen, and the saved
files that hold it, by ``envelope_id``.  Rows are split by the month of the notice's date, and a
merge reads and rewrites only the months that its files speak of, in one commit (see
``tidemark.sources.commits``).  A failed merge leaves the old rows in place.  The ids
make merging idempotent: a file that comes again changes nothing.

Company groups
--------------
Companies and tickers form a graph (a notice links its company and ticker);
groups are its connected components, labelled by the least company name.
The number of rounds grows with the logarithm of the longest chain (see
``tidemark.operators.components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.plans.envelopes import envelope_notices, envelope_quarantine, parse_envelopes
from tidemark.plans.pages import PAGE_ROW_GROUPS, capture_outcomes, parsed_once, run_envelopes, write_envelopes
from tidemark.schemas import NOTICE_FIELDS, NOTICE_STRUCT
from tidemark.session import run_folder
from tidemark.sources.commits import commit_rows, read_committed
from tidemark.sources.files import read_envelope_files
from tidemark.sources.tables import read_table
from tidemark.sources.versioned import version_path, write_next

IDENTITY = NOTICE_FIELDS
_STORED_DDL = ", ".join(f"{f} string" for f in IDENTITY) + \
    ", first_seen timestamp_ntz, last_seen timestamp_ntz, envelope_ids array<bigint>"


def _month():
    """The part that a notice belongs to; dates that aren't ``yyyy-MM-dd`` share one."""
    return F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.substring("date", 1, 7)).otherwise("undated")


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The history at ``root``, one row per notice; None before the first merge."""
    stored = read_committed(spark, root, _STORED_DDL)
    if stored is None:
        return None
    return stored.select(*IDENTITY, "first_seen", "last_seen", F.size("envelope_ids").cast("long").alias("files"))


def envelope_sightings(envelopes: DataFrame, mark: list[str] | None = None) -> DataFrame:
    """(notice identity, envelope id, seen_at) of valid envelopes with a readable scrape time.

    ``mark`` names further columns to carry; envelopes that differ in them are different ones.
    """
    ids = ["envelope_id", *(mark or [])]
    seen_at = F.col("env.metadata.scraped_at").try_cast("timestamp_ntz").alias("seen_at")
    elements = (parse_envelopes(envelopes).where(F.col("valid"))
                .select(*ids, seen_at, F.explode("env.corporate_actions").alias("element"))
                .where(F.col("seen_at").isNotNull())
                .withColumn("n", F.from_json("element", NOTICE_STRUCT)))
    return (elements.select(*ids, *[F.col("n")[f].alias(f) for f in IDENTITY], "seen_at")
            .dropDuplicates([*IDENTITY, *ids]))


def merge_batch(spark: SparkSession, envelopes: DataFrame, root: str) -> DataFrame:
    """Upsert one batch of envelopes into the history at ``root``; returns the whole history."""
    batch = (envelope_sightings(envelopes).groupBy(*IDENTITY)
             .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
                  F.collect_set("envelope_id").alias("envelope_ids"))
             .withColumn("month", _month()))
    months = [r["month"] for r in batch.select("month").distinct().collect()]
    stored = read_committed(spark, root, _STORED_DDL, months)
    rows = batch if stored is None else batch.unionByName(stored.withColumn("month", _month()))
    merged = (rows.groupBy(*IDENTITY, "month")
              .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                   F.array_distinct(F.flatten(F.collect_list("envelope_ids"))).alias("envelope_ids")))
    commit_rows(merged, root, part="month", replace=months)
    history = read_history(spark, root)
    if history is None:
        return spark.createDataFrame([], _STORED_DDL).withColumn("files", F.size("envelope_ids").cast("long")).drop("envelope_ids")
    return history


def notice_history_merge_job(spark: SparkSession, source_dir: str,
                             store_root: str | None = None) -> DataFrame:
    root = store_root or run_folder(spark, "notice_history")
    return merge_batch(spark, read_table(spark, source_dir, "envelopes"), root)


# ---------------------------------------------------------------------------
# Refresh from captured pages


def refreshed_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct notices of two sets of envelopes: when first and last seen, and in how many of each."""
    both = stored.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    return (envelope_sightings(both, ["is_new"]).groupBy(*IDENTITY)
            .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
                 F.count_if(~F.col("is_new")).alias("stored_files"), F.count_if("is_new").alias("new_files")))


def scrape_history_refresh_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save each run's kept pages as result files and rebuild the history from them and the stored files.

    ``output_dir`` holds ``results`` and ``history``; each refresh adds a version of
    both that replaces the one before it, so a repeated refresh counts no file twice.
    Stored files that are not valid JSON are listed in the run folder's ``quarantine``.
    """
    work = run_folder(spark, "scrape_history_refresh")
    out = output_dir or work
    capture_outcomes(parsed_once(spark, source_dir, work), with_arrays=True) \
        .write.mode("errorifexists").options(**PAGE_ROW_GROUPS).parquet(f"{work}/outcomes")
    envelopes = run_envelopes(spark.read.parquet(f"{work}/outcomes"))
    results = write_envelopes(envelopes, f"{out}/results", per_file=1)
    stored = read_table(spark, source_dir, "envelopes")
    envelope_quarantine(stored).write.mode("errorifexists").parquet(f"{work}/quarantine")
    history = refreshed_history(stored, read_envelope_files(spark, results))
    version = write_next(spark, f"{out}/history", history)
    return spark.read.parquet(version_path(f"{out}/history", version))


# ---------------------------------------------------------------------------
# Company groups


def company_name_groups(notices: DataFrame) -> DataFrame:
    """``company``, ``group_id`` (least name of its group) and ``group_size`` for every company."""
    present = notices.where(F.col("company").isNotNull() & (F.col("company") != ""))
    pairs = (present.where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
             .select("company", "ticker").distinct())
    # The companies of a ticker are linked to the least of them, not to each other.
    least = pairs.groupBy("ticker").agg(F.min("company").alias("least"))
    groups = (connected_components(pairs.join(least, "ticker"), "company", "least")
              .select(F.col("node").alias("company"), "component"))
    labels = (present.select("company").distinct().join(groups, "company", "left")
              .select("company", F.coalesce("component", "company").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("company", "group_id", "group_size")


def company_name_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_name_groups(envelope_notices(read_table(spark, source_dir, "envelopes")))
