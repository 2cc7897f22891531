"""One current record for each corporate action, out of every notice seen of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace, valid_iso_date
from tidemark.plans.notice_history import scrape_history_refresh_job
from tidemark.plans.share_factors import share_factor
from tidemark.session import run_folder

#: Later than any notice is seen; ages are counted back from it.
_LATEST = "9999-12-31 00:00:00"


def with_known_tickers(notices: DataFrame) -> DataFrame:
    """Fill in a missing ``ticker`` where all other notices of the company carry the same one.

    Company names are compared without surrounding space, final dots and case.
    """
    name = F.lower(F.regexp_replace(strip_whitespace(F.col("company")), r"\.+$", ""))
    named = notices.withColumn("__name", F.nullif(name, F.lit("")))
    known = (named.where("__name is not null and ticker != ''").groupBy("__name")
             .agg(F.min("ticker").alias("__ticker"), F.max("ticker").alias("__last")).where("__ticker = __last"))
    return (named.join(known, "__name", "left")
            .withColumn("ticker", F.coalesce(F.nullif("ticker", F.lit("")), "__ticker"))
            .select(*notices.columns))


def corporate_actions(notices: DataFrame) -> DataFrame:
    """One row for each ``ticker``, ``event_date`` and ``action_type``.

    The notice seen last gives the company, ratio and details.  More than one distinct share
    factor among the notices (``factors``) means that they contradict each other.
    """
    texts = ["action_details", "ratio", "company"]
    order = [c for t in texts for c in (F.isnull(t).alias(f"no_{t}"), F.col(t))]
    age = (F.lit(_LATEST).cast("timestamp_ntz") - F.col("last_seen")).alias("age")
    return (notices.withColumn("factor", share_factor(F.col("ratio"))).groupBy("ticker", "event_date", "action_type")
            .agg(F.min(F.struct(age, *order)).alias("current"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("notices"),
                 F.size(F.collect_set("factor")).cast("long").alias("factors"))
            .select("ticker", "event_date", "action_type", "current.company", "current.ratio", "current.action_details",
                    "first_seen", "last_seen", "notices", "factors"))


def corporate_action_master_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Actions of all captured and stored notices; those without a ticker or valid date are written to ``unplaced``."""
    out = output_dir or run_folder(spark, "corporate_action_master")
    (with_known_tickers(scrape_history_refresh_job(spark, source_dir)).withColumn("event_date", valid_iso_date(F.col("date")))
     .write.mode("errorifexists").parquet(f"{out}/notices"))
    notices = spark.read.parquet(f"{out}/notices")
    placed = F.col("ticker").isNotNull() & F.col("event_date").isNotNull()
    notices.where(~placed).drop("event_date").write.mode("errorifexists").parquet(f"{out}/unplaced")
    return corporate_actions(notices.where(placed))
