"""Share adjustment factors from stored split and consolidation notices.

A factor is the number of new shares per old share: 10 for a '10 for 1' split,
0.125 for a '1 for 8' consolidation.  Multiplying an old share count by the
cumulative factor of its ticker's next event (or dividing an old price by it)
makes it comparable with today's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import valid_iso_date
from tidemark.plans.envelopes import envelope_notices
from tidemark.plans.notice_stats import CONSOLIDATION, STOCK_SPLIT
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

# Two decimal numbers joined by 'for', '-for-', 'to' or ':'.  Groups: whole and decimal digits of each.
SHARE_RATIO = (r"(?i)^\s*(\d+)(?:\.(\d+))?\s*(?:for|-\s*for\s*-|to|:)\s*(\d+)(?:\.(\d+))?\s*$")


def share_factor(ratio: Column) -> Column:
    """First number of a ratio divided by the second; NULL unless it consists of two positive numbers.

    Both numbers are scaled to whole ones first, so that equal ratios give the
    same double however they are written ('0.1 for 0.3' and '1 for 3').
    """
    decimals = [F.regexp_extract(ratio, SHARE_RATIO, g) for g in (2, 4)]
    places = F.greatest(*[F.length(d) for d in decimals])
    new, old = [F.concat(F.regexp_extract(ratio, SHARE_RATIO, g), F.rpad(d, places, "0")).try_cast("double")
                for g, d in zip((1, 3), decimals)]
    return F.when(ratio.rlike(SHARE_RATIO) & (new > 0) & (old > 0), new / old)


def share_events(notices: DataFrame) -> DataFrame:
    """Split and consolidation notices with ``event_date``, ``factor`` and whether they are ``usable``."""
    events = (notices.where(F.col("action_type").isin(STOCK_SPLIT, CONSOLIDATION))
              .withColumn("event_date", valid_iso_date(F.col("date")))
              .withColumn("factor", share_factor(F.col("ratio"))))
    usable = (F.col("ticker") != "") & F.col("event_date").isNotNull() & F.col("factor").isNotNull()
    return events.withColumn("usable", F.coalesce(usable, F.lit(False)))


def share_adjustment_factors(events: DataFrame) -> DataFrame:
    """Per ticker and day: distinct events, their factor, and the product of this and all later days.

    The window holds one row per day on which a ticker had an event.
    """
    days = (events.where("usable").select("ticker", "event_date", "factor").distinct()
            .groupBy("ticker", "event_date")
            .agg(F.count(F.lit(1)).alias("events"), F.product("factor").alias("day_factor")))
    from_here_on = Window.partitionBy("ticker").orderBy(F.col("event_date").desc())
    return days.withColumn("cumulative_factor", F.product("day_factor").over(from_here_on))


def share_adjustment_factors_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Factors of all stored notices; notices that give none are written to ``unusable``."""
    out = output_dir or run_folder(spark, "share_adjustment_factors")
    share_events(envelope_notices(read_table(spark, source_dir, "envelopes"))) \
        .write.mode("errorifexists").parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    events.where("not usable").drop("usable").write.mode("errorifexists").parquet(f"{out}/unusable")
    return share_adjustment_factors(events)
