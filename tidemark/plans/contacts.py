"""How contacts pile up: a customer's conversations in episodes, and callers waiting in a queue at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.sources.tables import read_table

#: User id shared by callers who withhold their number.
SHARED_USER = "anonymous-voice"
EPISODE_GAP_HOURS = 168


def support_episodes(conv: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """A customer's conversations on all channels, cut where more than ``gap_hours`` (24 at least) lie between two.

    Conversations of one day always belong together, so only a customer's days are
    sorted, each a single row by then.
    """
    named = conv.where((strip_whitespace(F.col("user_id")) != "") & (F.col("user_id") != SHARED_USER))
    contact = F.struct("created_at", "conversation_id", F.upper(F.coalesce("flow_type", F.lit(""))).alias("channel"), "undeflected")
    # A set, as repeated export rows are exact copies.
    days = (named.groupBy("user_id", F.to_date("created_at").alias("day"))
            .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"),
                 F.array_sort(F.collect_set(contact)).alias("contacts")))
    customer = Window.partitionBy("user_id").orderBy("day")
    gap = F.col("first") - F.lag("last").over(customer)
    begins = F.coalesce(gap > F.make_dt_interval(hours=F.lit(gap_hours)), F.lit(True))
    episodes = (days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(customer))
                .groupBy("user_id", "episode")
                .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                     F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("day", "contacts"))), lambda d: d["contacts"]))
                     .alias("contacts")))
    return episodes.select("user_id", "started_at", "ended_at", F.size("contacts").cast("long").alias("conversations"),
                           F.col("contacts.channel").alias("path"), (~F.element_at("contacts", -1)["undeflected"]).alias("deflected"))


def queue_congestion(segments: DataFrame) -> DataFrame:
    """Per queue and day on which a wait begins: the most callers waiting at once, and when first.

    Waits are counted up and down over time within each hour of a queue, so a queue that takes
    most calls is spread over tasks.  What is still running when an hour begins raises all its
    counts alike, so it is added to one row for each hour.
    """
    wait = F.make_dt_interval(secs=F.col("queue_wait_time").cast("decimal(18,3)") / 1000)
    waits = segments.where("queue_wait_time > 0").dropDuplicates(["segment_id"]).where("segment_ts is not null")
    changes = (waits.select("called_party", F.explode(F.array(F.struct(F.col("segment_ts").alias("at"), F.lit(1).alias("change")),
                                                              F.struct((F.col("segment_ts") + wait).alias("at"), F.lit(-1).alias("change")))).alias("c"))
               .select("called_party", F.to_date("c.at").alias("wait_day"), F.hour("c.at").alias("hour"), "c.*"))
    hour = ["called_party", "wait_day", "hour"]
    # Changes at one moment count together: the window's range takes in all of them.
    within = F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    begins = F.col("change") > 0
    hours = (changes.withColumn("waiting", within).groupBy(*hour)
             .agg(F.sum("change").alias("change"), F.count_if(begins).alias("waits"),
                  F.min(F.when(begins, F.struct((-F.col("waiting")).alias("less"), "at"))).alias("peak")))
    so_far = Window.partitionBy("called_party").orderBy("wait_day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum("change").over(so_far), F.lit(0))
    return (hours.withColumn("less", F.col("peak.less") - running).where("waits > 0").groupBy("called_party", "wait_day")
            .agg(F.sum("waits").alias("waits"), F.min(F.struct("less", "peak.at")).alias("peak"))
            .select("called_party", "wait_day", "waits", (-F.col("peak.less")).alias("peak_waiting"), F.col("peak.at").alias("peak_at")))


def support_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return support_episodes(read_table(spark, source_dir, "support_conversation"))


def queue_congestion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return queue_congestion(read_table(spark, source_dir, "call_segment"))
