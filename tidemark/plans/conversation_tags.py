"""How voice conversations turned out, per conversation tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.voice import distinct_conversations, filter_channel
from tidemark.sources.tables import read_table

RATINGS = ["1", "2", "3", "4", "5"]


def tag_list(text: Column) -> Column:
    """The distinct strings of a JSON array given as text.

    NULL for anything that is not one valid JSON array; elements other than
    strings are no tags.
    """
    # As the only element of an outer array, text after the array makes it invalid.
    outer = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    elements = F.try_variant_get(F.get(outer, F.lit(0)), "$", "array<variant>")
    strings = F.filter(elements, lambda e: F.schema_of_variant(e) == "STRING")
    tags = F.array_distinct(F.transform(strings, lambda e: F.try_variant_get(e, "$", "string")))
    return F.when(F.json_array_length(text).isNotNull() & (F.size(outer) == 1), tags)


def tag_outcomes(conv: DataFrame) -> DataFrame:
    """Per tag: conversations, how many the assistant deflected, and their mean rating.

    A conversation counts under each of its tags, or under NULL when it has none.
    """
    voice = distinct_conversations(filter_channel(conv).select("conversation_id", "undeflected", "csat", "tags"))
    rating = F.when(F.col("csat").isin(RATINGS), F.col("csat").cast("int"))
    return (voice.select("undeflected", rating.alias("rating"), F.explode_outer(tag_list(F.col("tags"))).alias("tag"))
            .groupBy("tag")
            .agg(F.count(F.lit(1)).alias("conversations"), F.count("undeflected").alias("labelled"),
                 F.count_if(~F.col("undeflected")).alias("deflected"),
                 F.count("rating").alias("rated"), F.avg("rating").alias("mean_csat"))
            .select("tag", "conversations", "labelled", "deflected",
                    F.try_divide("deflected", "labelled").alias("deflection_rate"), "rated", "mean_csat"))


def tag_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_outcomes(read_table(spark, source_dir, "support_conversation"))
