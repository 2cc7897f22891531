"""From raw ``documents`` to packed training sequences, in five stages.

Each stage takes what the one before it kept, and its result is written as
Parquet below ``spark.checkpoint.dir`` before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_duplicates, languages, mixing, near_duplicates, packing
from tidemark.llm.tables import read_corpus_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or letters.

    The same documents stay if none names its ``lang`` and no language can be learned.
    """
    model = languages.learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    # names of its own keep the documents' columns apart from those added here
    own = docs.toDF(*[c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)])
    found = languages.identify_languages(own, model)
    return found.where(found.lang_pred != languages.UNDETERMINED).select(*own.columns).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2 and 1 by turns."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs, (5, 2, 1)))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    return packing.piece_places(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir``."""
    docs = read_corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
