"""Groups of identical texts, found in the buckets of an extendible-hash index.

1. Each text has a 64-bit key of its bytes.  The distinct keys alone are counted first.
2. The directory starts with one bucket.  As long as a bucket holds more keys
   than fit, the directory doubles: one more leading bit of the key splits it.
3. Every row finds its bucket in the directory.  Within a bucket, texts are chained by key and
   compared byte by byte, so texts whose keys collide stay apart.  Copies are combined where they
   were read, so a large group reaches the shuffle as a few rows.
4. Tasks own ranges of keys and write them, in order, as the index files.
5. Every row looks its text up in the index.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written
from tidemark.operators.sizing import broadcast_if_small

#: Keys that one bucket of the index holds.
BUCKET_CAPACITY = 1_000_000
#: Cells of a directory that is sent to every task: those of at least 125 billion texts.
BROADCAST_CELLS = 2_000_000
#: Doublings beyond those that evenly spread keys need.
SPARE_BITS = 3


def _directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """``cell`` (leading bits of a key) and the ``bucket`` it belongs to; and the number of these bits.

    A bucket is named by its leading bits, after a 1 that marks their number.
    """
    bits = max(1, math.ceil(math.log2(max(keys.count(), 1) / capacity)) + SPARE_BITS)
    cells = keys.groupBy(_cell("key", bits).alias("cell")).count()
    depths = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    bucket = F.expr(f"shiftleft(1L, depth) + shiftright(cell, {bits} - depth)")
    depths = depths.withColumn("bucket", bucket)
    fitting = (depths.groupBy("bucket").agg(F.sum("count").alias("held"), F.first("depth").alias("depth"))
               .where((F.col("held") <= capacity) | (F.col("depth") == bits)))
    directory = depths.join(fitting.select("bucket"), "bucket").groupBy("cell").agg(F.min("bucket").alias("bucket"))
    return written(directory, "exact_directory"), bits


def _cell(key: str, bits: int) -> F.Column:
    return F.shiftrightunsigned(key, 64 - bits)


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The index: ``bucket``, ``key``, ``text_sha256``, ``keep_id`` (largest ``doc_id``) and ``group_size``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))
    directory, bits = _directory(written(texts.select("key").distinct(), "exact_keys"), capacity)
    return written(
        texts.withColumn("cell", _cell("key", bits)).join(broadcast_if_small(directory, BROADCAST_CELLS), "cell")
        .groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "exact_index")


def exact_duplicate_groups(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by identical text; the row with the largest ``doc_id`` stays.

    One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the UTF-8 bytes).  A null text counts as empty.  Of
    repeated rows with the largest ``doc_id`` one is kept.  A null ``doc_id`` is
    below all others.  Other columns are ignored, and an empty table gives no
    rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("key"))
    index = build_index(docs, capacity).drop("bucket")
    return (rows.withColumn("copy", copy).join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of identical texts, one with the largest ``doc_id``."""
    # Ids are compared within a struct, where null equals null; rows are too, so no column of theirs clashes.
    named = docs.select(F.struct("doc_id").alias("id"), F.struct(*docs.columns).alias("row"),
                        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("text_sha256"))
    kept = exact_duplicate_groups(docs).where("kept").select(F.struct("doc_id").alias("id"), "text_sha256")
    copies = Window.partitionBy("id", "text_sha256").orderBy("id")
    return (named.join(kept.hint("shuffle_hash"), ["id", "text_sha256"], "left_semi")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*"))


def exact_duplicates_job(spark, source_dir: str) -> DataFrame:
    """Groups of identical texts among all ``documents``."""
    return exact_duplicate_groups(read_corpus_table(spark, source_dir, "documents"))
