"""Divide documents into shards of nearly equal bytes without parting equal texts.

Karmarkar-Karp differencing: every group starts as a partial partition with
itself in one shard and nothing in the others.  The two partial partitions with
the largest spread are combined again and again, the fullest shard of one with
the emptiest of the other, until one is left.

It runs on several levels.  Each task differences the groups it holds into as many
bundles as there are shards.  The bundles of all tasks are differenced by tasks in the
same way, until so few are left that the last differencing fits in one place, however
large the table is.  A group too large to balance stays alone
in its bundle, and then meets only what its shard has room for.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written
from tidemark.operators.sizing import broadcast_if_small

#: Groups differenced at once; more form further bundles.
GROUPS_AT_ONCE = 100_000
#: Rows of a shard numbered in one task.
ROWS_AT_ONCE = 50_000


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size, by differencing of all of them."""
    count = len(sizes)
    if not count:
        return np.zeros(0, np.int64)
    heap = [(-float(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    loads: dict[int, np.ndarray] = {}
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        parts = []
        for i in (a, b):
            if i < count:
                alone = np.zeros(shards)
                alone[0] = sizes[i]
            parts.append(alone if i < count else loads.pop(i))
        joined = parts[0] + parts[1][::-1]
        order = np.argsort(-joined, kind="stable")
        joined = joined[order]
        new = count + len(merges)
        loads[new] = joined - joined[-1]
        merges.append((a, b, order.astype(np.int32)))
        heapq.heappush(heap, (-float(loads[new][0]), new))
    # Loads are kept from the fullest shard down; going back, each merge says where its parts' shards went.
    places = {heap[0][1]: np.arange(shards)}
    result = np.zeros(count, np.int64)
    for number in range(len(merges) - 1, -1, -1):
        a, b, order = merges[number]
        place = np.empty(shards, np.int64)
        place[order] = places.pop(count + number)
        for i, own in ((a, place), (b, place[::-1])):
            if i < count:
                result[i] = own[0]
            else:
                places[i] = own
    return result


def _bundle(batches: Iterator[pa.RecordBatch], shards: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Put the groups of a task into sets of ``shards`` bundles; a bundle's number over ``shards`` is its set's."""
    number = TaskContext.get().partitionId() << 24
    for batch in _regrouped(batches, at_once):
        bundles = number * shards + difference(batch["bytes"].to_numpy(), shards)
        number += 1
        yield pa.RecordBatch.from_arrays([batch["part"], pa.array(bundles), batch["bytes"]], names=["part", "bundle", "bytes"])


def _shards_of_groups(groups: DataFrame, shards: int, at_once: int) -> DataFrame:
    """``part`` and ``shard`` for each of ``groups`` (``part``, ``bytes``)."""
    at_once = max(at_once, 4 * shards)  # so that every level has fewer bundles than the one before
    bundle = functools.partial(_bundle, shards=shards, at_once=at_once)
    levels = []
    while True:
        levels.append(written(groups.mapInArrow(bundle, "part long, bundle long, bytes long"), "sharding_bundles"))
        groups = levels[-1].groupBy(F.col("bundle").alias("part")).agg(F.sum("bytes").alias("bytes"))
        count = groups.count()
        if count <= at_once:
            break
        # A set's bundles are equally large, so they balance best together.
        groups = groups.repartition(math.ceil(count / at_once), F.floor(F.col("part") / shards)).sortWithinPartitions("part")
    last = groups.orderBy("part").toPandas()
    last["shard"] = difference(last.pop("bytes").to_numpy(), shards)
    placed = groups.sparkSession.createDataFrame(last.astype("int64"), "part long, shard int")
    for level in reversed(levels):
        placed = level.join(broadcast_if_small(placed.withColumnRenamed("part", "bundle")), "bundle").select("part", "shard")
    return placed


def _regrouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def shard_documents(docs: DataFrame, shards: int, row_bytes: int = 0, groups_at_once: int = GROUPS_AT_ONCE) -> DataFrame:
    """Assign ``docs`` (``doc_id``, ``text``) to ``shards`` of nearly equal bytes, equal texts together.

    One row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``row_bytes``), ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the
    shard, without gaps from 0, copies side by side or not).  A group of copies
    larger than a shard's share gets a shard to itself.

    A null text has the size and group of an empty one.  Repeated rows are
    copies like others, a null ``doc_id`` is kept, other columns are ignored, and
    an empty table gives no rows.  There may be more shards than groups.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")),
                   "sharding_rows")
    groups = rows.groupBy(F.col("text_key").alias("part")).agg(F.sum("size").alias("bytes")).sortWithinPartitions("part")
    assigned = written(_shards_of_groups(groups, shards, groups_at_once).withColumnRenamed("part", "text_key"), "sharding_groups")

    parts = max(1, math.ceil(rows.count() / shards / ROWS_AT_ONCE))
    placed = rows.join(assigned, "text_key").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "text_key")
    return (placed.withColumn("place", F.row_number().over(in_part)).join(broadcast_if_small(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))


def document_shards(spark, source_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of nearly equal bytes, each row counting 16 bytes besides its text."""
    return (shard_documents(read_corpus_table(spark, source_dir, "documents"), 40, row_bytes=16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
