"""k-means on whole numbers, with the dimensions shared out between tasks.

Vectors are laid out in chunks of rows, and each chunk in blocks of columns.  A
round has two steps:

1. A task takes a block of columns with the slices of the centroids that belong to
   it, and computes the exact partial distances of the block's rows.  Adding the
   blocks of a chunk gives full distances, whose least names the cluster.
2. Each block adds up its columns by cluster, which gives it its slice of the next
   centroids.

No task needs whole vectors or whole centroids.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written

#: Rows of a chunk and columns of a block.
CHUNK_ROWS, BLOCK_COLUMNS = 4096, 16
#: Whole numbers beyond this count as it, so that no distance leaves 64 bits.
LARGEST = 1 << 28


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` for each component, within ``LARGEST``."""
    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")
    return F.transform(vector, whole)


def usable(vector: str, dimensions: int) -> Column:
    """Of ``dimensions`` components, none null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & ~bad, F.lit(False))


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _chunked(batches: Iterator[pa.RecordBatch], dimensions: int, chunk_rows: int) -> Iterator[pa.RecordBatch]:
    """A row for each chunk and block: the block's numbers, and with block 0 the rows of the chunk."""
    chunk, held = TaskContext.get().partitionId() << 32, []

    def blocks() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        numbers = _numbers(rows["numbers"].combine_chunks(), dimensions)
        slices = [np.ascontiguousarray(numbers[:, at:at + BLOCK_COLUMNS]).tobytes() for at in range(0, dimensions, BLOCK_COLUMNS)]
        members = pa.ListArray.from_arrays([0, len(rows)] + [len(rows)] * (len(slices) - 1), rows["row"].combine_chunks())
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(slices)), pa.array(range(len(slices)), pa.int32()), pa.array(slices), members],
            names=["chunk", "block", "numbers", "rows"])

    for whole in batches:
        at = 0
        while at < whole.num_rows:
            part = whole.slice(at, chunk_rows - sum(b.num_rows for b in held))
            held.append(part)
            at += part.num_rows
            if sum(b.num_rows for b in held) == chunk_rows:
                yield blocks()
                held.clear()
                chunk += 1
    if held:
        yield blocks()


def _partial_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squared distances of each block's rows to all centroids, within the block's columns."""
    for batch in batches:
        parts = []
        for numbers, centroids in zip(batch["numbers"], batch["centroids"]):
            slices = np.array(centroids.values).reshape(-1, BLOCK_COLUMNS)
            rows = np.frombuffer(numbers.as_buffer(), np.int64).reshape(-1, BLOCK_COLUMNS)
            parts.append((rows * rows).sum(axis=1)[:, None] - 2 * (rows @ slices.T) + (slices * slices).sum(axis=1))
        # The narrowest type that holds the numbers halves what the shuffle moves, as a rule.
        types = [np.min_scalar_type(part.max()) for part in parts]
        yield pa.RecordBatch.from_arrays(
            [batch["chunk"], pa.array([p.shape[1] for p in parts], pa.int32()), pa.array([t.str for t in types]),
             pa.array([p.astype(t).tobytes() for p, t in zip(parts, types)])],
            names=["chunk", "clusters", "type", "distances"])


def _nearest(parts: pa.Table) -> pa.Table:
    """Add up the blocks of a chunk and take the nearest centroid of each row."""
    total = 0
    for kind, distances in zip(parts["type"].to_pylist(), parts["distances"]):
        total = total + np.frombuffer(distances.as_buffer(), kind).astype(np.int64)
    total = total.reshape(-1, parts["clusters"][0].as_py())
    nearest = total.argmin(axis=1)
    return pa.table({"chunk": parts["chunk"][:1], "cluster": pa.array([nearest.astype(np.int32)], pa.list_(pa.int32())),
                     "distance": pa.array([total[np.arange(len(total)), nearest]], pa.list_(pa.int64()))})


def _column_sums(batches: Iterator[pa.RecordBatch], clusters: int) -> Iterator[pa.RecordBatch]:
    """For each block of a task and each cluster: how many rows, and the sum of every column."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, numbers, cluster in zip(batch["block"].to_pylist(), batch["numbers"], batch["cluster"]):
            rows = np.frombuffer(numbers.as_buffer(), np.int64).reshape(-1, BLOCK_COLUMNS)
            found = sums.setdefault(block, np.zeros((clusters, BLOCK_COLUMNS + 1), np.int64))
            np.add.at(found, np.array(cluster.values), np.column_stack([rows, np.ones(len(rows), np.int64)]))
    for block, found in sums.items():
        cluster, column = np.indices((clusters, BLOCK_COLUMNS)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(cluster.size, block, np.int32)), pa.array(cluster.astype(np.int32)), pa.array(column.astype(np.int32)),
             pa.array(found[:, :-1].ravel()), pa.array(np.repeat(found[:, -1], BLOCK_COLUMNS))],
            names=["block", "cluster", "column", "total", "rows"])


def _assigned(blocks: DataFrame, centroids: DataFrame) -> DataFrame:
    """``chunk`` with the ``cluster`` and ``distance`` of each of its rows."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster", "column", "value")))
    slices = centroids.groupBy("block").agg(ordered["value"].alias("centroids"))
    parts = (blocks.select("chunk", "block", "numbers").join(F.broadcast(slices), "block")
             .mapInArrow(_partial_distances, "chunk long, clusters int, type string, distances binary"))
    return written(parts.groupBy("chunk").applyInArrow(_nearest, "chunk long, cluster array<int>, distance array<long>"),
                   "centroid_assignments")


def _moved(blocks: DataFrame, assigned: DataFrame, centroids: DataFrame, clusters: int) -> DataFrame:
    """Centroids at the floor of their rows' mean; those without rows stay."""
    sums = (blocks.select("chunk", "block", "numbers").join(assigned.select("chunk", "cluster"), "chunk")
            .mapInArrow(functools.partial(_column_sums, clusters=clusters),
                        "block int, cluster int, column int, total long, rows long")
            .groupBy("block", "cluster", "column").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
            .where("rows > 0"))
    floor = F.expr("(total - pmod(total, rows)) div rows")
    return written(centroids.join(sums, ["block", "cluster", "column"], "left")
                   .select("block", "cluster", "column", F.coalesce(floor, "value").alias("value")).coalesce(1), "centroids")


def cluster_vectors(vectors: DataFrame, clusters: int, dimensions: int, rounds: int = 5, scale: int = 256,
                    seed: int = 0, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) by ``rounds`` of k-means on ``floor(scale * x)``.

    One row per vector with ``dimensions`` finite components: ``vec_id``, ``cluster``
    (from 0), ``distance`` (squared, to its centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's numbers, joined by commas).

    The first centroids are the vectors with the least SHA-256 of ``<seed>:<vec_id>``.
    Equal distances go to the smaller cluster.  All sums are exact, so reruns
    agree.  Rows that share a ``vec_id`` each count, and a row without one does
    too, but becomes a first centroid last.  With fewer vectors than ``clusters``, each
    starts one.  Other columns are ignored, and an empty table gives no rows.

    The centroids, ``clusters * dimensions`` numbers, are sent to every task in slices.
    """
    padded = F.concat(whole_numbers("embedding", scale), F.array_repeat(F.lit(0).cast("long"), -dimensions % BLOCK_COLUMNS))
    kept = vectors.where(usable("embedding", dimensions)).select(F.col("vec_id").alias("row"), padded.alias("numbers"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(order, "numbers").limit(clusters).withColumn(
        "cluster", F.row_number().over(Window.orderBy(order, "numbers")) - 1)
    centroids = written(first.select("cluster", F.posexplode("numbers").alias("at", "value"))
                        .select(F.floor(F.col("at") / BLOCK_COLUMNS).cast("int").alias("block"), "cluster",
                                (F.col("at") % BLOCK_COLUMNS).alias("column"), "value"), "centroids")
    clusters = centroids.select("cluster").distinct().count()
    row_type = kept.schema["row"].dataType.simpleString()
    chunked = functools.partial(_chunked, dimensions=dimensions + -dimensions % BLOCK_COLUMNS, chunk_rows=chunk_rows)
    blocks = written(kept.mapInArrow(chunked, f"chunk long, block int, numbers binary, rows array<{row_type}>")
                     .repartitionByRange("block", "chunk"), "centroid_blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, _assigned(blocks, centroids), centroids, clusters)
    assigned = _assigned(blocks, centroids)

    members = (blocks.where("block = 0").select("chunk", "rows").join(assigned, "chunk")
               .select(F.explode(F.arrays_zip("rows", "cluster", "distance")).alias("member"))
               .select(F.col("member.rows").alias("vec_id"), "member.cluster", "member.distance"))
    place = F.col("block") * BLOCK_COLUMNS + F.col("column")
    texts = (centroids.where(place < dimensions).groupBy("cluster")
             .agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "value")))["value"].alias("values"))
             .select("cluster", F.sha2(F.array_join("values", ","), 256).alias("centroid_sha256")))
    inertia = written(members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")), "centroid_inertia")
    whole = inertia.agg(F.sum("cluster_inertia")).first()[0]
    return (members.join(F.broadcast(inertia.join(texts, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256"))


def embedding_clusters(spark, source_dir: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 40 clusters."""
    return cluster_vectors(read_corpus_table(spark, source_dir, "embeddings"), clusters=40, dimensions=64, seed=2)
