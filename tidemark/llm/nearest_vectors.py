"""Nearest vectors by cosine, with a vantage-point tree for each shard.

Each task builds a tree over the vectors of its shard.  A node picks a vantage point
and parts the others at their median distance from it.  A block of queries goes
down the tree together: each query first enters the half it lies in, and the
other half only if the triangle inequality leaves room there for something
nearer than what it has found.  ``prune_factor`` scales that bound: 1 gives the
exact neighbours, larger values skip more.

Shards are searched in levels, each with many times as many as the one before.  A
query takes the score of its last neighbour so far to the next level, where a shard
sends only what is as near.  So few rows are shuffled for a query, however
many shards there are, and the trees skip more.  The queries lie in shared files, which tasks
read block by block; where a level has fewer shards than the cluster has cores, its tasks
share the queries out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written
from tidemark.session import run_folder

VECTORS_PER_TREE = 65_536
#: Shards up to the end of a level, for each one up to the end of the level before.
LEVEL_GROWTH = 16
LEAF_SIZE = 256
QUERY_BLOCK = 4096
#: Rounding error of a cosine or distance that is not computed vector by vector.
ROUNDING = 1e-7


def usable_vector(vector: str) -> Column:
    """Neither null nor all zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


class VantagePointTree:
    """Vectors in tree order; ``search`` finds the nearest of them for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / self.norms[:, None]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_SIZE:
            return None, rows, None, None
        vantage = self.units[rows[len(rows) // 2]]
        distances = _distance(self.units[rows] @ vantage)
        order = np.argsort(distances, kind="stable")
        half = len(rows) // 2
        radius = (distances[order[half - 1]] + distances[order[half]]) / 2
        return vantage, radius, self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, prune_factor: float = 1.0,
               least: np.ndarray | None = None) -> list[np.ndarray]:
        """Parallel arrays (query position, vector id, cosine) of the ``count`` nearest of each query.

        ``least`` holds a cosine for each query; what lies below it is left out.
        """
        least = np.full(len(ids), -np.inf) if least is None else least
        state = _Search(self, ids, queries, count, prune_factor, least)
        state.visit(self.root, np.arange(len(ids)))
        found = (state.ids_found >= 0) & (state.scores >= least[:, None])
        position = np.repeat(np.arange(len(ids)), found.sum(axis=1))
        return [position, self.ids[state.ids_found[found]], state.scores[found]]


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class _Search:
    def __init__(self, tree: VantagePointTree, ids, queries, count, prune_factor, least):
        self.tree, self.ids, self.queries, self.count, self.prune_factor = tree, ids, queries, count, prune_factor
        self.least = least
        self.norms = np.sqrt((queries * queries).sum(axis=1))
        self.units = queries / self.norms[:, None]
        self.scores = np.full((len(ids), count), -np.inf)
        self.ids_found = np.full((len(ids), count), -1)

    def _to_beat(self, active: np.ndarray) -> np.ndarray:
        """The cosine that a vector needs to be among the nearest of each active query."""
        return np.maximum(self.scores[active, -1], self.least[active])

    def visit(self, node: tuple, active: np.ndarray) -> None:
        if not len(active):
            return
        vantage, radius, inside, outside = node
        if vantage is None:
            self._compare(radius, active)
            return
        distance = _distance(self.units[active] @ vantage)
        within = distance <= radius
        self.visit(inside, active[within])
        self.visit(outside, active[~within])
        to_beat = self._to_beat(active)
        worst = _distance(np.maximum(to_beat, -1.0)) + ROUNDING
        worst[np.isneginf(to_beat)] = np.inf
        room = np.abs(distance - radius) * self.prune_factor <= worst + ROUNDING
        self.visit(outside, active[within & room])
        self.visit(inside, active[~within & room])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Take the rows of a leaf that beat what the active queries have."""
        near = self.units[active] @ self.tree.units[rows].T
        near[self.ids[active][:, None] == self.tree.ids[rows][None, :]] = -np.inf
        least = self._to_beat(active)
        if len(rows) > self.count:
            least = np.maximum(least, -np.partition(-near, self.count - 1, axis=1)[:, self.count - 1])
        at, column = np.nonzero((near >= least[:, None] - ROUNDING) & np.isfinite(near))
        query, row = active[at], rows[column]
        # Scores come from the vectors themselves, one by one, so that equal vectors have equal scores.
        products = np.concatenate([(self.queries[query[i:i + 65536]] * self.tree.vectors[row[i:i + 65536]]).sum(axis=1)
                                   for i in range(0, len(query), 65536)] or [np.zeros(0)])
        scores = products / (self.norms[query] * self.tree.norms[row])
        old = self.ids_found[active] >= 0
        query = np.concatenate([query, np.repeat(active, old.sum(axis=1))])
        row = np.concatenate([row, self.ids_found[active][old]])
        scores = np.concatenate([scores, self.scores[active][old]])
        order = np.lexsort((self.tree.ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        best = rank < self.count
        self.scores[query[best], rank[best]] = scores[best]
        self.ids_found[query[best], rank[best]] = row[best]


def _by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows with vectors of each length, and these vectors as a matrix."""
    lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = table.take(pa.array(np.flatnonzero(lengths == length)))
        values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield rows, values.reshape(rows.num_rows, length).astype(np.float64)


def _shard_search(queries: str, shares: int, count: int, prune_factor: float
                  ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does with the vectors of its shard: search them for its share of the files in ``queries``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        share = held[0]["task"][0].as_py() % shares
        trees = {v.shape[1]: VantagePointTree(rows["vec_id"].to_numpy(), v) for rows, v in _by_dimension(pa.Table.from_batches(held))}
        filesystem, folder = pafs.FileSystem.from_uri(queries)
        files = sorted(pads.dataset(folder, filesystem=filesystem, format="parquet").files)
        for file in files[share::shares]:
            blocks = pads.dataset(file, filesystem=filesystem, format="parquet").to_batches(batch_size=QUERY_BLOCK)
            for rows, vectors in (part for block in blocks if block.num_rows for part in _by_dimension(pa.table(block))):
                if tree := trees.get(vectors.shape[1]):
                    ids = rows["vec_id"].to_numpy()
                    query, found, scores = tree.search(ids, vectors, count, prune_factor, rows["least"].to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(scores)],
                                                     names=["query_id", "vec_id", "score"])
    return search


def level_ends(shards: int) -> list[int]:
    """How many of ``shards`` have been searched at the end of each level."""
    ends = [1]
    while ends[-1] < shards:
        ends.append(min(shards, ends[-1] * LEVEL_GROWTH))
    return ends


def _nearest(found: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5, prune_factor: float = 1.0) -> DataFrame:
    """The ``count`` rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each query row.

    ``is_query`` picks the queries among the rows; a query is no neighbour of its
    own.  Per query and ``rank`` (from 1): ``query_id``, ``vec_id`` and ``score``, the
    cosine in double precision.  Equal scores go by the smaller ``vec_id``.

    Vectors that are null, empty or all zero, or hold null or non-finite
    components, take no part, and neither do rows with a null ``vec_id``.  Rows
    that share a ``vec_id`` count once, with the least vector.  Vectors are
    compared with those of their own length.  Other columns are ignored; an
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(usable_vector("embedding") & F.col("vec_id").isNotNull())
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                      is_query.alias("is_query")))
    once = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    ends = level_ends(math.ceil(vectors.count() / VECTORS_PER_TREE))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(ends[-1])).cast("int")
    level = sum(((F.col("shard") >= end).cast("int") for end in ends[:-1]), F.lit(0))
    placed = once.withColumn("shard", shard).withColumn("level", level)
    folder = run_folder(spark, "nearest_vectors")
    placed.write.partitionBy("level").parquet(f"{folder}/vectors")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/vectors")
    queries = placed.where("is_query").select("vec_id", "vector")

    cores = spark.sparkContext.defaultParallelism
    nearest = None
    for number, (start, end) in enumerate(zip([0, *ends], ends)):
        if nearest is None:
            asked = queries.withColumn("least", F.lit(float("-inf")))
        else:
            nearest = written(nearest, "nearest_vectors")
            last = nearest.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
            asked = queries.join(last, "vec_id", "left").fillna(float("-inf"), "least")
        asked.repartition(cores, "vec_id").write.parquet(f"{folder}/queries_{number}")
        shares = math.ceil(cores / (end - start))
        first = (F.col("shard") - start) * shares
        tasks = F.explode(F.sequence(first, first + shares - 1))
        found = (placed.where(F.col("level") == number).select("vec_id", "vector", tasks.alias("task"))
                 .repartitionById((end - start) * shares, "task")
                 .mapInArrow(_shard_search(f"{folder}/queries_{number}", shares, count, prune_factor),
                             "query_id long, vec_id long, score double"))
        nearest = _nearest(found if nearest is None else found.unionByName(nearest.drop("rank")), count)
    return nearest


def embedding_neighbours(spark, source_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    return nearest_vectors(read_corpus_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
