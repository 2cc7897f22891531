"""Clusters against a plain version of the same rounds, on vectors built here."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import centroids
from tidemark.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, rows string"


def _plain_clusters(rows, clusters, dimensions, rounds, seed):
    kept = [(i, tuple(math.floor(256 * x) for x in v)) for i, v, *_ in rows
            if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))][:clusters]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        found = [(nearest(v)[1], v) for _, v in kept]
        centres = [tuple(sum(column) // len(column) for column in zip(*[v for n, v in found if n == i])) or centre
                   for i, centre in enumerate(centres)]
    got = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, cluster, distance in got:
        inertia[cluster] += distance
    return sorted((i, cluster, distance, inertia[cluster], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centres[cluster])).encode()).hexdigest()) for i, cluster, distance in got)


@pytest.mark.parametrize("dimensions,chunk_rows,clusters", [(32, 4096, 7), (19, 16, 7), (3, 7, 500)])
def test_clusters_equal_plain_version(spark, dimensions, chunk_rows, clusters):
    draw = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(i % 5, 0.3, dimensions)], "own", "own") for i in range(150)]
    rows += [rows[3], (3, rows[7][1], "own", "own"), (900, rows[7][1], "own", "own")]
    odd = [None, [], [1.0], [None] * dimensions, [float("nan")] * dimensions, [1.0] * (dimensions - 1) + [float("inf")]]
    rows += [(1000 + i, v, "own", "own") for i, v in enumerate(odd)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters, dimensions, rounds=3, seed=1, chunk_rows=chunk_rows).collect()
    assert sorted(map(tuple, got)) == _plain_clusters(rows, clusters, dimensions, 3, 1)


def test_rows_without_id_and_large_numbers_count(spark):
    rows = [(None, [1e30, -1e30]), (None, [0.0, 0.0]), (1, [0.0, 0.5])]
    got = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1, 2, rounds=0).collect()
    large = centroids.LARGEST
    assert sorted(r.distance for r in got) == [0, 128 ** 2, large ** 2 + (large + 128) ** 2]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), 3, 2).count() == 0
