"""Centroid clustering against plain integer k-means."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import centroids


def brute(rows: list[tuple]) -> list[tuple]:
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) and abs(64 * x) <= 2**24 for x in v)
    ]
    start = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)
    means = [v for _, v in start[:16]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in kept]

    for _ in range(3):
        found = assign()
        for c in range(len(means)):
            own = [v for (_, v), (_, d) in zip(kept, found) if d == c]
            if own:
                means[c] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(means))]
    names = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (d, c) in zip(kept, found))


@pytest.mark.parametrize("size", [0, 5, 400])
def test_clusters_match_plain_search(spark, work_dir, size):
    rnd = random.Random(size)
    rows = [(i, [rnd.gauss(i % 7 / 9, 0.2) for _ in range(64)]) for i in range(size)]
    if size > 5:
        rows += [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [0.5] * 63 + [None]), (1004, [math.nan] * 64)]
        rows += [(1005, [math.inf] * 64), (1006, [1e300] * 64), (1007, [2e5] * 64), (1008, [-3000.0] * 64), rows[3], rows[3]]
        rows += [(1010 + i, [0.25] * 64) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    df.repartition(3).write.parquet(f"{work_dir}/embeddings.parquet")
    found = centroids.embedding_clusters(spark, work_dir)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == brute(rows)


def test_ties_go_to_the_smaller_number():
    vectors = np.zeros((3, 64), np.int64)
    means = np.array([[2] * 64, [1] * 64, [-1] * 64, [1] * 64])
    numbers, distances = centroids.nearest(vectors, means)
    assert numbers.tolist() == [1, 1, 1] and distances.tolist() == [64, 64, 64]
