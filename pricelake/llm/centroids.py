"""Exact k-means clustering of integer vectors with a progressive Walsh-Hadamard search.

Components are scaled and rounded down to integers, so every distance and mean
is exact and reruns agree.  The transform keeps distances (times the number of
components) and puts the coarse shape of a vector first.  Differences to the
centroids are added up from coarse to fine; a centroid that is already farther
than the full distance of another one can't win and is left out of the rest.
Those that remain are compared over all coefficients.

Each round is one scan whose tasks return only sums for each centroid.

Edge cases: vectors of another length, with NULL, NaN or infinite components,
or with scaled components beyond 2**24, whose distances could leave 64 bits,
are left out; repeated rows count as often as they occur; ties go to the
smaller centroid number; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import materialize

DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 64, 16, 3
LARGEST = 2**24
EXACT_IN_FLOATS = 2**16
STEPS = ((0, 8), (8, 24), (24, 64))
ROWS_AT_ONCE = 4096


def transform_matrix(size: int = DIMENSIONS) -> np.ndarray:
    """The Walsh-Hadamard matrix with its columns ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((matrix[1:] != matrix[:-1]).sum(0))]


def kept_vectors(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Ids and scaled integer vectors of the rows that take part; the columns are ``id`` and ``vector``."""
    whole = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), DIMENSIONS), False))
    values = np.asarray(whole["vector"].flatten().to_numpy(zero_copy_only=False), np.float64)
    with np.errstate(over="ignore"):
        scaled = np.floor(SCALE * values.reshape(-1, DIMENSIONS))
    good = (np.abs(scaled) <= LARGEST).all(1)
    return whole["id"].filter(pa.array(good)), scaled[good].astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every vector."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if peak <= EXACT_IN_FLOATS else np.int64
    matrix = transform_matrix().astype(kind)
    points, centres = vectors.astype(kind) @ matrix, centroids.astype(kind) @ matrix
    found = [_search(points[i : i + ROWS_AT_ONCE], centres) for i in range(0, len(points), ROWS_AT_ONCE)]
    clusters = np.concatenate([np.zeros(0, np.int64), *(c for c, _ in found)])
    distances = np.concatenate([np.zeros(0, np.int64), *(d.astype(np.int64) for _, d in found)])
    return clusters, distances // DIMENSIONS


def _search(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point, both transformed; distances are still ``DIMENSIONS`` times too large."""

    def gap(rows: np.ndarray, numbers: np.ndarray, start: int, end: int) -> np.ndarray:
        difference = points[rows, start:end] - centres[numbers, start:end]
        return np.einsum("ij,ij->i", difference, difference)

    rows, numbers = (a.ravel() for a in np.indices((len(points), len(centres))))
    total, limit = np.zeros(len(rows), points.dtype), None
    for start, end in STEPS:
        total = total + gap(rows, numbers, start, end)
        if limit is None:
            likely = total.reshape(len(points), -1).argmin(1)
            limit = gap(np.arange(len(points)), likely, 0, DIMENSIONS)
        open_ = total <= limit[rows]
        rows, numbers, total = rows[open_], numbers[open_], total[open_]
    order = np.lexsort((numbers, total, rows))
    first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
    return numbers[first], total[first]


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:id`` has the smallest SHA-256, which any split of the rows gives alike."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = []
        for batch in batches:
            ids, scaled = kept_vectors(batch)
            names = (hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in ids.to_pylist())
            ranked = nsmallest(clusters, ((name, n) for n, name in enumerate(names)))
            best = nsmallest(clusters, best + [(name, scaled[n].tolist()) for name, n in ranked])
        yield pa.RecordBatch.from_pydict(
            {"name": pa.array([b[0] for b in best], pa.string()), "start": pa.array([b[1] for b in best], pa.list_(pa.int64()))}
        )

    rows = vectors.mapInArrow(smallest, "name string, start array<long>").orderBy("name", "start").limit(clusters).collect()
    return np.array([r["start"] for r in rows], np.int64).reshape(-1, DIMENSIONS)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Means, rounded down, of the vectors nearest to each centroid; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for batch in batches:
            scaled = kept_vectors(batch)[1]
            numbers = nearest(scaled, centroids)[0]
            for c in np.unique(numbers):
                own = scaled[numbers == c]
                total[c] += [*own.sum(0), len(own)]
        places = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"cluster": places[0].ravel(), "part": places[1].ravel(), "total": total.ravel()})

    added = vectors.mapInArrow(sums, "cluster long, part long, total long")
    whole = added.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = {(r["cluster"], r["part"]): int(r["total"]) for r in whole.collect()}
    moved = centroids.copy()
    for c in range(len(centroids)):
        if count := total[c, DIMENSIONS]:
            moved[c] = [total[c, part] // count for part in range(DIMENSIONS)]
    return moved


def cluster_vectors(
    df: DataFrame, key: str, vector: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every vector (``id``, ``cluster``, ``distance``), and the final centroids."""
    vectors = df.select(df[key].alias("id"), df[vector].alias("vector"))
    centroids = first_centroids(vectors, clusters, seed)
    id_type = vectors.schema["id"].dataType.simpleString()
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"id {id_type}, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scaled = kept_vectors(batch)
            numbers, distances = nearest(scaled, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), centroids


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid.

    An inertia beyond 64 bits is NULL.
    """
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), "vec_id", "embedding")
    found = materialize(found, "centroids")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    whole = sum(int(r["inertia"]) for r in sums)
    rows = [
        (r["cluster"], *(n if n < 2**63 else None for n in (int(r["inertia"]), whole)), _digest(centroids[r["cluster"]])) for r in sums
    ]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
