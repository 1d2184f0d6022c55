"""Centroid clustering of vectors with exact nearest-centroid search by the threshold algorithm.

Every dimension keeps the centroids sorted by their value there.  For a vector
all these lists are walked outwards from its own values at once, one entry per
list and step; each centroid that appears is compared exactly.  The squared
gaps at which the lists stand add up to the least distance that a centroid not
seen yet can have, so the walk stops once that sum exceeds the best distance
found.  Equal distances go to the smaller centroid number.

Vectors are whole numbers, so sums and means are exact and a rerun, another
order or another number of partitions gives the same clusters.  Each pass
sends a partial sum per task and centroid; only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.session import ship_package, work_path

# Components beyond this limit are set to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
# Vectors whose walks are made side by side.
TILE_ROWS = 1024


def quantise(vectors: DataFrame, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``q``, the vector in units of 1 / ``scale``, of every vector with ``dims`` finite components."""
    vector = F.col(vector_col)
    sound = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    level = lambda x: F.floor(F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * scale)))
    return vectors.where(sound).select(F.col(id_col).alias("id"), F.transform(vector, lambda x: level(x).cast("int")).alias("q"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance."""
    (n, dims), k = vectors.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable").T  # of each dimension: centroids by value
    values, dim = np.take_along_axis(centroids.T, order, axis=1), np.arange(dims)
    right = np.stack([np.searchsorted(values[d], vectors[:, d]) for d in range(dims)], axis=1)
    left, far = right - 1, np.int64(1 << 62)
    seen = np.zeros((n, k), bool)
    best, cluster = np.full(n, far), np.zeros(n, np.int64)
    walking = np.arange(n)
    while len(walking):
        x, a, b = vectors[walking], left[walking], right[walking]
        below = np.where(a >= 0, x - values[dim, np.maximum(a, 0)], far)
        above = np.where(b < k, values[dim, np.minimum(b, k - 1)] - x, far)
        down = below <= above
        met = np.zeros((len(walking), k), bool)
        met[np.arange(len(walking))[:, None], order[dim, np.where(down, a, b)]] = True
        left[walking], right[walking] = a - down, b + ~down
        row, found = np.nonzero(met & ~seen[walking])
        seen[walking] |= met
        distance = np.full(met.shape, far)
        distance[row, found] = np.square(x[row] - centroids[found]).sum(axis=1)
        closest = distance.argmin(axis=1)
        distance = distance[np.arange(len(walking)), closest]
        better = (distance < best[walking]) | (distance == best[walking]) & (closest < cluster[walking])
        best[walking[better]], cluster[walking[better]] = distance[better], closest[better]
        frontier = np.square(np.where(down, below, above)).sum(axis=1)
        walking = walking[(frontier <= best[walking]) & ~seen[walking].all(axis=1)]
    return cluster, best


def _tiles(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TILE_ROWS):
            tile = batch.slice(at, TILE_ROWS)
            yield tile.column(0), tile.column(1).flatten().to_numpy().reshape(-1, dims).astype(np.int64)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean of their vectors, rounded down; those without vectors stay."""
    k, dims = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, x in _tiles(batches, dims):
            cluster = nearest(x, centroids)[0]
            np.add.at(sums, cluster, x)
            sizes += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "size": sizes, "sums": list(sums)})

    parts = vectors.mapInArrow(run, "cluster long, size long, sums array<long>")
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    rows = (parts.where("size > 0").select("cluster", "size", F.posexplode("sums").alias("dim", "value"))
            .groupBy("cluster", "dim").agg(total("value").alias("value"), total("size").alias("size")).collect())
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"], row["dim"]] = int(row["value"]) // int(row["size"])
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, passes: int = 5, seed: int = 2, dims: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Lloyd's algorithm over ``quantise``d vectors: one row per vector, with its final centroid.

    Returns ``id_col``, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all vectors) and
    centroid, an array of whole numbers.  Vectors that are null, of another
    length or hold a null or non-finite component are left out.  The first
    centroids are the vectors whose ids have the smallest hashes; of rows that
    share an id, or have none, the smaller vector comes first.  With fewer
    vectors than ``clusters`` each begins as a centroid.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    store = work_path(spark, "vectors")
    quantise(vectors, dims, scale, id_col, vector_col).write.parquet(store)
    vectors = spark.read.parquet(store)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["q"] for r in vectors.orderBy(drawn, "q").limit(clusters).select("q").collect()], np.int64).reshape(-1, dims)
    for _ in range(passes if len(centroids) else 0):
        centroids = _means(vectors, centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _tiles(batches, dims):
            cluster, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    store = work_path(spark, "clusters")
    kind = vectors.schema["id"].dataType.simpleString()
    vectors.mapInArrow(run, f"id {kind}, cluster int, distance long").write.parquet(store)
    assigned = spark.read.parquet(store)
    # At most one row per centroid.
    total: Column = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(total.alias("inertia")).collect()}
    rows = [(i, c.tolist(), inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids)]
    final = spark.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(final), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
