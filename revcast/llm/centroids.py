"""Clustering vectors around centroids, in exact integer arithmetic.

Each vector looks for its nearest centroid without measuring them all.  Centroids are
sorted by the mean of their components, and a vector scans them outward from its own
mean.  With n components, two vectors are at least sqrt(n) times the difference of their
means apart, which ends the scan; the difference of their deviations adds to that bound
and rejects single centroids.  Only what is left is measured, in integers.  Sums are
integers too, so the result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
#: Components are counted in steps of one over this number.
SCALE = 1024
#: Components must stay below this number of steps, so that squared distances fit 64 bits.
MAX_STEPS = 1 << 27
#: Part of a bound that rounding may add to it.
_SLACK = 1e-9


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Usable rows of ``vectors`` (vec_id, embedding) in whole steps: vec_id and steps."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == components) & finite)
    return kept.select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("steps"))


class Centroids:
    """Centroids in the order of their means, for the search of nearest ones."""

    def __init__(self, centroids: list[tuple[int, ...]]):
        self.points = np.array(centroids, np.int64)
        self._sums, self._deviations = _sums_and_deviations(self.points)
        self._order = np.argsort(self._sums, kind="stable")
        self._sorted = self._sums[self._order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller one of two as near, and its squared distance."""
        width, last = vectors.shape[1], len(self._order)
        sums, deviations = _sums_and_deviations(vectors)
        above = np.searchsorted(self._sorted, sums)
        below = above - 1
        best, chosen = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), last)
        scanning = np.arange(len(vectors))
        while len(scanning):
            up, down, own = above[scanning], below[scanning], sums[scanning]
            gap_up = np.where(up < last, self._sorted[np.minimum(up, last - 1)] - own, np.inf)
            gap_down = np.where(down >= 0, own - self._sorted[np.maximum(down, 0)], np.inf)
            go_up = gap_up < gap_down
            gap, at = np.minimum(gap_up, gap_down), np.where(go_up, up, down)
            near = gap**2 * (1 - _SLACK) <= best[scanning] * float(width)
            near &= np.isfinite(gap)
            scanning, at, go_up, gap = scanning[near], at[near], go_up[near], gap[near]
            above[scanning[go_up]] += 1
            below[scanning[~go_up]] -= 1
            number = self._order[at]
            bound = gap**2 + (deviations[scanning] - self._deviations[number]) ** 2
            close = bound * (1 - _SLACK) - 1 <= best[scanning] * float(width)
            rows, number = scanning[close], number[close]
            distance = ((vectors[rows] - self.points[number]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = distance[better], number[better]
        return chosen, best


def _sums_and_deviations(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each vector's components, and their deviation times the number of components."""
    if len(vectors) and np.abs(vectors).max() >= MAX_STEPS:
        raise ValueError("a component is too large for exact distances in 64 bits")
    sums, width = vectors.sum(axis=1).astype(np.float64), vectors.shape[1]
    return sums, np.sqrt(width * ((vectors - sums[:, None] / width) ** 2).sum(axis=1))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy().reshape(batch.num_rows, -1)


def move_centroids(vectors: DataFrame, centroids: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The rounded-down mean of the vectors nearest to each centroid; a centroid without vectors stays."""
    search, width = Centroids(centroids), len(centroids[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for batch in filter(len, batches):
            found = _matrix(batch)
            chosen, _ = search.nearest(found)
            for number in np.unique(chosen):
                members = found[chosen == number]
                sums[number] += [*members.sum(axis=0), len(members)]
        number, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(sums[number, place])], ["number", "place", "total"])

    totals = np.zeros((len(centroids), width + 1), np.int64)
    for row in vectors.select("steps").mapInArrow(add_up, "number bigint, place bigint, total bigint").groupBy("number", "place").agg(F.sum("total").alias("total")).collect():
        totals[row["number"], row["place"]] = row["total"]
    return [tuple((total[:-1] // total[-1]).tolist()) if total[-1] else old for total, old in zip(totals, centroids, strict=True)]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3, components: int = COMPONENTS) -> DataFrame:
    """Cluster of each vector of ``vectors`` (vec_id, embedding), after ``rounds`` moves of the centroids.

    Returns vec_id, cluster, distance (squared, in steps), the distances summed over its cluster
    (cluster_inertia) and over all vectors (inertia), and centroid_sha256, a digest of the centroid.
    The first centroids are the vectors whose seeded ids hash lowest, fewer if there are fewer vectors.
    Vectors that are null, of another length, or hold a null or a number that isn't finite are left
    out.  Rows that repeat an id count each time; a null id hashes last.  Components of 131,072 or
    more are an error, since distances wouldn't fit.  No usable vector, no rows.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "centroids")
    integer_vectors(vectors, components).write.mode("errorifexists").parquet(f"{folder}/vectors")
    kept = spark.read.parquet(f"{folder}/vectors")
    lowest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    centroids = [tuple(row["steps"]) for row in kept.orderBy(lowest, "steps").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        centroids = move_centroids(kept, centroids)

    search = Centroids(centroids) if centroids else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chosen, distance = search.nearest(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kept.mapInArrow(place, "vec_id bigint, cluster int, distance bigint").write.mode("errorifexists").parquet(f"{folder}/clusters")
    placed = spark.read.parquet(f"{folder}/clusters")
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids]
    about = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return placed.join(F.broadcast(spark.createDataFrame(about, schema)), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
