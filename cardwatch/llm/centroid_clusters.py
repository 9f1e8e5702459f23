"""k-means over integer vectors with exact comparisons, most of which distance bounds save.

A few pivots span a simplex.  The distances of a vector to the pivots, computed once, make it the apex
of that simplex in as many dimensions as there are pivots: its coordinates in the space that the pivots
span, and its distance from that space.  For two vectors, the distance of their apexes is never more
than their true distance, and that of one apex to the other's mirror image never less.  So a centroid
whose lower bound exceeds another one's upper bound cannot be the nearest.  The rest are compared in
integers, hence ties and sums are exact and the result does not depend on how the rows are spread.

Each round is one pass over the stored apexes and vectors; tasks return the sums of their rows, and only
the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import materialize

PIVOTS = 6
#: Components must stay below this, or squared distances would leave 64 bits.
LARGEST = 1 << 27
#: Rounding errors that the bounds allow for, as a share of the distances they come from.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer rows, one column per point."""
    return np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)


@dataclass
class Simplex:
    """The simplex that pivots span, and where other vectors lie as its apexes."""

    pivots: np.ndarray
    base: np.ndarray  # Cholesky factor of the pivots' products, from the first pivot

    @classmethod
    def of(cls, candidates: np.ndarray) -> Simplex:
        """The simplex of those ``candidates`` that do not lie in the space of the ones before."""
        taken, base = [candidates[0]], np.zeros((0, 0))
        for point in candidates[1:]:
            grown = [*taken, point]
            edges = np.array(grown[1:], np.float64) - taken[0]
            gram = edges @ edges.T
            height = gram[-1, -1] - (np.linalg.solve(base, gram[-1, :-1]) ** 2).sum() if len(base) else gram[-1, -1]
            if height > 1e-6 * max(gram[-1, -1], 1.0):
                taken, base = grown, np.linalg.cholesky(gram)
        return cls(np.array(taken), base)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates from the distances to the pivots; the last is the height over their space."""
        cached = squared_distances(vectors, self.pivots).astype(np.float64)
        edges = np.array(self.pivots[1:], np.float64) - self.pivots[0]
        products = (cached[:, :1] + (edges**2).sum(axis=1) - cached[:, 1:]) / 2
        flat = np.linalg.solve(self.base, products.T).T if len(self.base) else products
        height = np.sqrt(np.maximum(cached[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and exact squared distance of each vector's nearest centroid (the smaller number in ties).

    The third value counts the exact comparisons that were made.
    """
    tops = simplex.apexes(centroids)
    flat = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - tops[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + tops[None, :, -1]) ** 2
    scale = (apexes**2).sum(axis=1)[:, None] + (tops**2).sum(axis=1)[None, :]
    possible = low - SLACK * scale <= (high + SLACK * scale).min(axis=1, keepdims=True)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], k
    return cluster, best, int(possible.sum())


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(``scale`` * x) of each component x.

    Vectors that are NULL, of another size, or hold a NULL or non-finite component are left out.
    """
    x = F.col("_given")
    plain = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("long"))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("_given")).where(
        (F.size(x) == size) & plain
    )
    fits = F.forall(x, lambda v: F.abs(v * scale) < LARGEST)
    return kept.select("id", F.when(fits, whole).otherwise(F.raise_error(F.lit("a vector component is too large"))).alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: str = "3",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of k-means.

    Centroids start as the vectors with the smallest hashes of ``<seed>:<id>``.  A round gives every vector to
    its nearest centroid and moves each centroid to the floor of its vectors' mean; one without vectors stays.
    Returns ``id, cluster, distance`` (squared) per vector, and the final centroids.

    Vectors that ``integer_vectors`` leaves out get no row.  With fewer vectors than clusters each starts one.
    Repeated rows count each time; other columns are ignored; an empty table gives an empty one.
    """
    whole = materialize(integer_vectors(vectors, id_col, vector_col, size, scale), "integer_vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.where(F.col("id").isNotNull()).orderBy(hashed, "id", "vector").limit(max(clusters, PIVOTS)).collect()
    schema = T.StructType([whole.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not first:
        return whole.sparkSession.createDataFrame([], schema), np.zeros((0, size), np.int64)
    start = np.array([r["vector"] for r in first], np.int64)
    centroids, simplex = start[:clusters], Simplex.of(start[:PIVOTS])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(_matrix(batch["vector"], np.int64))
                column = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1])
                yield batch.append_column("apex", column.cast(pa.list_(pa.float64())))

    placed = materialize(whole.mapInArrow(project, T.StructType([*whole.schema, T.StructField("apex", T.ArrayType(T.DoubleType()))])), "apexes")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray):
        rows = _matrix(batch["vector"], np.int64)
        return rows, *nearest(rows, _matrix(batch["apex"], np.float64), centroids, simplex)[:2]

    def sums_of(centroids: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                rows, cluster, _ = assigned(batch, centroids) if len(batch) else (None, [], None)
                for k in np.unique(cluster):
                    total[k] += rows[cluster == k].sum(axis=0)
                    count[k] += (cluster == k).sum()
            for k in np.flatnonzero(count):
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array([k] * (size + 1), pa.int32()),
                    "place": pa.array(range(size + 1), pa.int32()),
                    "total": pa.array([*total[k], count[k]], pa.int64()),
                })

        return sums

    for _ in range(rounds):
        parts = placed.mapInArrow(sums_of(centroids), "cluster int, place int, total long")
        moved = centroids.copy()
        # Sums of many tasks may leave 64 bits before they are divided, so they are added as decimals.
        found = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
        totals = {(r["cluster"], r["place"]): int(r["total"]) for r in found}
        for k in {k for k, _ in totals}:
            moved[k] = [totals[k, i] // totals[k, size] for i in range(size)]
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return placed.mapInArrow(assign, schema), centroids
