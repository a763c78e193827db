"""Cluster embeddings by k-means in exact integer arithmetic, using a pivot table to prune distance computations.

Each vector's distances to a few fixed pivots are precomputed. By the triangle inequality, the difference between a
vector's and a centroid's distances to any pivot is a lower bound on the distance between them. Each iteration checks
centroids in order of that bound and stops once it exceeds the best distance (LAESA: Micó, Oncina and Vidal, 1994).
Pruning is only an optimization: the clusters are identical to those of a brute-force search.

Vectors are never shuffled. Each task pre-aggregates its cluster sums, so a large cluster does not become a hot key.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from dishledger.llm.arrays import list_array
from dishledger.llm.steps import Columns, add_columns, map_batches, save, slice_batches

_EXACT_SUM_TYPE = "decimal(38,0)"
_MAX_LONG = 2**63 - 1
_PIVOT_CANDIDATES = 512
_MAX_BOUNDS_PER_BATCH = 1 << 20
# Pivot distances are rounded square roots, so bounds are relaxed by this fraction of them, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors of length `dimensions` by mapping each component to the integer `floor(scale * x)`."""

    dimensions: int = 64
    scale: int = 64

    def snap(self, embeddings_df: DataFrame) -> DataFrame:
        """Return `vec_id` and the quantized `vector` for each valid (`vec_id`, `embedding`) row.

        Rows are dropped if they have a null id, the wrong length, or a component that cannot be quantized to a
        64-bit integer: null, non-finite or, at the default scale, above 1.4e17 in magnitude.
        """
        in_range = (
            f"forall(embedding, x -> abs(double(x) * {self.scale}) < {_MAX_LONG}D)"
        )
        is_valid = (
            f"vec_id IS NOT NULL AND size(embedding) = {self.dimensions} AND {in_range}"
        )
        return embeddings_df.filter(is_valid).selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform(embedding, x -> floor(double(x) * {self.scale})) AS vector",
        )


class NearestCentroids(NamedTuple):
    """Each vector's `cluster` and squared `distance`, plus the total number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: int


class Centroids:
    """Integer centroids, indexed from 0, with their distances to the pivots."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray):
        self.points = _widen_if_overflow(points)
        self.pivots = pivots
        self._to_pivots = pivot_distances(points, pivots)

    def nearest(self, vectors: np.ndarray, pivot_dists: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each vector, breaking ties by lowest centroid index."""
        lower_bounds = np.zeros((len(vectors), len(self.points)))
        for vector_dists, centroid_dists in zip(pivot_dists.T, self._to_pivots.T):
            np.maximum(
                lower_bounds,
                np.abs(vector_dists[:, None] - centroid_dists),
                out=lower_bounds,
            )
        lower_bounds -= _ROUNDING_TOLERANCE * (
            pivot_dists.max(axis=1)[:, None] + self._to_pivots.max(axis=1)
        )

        vectors, cluster = _widen_if_overflow(vectors), np.zeros(len(vectors), np.int32)
        dtype = np.result_type(vectors, self.points)
        distance = np.full(len(vectors), _MAX_LONG if dtype == np.int64 else inf, dtype)
        active_rows = np.arange(len(vectors))
        n_computed = 0
        for candidates in np.argsort(lower_bounds, axis=1).T:
            active_rows = active_rows[
                lower_bounds[active_rows, candidates[active_rows]]
                <= _sqrt(distance[active_rows])
            ]
            if not len(active_rows):
                break
            centroid_ids = candidates[active_rows]
            exact_dists = _squared_distances(
                vectors[active_rows], self.points[centroid_ids]
            )
            best_dists = distance[active_rows]
            is_better = (exact_dists < best_dists) | (exact_dists == best_dists) & (
                centroid_ids < cluster[active_rows]
            )
            cluster[active_rows[is_better]], distance[active_rows[is_better]] = (
                centroid_ids[is_better],
                exact_dists[is_better],
            )
            n_computed += len(active_rows)
        return NearestCentroids(cluster, distance, n_computed)

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated components."""
        return [
            hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()
            for point in self.points.tolist()
        ]


class ClusteringResult(NamedTuple):
    """The final `centroids`, and the `vec_id`, `cluster` and squared `distance` of all `members`.

    A distance that overflows 64 bits is null, but the cluster assignment still uses its exact value.
    """

    centroids: Centroids
    members: DataFrame

    def report(self) -> DataFrame:
        """Return the members with `cluster_inertia`, `inertia` and `centroid_sha256` added.

        The inertias are the per-cluster and overall sums of squared distances, or null if they overflow 64 bits.
        """
        sum_expr = f"sum(coalesce(CAST(distance AS {_EXACT_SUM_TYPE}), {_MAX_LONG + 1})) AS summed"
        sums_df = self.members.groupBy("cluster").agg(expr(sum_expr))
        cluster_stats_df = sums_df.select(
            "cluster",
            expr("try_cast(summed AS long) AS cluster_inertia"),
            expr("try_cast(sum(summed) OVER () AS long) AS inertia"),
            lit(self.centroids.digests())
            .cast("array<string>")[col("cluster")]
            .alias("centroid_sha256"),
        )
        joined_df = self.members.join(broadcast(cluster_stats_df), "cluster")
        return joined_df.select(
            *self.members.columns, "cluster_inertia", "inertia", "centroid_sha256"
        )


def cluster_vectors(
    embeddings_df: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    pivots: int = 8,
    quantizer: Quantizer = Quantizer(),
) -> ClusteringResult:
    """Run k-means on all valid rows (see `Quantizer.snap`). Duplicate rows are counted separately.

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Fewer vectors than
    `clusters` yield fewer centroids, and empty input yields an empty result. Each round assigns every vector to its
    nearest centroid and updates each non-empty cluster's centroid to the mean of its members, rounded down. The result
    does not depend on the number of `pivots`.
    """
    if clusters < 1 or pivots < 1 or rounds < 0:
        raise ValueError(
            "clusters and pivots must be at least 1, and rounds at least 0"
        )
    vectors_df = quantizer.snap(embeddings_df)
    sc = embeddings_df.sparkSession.sparkContext
    hash_ordered_df = vectors_df.orderBy(
        expr(f"sha2(concat('{seed:d}:', vec_id), 256)"), "vector"
    )
    sample_rows = hash_ordered_df.limit(max(clusters, _PIVOT_CANDIDATES)).collect()
    sample = np.array([row.vector for row in sample_rows], np.int64).reshape(
        -1, quantizer.dimensions
    )
    centroids = Centroids(sample[:clusters], select_farthest_points(sample, pivots))

    compute_distances = partial(_compute_pivot_distance_column, centroids.pivots)
    pivot_table_df = save(
        add_columns(
            vectors_df, compute_distances, "to_pivots array<double>", source="vector"
        ),
        "pivot-table",
    )
    for _ in range(rounds):
        centroids = _update_centroids(pivot_table_df, sc.broadcast(centroids))
    assign = partial(_assign_clusters, sc.broadcast(centroids))
    return ClusteringResult(
        centroids,
        save(
            map_batches(
                pivot_table_df, assign, "vec_id long, cluster int, distance long"
            ),
            "members",
        ),
    )


def select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` points by farthest-first traversal. Such pivots give the tightest bounds."""
    selected_indices = []
    min_distances = np.full(len(points), inf)
    while len(selected_indices) < count and min_distances.any():
        selected_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances,
            pivot_distances(points, points[selected_indices[-1:]]).ravel(),
        )
    return points[selected_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per point and one column per pivot."""
    points, pivots = _widen_if_overflow(points), _widen_if_overflow(pivots)
    return np.reshape(
        [_sqrt(_squared_distances(points, pivot)) for pivot in pivots],
        (len(pivots), len(points)),
    ).T


def _update_centroids(pivot_table_df: DataFrame, centroids: Broadcast) -> Centroids:
    schema = f"cluster long, members long, sums array<{_EXACT_SUM_TYPE}>"
    partial_sums_df = map_batches(
        pivot_table_df, partial(_sum_cluster_members, centroids), schema
    )
    components_df = partial_sums_df.selectExpr(
        "cluster", "members", "posexplode(sums) AS (axis, summed)"
    )
    totals_df = components_df.groupBy("cluster", "axis").agg(
        F.sum("summed"), F.sum("members")
    )
    points = centroids.value.points.astype(np.int64)
    for cluster, axis, component_sum, member_count in totals_df.collect():
        points[cluster, axis] = int(component_sum) // member_count
    return Centroids(points, centroids.value.pivots)


def _widen_if_overflow(points: np.ndarray) -> np.ndarray:
    """Convert to arbitrary-precision Python integers if a squared distance could overflow 64 bits."""
    limit = isqrt(_MAX_LONG // 2 // points.shape[1]) // 2
    return points if np.abs(points).max(initial=0) <= limit else points.astype(object)


def _sqrt(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


def _squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    differences = points - other_points
    return np.einsum("ij,ij->i", differences, differences)


def _to_matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    return lists.flatten().to_numpy().astype(dtype, copy=False).reshape(len(lists), -1)


def _compute_pivot_distance_column(pivots: np.ndarray, vectors: pa.Array) -> Columns:
    distances = pivot_distances(_to_matrix(vectors, np.int64), pivots)
    return [list_array(distances.ravel(), np.arange(len(vectors) + 1) * len(pivots))]


def _iter_nearest_centroids(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    """Yield ids, vectors and nearest centroids for pivot table slices small enough for their bounds to fit in memory."""
    n_clusters, dimensions = centroids.points.shape
    for batch in slice_batches(
        batches,
        "vector",
        _MAX_BOUNDS_PER_BATCH * dimensions // max(n_clusters, dimensions),
    ):
        vectors = _to_matrix(batch["vector"], np.int64)
        yield batch["vec_id"], vectors, centroids.nearest(
            vectors, _to_matrix(batch["to_pivots"], np.float64)
        )


def _sum_cluster_members(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    totals = np.zeros(centroids.value.points.shape, object)
    member_counts = np.zeros(len(totals), np.int64)
    for _, vectors, nearest in _iter_nearest_centroids(centroids.value, batches):
        sort_order = np.argsort(nearest.cluster)
        cluster_ids, starts, sizes = np.unique(
            nearest.cluster[sort_order], return_index=True, return_counts=True
        )
        totals[cluster_ids] += np.add.reduceat(
            _widen_if_overflow(vectors[sort_order]), starts
        )
        member_counts[cluster_ids] += sizes
    non_empty_clusters = np.flatnonzero(member_counts)
    yield [
        non_empty_clusters,
        member_counts[non_empty_clusters],
        totals[non_empty_clusters].tolist(),
    ]


def _assign_clusters(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for ids, _, nearest in _iter_nearest_centroids(centroids.value, batches):
        clipped_distances = np.minimum(nearest.distance, _MAX_LONG).astype(np.int64)
        yield [
            ids,
            nearest.cluster,
            pa.array(clipped_distances, mask=nearest.distance > _MAX_LONG),
        ]
