"""K-means clustering and partitioning of dense vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import uniform
from pairloom.functions.kernels import to_list_array, iter_row_bands, to_unit_matrix
from pairloom.functions.scores import SCORE_TOLERANCE, dense_cosine
from pairloom.operators.features import sum_vectors, normalize_vectors
from pairloom.plans.limits import TASK_ROWS, require_convergence, clamp_task_count
from pairloom.plans.scratch import materialize, materialize_with_metrics

# Maximum number of cells or clusters. Bounds the centroid table broadcast to every task.
MAX_CELLS = 16_384
TRAINING_ROWS_PER_CELL = 40


def cluster_vectors(
    vectors: DataFrame, num_clusters: int, seed: int = 42, max_iterations: int = 1_000
) -> DataFrame:
    """Cluster vectors deterministically with spherical k-means.

    Each ``id`` gets a ``grp`` in ``1..num_clusters`` and a ``closeness``, its cosine similarity to
    the centroid. Raises ``RuntimeError`` if k-means does not converge within ``max_iterations``.
    """
    if not 0 < num_clusters <= MAX_CELLS:
        raise ValueError(f"ask for 1 to {MAX_CELLS} groups, not {num_clusters}")
    points, metrics = materialize_with_metrics(
        normalize_vectors(vectors.select("id", "vector"))
    )
    if metrics.rows < 2 or num_clusters < 2:
        clustered = points.withColumn("grp", F.lit(1))
    else:
        estimator = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, distanceMeasure="cosine"
        )
        model = _fit_kmeans(points, metrics.rows, estimator.setMaxIter(max_iterations))
        require_convergence("k-means", model.summary.numIter, max_iterations)
        assigned = model.transform(
            points.withColumn("features", array_to_vector("vector"))
        )
        clustered = materialize(
            assigned.selectExpr("id", "vector", "prediction + 1 AS grp")
        )
    centroids = F.broadcast(sum_vectors(clustered, "grp"))
    similarity = F.coalesce(dense_cosine("vector", "total"), F.lit(0.0))
    return clustered.join(centroids, "grp").select(
        "id", "grp", similarity.alias("closeness")
    )


class Cells:
    """Voronoi cells for ``count`` vectors, with centroids fitted on a sample.

    ``target_cells`` is clamped to ``2..MAX_CELLS``. Each vector is assigned to the cell with the
    nearest centroid. The methods return expressions over the ``vector`` column.
    """

    def __init__(
        self, vectors: DataFrame, count: int, target_cells: int, seed: int = 42
    ) -> None:
        k = min(max(2, target_cells), MAX_CELLS)
        sample_size = k * TRAINING_ROWS_PER_CELL
        sample = normalize_vectors(
            vectors.filter(uniform("id", seed) < sample_size / count)
        )
        model = _fit_kmeans(
            sample, sample_size, KMeans(k=k, seed=seed, maxIter=8, initMode="random")
        )
        centroids = np.array(model.clusterCenters())
        norms = np.linalg.norm(centroids, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        self._centres = vectors.sparkSession.sparkContext.broadcast(centroids / norms)

    def nearest(self, count: int = MAX_CELLS) -> Column:
        """Return the ``count`` nearest cells, ordered by ascending centroid distance."""
        broadcast_centroids = self._centres

        @F.arrow_udf("array<int>")
        def nearest(vectors: pa.Array) -> pa.Array:
            matrix = to_unit_matrix(vectors)
            centroids = broadcast_centroids.value
            k, ranked = min(count, len(centroids)), []
            for band in iter_row_bands(len(matrix), len(centroids)):
                neg_cosines = -matrix[band] @ centroids.T
                top_k = np.argpartition(neg_cosines, k - 1, axis=1)[:, :k]
                order = np.take_along_axis(neg_cosines, top_k, axis=1).argsort(axis=1)
                ranked.append(np.take_along_axis(top_k, order, axis=1).astype(np.int32))
            return to_list_array(np.concatenate(ranked))

        return nearest("vector")

    def within(self, max_distance: Column | float) -> Column:
        """Return the assigned cell, then those whose boundary with it is near the vector.

        A boundary is near if it is at most ``max_distance`` away.
        """
        broadcast_centroids = self._centres

        @F.arrow_udf("array<int>")
        def within(vectors: pa.Array, distances: pa.Array) -> pa.Array:
            matrix = to_unit_matrix(vectors)
            centroids = broadcast_centroids.value
            chunks = []
            for band in iter_row_bands(len(matrix), len(centroids)):
                cosines = matrix[band] @ centroids.T
                assigned = cosines.argmax(axis=1)
                centroid_dists = np.sqrt(
                    np.maximum(2 - 2 * centroids[assigned] @ centroids.T, 0)
                )
                margins = cosines.max(axis=1, keepdims=True) - cosines
                radii = distances.to_numpy()[band, None]
                rows, cells = np.nonzero(
                    margins <= radii * centroid_dists + SCORE_TOLERANCE
                )
                cells = cells[np.lexsort((cells != assigned[rows], rows))].astype(
                    np.int32
                )
                offsets = np.searchsorted(rows, np.arange(len(assigned) + 1)).astype(
                    np.int32
                )
                chunks.append(pa.ListArray.from_arrays(offsets, cells))
            return pa.concat_arrays(chunks)

        return within("vector", F.lit(max_distance).cast("double"))


def _fit_kmeans(points: DataFrame, num_rows: int, estimator: KMeans) -> KMeansModel:
    # Initial centroids are sampled by row position, so the row order must be deterministic.
    num_partitions = clamp_task_count(points, num_rows / TASK_ROWS.default)
    ordered = points.repartition(num_partitions, "id").sortWithinPartitions("id")
    return estimator.fit(ordered.select(array_to_vector("vector").alias("features")))
