"""Batched k-means over multiple values of k and multiple random starts.

Choosing k from 2 to 9 with ten starts each takes 80 fits. Run sequentially, as in MLlib, each fit scans the data
dozens of times. Here all fits share each scan, during both initialization and Lloyd iterations, and a scan returns
only a few sums per cluster. Every start runs to convergence on the full dataset before the starts are compared.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, struct, xxhash64

from kerbside.ml.vectors import FEATURES_COL, as_matrix
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of k-means|| sampling passes after the first point, and candidates sampled per requested centre in each pass.
SEEDING_PASSES, OVERSAMPLING = 2, 6
MAX_ITERATIONS = 300
# A run has converged when moving the centres to their means would reduce the inertia by less than this fraction.
TOLERANCE = 1e-5
# Squared distance between identical points and their mean that can result from floating-point error alone.
_COST_EPSILON = 1e-18
# Step multiplier for a centre that keeps moving in the same direction. Values below 2 still reduce the inertia.
_OVERRELAXATION_FACTOR = 1.9


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with each cluster's size, mean and cost (sum of squared distances to the centre)."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> "Clustering":
        """Build a clustering from :func:`_assign_clusters` totals. An empty cluster uses its centre as its mean."""
        sizes = totals[:, :1]
        costs = totals[:, 1]
        coordinate_sums = totals[:, 2:]
        means = np.where(sizes > 0, coordinate_sums / np.maximum(sizes, 1), centres)
        return cls(centres, sizes.ravel(), means, costs)

    @property
    def inertia(self) -> float:
        return float(self.costs.sum())

    def is_exact(self) -> bool:
        """Return whether every point equals its centre, which is only possible with at most k distinct points."""
        return self.inertia <= _COST_EPSILON * self.sizes.sum()

    def possible_savings(self) -> np.ndarray:
        """Return each cluster's cost reduction from moving its centre to its mean."""
        return self.sizes * ((self.means - self.centres) ** 2).sum(axis=1)

    def has_converged(self) -> bool:
        return self.is_exact() or (
            self.sizes.all()
            and self.possible_savings().sum() <= TOLERANCE * self.inertia
        )

    def next_centres(
        self, farthest_point: np.ndarray, previous_centres: np.ndarray
    ) -> np.ndarray:
        """Return the cluster means as the next centres, over-relaxing those that keep moving in the same direction.

        The first empty cluster is reinitialized at ``farthest_point``, the point farthest from its assigned centre.
        """
        shifts = self.means - self.centres
        is_same_direction = (shifts * (self.centres - previous_centres)).sum(
            axis=1, keepdims=True
        ) > 0
        centres = np.where(
            is_same_direction,
            self.centres + _OVERRELAXATION_FACTOR * shifts,
            self.means,
        )
        centres[np.flatnonzero(self.sizes == 0)[:1]] = farthest_point
        return centres

    def ordered_by(self, dimension: int) -> "Clustering":
        """Return the non-empty clusters sorted by ascending mean in ``dimension``. Other dimensions break ties."""
        order = sorted(
            np.flatnonzero(self.sizes),
            key=lambda c: (self.means[c, dimension], *self.means[c]),
        )
        return Clustering(
            self.centres[order], self.sizes[order], self.means[order], self.costs[order]
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per centre. Uses differences so that equal points get bit-identical results."""
    return np.stack([_squared_norms(points - centre) for centre in centres])


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, ...]:
    """Return per-cluster weighted sums of (1, squared distance, coordinates), and each point's squared distance."""
    labels = ((centres**2).sum(axis=1) - points @ (2 * centres.T)).argmin(axis=1)
    offsets = centres.take(labels, axis=0)
    costs = _squared_norms(np.subtract(offsets, points, out=offsets))
    membership = (labels == np.arange(len(centres))[:, None]) * weights
    return (
        np.column_stack(
            [membership.sum(axis=1), membership @ costs, membership @ points]
        ),
        costs,
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd iterations on the weighted points."""

    def sample_points(count: int, sampling_weights: np.ndarray) -> np.ndarray:
        return points[
            rng.choice(
                len(points),
                size=count,
                p=(
                    sampling_weights / sampling_weights.sum()
                    if sampling_weights.any()
                    else None
                ),
            )
        ]

    centres = sample_points(1, weights)
    min_distances = _squared_distances(points, centres)[0]
    for _ in range(k - 1):
        candidates = sample_points(2 + int(np.log(k)), weights * min_distances)
        candidate_distances = np.minimum(
            min_distances, _squared_distances(points, candidates)
        )
        best_idx = (candidate_distances @ weights).argmin()
        centres = np.vstack([centres, candidates[best_idx]])
        min_distances = candidate_distances[best_idx]
    for _ in range(MAX_ITERATIONS):
        totals, costs = _assign_clusters(points, centres, weights)
        clustering = Clustering.from_totals(centres, totals)
        if clustering.has_converged():
            break
        centres = clustering.next_centres(points[costs.argmax()], centres)
    return centres


def _splitmix64(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Derive random bits from each point's hash (SplitMix64), so sampling ignores row order and partitioning."""
    bits = hashes.view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> shift) * np.uint64(factor)
    return bits ^ bits >> 31


def _sample_candidate_centres(
    points: DataFrame, row_hash: Column, candidates: list[list], num_buckets: int
) -> list[list]:
    """Add up to ``num_buckets`` points to each start's ``candidates``, weighted by squared distance to the nearest one.

    Each point is hashed into a bucket (``race``) and given a sampling key (``time``): an exponential variate divided
    by its weight. The point with the smallest key in each bucket is selected.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch[FEATURES_COL])
            for start, centres in enumerate(candidates):
                weights = (
                    _assign_clusters(matrix, np.array(centres))[1]
                    if centres
                    else np.ones(len(matrix))
                )
                eligible_idx = np.flatnonzero(weights)
                bits = _splitmix64(batch["luck"].to_numpy()[eligible_idx], start)
                sampling_keys = (
                    -np.log(((bits >> 32) + 0.5) / 2**32) / weights[eligible_idx]
                )
                order = np.argsort(sampling_keys)
                buckets, first_idx = np.unique(
                    (bits[order] % num_buckets).astype(np.int64), return_index=True
                )
                selected_idx = order[first_idx]
                columns = (
                    np.full(len(buckets), start),
                    buckets,
                    sampling_keys[selected_idx],
                    batch[FEATURES_COL].take(eligible_idx[selected_idx]),
                )
                yield pa.record_batch(
                    list(columns), ["start", "race", "time", FEATURES_COL]
                )

    hashed_df = points.select(row_hash.alias("luck"), FEATURES_COL)
    batch_samples_df = hashed_df.mapInArrow(
        sample_partition,
        f"start long, race long, time double, {FEATURES_COL} array<double>",
    )
    sampled_rows = sorted(
        batch_samples_df.groupBy("start", "race")
        .agg(F.min(struct("time", FEATURES_COL))[FEATURES_COL])
        .collect()
    )
    return [
        centres + [point for row_start, _, point in sampled_rows if row_start == start]
        for start, centres in enumerate(candidates)
    ]


def init_centres(
    points: DataFrame, key_col: str, k_values: Sequence[int], starts: int, seed: int
) -> list[np.ndarray]:
    """Return initial centres for every k and start, using k-means|| (Bahmani et al., 2012) over all points."""
    candidates = [[] for _ in range(starts)]
    for pass_idx, sample_size in enumerate(
        [1] + [OVERSAMPLING * max(k_values)] * SEEDING_PASSES
    ):
        candidates = _sample_candidate_centres(
            points, xxhash64(key_col, lit(seed), lit(pass_idx)), candidates, sample_size
        )
        if not any(candidates):
            return []
    clusterings = [
        clustering.ordered_by(0)
        for clustering, _ in _run_lloyd_iteration(
            points, list(map(np.array, candidates))
        )
    ]
    return [
        _kmeans_plus_plus(
            clustering.means,
            clustering.sizes,
            k,
            np.random.default_rng([seed, start, k]),
        )
        for k in k_values
        for start, clustering in enumerate(clusterings)
    ]


def _run_lloyd_iteration(
    points: DataFrame, models: list[np.ndarray]
) -> list[tuple[Clustering, np.ndarray]]:
    """Assign points for all models in one scan. Return each clustering and the point farthest from its centre."""
    broadcast_models = points.sparkSession.sparkContext.broadcast(models)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        farthest = defaultdict(list)
        for batch in filter(len, batches):
            matrix = as_matrix(batch[FEATURES_COL])
            for model_id, centres in enumerate(broadcast_models.value):
                sums, costs = _assign_clusters(matrix, centres)
                totals[model_id] += sums
                farthest[model_id] = max(
                    farthest[model_id], [costs.max(), *matrix[costs.argmax()]]
                )
        rows = [
            {
                "model": model_id,
                "cluster": cluster,
                "totals": sums,
                "worst": farthest[model_id],
            }
            for model_id, model_totals in totals.items()
            for cluster, sums in enumerate(model_totals)
        ]
        yield from pa.Table.from_pylist(rows).to_batches()

    sum_exprs = ", ".join(
        f"sum(totals[{index}])" for index in range(models[0].shape[1] + 2)
    )
    cluster_stats_df = (
        points.select(FEATURES_COL)
        .mapInArrow(
            aggregate_partition,
            "model long, cluster long, totals array<double>, worst array<double>",
        )
        .groupBy("model", "cluster")
        .agg(expr(f"array({sum_exprs})"), F.max("worst"))
    )
    totals, farthest_points = defaultdict(list), {}
    for model_id, _, cluster_totals, cost_and_point in sorted(
        cluster_stats_df.collect()
    ):
        totals[model_id].append(cluster_totals)
        farthest_points[model_id] = np.array(cost_and_point[1:])
    broadcast_models.unpersist()
    return [
        (Clustering.from_totals(centres, np.array(totals[m])), farthest_points[m])
        for m, centres in enumerate(models)
    ]


def run_until_convergence(
    points: DataFrame, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd iterations from each set of initial centres until convergence. All active runs share each scan."""
    results: dict[int, Clustering] = {}
    active_runs = dict(enumerate(starts))
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            break
        updates = zip(
            active_runs, _run_lloyd_iteration(points, list(active_runs.values()))
        )
        active_runs = {}
        for run_id, (clustering, farthest_point) in updates:
            if not clustering.has_converged():
                active_runs[run_id] = clustering.next_centres(
                    farthest_point, results.get(run_id, clustering).centres
                )
            results[run_id] = clustering
    return list(results.values())


def fit_kmeans(
    points: DataFrame,
    key_col: str,
    k_values: Sequence[int],
    starts: int = 10,
    seed: int = 42,
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering of ``starts`` runs for each k, or an empty dict if ``points`` is empty.

    ``points`` needs a unique ``key_col`` and ``features``, and should be materialized. A cluster stays empty only if
    there are fewer than k distinct points.
    """
    clusterings_by_k = defaultdict(list)
    for clustering in run_until_convergence(
        points, init_centres(points, key_col, k_values, starts, seed)
    ):
        clusterings_by_k[len(clustering.centres)].append(clustering)
    return {
        k: min(clusterings, key=lambda clustering: clustering.inertia)
        for k, clusterings in clusterings_by_k.items()
    }


def compute_silhouette_scores(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[float]:
    """Compute each clustering's mean silhouette score in one scan, using squared Euclidean distance.

    Pairwise distances are not needed: the mean squared distance to a cluster's members equals the squared distance to
    their mean plus their variance.
    """
    models = [clustering.ordered_by(0) for clustering in clusterings]

    def sum_silhouettes(matrix: np.ndarray, model: Clustering) -> float:
        if len(model.sizes) < 2:
            return 0.0
        assigned_idx = _squared_distances(matrix, model.centres).argmin(
            axis=0
        ), np.arange(len(matrix))
        variances = np.maximum(model.costs - model.possible_savings(), 0) / model.sizes
        mean_distances = _squared_distances(matrix, model.means) + variances[:, None]
        cluster_sizes = model.sizes[assigned_idx[0]]
        intra_dist = (
            mean_distances[assigned_idx]
            * cluster_sizes
            / np.maximum(cluster_sizes - 1, 1)
        )
        mean_distances[assigned_idx] = np.inf
        inter_dist = mean_distances.min(axis=0)
        return float(
            ((inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist))[
                cluster_sizes > 1
            ].sum()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums = [
                sum_silhouettes(as_matrix(batch[FEATURES_COL]), model)
                for model in models
            ]
            yield pa.record_batch({"model": range(len(models)), "total": sums})

    if not models:
        return []
    partial_sums_df = points.select(FEATURES_COL).mapInArrow(
        aggregate_partition, "model long, total double"
    )
    totals = dict(partial_sums_df.groupBy("model").sum("total").collect())
    return [
        float(totals[index] / model.sizes.sum()) for index, model in enumerate(models)
    ]


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the ``cluster`` nearest to ``features`` and the Euclidean ``distance`` to its centre."""

    def find_nearest(vectors: pa.Array) -> pa.Array:
        distances = _squared_distances(as_matrix(vectors), centres)
        fields = [
            distances.argmin(axis=0).astype(np.int32),
            np.sqrt(distances.min(axis=0)),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return arrow_udf(find_nearest, "cluster int, distance double")(FEATURES_COL)
