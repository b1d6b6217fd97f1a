"""Rider segmentation with k-means.

``profiles`` is the output of :func:`riders.merge_profiles` and should preferably be materialized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    format_string,
    inline,
    lit,
    sqrt,
)

from kerbside.functions.numeric import lookup
from kerbside.ml import store
from kerbside.ml.encoding import Codebook, Scaler
from kerbside.ml.kmeans import (
    Clustering,
    fit_kmeans,
    nearest_centre,
    compute_silhouette_scores,
)
from kerbside.ml.vectors import FEATURES_COL, assemble_vector
from kerbside.operators.frames import named
from kerbside.operators.riders import fill_missing
from kerbside.scratch import materialize
from kerbside.session import run_concurrently

USER_FEATURES = (
    "total_rides",
    "avg_distance_km",
    "max_distance_km",
    "avg_pickup_latitude",
    "avg_pickup_longitude",
    "avg_dropoff_latitude",
    "avg_dropoff_longitude",
    "most_common_hour",
    "most_common_day_of_week",
    "weekend_ride_ratio",
    "to_event_ratio",
    "from_event_ratio",
    "most_common_event",
    "distance_variance",
    "hour_variance",
    "age",
    "gender",
    "signup_year",
)
CATEGORICAL_COLUMNS = ("most_common_event", "gender")

# Cluster names, ordered from least to most active.
SEGMENT_NAMES = (
    "Occasional Riders",
    "Regular Commuters",
    "Long-distance Travelers",
    "Business Travelers",
)
CLUSTER_COUNTS = range(2, 10)

_MODEL_FOLDER = "segment_model"
_SCORE_SCHEMA = pa.schema(
    {
        "k": "int32",
        "inertia": "double",
        "silhouette": "double",
        "score": "double",
        "is_best": "bool",
    }
)


def _encode_profiles(profiles: DataFrame, codebooks: dict[str, Codebook]) -> DataFrame:
    for column, codebook in codebooks.items():
        profiles = codebook.encode(profiles, column, column)
    return fill_missing(profiles.select("user_id", *USER_FEATURES))


@dataclass(frozen=True)
class FeatureSpace:
    """Feature pipeline that encodes categorical columns, fills missing values with -1 and standardizes each feature."""

    codebooks: dict[str, Codebook]
    scaler: Scaler

    @classmethod
    def fit(cls, profiles: DataFrame) -> "FeatureSpace":
        fitted_codebooks = run_concurrently(
            profiles.sparkSession,
            *[partial(Codebook.fit, profiles, name) for name in CATEGORICAL_COLUMNS],
        )
        codebooks = dict(zip(CATEGORICAL_COLUMNS, fitted_codebooks))
        return cls(
            codebooks, Scaler.fit(_encode_profiles(profiles, codebooks), USER_FEATURES)
        )

    def points(self, profiles: DataFrame) -> DataFrame:
        """Return ``user_id``, the encoded but unscaled ``USER_FEATURES``, and the scaled ``features`` vector."""
        return _encode_profiles(profiles, self.codebooks).withColumn(
            FEATURES_COL, assemble_vector(map(self.scaler.scaled, USER_FEATURES))
        )


def unpivot_features(points: DataFrame) -> DataFrame:
    """Return one row per user and feature, with its ``raw_value`` and ``scaled_value``."""
    raw_vector = assemble_vector(map(col, USER_FEATURES))
    entries = arrays_zip(
        *named(
            feature=lit(list(USER_FEATURES)),
            raw_value=raw_vector,
            scaled_value=col(FEATURES_COL),
        )
    )
    return points.select("user_id", inline(entries))


@dataclass(frozen=True)
class SegmentModel:
    """Fitted feature pipeline and cluster centres. Clusters are numbered from 0 by ascending mean ``total_rides``."""

    space: FeatureSpace
    centres: np.ndarray

    @classmethod
    def of(
        cls, feature_space: FeatureSpace, clustering: Clustering | None
    ) -> "SegmentModel":
        if clustering is None:
            return cls(feature_space, np.zeros((1, len(USER_FEATURES))))
        return cls(
            feature_space,
            clustering.ordered_by(USER_FEATURES.index("total_rides")).centres,
        )

    @classmethod
    def fit(
        cls, profiles: DataFrame, k: int = len(SEGMENT_NAMES), seed: int = 42
    ) -> "SegmentModel":
        feature_space = FeatureSpace.fit(profiles)
        points = materialize(
            feature_space.points(profiles).select("user_id", FEATURES_COL)
        )
        return cls.of(
            feature_space, fit_kmeans(points, "user_id", [k], seed=seed).get(k)
        )

    @classmethod
    def find(cls, spark: SparkSession, model_dir: str | None) -> "SegmentModel | None":
        """Load the model from ``model_dir``, or return ``None`` if there is no saved model."""
        parameters = model_dir and store.load_parameters(
            spark, f"{model_dir}/{_MODEL_FOLDER}"
        )
        if not parameters:
            return None
        codebooks = {
            name: Codebook.load(spark, f"{model_dir}/{_MODEL_FOLDER}/{name}_levels")
            for name in CATEGORICAL_COLUMNS
        }
        return cls(
            FeatureSpace(codebooks, Scaler(parameters["moments"])),
            np.array(parameters["centres"]),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        parameters = {
            "moments": self.space.scaler.moments,
            "centres": self.centres.tolist(),
        }
        levels = {
            f"{name}_levels": codebook.levels
            for name, codebook in self.space.codebooks.items()
        }
        store.save_model(spark, f"{model_dir}/{_MODEL_FOLDER}", parameters, **levels)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Return each user's unscaled features, nearest ``cluster``, and two distances in the scaled feature space.

        ``distance`` is measured to the cluster centre, and ``distance_to_mean`` to the mean of the training data.
        """
        l2_norm = sqrt(aggregate(FEATURES_COL, lit(0.0), lambda acc, x: acc + x * x))
        assignments_df = self.space.points(profiles).withColumn(
            "nearest", nearest_centre(self.centres)
        )
        return assignments_df.select(
            "user_id", *USER_FEATURES, "nearest.*", l2_norm.alias("distance_to_mean")
        )


class ModelSelection(NamedTuple):
    """The selected number of clusters, its model, and the scores of all candidates."""

    k: int
    model: SegmentModel
    scores: DataFrame


def score_cluster_counts(
    inertias: Sequence[float], mean_silhouettes: Sequence[float]
) -> np.ndarray:
    """Score each k as the average of its silhouette and its inertia drop from the previous k, both scaled to [0, 1]."""
    if not inertias:
        return np.zeros(0)
    shifted_silhouettes = np.array(mean_silhouettes) - min(mean_silhouettes)
    inertia_drops = np.abs(np.diff(inertias, prepend=inertias[0]))
    return sum(
        0.5 * metric / (metric.max() + 1e-10)
        for metric in (shifted_silhouettes, inertia_drops)
    )


def select_model(
    profiles: DataFrame,
    k_values: Sequence[int] = CLUSTER_COUNTS,
    starts: int = 10,
    seed: int = 42,
) -> ModelSelection:
    """Select the best-scoring k among those below the number of distinct points. Ties go to the smallest k."""
    feature_space = FeatureSpace.fit(profiles)
    points = materialize(feature_space.points(profiles).select("user_id", FEATURES_COL))
    clusterings = fit_kmeans(points, "user_id", k_values, starts, seed)
    candidates = [
        k for k, clustering in clusterings.items() if not clustering.is_exact()
    ]

    inertias = [clusterings[k].inertia for k in candidates]
    mean_silhouettes = compute_silhouette_scores(
        points, [clusterings[k] for k in candidates]
    )
    scores = score_cluster_counts(inertias, mean_silhouettes)
    best_k = candidates[scores.argmax()] if candidates else min(k_values)
    columns = [
        candidates,
        inertias,
        mean_silhouettes,
        scores,
        [k == best_k for k in candidates],
    ]
    scores_df = points.sparkSession.createDataFrame(
        pa.table(columns, schema=_SCORE_SCHEMA)
    )
    return ModelSelection(
        best_k, SegmentModel.of(feature_space, clusterings.get(best_k)), scores_df
    )


def load_or_fit(
    spark: SparkSession, model_dir: str, load_profiles: Callable[[], DataFrame]
) -> SegmentModel:
    """Load the model from ``model_dir``. If it is missing, first run model selection and save the result."""
    if (saved_model := SegmentModel.find(spark, model_dir)) is not None:
        return saved_model
    select_model(load_profiles()).model.save(spark, model_dir)
    return SegmentModel.find(spark, model_dir)


def compute_cluster_centroids(assignments_df: DataFrame) -> DataFrame:
    """Return one row per cluster and feature, with the cluster's ``user_count`` and unscaled ``centre``."""
    mean_exprs = [avg(name).alias(name) for name in USER_FEATURES]
    cluster_stats_df = assignments_df.groupBy("cluster").agg(
        count("*").alias("user_count"), *mean_exprs
    )
    centroids_df = cluster_stats_df.unpivot(
        ["cluster", "user_count"], list(USER_FEATURES), "feature", "centre"
    )
    return centroids_df.select("cluster", "feature", "user_count", "centre")


def assign_segment_names(
    assignments_df: DataFrame, names: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Add a ``segment`` column. Clusters without an entry in ``names`` default to ``Segment <number>``."""
    default_name = format_string("Segment %d", "cluster")
    return assignments_df.withColumn(
        "segment", coalesce(lookup("cluster", dict(enumerate(names))), default_name)
    )
