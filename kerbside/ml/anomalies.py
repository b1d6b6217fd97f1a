"""Anomaly detection and feature attribution for completed rides."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count_if,
    inline,
    lit,
    row_number,
    struct,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.numeric import number, fill_null
from kerbside.functions.rides import is_event_type
from kerbside.ml import store
from kerbside.ml.encoding import Codebook
from kerbside.ml.forest import Forest, fit_forest
from kerbside.ml.shapley import Explainer
from kerbside.ml.vectors import FEATURES_COL, assemble_vector
from kerbside.operators.frames import named, union_batches
from kerbside.operators.prepare import (
    clean_values,
    deduplicate_events,
    filter_event_types,
    with_time_parts,
)
from kerbside.operators.quantiles import compute_exact_quantiles
from kerbside.scratch import materialize
from kerbside.session import get_shuffle_partitions

RIDE_FEATURES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "traffic_code",
    "distance_km",
    "estimated_duration_minutes",
    "actual_duration_minutes",
    "estimated_delay_minutes",
    "driver_speed_kmh",
    "month",
    "day",
    "hour",
    "day_of_week",
)
# Sentinel for missing features. It is far from any real value, so incomplete rides tend to be flagged.
MISSING_VALUE = -100
# Fraction of training rides that a newly fitted model flags as outliers.
CONTAMINATION = 0.01

_MODEL_FOLDER = "outlier_model"
_DERIVED_FEATURES = ("traffic_code", "month", "day", "hour", "day_of_week")
_INPUT_COLUMNS = (
    "timestamp",
    "traffic_level",
    *[name for name in RIDE_FEATURES if name not in _DERIVED_FEATURES],
)
_DISPLAY_COLUMNS = (
    "ride_id",
    "user_id",
    "distance_km",
    "actual_duration_minutes",
    "total_fare",
)
# Event columns retained alongside the outlier flag for manual review.
EVENT_SUMMARY_COLUMNS = ("event_id", "event_type", "timestamp", *_DISPLAY_COLUMNS)


def _deduplicate_completions(events: DataFrame, *extra_cols: str) -> DataFrame:
    return deduplicate_events(
        filter_event_types(events, steps.COMPLETED),
        *dict.fromkeys(extra_cols + _INPUT_COLUMNS),
    )


def _with_derived_features(
    completions: DataFrame, traffic_codebook: Codebook
) -> DataFrame:
    time_parts_df = with_time_parts(completions).withColumn(
        "day_of_week", clock.weekday("timestamp")
    )
    return traffic_codebook.encode(time_parts_df, "traffic_level", "traffic_code")


def _with_feature_vector(
    completions: DataFrame, traffic_codebook: Codebook
) -> DataFrame:
    vector = assemble_vector(
        fill_null(number(name), MISSING_VALUE) for name in RIDE_FEATURES
    )
    return _with_derived_features(completions, traffic_codebook).select(
        *completions.columns, vector.alias(FEATURES_COL)
    )


def build_ride_features(events: DataFrame) -> DataFrame:
    """Return unscaled, null-filled ``RIDE_FEATURES`` for each deduplicated completion. Weekday 0 is Monday."""
    traffic_codebook = Codebook.fit(
        filter_event_types(events, steps.COMPLETED), "traffic_level"
    )
    features_df = _with_derived_features(
        _deduplicate_completions(events), traffic_codebook
    )
    return clean_values(
        features_df.select("event_id", *RIDE_FEATURES), RIDE_FEATURES, MISSING_VALUE
    )


@dataclass(frozen=True)
class OutlierModel:
    """Traffic encoding, isolation forest, and the anomaly score threshold above which a ride is flagged."""

    traffic: Codebook
    forest: Forest
    threshold: float = 1.0

    @classmethod
    def fit(
        cls, events: DataFrame, contamination: float = CONTAMINATION, seed: int = 42
    ) -> tuple["OutlierModel", DataFrame]:
        """Fit on deduplicated completions and return the model and the scored completions.

        The threshold is chosen so that a ``contamination`` fraction of them is flagged.
        """
        completions = materialize(_deduplicate_completions(events, *_DISPLAY_COLUMNS))
        traffic_codebook = Codebook.fit(completions, "traffic_level")
        model = cls(
            traffic_codebook,
            fit_forest(
                _with_feature_vector(completions, traffic_codebook),
                "event_id",
                seed=seed,
            ),
        )
        anomaly_df = materialize(model._measure(completions))
        (threshold,) = compute_exact_quantiles(
            anomaly_df, {"anomaly": col("anomaly")}, [1 - contamination]
        )["anomaly"]
        if threshold is not None:
            model = replace(model, threshold=threshold)
        return model, anomaly_df.withColumns(model._verdict())

    @classmethod
    def find(cls, spark: SparkSession, model_dir: str | None) -> "OutlierModel | None":
        """Load the model from ``model_dir``, or return ``None`` if there is no saved model."""
        parameters = model_dir and store.load_parameters(
            spark, f"{model_dir}/{_MODEL_FOLDER}"
        )
        if not parameters:
            return None
        traffic_codebook = Codebook.load(
            spark, f"{model_dir}/{_MODEL_FOLDER}/traffic_levels"
        )
        return cls(
            traffic_codebook,
            Forest.from_lists(parameters["forest"]),
            parameters["threshold"],
        )

    @classmethod
    def load_or_fit(
        cls, spark: SparkSession, model_dir: str, load_events: Callable[[], DataFrame]
    ) -> "OutlierModel":
        """Load the model from ``model_dir``. Only if it is missing, call ``load_events`` to fit and save one."""
        if model := cls.find(spark, model_dir):
            return model
        cls.fit(load_events())[0].save(spark, model_dir)
        return cls.find(spark, model_dir)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        parameters = {"forest": self.forest.to_lists(), "threshold": self.threshold}
        store.save_model(
            spark,
            f"{model_dir}/{_MODEL_FOLDER}",
            parameters,
            traffic_levels=self.traffic.levels,
        )

    def _measure(self, completions: DataFrame) -> DataFrame:
        path_length_df = _with_feature_vector(completions, self.traffic).withColumn(
            "path_length", self.forest.path_length()
        )
        return path_length_df.withColumn(
            "anomaly", self.forest.anomaly(col("path_length"))
        )

    def _verdict(self) -> dict[str, Column]:
        margin = self.threshold - col("anomaly")
        return {"outlier_score": margin, "is_outlier": margin < 0}

    def score(self, completions: DataFrame) -> DataFrame:
        """Add ``features``, ``path_length``, ``anomaly``, ``outlier_score`` and ``is_outlier``. Supports streaming."""
        return self._measure(completions).withColumns(self._verdict())

    def score_completions(self, events: DataFrame) -> DataFrame:
        """Deduplicate and score completions. The schema matches the DataFrame returned by :meth:`fit`."""
        return self.score(_deduplicate_completions(events, *_DISPLAY_COLUMNS))

    def score_events(self, events: DataFrame) -> DataFrame:
        """Return all events with ``outlier_score`` and ``is_outlier``. The score is null for non-completion events."""
        other_events = events.filter(~is_event_type(steps.COMPLETED)).withColumn(
            "is_outlier", lit(False)
        )
        scored_df = union_batches(
            self.score(filter_event_types(events, steps.COMPLETED)), other_events
        )
        return scored_df.select(*EVENT_SUMMARY_COLUMNS, "outlier_score", "is_outlier")

    def explain(self, scored_df: DataFrame) -> DataFrame:
        """Return SHAP contributions, one row per outlier event and feature.

        An event's contributions plus ``base_value`` sum to its ``path_length``.
        """
        explainer = Explainer(self.forest)
        # Repartition to avoid skew: outliers are rare but expensive to explain, and may share a few partitions.
        outliers_df = scored_df.filter("is_outlier").repartition(
            get_shuffle_partitions(scored_df.sparkSession), "event_id"
        )
        feature_contributions = arrays_zip(
            *named(
                feature=lit(list(RIDE_FEATURES)),
                feature_value=col(FEATURES_COL),
                contribution=col("terms"),
            )
        )
        return (
            outliers_df.withColumn("terms", explainer.contributions())
            .select("event_id", "ride_id", "path_length", inline(feature_contributions))
            .withColumn("base_value", lit(explainer.base_value))
            .select(
                "event_id",
                "feature",
                "ride_id",
                "feature_value",
                "contribution",
                "base_value",
                "path_length",
            )
        )


def feature_value(name: str) -> Column:
    """Extract one of the ``RIDE_FEATURES`` from the feature vector of a scored row."""
    return col(FEATURES_COL)[RIDE_FEATURES.index(name)]


def get_top_outliers(scored_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most anomalous outliers with their original values, ranked from 1."""
    sort_cols = ["outlier_score", "ride_id", "event_id"]
    top_outliers_df = scored_df.filter("is_outlier").orderBy(*sort_cols).limit(count)
    rank = row_number().over(Window.orderBy(*sort_cols))
    return top_outliers_df.select(
        "event_id", rank.alias("outlier_rank"), *_DISPLAY_COLUMNS, "outlier_score"
    )


def summarize_outlier_causes(contributions_df: DataFrame) -> DataFrame:
    """Aggregate :meth:`OutlierModel.explain` output by each event's top cause, its lowest-contribution ``feature``.

    Returns the number of ``events``, how many are missing that feature (``without_value``), and the mean contribution.
    """
    top_cause = F.min(struct("contribution", "feature", "feature_value")).alias("cause")
    causes_df = contributions_df.groupBy("event_id").agg(top_cause).select("cause.*")
    return causes_df.groupBy("feature").agg(
        F.count("*").alias("events"),
        count_if(col("feature_value") == MISSING_VALUE).alias("without_value"),
        avg("contribution").alias("avg_contribution"),
    )
