"""Rider feature vectors per ten-second window, and a current profile per rider. Events are not deduplicated."""

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    window,
)
from pyspark.sql.types import StructType

from kerbside.functions import clock
from kerbside.functions.numeric import fill_null, sample_variance
from kerbside.operators import riders
from kerbside.operators.frames import create_empty_df, named
from kerbside.operators.prepare import Period, filter_period
from kerbside.operators.riders import COORDINATE_COLUMNS, DEMOGRAPHIC_COLUMNS
from kerbside.operators.venues import relation_labeller
from kerbside.schemas import USER_STATIC
from kerbside.session import run_concurrently
from kerbside.sources import paths
from kerbside.sources.files import snapshot_parquet
from kerbside.streaming.runtime import (
    SinkConfig,
    TableDerivedCache,
    StreamJob,
    cached,
    start_foreach_batch_sink,
)
from kerbside.streaming.tables import BATCH_ID, MergeOnReadTable
from kerbside.streaming.windows import window_bounds

log = logging.getLogger(__name__)

VECTOR_SECONDS = 10
VECTOR_WINDOW = f"{VECTOR_SECONDS} seconds"

_KEY_COLUMNS = ("user_id", "window_start", "window_end")
_AVERAGED_COLUMNS = ("distance_km", *COORDINATE_COLUMNS)
VECTOR_INPUT_COLUMNS = ("user_id", "timestamp", *_AVERAGED_COLUMNS)
VECTOR_COLUMNS = (
    *_KEY_COLUMNS,
    "total_rides",
    "avg_distance_km",
    "max_distance_km",
    *[f"avg_{name}" for name in COORDINATE_COLUMNS],
    "distance_variance",
    "hour_variance",
    *DEMOGRAPHIC_COLUMNS,
)


def aggregate_window_vectors(
    events: DataFrame, window_duration: str = VECTOR_WINDOW
) -> DataFrame:
    """Compute the event count, means, maximum distance and variances per user and window.

    The result also has the intermediate columns that :func:`merge_vectors` needs to combine partial aggregates.
    """
    hour = clock.utc_hour("timestamp")
    aggregates = {
        "total_rides": count("*"),
        "min_distance_km": F.min("distance_km"),
        "max_distance_km": F.max("distance_km"),
        "distance_variance": sample_variance("distance_km"),
        "avg_hour": avg(hour),
        "hour_variance": sample_variance(hour),
        **{f"avg_{name}": avg(name) for name in _AVERAGED_COLUMNS},
        **{f"count_{name}": count(name) for name in _AVERAGED_COLUMNS},
    }
    vectors_df = events.groupBy("user_id", window("timestamp", window_duration)).agg(
        *named(**aggregates)
    )
    return vectors_df.select("user_id", *window_bounds(), *aggregates)


def _pooled_mean(mean_col: str, count_col: str) -> Column:
    return try_divide(F.sum(col(mean_col) * col(count_col)), F.sum(count_col))


def _pooled_variance(
    variance_col: str, mean_col: str, count_col: str, has_variance: Column
) -> Column:
    ss_within = F.sum(fill_null(variance_col, 0.0) * (col(count_col) - 1))
    ss_between = (
        F.sum(col(count_col) * col(mean_col) ** 2)
        - F.sum(count_col) * _pooled_mean(mean_col, count_col) ** 2
    )
    pooled = try_divide(
        ss_within + greatest(ss_between, lit(0.0)), F.sum(count_col) - 1
    )
    return when(has_variance, pooled).when(F.sum(count_col) > 1, 0.0)


def merge_vectors(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same user and window, as if all their events had arrived in one batch."""
    has_distance_variance = F.min("min_distance_km") < F.max("max_distance_km")
    has_hour_variance = (F.min("avg_hour") < F.max("avg_hour")) | (
        F.max("hour_variance") > 0
    )
    aggregates = {
        "total_rides": F.sum("total_rides"),
        "min_distance_km": F.min("min_distance_km"),
        "max_distance_km": F.max("max_distance_km"),
        "distance_variance": _pooled_variance(
            "distance_variance",
            "avg_distance_km",
            "count_distance_km",
            has_distance_variance,
        ),
        "avg_hour": _pooled_mean("avg_hour", "total_rides"),
        "hour_variance": _pooled_variance(
            "hour_variance", "avg_hour", "total_rides", has_hour_variance
        ),
        **{
            f"avg_{name}": _pooled_mean(f"avg_{name}", f"count_{name}")
            for name in _AVERAGED_COLUMNS
        },
        **{f"count_{name}": F.sum(f"count_{name}") for name in _AVERAGED_COLUMNS},
        **{name: max_by(name, BATCH_ID) for name in DEMOGRAPHIC_COLUMNS},
    }
    # Sort by time so that a query for a few days can skip most row groups of a large compacted part.
    return (
        parts.groupBy(*_KEY_COLUMNS)
        .agg(*named(**aggregates))
        .sortWithinPartitions("window_start")
    )


class UserVectors:
    """The mirrored ``user_vectors`` table: plain Parquet, partitioned by date, with one row per user and window.

    Late events update their window, and no streaming state is kept. Each batch writes its partial aggregates to
    ``user_vector_parts``, from which the affected date partitions are rebuilt, so replaying a batch is idempotent.
    ``load_users`` is called for every batch, so new users are picked up without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink_config: SinkConfig,
        events: StructType,
        load_users: Callable[[], DataFrame],
    ):
        demographic_fields = [
            USER_STATIC.toNullable()[name] for name in DEMOGRAPHIC_COLUMNS
        ]
        schema = StructType(
            [
                *aggregate_window_vectors(create_empty_df(spark, events)).schema,
                *demographic_fields,
            ]
        )
        self.spark = spark
        self.schema = StructType([schema[name] for name in VECTOR_COLUMNS])
        self.folders = [
            sink_config.path("user_vectors"),
            *sink_config.mirrors("user_vectors"),
        ]
        self.parts = MergeOnReadTable(
            spark, sink_config.path("user_vector_parts"), schema, merge_vectors
        )
        self.users = TableDerivedCache(load_users, riders.demographics_lookup)

    def write(self, events: DataFrame, batch_id: int) -> None:
        event_date = clock.utc_date("window_start")
        with cached(aggregate_window_vectors(events)) as changes_df:
            _, dates = run_concurrently(
                events.sparkSession,
                lambda: self.parts.write(
                    self.users.get().join(changes_df, sift=True), batch_id
                ),
                lambda: changes_df.agg(collect_set(event_date)).first()[0],
            )
        if not dates:
            return
        affected_df = filter_period(
            self.parts.read(), Period(min(dates), max(dates)), "window_start"
        ).filter(event_date.isin(dates))
        output_df = affected_df.select(
            *VECTOR_COLUMNS, event_date.alias("event_date")
        ).repartitionByRange("window_start", "user_id")

        def overwrite_partitions(path: str) -> None:
            output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                path, "overwrite", "event_date"
            )

        run_concurrently(
            events.sparkSession,
            *[partial(overwrite_partitions, path) for path in self.folders],
        )

    def read(self) -> DataFrame:
        if not paths.exists(self.spark, self.folders[0]):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folders[0])
            .select(*VECTOR_COLUMNS)
        )


def build_enriched_vectors(events: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute the ``VECTOR_COLUMNS`` from a static DataFrame or a watermarked stream of events."""
    return riders.with_demographics(aggregate_window_vectors(events), users_df).select(
        *VECTOR_COLUMNS
    )


def aggregate_vector_totals(vectors_df: DataFrame) -> DataFrame:
    """Return ``vector_rows``, ``total_rides`` and the demographics from the latest window for each user."""
    latest = max_by(struct(*DEMOGRAPHIC_COLUMNS), "window_start")
    aggregates = named(
        vector_rows=count("*"), total_rides=F.sum("total_rides"), latest=latest
    )
    return (
        vectors_df.groupBy("user_id")
        .agg(*aggregates)
        .select("user_id", "vector_rows", "total_rides", "latest.*")
    )


def write_consolidated_snapshot(
    profiles_df: DataFrame, sink_config: SinkConfig
) -> DataFrame:
    """Overwrite the plain Parquet snapshot ``consolidated``, log its profile coverage and return it."""
    snapshot_df = snapshot_parquet(profiles_df, sink_config.path("consolidated"))
    log.info(
        "%d profiles, %d of them without a known age",
        *riders.compute_profile_coverage(snapshot_df).first(),
    )
    return snapshot_df


def start_user_profiles(
    events: DataFrame,
    load_venues: Callable[[], DataFrame],
    load_users: Callable[[], DataFrame],
    sink_config: SinkConfig,
    snapshot_seconds: int = clock.MINUTE,
) -> StreamJob:
    """Start a stream that maintains one current row per rider in ``profiles``.

    Each batch writes partial aggregates, so no streaming state is kept. New venues apply only to subsequent rides,
    and demographics are joined at read time. A long-running stream calls :func:`write_consolidated_snapshot` after
    its first batch, and again after any batch that ends at least ``snapshot_seconds`` after the last snapshot.
    """
    spark, labeller, next_snapshot_at = (
        events.sparkSession,
        TableDerivedCache(load_venues, relation_labeller),
        time.monotonic(),
    )
    placeholder_cols = dict.fromkeys(("event_relation", "event_name"), lit(""))
    schema = riders.compute_user_partial_aggregates(
        create_empty_df(spark, events.schema).withColumns(placeholder_cols)
    ).schema
    aggregates_table = MergeOnReadTable(
        spark, sink_config.path("profile_parts"), schema, riders.merge_tallies
    )

    def read_profiles() -> DataFrame:
        return riders.with_demographics(
            riders.build_features_from_aggregates(aggregates_table.read()), load_users()
        )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal next_snapshot_at
        aggregates_table.write(
            riders.compute_user_partial_aggregates(batch_df.transform(labeller.get())),
            batch_id,
        )
        if sink_config.every and time.monotonic() >= next_snapshot_at:
            write_consolidated_snapshot(read_profiles(), sink_config)
            next_snapshot_at = time.monotonic() + snapshot_seconds

    return start_foreach_batch_sink(
        events.select(*VECTOR_INPUT_COLUMNS),
        sink_config,
        "profiles",
        upsert,
        read_profiles,
    )
