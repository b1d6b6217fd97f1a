"""Streaming carbon emission totals. They are additive, so each batch is aggregated independently, without state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.functions import clock
from kerbside.functions.numeric import total
from kerbside.operators.carbon import GRAMS_PER_TREE, compute_ride_emissions
from kerbside.operators.frames import named
from kerbside.streaming.runtime import SinkConfig, StreamJob, start_foreach_batch_sink
from kerbside.streaming.tables import MergeOnReadTable


def _sum_emission_totals(parts: DataFrame) -> DataFrame:
    sums = named(completions=F.sum("completions"), total_grams=total("total_grams"))
    return parts.groupBy("hour_start", "powertrain").agg(*sums)


def _compute_hourly_totals(events: DataFrame, drivers: DataFrame | None) -> DataFrame:
    hour = clock.period_start("timestamp", clock.HOUR)
    ride_cols = named(
        hour_start=hour, completions=lit(1), total_grams=col("total_emissions")
    )
    return _sum_emission_totals(
        compute_ride_emissions(events, drivers).select("powertrain", *ride_cols)
    )


def start_emission_totals(
    events: DataFrame,
    load_drivers: Callable[[], DataFrame | None],
    sink_config: SinkConfig,
) -> StreamJob:
    """Maintain ``emissions``: completed rides, grams emitted and trees needed to offset them, by hour and powertrain.

    ``load_drivers`` is called for every batch, so a vehicle change applies to the rides that arrive after it.
    """
    rides = events.select("event_type", "timestamp", "driver_id", "distance_km")
    schema = _compute_hourly_totals(rides, None).schema
    table = MergeOnReadTable(
        events.sparkSession, sink_config.path("emissions"), schema, _sum_emission_totals
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(_compute_hourly_totals(batch, load_drivers()), batch_id)

    def read_emissions() -> DataFrame:
        return table.read().withColumn("trees", col("total_grams") / GRAMS_PER_TREE)

    return start_foreach_batch_sink(
        rides, sink_config, "emissions", write_batch, read_emissions
    )
