"""Measure how many events a lateness threshold would drop, using the arrival times in an archived topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from kerbside.functions import clock
from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup
from kerbside.operators.ordering import with_preceding_max
from kerbside.scratch import materialize
from kerbside.streaming.windows import LATENESS_SECONDS

BATCH_SECONDS = 10


def get_max_timestamp_per_batch(events: DataFrame) -> DataFrame:
    return events.groupBy("batch").agg(F.max("timestamp").alias("newest"))


def with_lag(events: DataFrame, max_times: DataFrame) -> DataFrame:
    """Add ``lag_seconds``, how far ``timestamp`` lags the max event time of prior batches. A null batch sorts first."""
    day = fill_null(clock.period_index("batch", clock.DAY), -(2**62))
    prior_max_df = with_preceding_max(
        max_times, "reached", col("newest"), order=["batch"], slice_by=day
    )
    lag = greatest(clock.seconds_between("timestamp", "reached"), lit(0.0))
    return (
        Lookup.computed(prior_max_df.drop("newest"), ["batch"])
        .join(events)
        .withColumn("lag_seconds", lag)
    )


def compute_arrival_lags(
    arrivals: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return each message's ``enqueued_at`` and lag, batching arrivals into intervals of ``batch_seconds``."""
    batch = clock.period_start("enqueued_at", batch_seconds).alias("batch")
    batched = materialize(arrivals.select("enqueued_at", "timestamp", batch))
    return with_lag(batched, get_max_timestamp_per_batch(batched)).select(
        "enqueued_at", "lag_seconds"
    )


def build_late_event_report(
    arrivals: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Return the message count, the count that would be dropped as late, and the maximum lag per arrival hour."""
    hour = clock.period_start("enqueued_at", clock.HOUR).alias("hour_start")
    lag = col("lag_seconds")
    metrics = named(
        messages=count("*"),
        late_messages=count_if(lag > lateness_seconds),
        max_lag_seconds=F.max(lag),
    )
    return compute_arrival_lags(arrivals, batch_seconds).groupBy(hour).agg(*metrics)
