"""Row-level transforms for batch and streaming DataFrames: flattening, calendar columns, filtering and cleaning."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import reduce
from operator import ge, le, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, dayofweek, dayofyear, lit, month
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType, TimestampType

from kerbside import schemas
from kerbside.functions import clock
from kerbside.functions.geo import BoundingBox, Point
from kerbside.functions.numeric import number, fill_null
from kerbside.functions.rides import (
    DELAY_BUCKET_EDGES,
    UNKNOWN,
    delay_band,
    is_event_type,
)

# Bounding boxes of the named city areas. They may overlap.
AREAS = {
    "Downtown": BoundingBox(south=40.40, north=40.43, west=-3.71, east=-3.68),
    "Airport": BoundingBox(south=40.46, north=40.50, west=-3.57, east=-3.54),
    "Business District": BoundingBox(south=40.42, north=40.45, west=-3.69, east=-3.67),
}
SUBURBS = "Suburbs"
ALL_AREAS = "All Areas"

# Defaults for columns that are missing from a ride file's schema.
RIDE_DEFAULTS = {
    "timestamp": datetime(2023, 1, 1, tzinfo=UTC),
    "pickup_latitude": 40.0,
    "pickup_longitude": -3.0,
    "dropoff_latitude": 40.0,
    "dropoff_longitude": -3.0,
    "traffic_level": "MEDIUM",
    "distance_km": 0.0,
    "estimated_duration_minutes": 0,
    "actual_duration_minutes": 0,
    "estimated_delay_minutes": 0,
    "driver_speed_kmh": 0.0,
}


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[str, str, DataType]]:
    """Yield the path, flattened name and data type of each leaf field in ``schema``."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            prefix = (
                field.name.removesuffix("location")
                if field.name.endswith("_location")
                else ""
            )
            yield from (
                (f"{field.name}.{leaf.name}", prefix + leaf.name, leaf.dataType)
                for leaf in field.dataType
            )
        else:
            yield field.name, field.name, field.dataType


def _flatten(
    nested: DataFrame, schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    """Select any columns outside ``schema``, then one column per leaf field, casting floats to doubles."""
    select_exprs = [f"`{name}`" for name in nested.columns if name not in schema.names]
    for path, name, data_type in iter_leaf_fields(schema):
        expr = f"CAST({path} AS DOUBLE)" if data_type == FloatType() else path
        select_exprs.append(f"{expr} AS {renames.get(path, name)}")
    return nested.selectExpr(*select_exprs)


def flatten_rides(nested: DataFrame) -> DataFrame:
    """Flatten ride events to 40 columns. Location fields get a ``pickup_``, ``dropoff_`` or ``driver_`` prefix."""
    return _flatten(nested, schemas.RIDE_EVENT, {})


def flatten_venues(nested: DataFrame) -> DataFrame:
    """Flatten venue events to 16 columns. Timestamps remain strings in their original format."""
    return _flatten(
        nested, schemas.VENUE_EVENT, {"type": "event_type", "name": "event_name"}
    )


def with_time_parts(events: DataFrame) -> DataFrame:
    """Add ``month``, ``day``, ``hour``, ``day_of_week`` (1 = Sunday) and ``day_of_year``."""
    event_date = clock.utc_date("timestamp")
    return events.withColumns(
        {
            "month": month(event_date),
            "day": dayofmonth(event_date),
            "hour": clock.utc_hour("timestamp"),
            "day_of_week": dayofweek(event_date),
            "day_of_year": dayofyear(event_date),
        }
    )


def with_weekend_flag(events: DataFrame) -> DataFrame:
    """Add ``is_weekend``: 1 on Saturday and Sunday, else 0."""
    return events.withColumn("is_weekend", clock.is_weekend("timestamp").cast("int"))


def with_calendar_columns(events: DataFrame) -> DataFrame:
    """Add ``event_date``, ``hour`` and ``day_name``, first parsing a string or epoch-millisecond ``timestamp``."""
    if events.schema["timestamp"].dataType != TimestampType():
        events = events.withColumn("timestamp", clock.event_time("timestamp"))
    return events.withColumns(
        {
            "event_date": clock.utc_date("timestamp"),
            "hour": clock.utc_hour("timestamp"),
            "day_name": clock.day_name(clock.weekday("timestamp")),
        }
    )


def with_delay_category(
    events: DataFrame, edges: Sequence[int] = DELAY_BUCKET_EDGES
) -> DataFrame:
    """Add ``delay_category`` by bucketing the estimated traffic delay."""
    return events.withColumn(
        "delay_category", delay_band("estimated_delay_minutes", edges)
    )


def filter_event_types(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(is_event_type(*event_types))


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, returning one row per event.

    Duplicates are identical rows, so most are removed map-side before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def build_area_conditions(
    boxes: Mapping[str, BoundingBox] = AREAS,
) -> dict[str, Column]:
    """Return a pickup location predicate for each area. ``SUBURBS`` matches known locations outside all boxes."""
    pickup = Point.named("pickup")
    box_conditions = {name: box.contains(pickup) for name, box in boxes.items()}
    is_suburban = pickup.is_known() & ~reduce(or_, box_conditions.values(), lit(False))
    return box_conditions | {SUBURBS: is_suburban, ALL_AREAS: lit(True)}


def filter_area(
    events: DataFrame, area: str, boxes: Mapping[str, BoundingBox] = AREAS
) -> DataFrame:
    conditions = build_area_conditions(boxes)
    if area not in conditions:
        raise ValueError(f"Unknown area {area!r}; choose from {', '.join(conditions)}.")
    return events.filter(conditions[area])


@dataclass(frozen=True)
class Period:
    """An inclusive date range for filtering events. Either bound is optional.

    For a ride that crosses a bound, only the events within the range are included.
    """

    first_day: date | None = None
    last_day: date | None = None


@dataclass(frozen=True)
class RideFilter(Period):
    """Optional ride filters, combined with AND. Date bounds are inclusive; ``Unknown`` matches a null label."""

    powertrain: str | None = None
    traffic_level: str | None = None
    area: str | None = None


ALL_TIME = Period()
ALL_RIDES = RideFilter()


def filter_period(
    events: DataFrame, period: Period, time_col: str = "timestamp"
) -> DataFrame:
    """Return the events within ``period``, with partition pruning if the log is partitioned by ``event_date``."""
    has_event_date = "event_date" in events.columns
    for day, time_of_day, compare in (
        (period.first_day, time.min, ge),
        (period.last_day, time.max, le),
    ):
        if day:
            events = events.filter(
                compare(col(time_col), datetime.combine(day, time_of_day, UTC))
            )
            events = (
                events.filter(compare(col("event_date"), day))
                if has_event_date
                else events
            )
    return events


def filter_rides(events: DataFrame, ride_filter: RideFilter) -> DataFrame:
    # Compare stored columns directly where possible so that predicates are pushed down to the Parquet scan.
    events = filter_period(events, ride_filter)
    for column, label in (
        ("powertrain", ride_filter.powertrain),
        ("traffic_level", ride_filter.traffic_level),
    ):
        if label is not None:
            events = events.filter(
                (fill_null(column, UNKNOWN) if label == UNKNOWN else col(column))
                == label
            )
    return filter_area(events, ride_filter.area) if ride_filter.area else events


def add_missing_columns(
    df: DataFrame, schema: StructType, defaults: Mapping = RIDE_DEFAULTS
) -> DataFrame:
    """Add the ``schema`` columns missing from ``df``, set to their default or null. Existing nulls are not filled."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*",
        *[lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in missing],
    )


def clean_values(
    df: DataFrame, columns: Sequence[str], fill_value: int, required: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing a ``required`` value, then replace null, NaN and infinity in ``columns`` with ``fill_value``."""
    float_cols = {
        field.name
        for field in df.schema
        if field.dataType in (FloatType(), DoubleType())
    }
    filled_cols = {
        name: fill_null(number(name) if name in float_cols else name, fill_value)
        for name in columns
    }
    return (df.dropna(subset=list(required)) if required else df).withColumns(
        filled_cols
    )
