"""Geospatial operators: trip geometry, zone assignment and origin-destination flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    get,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from kerbside import steps
from kerbside.functions.geo import Point, bearing, cartesian_km, chord_km, haversine_km
from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import named, with_group_percentage
from kerbside.operators.joins import Lookup
from kerbside.operators.prepare import filter_event_types

NO_ZONE = "none"

_TRIP_ENDPOINTS = ("pickup", "dropoff")
_AXES = ("x", "y", "z")
_CELLS_PER_RADIUS = 2
_MIN_CELL_SIZE_KM = 0.1
_MARGIN_KM = 0.001


def with_trip_geometry(events: DataFrame) -> DataFrame:
    """Add the trip's great-circle ``trip_km`` and ``bearing``, and the driver-to-pickup distance ``approach_km``."""
    pickup, dropoff, driver = map(Point.named, ("pickup", "dropoff", "driver"))
    return events.withColumns(
        {
            "trip_km": haversine_km(pickup, dropoff),
            "approach_km": haversine_km(driver, pickup),
            "bearing": bearing(pickup, dropoff),
        }
    )


def _position(point: Point) -> Column:
    return struct(*named(**dict(zip(_AXES, cartesian_km(point)))))


def _build_zone_index(zones: DataFrame, cell_size_km: float) -> Lookup:
    """Build a spatial index mapping each 3D grid cell to its candidate zones, sorted by precedence.

    A circular zone is the intersection of the Earth's surface with a ball, so containment is a Euclidean distance
    check that needs no trigonometry. A Cartesian grid also has no discontinuity at the antimeridian or the poles.
    """
    geometry_cols = named(
        centre=_position(Point(get("center", 0), get("center", 1))),
        chord=chord_km(col("radius")),
    )
    zone_cells_df = zones.filter(col("radius") >= 0).select(
        struct("priority", "zone_key", *geometry_cols).alias("zone")
    )
    padded_radius = col("zone.chord") + _MARGIN_KM
    for axis in _AXES:
        centre = col("zone.centre")[axis]
        cell_range = sequence(
            floor((centre - padded_radius) / cell_size_km),
            floor((centre + padded_radius) / cell_size_km),
        )
        zone_cells_df = zone_cells_df.withColumn(axis, explode(cell_range))
    by_cell = zone_cells_df.groupBy(xxhash64(*_AXES).alias("_cube"))
    return Lookup.computed(
        by_cell.agg(sort_array(collect_list("zone")).alias("_zones")), ["_cube"]
    )


def _first_matching_zone(end: str) -> Column:
    def contains_point(zone: Column) -> Column:
        offsets = [
            col(f"_{end}_position")[axis] - zone["centre"][axis] for axis in _AXES
        ]
        return sqrt(sum(offset * offset for offset in offsets)) <= zone["chord"]

    return fill_null(
        get(F.filter(f"_{end}_zones", contains_point), 0)["zone_key"], NO_ZONE
    ).alias(f"{end}_zone")


def assign_zones(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``, using ``none`` for points that are missing or outside every zone.

    Zones are circles and may overlap. Overlaps are resolved by lowest ``priority``, then smallest ``zone_key``, not by
    distance to the centre.
    """
    cell_size_km = max(
        (zones.agg(F.max("radius")).first()[0] or 0.0) / _CELLS_PER_RADIUS,
        _MIN_CELL_SIZE_KM,
    )
    zone_index = _build_zone_index(zones, cell_size_km)
    joined_df = events
    for end in _TRIP_ENDPOINTS:
        cell_key = xxhash64(
            *[floor(col(f"_{end}_position")[axis] / cell_size_km) for axis in _AXES]
        )
        joined_df = joined_df.withColumn(
            f"_{end}_position", _position(Point.named(end))
        ).withColumn("_cube", cell_key)
        joined_df = zone_index.join(joined_df).withColumnRenamed(
            "_zones", f"_{end}_zones"
        )
    return joined_df.select(
        *events.columns, *map(_first_matching_zone, _TRIP_ENDPOINTS)
    )


def compute_zone_flows(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Count distinct requested rides per origin-destination zone pair, with their percentage of the origin's total."""
    requests_df = assign_zones(filter_event_types(events, steps.REQUESTED), zones)
    flows_df = requests_df.groupBy("pickup_zone", "dropoff_zone").agg(
        count_distinct("ride_id").alias("rides")
    )
    return with_group_percentage(flows_df, ["pickup_zone"], "rides", "share_of_origin")
