"""Venue events (concerts, sports matches): their schedules and the rides to and from them.

Rides are matched to venues through a spatial grid index. Each venue is indexed under the few cells that its bounding
box overlaps, so a ride is compared only with venues near its pickup and dropoff. The lookups are stateless equi-joins,
so they also work on streaming DataFrames.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.geo import Point, CoordinateTolerance
from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup, interval_join
from kerbside.operators.ordering import get_first_row_per_key, with_preceding_sum
from kerbside.operators.prepare import filter_event_types

TIME_COLUMNS = (
    "event_start",
    "event_end",
    "arrivals_start",
    "arrivals_end",
    "departures_start",
    "departures_end",
)

# Half-size of a venue's bounding box, in degrees per km of radius. The resulting box is a narrow north-south strip.
LATITUDE_DEGREES_PER_KM = 0.009898
LONGITUDE_DEGREES_PER_KM = 0.00118

COMING, LEAVING = "coming", "leaving"
TO_EVENT = "to_event"
FROM_EVENT = "from_event"
UNRELATED = "none"

# If the grid index is too large to broadcast, streaming rides in a skewed cell are salted across this many tasks.
_SALTS_PER_CELL = 64


def make_search_radius(km: float) -> CoordinateTolerance:
    return CoordinateTolerance(
        LATITUDE_DEGREES_PER_KM * km, LONGITUDE_DEGREES_PER_KM * km
    )


DEFAULT_SEARCH_RADIUS = make_search_radius(0.5)


def _cell(point: Point, reach: CoordinateTolerance) -> Column:
    """Return the join key of the grid cell containing ``point``. Hash collisions only add extra candidates."""
    return xxhash64(
        *[floor(coord / (2 * tolerance)) for coord, tolerance in zip(point, reach)]
    )


def _explode_grid_cells(
    df: DataFrame, point: Point, reach: CoordinateTolerance
) -> DataFrame:
    """Explode each row into one row per ``_cell`` that the bounding box around ``point`` overlaps."""
    axis_cols = ("_row", "_column")
    for name, coord, tolerance in zip(axis_cols, point, reach):
        # Extend slightly more than half a cell each way so that rounding cannot drop a point on the boundary.
        position = coord / (2 * tolerance)
        df = df.withColumn(
            name, explode(sequence(floor(position - 0.501), floor(position + 0.501)))
        )
    return df.withColumn("_cell", xxhash64(*axis_cols)).drop(*axis_cols)


def _covers_only_endpoint(
    venue: Point, endpoint: Point, opposite: Point, reach: CoordinateTolerance
) -> Column:
    return reach.covers(endpoint, venue) & ~reach.covers(opposite, venue)


def _build_venue_index(
    venues: DataFrame, reach: CoordinateTolerance, priority: Column, smallest_wins: bool
) -> Lookup:
    """Map each cell to the venue locations overlapping it, each with its best ``priority``, sorted best first."""
    venue = Point.named("venue")
    # Only the highest-priority event at a location can ever be selected, so keep one per location.
    locations = venues.groupBy(*venue).agg(
        (F.min if smallest_wins else F.max)(priority).alias("claim")
    )
    entry = struct("claim", *named(**venue._asdict()))
    sorted_entries = sort_array(collect_list(entry), asc=smallest_wins).alias("_places")
    return Lookup.computed(
        _explode_grid_cells(locations, venue, reach)
        .groupBy("_cell")
        .agg(sorted_entries),
        ["_cell"],
    )


def _with_venue_matches(
    events: DataFrame, venue_index: Lookup, reach: CoordinateTolerance
) -> DataFrame:
    """Add ``_to`` and ``_from``: the best match, if any, among venues covering only the dropoff or only the pickup."""

    def get_best_match(candidates_col: str, endpoint: Point, opposite: Point) -> Column:
        return get(
            F.filter(
                candidates_col,
                lambda entry: _covers_only_endpoint(
                    Point.of(entry), endpoint, opposite, reach
                ),
            ),
            0,
        )["claim"]

    pickup = Point.named("pickup")
    dropoff = Point.named("dropoff")
    endpoints = {"_to": (dropoff, pickup), "_from": (pickup, dropoff)}
    for name, (endpoint, _) in endpoints.items():
        events = venue_index.join(
            events.withColumn("_cell", _cell(endpoint, reach)),
            stream_pieces=_SALTS_PER_CELL,
        )
        events = events.drop("_cell").withColumnRenamed("_places", name)
    # Array filters do not support whole-stage codegen. Applying them after both joins breaks the stage only once.
    return events.withColumns(
        {name: get_best_match(name, *points) for name, points in endpoints.items()}
    )


def _label_match(match_col: str, label: str) -> Column:
    return when(
        col(match_col).isNotNull(),
        struct(*named(claim=col(match_col), label=lit(label))),
    )


def with_venue_relation(
    events: DataFrame,
    venues: DataFrame,
    reach: CoordinateTolerance = DEFAULT_SEARCH_RADIUS,
) -> DataFrame:
    """Add ``event_relation`` and ``event_name`` for real-time venue traffic; both are ``none`` if no venue matches.

    Both the pickup and the dropoff must be known, and the ride's timestamp is ignored. Multiple matches are resolved by
    latest event start, then greatest event name, then in favour of ``to_event``.
    """
    return events.transform(relation_labeller(venues, reach))


def relation_labeller(
    venues: DataFrame, reach: CoordinateTolerance = DEFAULT_SEARCH_RADIUS
) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`with_venue_relation` transform that reuses one venue index across batches."""
    priority = struct(clock.parse_time("event_start").alias("start"), "event_name")
    has_endpoints = Point.named("pickup").is_known() & Point.named("dropoff").is_known()
    best_match = when(
        has_endpoints,
        greatest(_label_match("_to", TO_EVENT), _label_match("_from", FROM_EVENT)),
    )
    labels = {
        "event_relation": fill_null(best_match["label"], UNRELATED),
        "event_name": fill_null(best_match["claim"]["event_name"], UNRELATED),
    }
    venue_index = _build_venue_index(venues, reach, priority, smallest_wins=False)
    return (
        lambda events: _with_venue_matches(events, venue_index, reach)
        .withColumns(labels)
        .drop("_to", "_from")
    )


def venue_direction(
    events: DataFrame,
    venues: DataFrame,
    reach: CoordinateTolerance = DEFAULT_SEARCH_RADIUS,
) -> DataFrame:
    """Add ``event_direction`` and ``venue_type`` for historical venue traffic; both are null if no venue matches.

    An unknown pickup or dropoff is treated as outside the venue, and the ride's timestamp is ignored. Multiple matches
    are resolved by earliest event start, then smallest event name and type, then in favour of ``coming``.
    """
    priority = struct(
        clock.parse_time("event_start").alias("start"), "event_name", "event_type"
    )
    best_match = least(_label_match("_to", COMING), _label_match("_from", LEAVING))
    labels = {
        "event_direction": best_match["label"],
        "venue_type": best_match["claim"]["event_type"],
    }
    venue_index = _build_venue_index(venues, reach, priority, smallest_wins=True)
    return (
        _with_venue_matches(events, venue_index, reach)
        .withColumns(labels)
        .drop("_to", "_from")
    )


def count_observed_rides(
    events: DataFrame,
    venues: DataFrame,
    reach: CoordinateTolerance = DEFAULT_SEARCH_RADIUS,
) -> DataFrame:
    """Compare each venue event's planned rides with the distinct rides requested in its arrival and departure windows."""
    key_cols = ["event_name", "event_start"]
    venue = Point.named("venue")
    pickup = Point.named("pickup")
    dropoff = Point.named("dropoff")

    def build_interval(flow: str) -> Column:
        start_time = clock.parse_time(f"{flow}_start")
        end_time = clock.parse_time(f"{flow}_end")
        return struct(*named(flow=lit(flow), starts_at=start_time, ends_at=end_time))

    def build_trip(flow: str, endpoint: Point, opposite: Point) -> Column:
        endpoint, opposite = (
            struct(*named(**point._asdict())) for point in (endpoint, opposite)
        )
        return struct(*named(flow=lit(flow), here=endpoint, there=opposite))

    intervals = venues.select(
        *key_cols,
        *venue,
        inline(array(build_interval("arrivals"), build_interval("departures"))),
    ).distinct()
    trip_directions = array(
        build_trip("arrivals", dropoff, pickup),
        build_trip("departures", pickup, dropoff),
    )
    trips = filter_event_types(events, steps.REQUESTED).select(
        "ride_id", "timestamp", inline(trip_directions)
    )
    endpoint = Point.of(col("here"))
    opposite = Point.of(col("there"))
    trips = trips.withColumn("_cell", _cell(endpoint, reach))
    intervals = _explode_grid_cells(intervals, venue, reach)
    matched = interval_join(trips, "timestamp", intervals, ["flow", "_cell"]).filter(
        _covers_only_endpoint(venue, endpoint, opposite, reach)
    )

    count_exprs = {
        f"observed_{flow}": count_if(col("flow") == flow)
        for flow in ("arrivals", "departures")
    }
    observed = (
        matched.select(*key_cols, "flow", "ride_id")
        .distinct()
        .groupBy(*key_cols)
        .agg(*named(**count_exprs))
    )
    planned = venues.groupBy(*key_cols).agg(
        *named(
            planned_arrivals=F.max("arrival_rides"),
            planned_departures=F.max("departure_rides"),
        )
    )
    return planned.join(observed, key_cols, "left").fillna(0, subset=list(count_exprs))


def build_venue_schedule(
    venues: DataFrame, as_of: datetime, lookahead: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Parse the time columns and add the attendee-to-ride ``conversion_ratio`` and status flags as of ``as_of``.

    ``is_active`` is true from the start of arrivals to the end of departures. ``starts_soon`` and ``ends_soon`` are
    true if the event starts or ends within ``lookahead``. All bounds are inclusive.
    """
    attendees = col("estimated_attendees")
    return venues.withColumns(
        {name: clock.parse_time(name) for name in TIME_COLUMNS}
    ).withColumns(
        {
            "conversion_ratio": when(
                attendees > 0, try_divide("arrival_rides", attendees)
            ),
            "is_active": fill_null(
                lit(as_of).between(col("arrivals_start"), col("departures_end")), False
            ),
            "starts_soon": fill_null(
                col("event_start").between(as_of, as_of + lookahead), False
            ),
            "ends_soon": fill_null(
                col("event_end").between(as_of, as_of + lookahead), False
            ),
        }
    )


def count_active_venue_events(schedule: DataFrame) -> DataFrame:
    """Return a single row counting the active events in the output of :func:`build_venue_schedule`."""
    return schedule.agg(count_if("is_active").alias("active_events"))


def venue_timeline(schedule: DataFrame) -> DataFrame:
    """Add ``timeline_rank``, ordered by ``arrivals_start``. Ties share a rank, and unparseable starts sort first."""
    with_epoch = schedule.withColumn(
        "_second", fill_null(unix_seconds("arrivals_start"), -(2**62))
    )
    day = floor(col("_second") / clock.DAY)
    preceding_counts = with_preceding_sum(
        with_epoch.groupBy("_second").count(),
        "earlier",
        col("count"),
        order=["_second"],
        slice_by=day,
    )
    ranks = preceding_counts.select(
        "_second", (col("earlier") + 1).cast("int").alias("timeline_rank")
    )
    return Lookup.computed(ranks, ["_second"]).join(with_epoch).drop("_second")


def summarize_venue_events(venues: DataFrame) -> DataFrame:
    """Compute event count, mean attendance and mean duration per type and per zone. Duplicate rows are counted."""
    duration = clock.seconds_between(
        clock.parse_time("event_start"), clock.parse_time("event_end")
    )
    metrics = venues.select(
        "estimated_attendees",
        *named(duration=duration, type=col("event_type"), zone=col("venue_zone")),
    )
    unpivoted = metrics.unpivot(
        ["estimated_attendees", "duration"], ["type", "zone"], "dimension", "label"
    )
    return unpivoted.groupBy("dimension", "label").agg(
        count("*").alias("event_count"),
        avg("estimated_attendees").alias("avg_attendees"),
        avg("duration").alias("avg_duration_seconds"),
    )


def deduplicate_venues(venues: DataFrame) -> DataFrame:
    """Keep the earliest row per name, type and location. Unparseable starts sort first; other columns break ties."""
    key_cols = ["event_name", "event_type", "venue_latitude", "venue_longitude"]
    with_start = venues.withColumn("_start", clock.parse_time("event_start"))
    return get_first_row_per_key(
        with_start, key_cols, ["_start", *venues.drop(*key_cols).columns]
    ).drop("_start")
