"""Compare observed demand, surge and trip duration with baselines from planning curves, weather and venue events.

``factors`` is the planning curve table, with one ``factor`` per ``curve`` and ``slot``. Missing factors default to 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    month,
    nullif,
    try_divide,
    when,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.numeric import clip, divide_half_even, lookup, fill_null, ratio
from kerbside.functions.rides import first_event, first_event_time, is_event_type
from kerbside.operators.frames import named, with_global_aggregates
from kerbside.operators.joins import (
    Lookup,
    interval_join,
    lookup_join,
    join_intervals_by_day,
)
from kerbside.operators.prepare import deduplicate_events, filter_event_types
from kerbside.operators.series import resample

WEATHER = "weather"
MAX_SURGE = 3.0

# Traffic multipliers for days with severe weather, days with other weather, and venue events.
SEVERE_WEATHER_TRAFFIC_FACTOR = 2.0
WEATHER_TRAFFIC_FACTORS = {"rain": 1.2, "snow": 1.5}
VENUE_TRAFFIC_FACTORS = {"concert": 1.8, "sports": 2.2}

# Free-flow travel time per km, and the multiple of it that is added at the maximum traffic level.
FREE_FLOW_MINUTES_PER_KM = 2
FULL_TRAFFIC_SLOWDOWN = 1.5


def _with_interval_bounds(
    df: DataFrame, start_col: str = "event_start", end_col: str = "event_end"
) -> DataFrame:
    return df.withColumns(
        {"starts_at": clock.parse_time(start_col), "ends_at": clock.parse_time(end_col)}
    )


def _with_calendar_factor(
    df: DataFrame, factors: DataFrame, *curve_slots: tuple[Column, Column]
) -> DataFrame:
    """Add ``calendar_factor``, the product of the factors for the given (curve, slot) pairs."""
    factor_lookup = Lookup.of(
        factors.select("curve", "slot", "factor"), ["curve", "slot"]
    )
    df = df.withColumn("calendar_factor", lit(1.0))
    for curve, slot in curve_slots:
        joined = factor_lookup.join(df.withColumns({"curve": curve, "slot": slot}))
        product = col("calendar_factor") * fill_null("factor", 1.0)
        df = joined.withColumn("calendar_factor", product).drop(
            "curve", "slot", "factor"
        )
    return df


def _with_base_demand(hourly: DataFrame, base_demand: int | None) -> DataFrame:
    if base_demand is None:
        return with_global_aggregates(hourly, base=ceil(avg("requests")))
    return hourly.withColumn("base", lit(base_demand))


def compute_disruption_impact(events: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Count the distinct rides requested during each weather event or outage, and how many were ever cancelled."""
    intervals = _with_interval_bounds(disruptions).select(
        col("type").alias("disruption_type"), "starts_at", "ends_at"
    )
    intervals = intervals.dropna().distinct()
    requests = filter_event_types(events, steps.REQUESTED).select(
        "ride_id", "timestamp"
    )
    affected = (
        interval_join(requests, "timestamp", intervals).drop("timestamp").distinct()
    )
    cancelled = (
        filter_event_types(events, *steps.CANCELED)
        .select("ride_id", lit(True).alias("is_cancelled"))
        .distinct()
    )
    counts = (
        affected.join(cancelled, "ride_id", "left")
        .groupBy(*intervals.columns)
        .agg(*named(requests=count("*"), cancelled=count("is_cancelled")))
    )
    duration_hours = clock.seconds_between("starts_at", "ends_at") / clock.HOUR
    rates = {
        "cancellation_rate": ratio("cancelled", "requests"),
        "requests_per_hour": when(
            duration_hours > 0, try_divide("requests", duration_hours)
        ),
    }
    return (
        intervals.join(counts, intervals.columns, "left").fillna(0).withColumns(rates)
    )


def expected_surge(
    events: DataFrame, drivers: DataFrame, base_demand: int | None = None
) -> DataFrame:
    """Return the actual and expected surge multiplier for each clock hour with requests.

    Expected surge is ``requests / base_demand + 0.5 / free_drivers``, clipped to 1..3 and rounded to one decimal,
    or 3 if no drivers are free. ``base_demand`` defaults to the mean request count of these hours, rounded up.
    Duplicate rows are counted once.
    """
    is_request = col("is_request")
    tagged_events = filter_event_types(
        events, steps.REQUESTED, steps.ASSIGNED
    ).withColumns(
        {
            "hour_start": clock.period_start("timestamp", clock.HOUR),
            "is_request": is_event_type(steps.REQUESTED),
            "subject": when(is_event_type(steps.REQUESTED), col("ride_id")).otherwise(
                col("driver_id")
            ),
        }
    )
    hourly = (
        deduplicate_events(
            tagged_events, "hour_start", "is_request", "subject", "surge_multiplier"
        )
        .groupBy("hour_start", "is_request")
        .agg(*named(subjects=count_distinct("subject"), surge=avg("surge_multiplier")))
        .groupBy("hour_start")
        .agg(
            F.max(when(is_request, col("subjects"))).alias("requests"),
            F.max(when(~is_request, col("subjects"))).alias("busy_drivers"),
            F.max(when(is_request, col("surge"))).alias("actual_surge"),
        )
        .filter(col("requests").isNotNull())
        .withColumn(
            "free_drivers",
            greatest(drivers.count() - fill_null("busy_drivers", 0), lit(0)),
        )
    )
    # Use an integer numerator and denominator so that floating-point error cannot affect how ties are rounded.
    requests, base, free_drivers = (
        col(name).cast("decimal(18,0)") for name in ("requests", "base", "free_drivers")
    )
    surge_tenths = divide_half_even(
        10 * requests * free_drivers + 5 * base, nullif(base * free_drivers, lit(0))
    )
    surge = fill_null(clip(surge_tenths / 10, 1.0, MAX_SURGE), MAX_SURGE).alias(
        "expected_surge"
    )
    return _with_base_demand(hourly, base_demand).select(
        "hour_start", "requests", "free_drivers", surge, "actual_surge"
    )


def _with_weather_demand_factor(hourly: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Add ``weather_factor``: the product of active weather demand factors, averaged over four 15-minute samples."""
    weather = _with_interval_bounds(disruptions.filter(col("type") == WEATHER)).select(
        "starts_at", "ends_at", "demand_factor"
    )
    sample_times = array(
        *[
            clock.add_seconds("hour_start", minute * clock.MINUTE)
            for minute in (0, 15, 30, 45)
        ]
    )
    samples = join_intervals_by_day(
        hourly.withColumn("instant", explode(sample_times)),
        "instant",
        weather,
        how="left",
    )
    factor = fill_null(F.product(when(col("in_spell"), col("demand_factor"))), 1.0)
    sample_factors = samples.groupBy(*hourly.columns, "instant").agg(
        factor.alias("factor")
    )
    return sample_factors.groupBy(*hourly.columns).agg(
        avg("factor").alias("weather_factor")
    )


def compare_demand_to_baseline(
    events: DataFrame,
    factors: DataFrame,
    holidays: DataFrame,
    disruptions: DataFrame,
    base_demand: int | None = None,
) -> DataFrame:
    """Compare distinct requested rides with the calendar and weather baseline for every clock hour of the log.

    ``base_demand`` defaults to the mean request count over all hours, rounded up.
    """
    requests = filter_event_types(events, steps.REQUESTED)
    hourly = resample(
        requests,
        "hour_start",
        clock.HOUR,
        requests=count_distinct("ride_id"),
        zero_filled=["requests"],
    )
    hourly = _with_base_demand(
        _with_weather_demand_factor(hourly, disruptions), base_demand
    )

    holiday_dates = holidays.select(
        col("holiday_date").alias("date"), lit(True).alias("is_holiday")
    ).distinct()
    weekday = clock.weekday("hour_start")
    day_type = (
        when(col("is_holiday"), "holiday")
        .when(weekday == 4, "friday")
        .when(weekday > 4, "weekend")
    )
    with_holidays = lookup_join(
        hourly.withColumn("date", clock.utc_date("hour_start")), holiday_dates, ["date"]
    )
    with_factors = _with_calendar_factor(
        with_holidays.withColumn("day_type", day_type.otherwise("weekday")),
        factors,
        (concat(lit("demand_"), "day_type"), clock.utc_hour("hour_start")),
        (lit("demand_day"), weekday),
        (lit("demand_month"), month("date")),
    )
    multiplier = col("calendar_factor") * col("weather_factor")
    expected = floor(col("base") * multiplier)
    comparison_cols = named(
        multiplier=multiplier,
        expected_requests=expected,
        excess=col("requests") - expected,
    )
    return with_factors.select("hour_start", "day_type", "requests", *comparison_cols)


def _with_venue_traffic_factor(rides: DataFrame, venues: DataFrame) -> DataFrame:
    """Add ``venue_factor``, the product of the traffic factors of venue events active at ``requested_at``.

    An event is active from ``arrivals_start`` to ``departures_end``.
    """
    venue_events = _with_interval_bounds(
        filter_event_types(venues, *VENUE_TRAFFIC_FACTORS).distinct(),
        "arrivals_start",
        "departures_end",
    )
    intervals = venue_events.select(
        "starts_at",
        "ends_at",
        lookup("event_type", VENUE_TRAFFIC_FACTORS).alias("crowd_factor"),
    )
    factor = fill_null(F.product(when(col("in_spell"), col("crowd_factor"))), 1.0)
    by_ride = join_intervals_by_day(
        rides, "requested_at", intervals, how="left"
    ).groupBy(*rides.columns)
    return by_ride.agg(factor.alias("venue_factor"))


def _with_weather_traffic_factor(rides: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Add ``weather_factor``, the highest traffic factor of weather events starting on the date of ``requested_at``."""
    type_factor = lookup("weather_type", WEATHER_TRAFFIC_FACTORS, 1.0)
    factor = when(col("severity") == "severe", SEVERE_WEATHER_TRAFFIC_FACTOR).otherwise(
        type_factor
    )
    by_date = _with_interval_bounds(disruptions.filter(col("type") == WEATHER)).groupBy(
        clock.utc_date("starts_at").alias("date")
    )
    daily_factors = by_date.agg(F.max(factor).alias("weather_factor"))
    rides_with_date = rides.withColumn("date", clock.utc_date("requested_at"))
    return (
        lookup_join(rides_with_date, daily_factors, ["date"])
        .fillna({"weather_factor": 1.0})
        .drop("date")
    )


def compare_duration_to_expected(
    events: DataFrame, factors: DataFrame, disruptions: DataFrame, venues: DataFrame
) -> DataFrame:
    """Compare each requested and completed ride's duration with an estimate from distance and expected traffic."""
    completion = first_event(steps.COMPLETED, "distance_km", "actual_duration_minutes")
    rides = (
        filter_event_types(events, steps.REQUESTED, steps.COMPLETED)
        .groupBy("ride_id")
        .agg(
            *named(
                requested_at=first_event_time(steps.REQUESTED), completion=completion
            )
        )
        .dropna(subset=["requested_at", "completion"])
        .select(
            "ride_id",
            "requested_at",
            "completion.distance_km",
            "completion.actual_duration_minutes",
        )
    )
    hourly_curve = when(clock.is_weekend("requested_at"), "traffic_weekend").otherwise(
        "traffic_weekday"
    )
    with_factors = _with_calendar_factor(
        _with_weather_traffic_factor(
            _with_venue_traffic_factor(rides, venues), disruptions
        ),
        factors,
        (hourly_curve, clock.utc_hour("requested_at")),
        (lit("traffic_day"), clock.weekday("requested_at")),
    )
    combined_factor = (
        col("calendar_factor") * col("weather_factor") * col("venue_factor")
    )
    level = col("expected_level")
    traffic = (
        when(level < 0.3, "LOW")
        .when(level < 0.6, "MEDIUM")
        .when(level < 0.8, "HIGH")
        .otherwise("SEVERE")
    )
    minutes = (
        FREE_FLOW_MINUTES_PER_KM
        * col("distance_km")
        * (1 + FULL_TRAFFIC_SLOWDOWN * level)
    )
    return with_factors.withColumn(
        "expected_level", clip(combined_factor, 0.05, 1.0)
    ).select(
        "ride_id",
        "expected_level",
        *named(
            expected_traffic=traffic,
            expected_minutes=minutes,
            actual_minutes=col("actual_duration_minutes"),
        ),
    )
