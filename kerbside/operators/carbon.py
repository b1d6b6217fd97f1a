"""Per-ride CO2 emissions and their aggregations.

``emissions`` is the output of :func:`compute_ride_emissions`. Rows are not deduplicated. Rides with a null distance
do not contribute to emission totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.geo import Point
from kerbside.functions.numeric import (
    correlation,
    lookup,
    mean_where,
    fill_null,
    total,
    has_distinct_values,
)
from kerbside.functions.rides import UNKNOWN, powertrain_of
from kerbside.operators.frames import rollup_hierarchy, named, reindex_by_labels
from kerbside.operators.joins import Lookup, lookup_join
from kerbside.operators.ordering import with_preceding_sum
from kerbside.operators.prepare import (
    build_area_conditions,
    with_delay_category,
    filter_event_types,
)
from kerbside.operators.quantiles import compute_exact_quantiles
from kerbside.operators.series import resample
from kerbside.schemas import TRAFFIC_LEVELS
from kerbside.scratch import materialize

# Grams of CO2 per km by the powertrain in the vehicle description, with a default for all other vehicles.
GRAMS_PER_KM = {"Electric": 124, "Hybrid": 162, "Gas": 218}
DEFAULT_GRAMS_PER_KM = 180

# Kilograms of CO2 per km by vehicle class and registered powertrain. Premium is an alias for Luxury.
KG_PER_KM = {
    "Economy": {"gas": 0.15, "hybrid": 0.10, "electric": 0.05},
    "Comfort": {"gas": 0.20, "hybrid": 0.15, "electric": 0.08},
    "XL": {"gas": 0.30, "hybrid": 0.22, "electric": 0.12},
    "Luxury": {"gas": 0.35, "hybrid": 0.25, "electric": 0.15},
    "Premium": {"gas": 0.35, "hybrid": 0.25, "electric": 0.15},
}
DEFAULT_CLASS = "Economy"
DEFAULT_POWERTRAIN = "gas"

# Grams of CO2 absorbed by one tree per year.
GRAMS_PER_TREE = 25_000
GRAMS_PER_TONNE = 1_000_000
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
SPIKE_QUANTILE = 0.95


def add_driver_emission_factors(drivers: DataFrame) -> DataFrame:
    """Add ``vehicle_emissions_type`` and ``emissions_value`` (grams per km). Each is null when unknown."""
    classified_df = drivers.withColumn(
        "vehicle_emissions_type", powertrain_of("vehicle")
    )
    return classified_df.withColumn(
        "emissions_value", lookup("vehicle_emissions_type", GRAMS_PER_KM)
    )


def compute_ride_emissions(
    events: DataFrame, drivers: DataFrame | None, completed_only: bool = True
) -> DataFrame:
    """Add ``powertrain``, ``grams_per_km`` and ``total_emissions``, keeping only completion events by default.

    Events without a matching driver are retained and use the default emission factor.
    """
    rides_df = filter_event_types(events, steps.COMPLETED) if completed_only else events
    if drivers is None:
        rides_df = rides_df.withColumn("powertrain", lit(UNKNOWN))
    else:
        powertrains_df = drivers.select(
            "driver_id", powertrain_of("vehicle").alias("powertrain")
        )
        rides_df = lookup_join(rides_df, powertrains_df, ["driver_id"])
    emission_factor = lookup("powertrain", GRAMS_PER_KM, DEFAULT_GRAMS_PER_KM)
    enriched_df = rides_df.withColumns(
        {
            "powertrain": fill_null("powertrain", UNKNOWN),
            "grams_per_km": emission_factor,
        }
    )
    return enriched_df.withColumn(
        "total_emissions", col("distance_km") * col("grams_per_km")
    )


def class_emissions(events: DataFrame, drivers: DataFrame | None) -> DataFrame:
    """Add ``powertrain`` and ``emissions_kg``, using the emission factors for each vehicle class.

    ``emissions_kg`` is 0 if any input is null. If ``drivers`` is ``None``, the powertrain defaults to gas.
    """
    if drivers is None:
        events = events.withColumn("powertrain", lit(DEFAULT_POWERTRAIN))
    else:
        powertrains_df = drivers.select(
            "driver_id", col("vehicle_powertrain").alias("powertrain")
        )
        events = lookup_join(events, powertrains_df, ["driver_id"])
    class_factors = {
        name: lookup("powertrain", factors, factors[DEFAULT_POWERTRAIN])
        for name, factors in KG_PER_KM.items()
    }
    factor_cases = [
        when(col("vehicle_type") == name, factor)
        for name, factor in class_factors.items()
    ]
    has_vehicle_info = col("vehicle_type").isNotNull() & col("powertrain").isNotNull()
    emissions_kg = when(
        has_vehicle_info,
        col("distance_km") * coalesce(*factor_cases, class_factors[DEFAULT_CLASS]),
    )
    return events.withColumn("emissions_kg", fill_null(emissions_kg, 0.0))


def area_totals(emissions: DataFrame) -> DataFrame:
    """Return emission totals, trees needed to offset them, peak and off-peak means, and spike counts per area.

    Every selectable area gets a row. A spike is a ride strictly above its area's 95th percentile. Rides with a null
    distance are treated as emitting 0.
    """
    area_conditions = build_area_conditions()
    grams = fill_null("total_emissions", 0.0)
    area_grams = {
        area: when(condition, grams) for area, condition in area_conditions.items()
    }
    thresholds = {
        area: value
        for area, (value,) in compute_exact_quantiles(
            emissions, area_grams, [SPIKE_QUANTILE]
        ).items()
    }

    is_peak = clock.utc_hour("timestamp").isin(*PEAK_HOURS)
    peak_avg = fill_null(mean_where(is_peak, grams), 0.0)
    offpeak_avg = mean_where(~is_peak, grams)
    matching_areas = array(
        *[when(condition, area) for area, condition in area_conditions.items()]
    )
    exploded_df = emissions.withColumn("area", explode(matching_areas)).filter(
        col("area").isNotNull()
    )
    summary_df = exploded_df.groupBy("area").agg(
        *named(
            rides=count("*"),
            total_grams=F.sum(grams),
            avg_grams=avg(grams),
            tonnes=F.sum(grams) / GRAMS_PER_TONNE,
            trees=F.sum(grams) / GRAMS_PER_TREE,
            peak_avg_grams=peak_avg,
            offpeak_avg_grams=offpeak_avg,
            peak_diff_pct=when(
                offpeak_avg > 0, 100 * (try_divide(peak_avg, offpeak_avg) - 1)
            ),
            spike_rides=count_if(grams > lookup("area", thresholds)),
        )
    )
    return reindex_by_labels(summary_df, "area", list(area_conditions)).fillna(0)


def filter_choices(emissions: DataFrame) -> DataFrame:
    """Return the emission filter options: the first and last date, and the distinct powertrains and traffic levels.

    The result has one row per ``filter`` and ``choice``, sorted by both.
    """
    day = clock.utc_date("timestamp")
    date_ranges_df = emissions.groupBy(
        "powertrain", fill_null("traffic_level", UNKNOWN).alias("traffic_level")
    ).agg(*named(first_day=F.min(day), last_day=F.max(day)))
    string_cols = [
        col(name).cast("string").alias(name) for name in date_ranges_df.columns
    ]
    is_categorical = col("filter").isin("powertrain", "traffic_level")
    # Categorical filters get one group per value; each date filter collapses to a single group for its min or max.
    grouped = date_ranges_df.unpivot([], string_cols, "filter", "choice").groupBy(
        "filter", when(is_categorical, col("choice"))
    )
    choice = when(col("filter") == "last_day", F.max("choice")).otherwise(
        F.min("choice")
    )
    return (
        grouped.agg(choice.alias("choice"))
        .select("filter", "choice")
        .orderBy("filter", "choice")
    )


def emissions_by_traffic_delay(emissions: DataFrame) -> DataFrame:
    """Pivot mean emissions by delay category (rows) and traffic level (columns), filling empty cells with 0."""
    categorized_df = with_delay_category(emissions).filter(
        col("traffic_level").isin(*TRAFFIC_LEVELS)
    )
    mean_aggs = [
        fill_null(
            mean_where(col("traffic_level") == level, "total_emissions"), 0.0
        ).alias(f"{level.lower()}_grams")
        for level in TRAFFIC_LEVELS
    ]
    return (
        categorized_df.dropna(subset=["delay_category", "total_emissions"])
        .groupBy("delay_category")
        .agg(*mean_aggs)
    )


def emissions_by_hour_of_day(emissions: DataFrame) -> DataFrame:
    by_hour = emissions.groupBy(clock.utc_hour("timestamp").alias("hour"))
    return by_hour.agg(*named(completions=count("*"), avg_grams=avg("total_emissions")))


def compute_hourly_emissions_per_ride(emissions: DataFrame) -> DataFrame:
    """Return total grams, distinct rides and grams per ride for every hour from the first completion to the last."""
    hourly_df = resample(
        emissions,
        "hour_start",
        clock.HOUR,
        total_grams=F.sum("total_emissions"),
        rides=count_distinct("ride_id"),
        zero_filled=["total_grams", "rides"],
    )
    return hourly_df.withColumn("grams_per_ride", try_divide("total_grams", "rides"))


def emissions_by_weekday(emissions: DataFrame) -> DataFrame:
    """Return total and mean daily emissions for all seven weekdays. The mean includes days with no rides."""
    daily_df = resample(
        emissions,
        "day",
        clock.DAY,
        grams=F.sum("total_emissions"),
        zero_filled=["grams"],
    )
    summary_df = daily_df.groupBy(
        clock.day_name(clock.weekday("day")).alias("day_name")
    ).agg(
        *named(
            total_grams=F.sum("grams"),
            calendar_days=count("*"),
            avg_daily_grams=avg("grams"),
        )
    )
    return reindex_by_labels(summary_df, "day_name", clock.DAY_NAMES).fillna(
        0, subset=["total_grams", "calendar_days"]
    )


def emission_hotspots(emissions: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Aggregate completion counts and total emissions by pickup grid cell."""
    pickup = Point.named("pickup")
    cell_keys = named(
        cell_lat=floor(pickup.latitude * cells_per_degree),
        cell_lon=floor(pickup.longitude * cells_per_degree),
    )
    valid_df = emissions.filter(pickup.is_known() & col("total_emissions").isNotNull())
    return valid_df.groupBy(*cell_keys).agg(
        *named(completions=count("*"), total_grams=F.sum("total_emissions"))
    )


def _build_session_lookup(rides: DataFrame, gap_seconds: int) -> Lookup:
    """Build a lookup from period to session ID without a global sort of the rides.

    Each period is ``gap_seconds`` long, so all of its rides belong to one session. A period starts a new session
    unless the preceding period's last ride is within ``gap_seconds`` of its first. The session ID is the zero-based
    running count of session starts.
    """
    periods_df = rides.groupBy("period").agg(
        *named(first_at=F.min("timestamp"), last_at=F.max("timestamp"))
    )
    previous_df = periods_df.select(
        *named(period=col("period") + 1, previous_at=col("last_at"))
    )
    is_new_session = fill_null(
        clock.seconds_between("previous_at", "first_at") > gap_seconds, True
    ).cast("long")
    flagged_df = materialize(
        periods_df.join(previous_df, "period", "left").select(
            "period", "first_at", is_new_session.alias("opens")
        )
    )
    cumulative_df = with_preceding_sum(
        flagged_df,
        "opened",
        col("opens"),
        order=["period"],
        slice_by=clock.utc_date("first_at"),
    )
    session_id = (col("opened") + col("opens") - 1).alias("session_id")
    return Lookup.computed(cumulative_df.select("period", session_id), ["period"])


def sessionize_emissions(
    emissions: DataFrame, gap_seconds: int = 5 * clock.MINUTE
) -> DataFrame:
    """Aggregate rides into citywide sessions, split on inactivity gaps longer than ``gap_seconds``.

    ``is_spike`` flags sessions at or above the 95th percentile of session totals.
    """
    period = clock.period_index("timestamp", gap_seconds).alias("period")
    rides_df = materialize(
        emissions.select("ride_id", "timestamp", "total_emissions", period)
    )
    session_aggs = named(
        session_start=F.min("timestamp"),
        session_end=F.max("timestamp"),
        rides=count_distinct("ride_id"),
        total_grams=total("total_emissions"),
    )
    sessionized_df = _build_session_lookup(rides_df, gap_seconds).join(rides_df)
    sessions_df = materialize(sessionized_df.groupBy("session_id").agg(*session_aggs))
    (threshold,) = compute_exact_quantiles(
        sessions_df, {"grams": col("total_grams")}, [SPIKE_QUANTILE]
    )["grams"]
    return sessions_df.withColumn("is_spike", col("total_grams") >= lit(threshold))


def rollup_vehicle_emissions(emissions: DataFrame) -> DataFrame:
    """Roll up completions and emissions by vehicle class and powertrain, with class subtotals and a grand total."""
    powertrain = when(
        col("powertrain").isin(*GRAMS_PER_KM), col("powertrain")
    ).otherwise(UNKNOWN)
    normalized_df = emissions.withColumns(
        {"vehicle_type": fill_null("vehicle_type", UNKNOWN), "powertrain": powertrain}
    )
    hierarchy = ["vehicle_type", "powertrain"]
    return rollup_hierarchy(
        normalized_df, hierarchy, completions=lit(1), total_grams=col("total_emissions")
    )


def fit_delay_regression(emissions: DataFrame) -> DataFrame:
    """Regress emissions on traffic delay, returning one row with the correlation and least-squares coefficients."""
    emissions_col = "total_emissions"
    delay_col = "estimated_delay_minutes"
    return emissions.dropna(subset=[emissions_col, delay_col]).agg(
        *named(
            observations=count("*"),
            correlation=correlation(delay_col, emissions_col),
            slope=when(
                has_distinct_values(delay_col), regr_slope(emissions_col, delay_col)
            ),
            intercept=when(
                has_distinct_values(delay_col), regr_intercept(emissions_col, delay_col)
            ),
        )
    )
