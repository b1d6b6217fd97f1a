"""User and driver summaries: demographics, fleet mix and lifetime counters. Category labels are not normalized."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    inline,
    lit,
    median,
    sqrt,
    struct,
    when,
)

from kerbside.functions import clock
from kerbside.functions.numeric import correlation, sample_variance
from kerbside.functions.rides import ALL
from kerbside.operators.frames import (
    named,
    create_single_row_df,
    with_group_percentage,
    cross_join_summaries,
    union_batches,
)
from kerbside.scratch import materialize

USER_COUNTERS = (
    "rides_taken",
    "money_spent",
    "avg_rating_given",
    "cancellation_rate",
    "rides_per_month",
)
DRIVER_COUNTERS = (
    "rating",
    "no_of_rides",
    "cancellation_rate",
    "money_earned",
    "time_driven",
)


def build_entity_profiles(
    static_df: DataFrame, dynamic_df: DataFrame, key: str
) -> DataFrame:
    """Inner join static and dynamic attributes on ``key``, keeping only entities present in both."""
    return static_df.join(dynamic_df, key)


def _sample_stddev(column: str) -> Column:
    return sqrt(sample_variance(column))


def union_population_demographics(**populations: DataFrame) -> DataFrame:
    """Union ``age`` and ``gender`` from the profile tables, with each table's keyword name as ``population``."""
    labelled_dfs = [
        df.select(lit(name).alias("population"), "gender", "age")
        for name, df in populations.items()
    ]
    return union_batches(*labelled_dfs)


def summarize_demographics(**populations: DataFrame) -> DataFrame:
    """Return age statistics and population share by gender for each profile table, plus a total row for each table.

    Rows with a null gender count only towards the total. The median aggregate stores one counter per distinct age.
    """
    profiles = union_population_demographics(**populations)
    stats_df = profiles.groupingSets(
        [["population", "gender"], ["population"]], "population", "gender"
    ).agg(
        *named(
            is_total=grouping("gender") == 1,
            people=count("*"),
            avg_age=avg("age"),
            median_age=median("age"),
            sd_age=_sample_stddev("age"),
            min_age=F.min("age"),
            max_age=F.max("age"),
        )
    )
    is_total = col("is_total")
    total_keys_df = create_single_row_df(
        profiles.sparkSession,
        population=explode(lit(list(populations))),
        is_total=lit(True),
    )
    summary_df = stats_df.filter(is_total | col("gender").isNotNull())
    summary_df = summary_df.join(total_keys_df, total_keys_df.columns, "full").fillna(
        {"people": 0}
    )
    return with_group_percentage(
        summary_df, ["population", "is_total"], "people", "share_pct"
    ).select(
        "population",
        "is_total",
        when(is_total, ALL).otherwise(col("gender")).alias("gender"),
        "people",
        when(~is_total, col("share_pct")).alias("share_pct"),
        *[f"{statistic}_age" for statistic in ("avg", "median", "sd", "min", "max")],
    )


def compute_age_correlations(profiles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's correlation with age and its number of non-null pairs, all in a single pass."""

    def build_correlation_struct(measure: str) -> Column:
        pair_count = count_if(col("age").isNotNull() & col(measure).isNotNull())
        return struct(
            *named(
                measure=lit(measure),
                pairs=pair_count,
                correlation=correlation("age", measure),
            )
        )

    return profiles.agg(
        array(*map(build_correlation_struct, measures)).alias("rows")
    ).select(inline("rows"))


def summarize_fleet_mix(drivers: DataFrame) -> DataFrame:
    """Return driver counts, shares, ratings and earnings at three grains: ``type``, ``powertrain`` and ``cell``.

    The cells form a full cross-tabulation of vehicle type by powertrain, including empty combinations. Cell shares
    are relative to the vehicle type.
    """
    group_cols = ["vehicle_type", "vehicle_powertrain"]
    type_col, powertrain_col = group_cols
    grain = when(grouping(powertrain_col) == 1, "type").when(
        grouping(type_col) == 1, "powertrain"
    )
    stats_df = drivers.groupingSets(
        [group_cols, [type_col], [powertrain_col]], *group_cols
    ).agg(
        *named(
            grain=grain.otherwise("cell"),
            drivers=count("*"),
            avg_rating=avg("rating"),
            sd_rating=_sample_stddev("rating"),
            avg_money_earned=avg("money_earned"),
            sd_money_earned=_sample_stddev("money_earned"),
        )
    )
    rollup_labels = {
        type_col: when(col("grain") == "powertrain", ALL).otherwise(col(type_col)),
        powertrain_col: when(col("grain") == "type", ALL).otherwise(
            col(powertrain_col)
        ),
    }
    observed_df = materialize(
        stats_df.withColumns(rollup_labels).dropna(subset=group_cols)
    )

    is_cell = col("grain") == "cell"
    observed_cells = observed_df.filter(is_cell).select("grain", *group_cols)
    vehicle_types = observed_cells.select("grain", type_col).distinct()
    types_with_powertrains = vehicle_types.withColumn(
        powertrain_col, observed_cells.agg(collect_set(powertrain_col)).scalar()
    )
    empty_cells = types_with_powertrains.withColumn(
        powertrain_col, explode(powertrain_col)
    ).subtract(observed_cells)

    zero_filled_df = union_batches(observed_df, empty_cells).fillna({"drivers": 0})
    share_groups_df = zero_filled_df.withColumn("within", when(is_cell, col(type_col)))
    return with_group_percentage(
        share_groups_df, ["grain", "within"], "drivers", "share_pct"
    ).select(
        "grain",
        *group_cols,
        "drivers",
        "share_pct",
        "avg_rating",
        "sd_rating",
        "avg_money_earned",
        "sd_money_earned",
    )


def summarize_population(
    *,
    users: DataFrame,
    user_counters: DataFrame,
    drivers: DataFrame,
    driver_counters: DataFrame,
    events: DataFrame,
    special_events: Sequence[DataFrame],
) -> DataFrame:
    """Summarize a dataset in one row: user and driver counts, lifetime averages, date range and event volume."""
    period_days = datediff("end_date", "start_date") + 1
    return cross_join_summaries(
        users.agg(count("*").alias("total_users")),
        drivers.agg(count("*").alias("total_drivers")),
        user_counters.agg(
            avg("rides_taken").alias("avg_rides_taken"),
            avg("money_spent").alias("avg_money_spent"),
            avg("avg_rating_given").alias("avg_rating_given"),
            avg("cancellation_rate").alias("avg_user_cancellation_rate"),
        ),
        driver_counters.agg(
            avg("no_of_rides").alias("avg_driver_rides"),
            avg("rating").alias("avg_driver_rating"),
            avg("money_earned").alias("avg_money_earned"),
            avg("cancellation_rate").alias("avg_driver_cancellation_rate"),
        ),
        events.agg(count("*").alias("total_events")),
        union_batches(*[df.select() for df in special_events]).agg(
            count("*").alias("special_events")
        ),
        events.agg(
            *named(
                start_date=clock.utc_date(F.min("timestamp")),
                end_date=clock.utc_date(F.max("timestamp")),
            )
        ),
    ).withColumns(
        {
            "period_days": period_days,
            "events_per_day": col("total_events") / period_days,
        }
    )
