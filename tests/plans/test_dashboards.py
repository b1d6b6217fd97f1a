"""Tests for dashboard refreshes from fallback sources and for the metrics that jobs log."""

import json
import logging

import pytest

from kerbside import steps
from kerbside.plans.dashboards import refresh_dashboards
from kerbside.plans.outliers.jobs import train_ride_outlier_model
from kerbside.plans.places.jobs import venue_timeline
from kerbside.plans.riders.jobs import user_profile_snapshot
from kerbside.plans.streams.jobs import upsert_latest_user_vectors
from tests.support.compare import as_mapping
from tests.support.rows import make_event, json_record


@pytest.fixture(autouse=True)
def reports_are_logged(caplog):
    caplog.set_level(logging.INFO, "kerbside")


def test_rides_and_drivers_each_fall_back_to_first_source_with_files(
    spark, tmp_path, caplog
):
    store_dir, rides_path, drivers_path = (
        tmp_path / name for name in ("store", "rides.json", "drivers.json")
    )

    def refresh_and_get_total_grams():
        metrics_df = refresh_dashboards(
            spark,
            f"{tmp_path}/out",
            [str(store_dir), str(rides_path)],
            [str(store_dir), str(drivers_path)],
        )
        return as_mapping(
            metrics_df.filter("indicator = 'total_grams'"), "area", "value"
        )["All Areas"]

    store_dir.mkdir()
    with pytest.raises(FileNotFoundError, match="ride sources"):
        refresh_and_get_total_grams()
    rides_path.write_text(
        json.dumps(
            [
                json_record(
                    make_event("r", steps.COMPLETED, driver_id="d", distance_km=10.0)
                )
            ]
        )
    )
    assert refresh_and_get_total_grams() == 1800
    assert (
        f"Reading rides from {rides_path}" in caplog.text
        and "180 g per km" in caplog.text
    )
    caplog.clear()
    drivers_path.write_text(
        json.dumps([{"driver_id": "d", "vehicle": "Van (Electric)"}])
    )
    assert refresh_and_get_total_grams() == 1240
    assert (
        f"Reading drivers from {drivers_path}" in caplog.text
        and "180 g per km" not in caplog.text
    )


def test_logs_active_venue_event_count(spark, sample_dir, caplog):
    active_count = venue_timeline(spark, sample_dir).filter("is_active").count()
    assert (
        active_count > 0 and f" {active_count} venue events are active" in caplog.text
    )


def test_logs_ride_outlier_rate(spark, sample_dir, caplog):
    scored_df = train_ride_outlier_model(spark, sample_dir)
    ride_count = scored_df.count()
    outlier_count = scored_df.filter("is_outlier").count()
    assert (
        f"Of {ride_count} completed rides, {outlier_count} are flagged ({100 * outlier_count / ride_count:.2f}%)"
        in caplog.messages
    )


@pytest.mark.parametrize("job", [user_profile_snapshot, upsert_latest_user_vectors])
def test_logs_profile_coverage(spark, sample_dir, caplog, job):
    profiles_df = job(spark, sample_dir)
    users_with_age_df = spark.read.parquet(f"{sample_dir}/users_static.parquet").dropna(
        subset="age"
    )
    missing_age_count = profiles_df.join(
        users_with_age_df, "user_id", "left_anti"
    ).count()
    assert (
        f"{profiles_df.count()} profiles, {missing_age_count} of them without a known age"
        in caplog.messages
    )
