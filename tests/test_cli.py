"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from kerbside import cli, steps
from kerbside.operators.prepare import RideFilter
from kerbside.plans.carbon.jobs import DEFAULT_EXPORT_FILTER
from kerbside.sources.topics import FolderTopic
from kerbside.streaming.options import StreamOptions
from tests.support.compare import as_values
from tests.support.rows import append_table_file, make_event


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            ["carbon_report", "data", "--first-day", "2025-01-02"],
            {"rides": RideFilter(first_day=date(2025, 1, 2))},
        ),
        (
            ["export_filtered_emissions", "data", "--area", ""],
            {"rides": replace(DEFAULT_EXPORT_FILTER, area=None)},
        ),
        (
            ["venue_timeline", "data", "--as-of", "2025-01-02 03:04"],
            {"as_of": datetime(2025, 1, 2, 3, 4, tzinfo=UTC)},
        ),
        (["ride_zscore_outliers", "data", "--threshold", "2.5"], {"threshold": 2.5}),
        (
            ["live_requested_rides", "data", "--echo"],
            {"echo": True, "options": StreamOptions()},
        ),
        (
            ["ingest_ride_topic", "data", "--topic", "t"],
            {"options": StreamOptions(topic=FolderTopic("t"))},
        ),
        (
            ["segment_and_outlier_report", "data", "--flag-by", "fences"],
            {"flag_by": "fences", "data_dir": "data"},
        ),
        (
            ["load_ride_files", "a/*", "b", "--columns", "ride_id"],
            {"sources": ["a/*", "b"], "columns": ["ride_id"]},
        ),
    ],
)
def test_options_are_parsed_using_job_parameter_types(command, expected):
    job_kwargs = cli.build_job_kwargs(cli.build_parser().parse_args(command))
    assert {name: job_kwargs[name] for name in expected} == expected


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "Find users and drivers" in capsys.readouterr().out


def test_result_is_saved_and_printed(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_table_file(
        tmp_path, "ride_events", make_event("unfinished", steps.REQUESTED)
    )
    cli.main(["open_rides", str(tmp_path), "--save", str(tmp_path / "result")])
    assert "unfinished" in capsys.readouterr().out
    assert as_values(spark.read.parquet(str(tmp_path / "result")), "ride_id") == [
        "unfinished"
    ]


def test_read_only_stream_requires_output_dir():
    with pytest.raises(ValueError, match="output_dir"):
        cli.build_job_kwargs(
            cli.build_parser().parse_args(["stream_ride_status", "data", "--read-only"])
        )
