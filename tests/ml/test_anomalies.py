"""End-to-end tests for the outlier jobs, from ride events to saved models, scores and explanations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from kerbside import steps
from kerbside.ml.anomalies import MISSING_VALUE, RIDE_FEATURES, OutlierModel
from kerbside.operators.prepare import filter_event_types
from kerbside.plans.outliers import jobs
from kerbside.plans.streams.jobs import score_new_rides
from kerbside.sources.tables import Tables
from kerbside.streaming.options import StreamOptions
from tests.support.compare import as_mapping, as_tuples, as_values, assert_same_rows
from tests.support.rows import append_table_file, make_event, message


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def scores(spark, sample_dir, model_dir):
    return jobs.train_ride_outlier_model(spark, sample_dir, model_dir)


@pytest.fixture(scope="module")
def completions(spark, sample_dir):
    return filter_event_types(
        Tables(spark, sample_dir).events(), steps.COMPLETED
    ).distinct()


def test_flags_most_anomalous_one_percent(scores, completions):
    scored_pdf = scores.join(
        completions.select("event_id", "distance_km"), "event_id"
    ).toPandas()
    assert len(scored_pdf) == scores.count() == completions.count()
    assert scored_pdf.outlier_score.to_numpy() == pytest.approx(
        np.quantile(scored_pdf.anomaly, 0.99) - scored_pdf.anomaly, abs=1e-12
    )
    assert list(scored_pdf.is_outlier) == list(scored_pdf.outlier_score < 0)
    assert 0 < scored_pdf.is_outlier.sum() <= math.ceil(len(scored_pdf) / 100)
    assert (
        scored_pdf.nlargest(len(scored_pdf) // 100, "distance_km").anomaly.mean()
        > scored_pdf.anomaly.mean() + 0.05
    )


def test_saved_model_reproduces_scores(spark, scores, completions, model_dir):
    assert_same_rows(
        OutlierModel.find(spark, model_dir).score(completions).select(*scores.columns),
        scores,
    )


def test_duplicates_and_row_order_do_not_change_scores(scores, completions):
    _, refit_scores = OutlierModel.fit(
        completions.unionByName(completions.limit(500)).repartition(5)
    )
    assert_same_rows(refit_scores.select(*scores.columns), scores)


def test_top_outliers_have_lowest_scores_and_original_ride_values(
    spark, sample_dir, scores, completions
):
    top_df = jobs.top_outlier_rides(spark, sample_dir)
    lowest_scores = as_tuples(scores, "outlier_score", "ride_id", "event_id")[:10]
    assert as_tuples(top_df, "outlier_rank", "event_id") == [
        (rank, row[2]) for rank, row in enumerate(lowest_scores, start=1)
    ]
    ride_values_df = top_df.drop("outlier_rank", "outlier_score")
    assert ride_values_df.exceptAll(
        completions.select(*ride_values_df.columns)
    ).isEmpty()


def test_base_value_and_contributions_sum_to_path_length(spark, sample_dir, scores):
    explanations_by_event = defaultdict(dict)
    for row in jobs.explain_outlier_rides(spark, sample_dir).collect():
        explanations_by_event[row.event_id][row.feature] = row
    assert sorted(explanations_by_event) == as_values(
        scores.where("is_outlier"), "event_id"
    )
    for features in jobs.ride_features(spark, sample_dir).collect():
        if rows := explanations_by_event.get(features.event_id):
            assert [rows[name].feature_value for name in RIDE_FEATURES] == [
                features[name] for name in RIDE_FEATURES
            ]
            reconstructed_length = rows["hour"].base_value + sum(
                row.contribution for row in rows.values()
            )
            assert reconstructed_length == pytest.approx(
                rows["hour"].path_length, abs=1e-9
            )


def test_each_outlier_is_attributed_to_feature_with_lowest_contribution(
    spark, sample_dir, scores, model_dir
):
    explanations_pdf = jobs.explain_outlier_rides(
        spark, sample_dir, model_dir
    ).toPandas()
    top_causes_pdf = explanations_pdf.loc[
        explanations_pdf.groupby("event_id").contribution.idxmin()
    ]
    expected = [
        (
            feature,
            len(rows),
            (rows.feature_value == MISSING_VALUE).sum(),
            pytest.approx(rows.contribution.mean()),
        )
        for feature, rows in top_causes_pdf.groupby("feature")
    ]
    assert as_tuples(jobs.outlier_causes(spark, sample_dir, model_dir)) == expected


def test_saved_model_flags_and_explains_extreme_new_ride(spark, tmp_path):
    measures = [name for name in RIDE_FEATURES if name.endswith(("_km", "_minutes"))]

    def make_ride(ride_id, values):
        return make_event(
            ride_id, steps.COMPLETED, **dict(zip(measures, map(int, values)))
        )

    inlier_values = np.random.default_rng(0).normal(20, 4, size=(1000, len(measures)))
    append_table_file(
        tmp_path / "old",
        "ride_events",
        *[make_ride("old", values) for values in inlier_values],
    )
    append_table_file(
        tmp_path / "new",
        "ride_events",
        make_ride("plain", [20] * 4),
        make_ride("absurd", [999] * 4),
    )
    train_dir, test_dir, saved_model_dir = (
        str(tmp_path / name) for name in ("old", "new", "model")
    )

    jobs.train_ride_outlier_model(spark, train_dir, saved_model_dir)
    assert as_values(
        jobs.top_outlier_rides(spark, test_dir, saved_model_dir), "ride_id"
    ) == ["absurd"]
    explanations_df = jobs.explain_outlier_rides(
        spark, test_dir, saved_model_dir, ride_id="absurd"
    )
    assert as_values(explanations_df.where("contribution < 0"), "feature") == sorted(
        measures
    )


def test_stream_scores_new_rides_with_saved_model_without_refitting(
    spark, tmp_path, scores, completions, model_dir
):
    def append_and_score(*levels):
        messages = [
            message(make_event(str(level), steps.COMPLETED, traffic_level=level))
            for level in levels
        ]
        append_table_file(
            tmp_path,
            "ride_messages",
            *messages,
            message(make_event("other step", steps.PAID)),
            message("{"),
        )
        return score_new_rides(
            spark, str(tmp_path), StreamOptions(str(tmp_path / "output")), model_dir
        )

    append_and_score("LOW")
    scored_df = append_and_score("LOW", "GRIDLOCK", None)
    known_levels = as_values(
        completions.select("traffic_level").dropna().distinct(), "traffic_level"
    )
    assert as_values(scored_df, "ride_id") == ["GRIDLOCK", "LOW", "LOW", "None"]
    traffic_codes = as_mapping(
        scored_df.drop("message_id", "event_id").distinct(), "ride_id", "traffic_code"
    )
    assert traffic_codes == {
        "LOW": known_levels.index("LOW"),
        "GRIDLOCK": len(known_levels),
        "None": MISSING_VALUE,
    }
    combined_df = scored_df.unionByName(scores, allowMissingColumns=True)
    assert (
        len(
            set(
                as_values(
                    combined_df.selectExpr("anomaly + outlier_score AS threshold"),
                    "threshold",
                )
            )
        )
        == 1
    )
