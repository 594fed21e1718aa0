"""Tests that the models are accurate on held-out data, reproducible and free of data leakage."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from planlake.functions.pricing import KNOWN_PLANS, PLAN_PRICES
from planlake.models import (
    cancellation,
    forecast,
    queries,
    recommendation,
    segments,
    unusual,
)
from planlake.session import settings
from planlake.sources.dataset import read_events
from tests.building import at, format_epoch_millis, make_event, make_events_df
from tests.comparing import collect_sorted_rows, read_update_sequences

CUTOFF_MILLIS_TEXT = format_epoch_millis(queries.CUTOFF)


@pytest.fixture(scope="module")
def sequences(large_data) -> dict[str, list[dict]]:
    return read_update_sequences(large_data)


def test_risk_scores_meet_auc_and_calibration_thresholds_after_cutoff(
    spark, large_data, sequences
):
    horizon_end = format_epoch_millis(queries.CUTOFF + cancellation.HORIZON)
    cancelled = {}
    for uid, updates in sequences.items():
        prior_updates = [
            row for row in updates if row["updatedat"] < CUTOFF_MILLIS_TEXT
        ]
        if prior_updates and prior_updates[-1]["status"] == "Active":
            horizon_statuses = [
                row["status"]
                for row in updates
                if CUTOFF_MILLIS_TEXT <= row["updatedat"] < horizon_end
            ]
            cancelled[uid, prior_updates[-1]["plan"]] = "Cancelled" in horizon_statuses

    predictions = collect_sorted_rows(queries.cancellation_risk(spark, large_data))
    assert [row[:2] for row in predictions] == sorted(cancelled)
    risk_scores = np.array([row[2] for row in predictions])
    labels = np.array([cancelled[row[:2]] for row in predictions])
    area_under_roc = (
        np.sign(risk_scores[labels, None] - risk_scores[~labels]).mean() + 1
    ) / 2
    assert area_under_roc >= 0.62
    assert abs(risk_scores.mean() - labels.mean()) <= 0.05


def test_updates_after_cutoff_do_not_leak_into_risk_scores(spark, small_data, tmp_path):
    events_df = read_events(spark, small_data)
    pre_cutoff_df = events_df.filter(col("updatedat") < CUTOFF_MILLIS_TEXT).repartition(
        5
    )
    results = [
        collect_sorted_rows(
            cancellation.score_risk(df, queries.CUTOFF, str(tmp_path / name)).drop(
                "label"
            )
        )
        for name, df in (("all", events_df), ("earlier", pre_cutoff_df))
    ]
    assert results[0] == results[1] and len({risk for *_, risk in results[0]}) > 1


@pytest.mark.parametrize(
    ("history", "risk"),
    [
        ([], 0.0),
        (
            [
                make_event(1, "stays", at(days=40)),
                make_event(2, "stays", at(days=70), status=None),
            ],
            0.0,
        ),
        (
            [
                make_event(1, "goes", at(days=40)),
                make_event(2, "goes", at(days=70), status="Cancelled"),
            ],
            1.0,
        ),
    ],
    ids=["no examples", "nobody cancelled", "everybody cancelled"],
)
def test_risk_scoring_handles_empty_or_single_class_training_data(
    spark, tmp_path, history, risk
):
    events_df = make_events_df(spark, *history, make_event(9, "new", at(days=80)))
    scored_df = cancellation.score_risk(
        events_df, queries.CUTOFF, str(tmp_path / "model")
    )
    assert collect_sorted_rows(scored_df.select("uid", "risk")) == [("new", risk)]
    assert cancellation.evaluate_risk(scored_df).area_under_roc is None


def test_recommendations_beat_most_common_plan_baseline(
    spark, large_data, sequences, tmp_path
):
    first_updates = {uid: updates[0] for uid, updates in sequences.items()}
    holdout_plans = {
        uid: row["plan"]
        for uid, row in first_updates.items()
        if row["updatedat"] >= CUTOFF_MILLIS_TEXT
    }
    training_plan_counts = Counter(
        row["plan"] for uid, row in first_updates.items() if uid not in holdout_plans
    )
    most_common_plan = max(KNOWN_PLANS, key=training_plan_counts.get)

    events_df = read_events(spark, large_data)
    recommendations_df = recommendation.recommend_plans(
        events_df, queries.CUTOFF, str(tmp_path / "model")
    )
    predictions = collect_sorted_rows(recommendations_df.drop("commonest_plan"))
    assert [row[:2] for row in predictions] == sorted(holdout_plans.items())
    known_plan_pairs = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual in KNOWN_PLANS
    ]
    accuracy = np.mean([actual == predicted for actual, predicted in known_plan_pairs])
    baseline_accuracy = np.mean(
        [actual == most_common_plan for actual, _ in known_plan_pairs]
    )
    assert accuracy >= baseline_accuracy + 0.05
    metrics = recommendation.evaluate_recommendations(recommendations_df)
    assert metrics.accuracy == pytest.approx(accuracy)
    assert metrics.commonest_plan_accuracy == pytest.approx(baseline_accuracy)
    assert (
        collect_sorted_rows(queries.plan_recommendation(spark, large_data))
        == predictions
    )


@pytest.mark.parametrize("plan", ["Basic", "Bronze", "Student", "unknown"])
def test_recommendations_handle_empty_or_single_class_training_data(
    spark, tmp_path, plan
):
    holdout_event = make_event(2, "new", queries.CUTOFF, plan=None)
    events_df = make_events_df(spark, make_event(1, "old", plan=plan), holdout_event)
    recommendations_df = recommendation.recommend_plans(
        events_df, queries.CUTOFF, str(tmp_path / "model")
    )
    expected = plan if plan in KNOWN_PLANS else None
    assert collect_sorted_rows(recommendations_df) == [
        ("new", None, expected, expected)
    ]


@pytest.mark.parametrize("dataset", ["small_data", "large_data"])
def test_segments_have_low_inertia_and_are_reproducible(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assignments = collect_sorted_rows(queries.subscription_segments(spark, data_dir))
    assert [row[:4] for row in assignments] == [
        (
            uid,
            PLAN_PRICES.get(updates[-1]["plan"], 0),
            len(updates),
            (int(updates[-1]["updatedat"]) - int(updates[0]["updatedat"]))
            // 86_400_000,
        )
        for uid, updates in sorted(read_update_sequences(data_dir).items())
    ]
    features = np.array(
        [(float(price), math.log(n), days) for _, price, n, days, _ in assignments]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()

    repartitioned_df = segments.build_subscription_features(
        read_events(spark, data_dir)
    ).repartition(7)
    reassigned_df = segments.assign_segments(
        repartitioned_df, segments.fit_segments(repartitioned_df)
    )
    assert collect_sorted_rows(reassigned_df) == assignments


def test_subscriptions_with_identical_features_share_a_segment(spark):
    features_df = segments.build_subscription_features(
        make_events_df(spark, make_event(1, "a"), make_event(2, "b"))
    )
    assignments_df = segments.assign_segments(
        features_df, segments.fit_segments(features_df)
    )
    assert collect_sorted_rows(assignments_df.select("uid", "segment")) == [
        ("a", 0),
        ("b", 0),
    ]


def test_forecast_beats_constant_baseline_without_leaking_holdout_week(
    spark, large_data
):
    events_df = read_events(spark, large_data)
    forecast_df = forecast.forecast_volume(events_df)
    metrics = forecast.evaluate_forecast(forecast_df)
    assert metrics.error <= 0.7 * metrics.constant_error

    predictions = collect_sorted_rows(queries.hourly_volume_forecast(spark, large_data))
    holdout_df = events_df.filter(col("received_at") >= predictions[0][0])
    assert (
        len(predictions) == 168
        and sum(actual for _, actual, _ in predictions) == holdout_df.count()
    )
    doubled_df = forecast.forecast_volume(events_df.union(holdout_df)).drop(
        "constant_rows"
    )
    assert collect_sorted_rows(doubled_df) == [
        (hour, 2 * actual, predicted) for hour, actual, predicted in predictions
    ]


def test_forecast_is_zero_without_training_history(spark):
    predictions = collect_sorted_rows(
        forecast.forecast_volume(
            make_events_df(spark, make_event(1, "a", at(minutes=5)))
        )
    )
    assert predictions == [
        (at(hours=hour), int(hour == 0), 0.0, 0.0) for hour in range(-167, 1)
    ]


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_anomaly_scores_match_reference_formula(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    change_counts_by_uid = {
        uid: Counter(
            (field, old[field], new[field])
            for old, new in pairwise(updates)
            for field in unusual.TRACKED_FIELDS
            if old[field] != new[field]
        )
        for uid, updates in read_update_sequences(data_dir).items()
    }
    subscriptions_per_change = Counter(
        change for changes in change_counts_by_uid.values() for change in changes
    )
    scored_rows = queries.unusual_subscription_scores(spark, data_dir).collect()
    assert sorted(row.uid for row in scored_rows) == sorted(change_counts_by_uid)
    for row in scored_rows:
        score_terms = [
            math.log2(len(change_counts_by_uid) / subscriptions_per_change[change])
            * (1 + math.log2(count))
            for change, count in change_counts_by_uid[row.uid].items()
        ]
        assert row.score == pytest.approx(
            sum(score_terms), abs=0.001 * len(score_terms)
        )
        assert row.rank == 1 + sum(other.score > row.score for other in scored_rows)


def test_flapping_subscription_outranks_subscriptions_with_common_changes(spark):
    normal_events = [
        make_event(n, f"u{n // 2}", status=("Awaiting", "Active")[n % 2])
        for n in range(40)
    ]
    flapping_events = [
        make_event(100 + n, "flaps", payment_method=("Card", "Slip")[n % 2])
        for n in range(6)
    ]
    scores_df = unusual.score_subscriptions(
        make_events_df(spark, *normal_events, *flapping_events)
    )
    top_ranked_df = scores_df.filter("rank = 1").select(
        "uid", "n_changes", "main_change"
    )
    assert collect_sorted_rows(top_ranked_df) == [
        ("flaps", 5, "payment_method: 'Card' -> 'Slip'")
    ]


def test_models_return_valid_predictions_on_edge_case_data(spark, awkward_data):
    risk_scores = [
        risk
        for *_, risk in collect_sorted_rows(
            queries.cancellation_risk(spark, awkward_data)
        )
    ]
    assert risk_scores and all(0 <= risk <= 1 for risk in risk_scores)
    plans = {
        plan
        for *_, plan in collect_sorted_rows(
            queries.plan_recommendation(spark, awkward_data)
        )
    }
    assert plans and plans <= set(KNOWN_PLANS)
    volumes = [
        volume
        for *_, volume in collect_sorted_rows(
            queries.hourly_volume_forecast(spark, awkward_data)
        )
    ]
    assert len(volumes) == 168 and all(0 <= volume < math.inf for volume in volumes)


@pytest.mark.parametrize(
    "query",
    [
        queries.cancellation_risk,
        queries.plan_recommendation,
        queries.subscription_segments,
        queries.hourly_volume_forecast,
    ],
)
def test_training_data_is_removed_from_scratch_dir(spark, small_data, tmp_path, query):
    with settings(spark, {"planlake.scratch.dir": str(tmp_path)}):
        assert query(spark, small_data).count() > 0
    dir_prefixes = {folder.name.partition("-")[0] for folder in tmp_path.iterdir()}
    assert "result" in dir_prefixes and "rows" not in dir_prefixes
