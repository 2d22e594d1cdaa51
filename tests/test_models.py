"""Tests for model accuracy on holdout dates, data leakage and edge-case inputs."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from mastwatch.models import coverage, load, outliers, tickets
from mastwatch.models.discriminant import predict_classes
from mastwatch.schemas import MEASURES, TOWER_INCIDENTS
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    make_enriched_df,
    make_df,
    make_event_row,
    make_ticket,
)
from tests.checks import (
    assert_same_rows,
    column,
    group_records,
    rows,
    parametrize_jobs,
    run_reference_sql,
)

DATASETS_WITH_LARGE = ("sample", "large", "awkward", "empty")
REALISTIC_DATASETS = ("sample", "large")


def values(records: list[dict], col_name: str) -> np.ndarray:
    return np.array([record[col_name] for record in records])


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    positives = scores[labels]
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def split_last_week(
    records: list[dict], time_col: str
) -> tuple[list[dict], list[dict]]:
    max_date = max((record[time_col].date() for record in records), default=None)
    train = [
        record for record in records if (max_date - record[time_col].date()).days >= 7
    ]
    return train, [
        record for record in records if (max_date - record[time_col].date()).days < 7
    ]


def load_deduplicated_messages(data_dir: str) -> list[dict]:
    return list(
        {
            event["message_id"]: event
            for event in run_reference_sql("history", data_dir)
        }.values()
    )


def generate_two_weeks_of_events(seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [
        make_event_row(
            hour * HOUR,
            tower_id=rng.choice("ABC"),
            download_mb=rng.uniform(10, 400),
            packet_loss=rng.uniform(0, 1.2),
            signal_strength_dbm=float(rng.randrange(-100, -60)),
        )
        for hour in range(14 * 24)
    ]


@parametrize_jobs("download_model")
def test_download_model(result, data_dir, data_set):
    train, holdout = split_last_week(load_deduplicated_messages(data_dir), "publish_ts")
    expected = sorted((event["message_id"], event["download_mb"]) for event in holdout)
    assert sorted((row["message_id"], row["download_mb"]) for row in result) == expected
    actual = values(result, "download_mb")
    predicted = values(result, "predicted_download_mb")
    assert all(0 <= value < math.inf for value in predicted)
    if data_set in REALISTIC_DATASETS:
        baseline_mae = np.abs(actual - values(train, "download_mb").mean()).mean()
        assert np.abs(actual - predicted).mean() <= 0.5 * baseline_mae


@parametrize_jobs("poor_quality_model")
def test_poor_quality_model(result, data_dir, data_set):
    _, holdout = split_last_week(load_deduplicated_messages(data_dir), "publish_ts")
    expected = sorted((event["message_id"], bool(event["poor"])) for event in holdout)
    assert sorted((row["message_id"], row["is_poor"]) for row in result) == expected
    is_poor = values(result, "is_poor")
    probabilities = values(result, "poor_probability")
    assert all(0 <= value <= 1 for value in probabilities)
    if data_set in REALISTIC_DATASETS:
        assert area_under_curve(is_poor, probabilities) >= 0.8
        assert abs(probabilities.mean() - is_poor.mean()) <= 0.1


def test_holdout_measures_do_not_leak_into_coverage_models(spark, tmp_path):
    events = [
        *generate_two_weeks_of_events(),
        make_event_row(13 * DAY, tower_id="new", technology="6G"),
    ]
    perturbed = [
        e | {"download_mb": 0.0} if e["publish_ts"] >= timestamp_at(7 * DAY) else e
        for e in events
    ]
    download_predictions, quality_predictions = [], []
    for name, variant in (("true", events), ("spoiled", perturbed)):
        variant = make_enriched_df(spark, variant)
        scored_df = coverage.score_download_holdout(variant, str(tmp_path / name))
        download_predictions.append(rows(scored_df.drop("download_mb")))
        quality_predictions.append(
            rows(coverage.score_poor_quality_holdout(variant).drop("is_poor"))
        )
    assert_same_rows(*download_predictions)
    assert_same_rows(*quality_predictions)


@parametrize_jobs("tower_risk_score", on=DATASETS_WITH_LARGE)
def test_tower_risk(result, data_dir, data_set):
    tower_days = {
        (e["tower_id"], e["publish_ts"].date())
        for e in run_reference_sql("valid_events", data_dir)
    }
    incident_days = {
        (t["tower_id"], t["opened_ts"].date())
        for t in run_reference_sql("tickets", data_dir)
    }
    max_date = max((day for _, day in tower_days), default=None)
    assert sorted(
        (r["tower_id"], r["score_date"], r["has_incident"]) for r in result
    ) == sorted(
        (tower, day, (tower, day + timedelta(1)) in incident_days)
        for tower, day in tower_days
        if 1 <= (max_date - day).days <= 7
    )
    assert all(0 <= row["risk_score"] <= 1 for row in result)
    if data_set == "large":
        labels = values(result, "has_incident")
        scores = values(result, "risk_score")
        assert area_under_curve(labels, scores) >= 0.75


def test_risk_features_do_not_leak_future_data(spark):
    events = generate_two_weeks_of_events()
    incidents = [make_ticket("A", day * DAY + HOUR, None) for day in (2, 5, 9, 10)]

    def build_features_as_of(cutoff):
        events_df = make_enriched_df(
            spark, [event for event in events if event["publish_ts"] < cutoff]
        )
        incidents_df = make_df(
            spark, [t for t in incidents if t["opened_ts"] < cutoff], TOWER_INCIDENTS
        )
        feature_rows = tickets.build_risk_features(events_df, incidents_df).collect()
        return {(row.tower_id, row.day): list(row.features) for row in feature_rows}

    full_history_features = build_features_as_of(timestamp_at(14 * DAY))
    for key, features in build_features_as_of(timestamp_at(9 * DAY)).items():
        assert features == pytest.approx(full_history_features[key])


@parametrize_jobs("incident_cause_model", on=DATASETS_WITH_LARGE)
def test_incident_causes(result, data_dir, data_set):
    max_publish_ts = max(
        (row["publish_ts"] for row in run_reference_sql("stored_rows", data_dir)),
        default=None,
    )
    eligible_tickets = [
        t
        for t in run_reference_sql("tickets", data_dir)
        if None not in (t["tower_id"], t["cause"], t["closed_ts"])
        and t["opened_ts"] < t["closed_ts"] <= max_publish_ts
    ]
    train, holdout = split_last_week(eligible_tickets, "opened_ts")
    expected = sorted((t["incident_id"], t["cause"]) for t in holdout)
    assert sorted((row["incident_id"], row["cause"]) for row in result) == expected
    assert {row["predicted_cause"] for row in result} <= {t["cause"] for t in train}
    if data_set == "large":
        assert (
            values(result, "cause") == values(result, "predicted_cause")
        ).mean() >= 0.75


@pytest.mark.parametrize("known", [None, "power"])
def test_incident_causes_with_at_most_one_known_cause(spark, known):
    incidents = [
        make_ticket("A", 0, HOUR, known),
        make_ticket("never sends", 9 * DAY, 10 * DAY, "backhaul"),
    ]
    events = make_enriched_df(spark, generate_two_weeks_of_events())
    predictions = tickets.predict_incident_causes(
        events, make_df(spark, incidents, TOWER_INCIDENTS)
    )
    assert column(predictions, "predicted_cause") == [known]


def test_predict_classes_supports_high_cardinality_labels(spark):
    train_df = spark.range(1500).selectExpr(
        "string(id) AS label", "array(id * 1D, 0D) AS features"
    )
    test_df = spark.range(0, 1500, 7).selectExpr(
        "id", "array(id + 0.2D, 0D) AS features"
    )
    predicted = dict(predict_classes(train_df, test_df).select("id", "label").collect())
    assert predicted == {row_id: str(row_id) for row_id in range(0, 1500, 7)}


@parametrize_jobs("traffic_forecast", on=DATASETS_WITH_LARGE)
def test_traffic_forecast(result, data_dir, data_set):
    hourly_counts = Counter(
        (
            event["province"],
            event["publish_ts"].replace(minute=0, second=0, microsecond=0),
        )
        for event in run_reference_sql("valid_events", data_dir)
    )
    holdout_start = max(
        (hour for _, hour in hourly_counts), default=timestamp_at(0)
    ).replace(hour=0) - timedelta(7)
    train_counts = Counter(
        province for province, hour in hourly_counts.elements() if hour < holdout_start
    )
    assert sorted(
        (r["province"], r["hour_start"], r["actual_count"]) for r in result
    ) == sorted(
        (province, hour, hourly_counts[province, hour])
        for province, event_count in train_counts.items()
        for hour in (holdout_start + timedelta(hours=n) for n in range(168))
        if event_count >= 100
    )
    assert all(0 <= row["forecast_count"] < math.inf for row in result)
    if data_set in REALISTIC_DATASETS:
        actual = values(result, "actual_count")
        seasonal_naive = [
            hourly_counts[row["province"], row["hour_start"] - timedelta(7)]
            for row in result
        ]
        error = np.abs(actual - values(result, "forecast_count")).sum()
        assert error <= 0.9 * np.abs(actual - seasonal_naive).sum()


@pytest.mark.parametrize("storm", [0, 50_000])
def test_forecast_tracks_trend_and_ignores_traffic_spike(spark, storm):
    daily_count_expr = f"bigint(2000 * pow(1.01, id)) + if(id = 3, {storm}, 0)"
    daily_counts = spark.range(29).selectExpr(
        "id AS day", f"{daily_count_expr} AS events"
    )
    events = daily_counts.selectExpr(
        "'North' AS province",
        f"timestamp_seconds(day * {DAY}) AS publish_ts",
        "explode(sequence(1, events))",
    )
    active_hours = rows(load.traffic_forecast(events).filter("actual_count > 0"))
    assert values(active_hours, "forecast_count") == pytest.approx(
        values(active_hours, "actual_count"), rel=0.05
    )


@parametrize_jobs("tower_load_clusters", on=DATASETS_WITH_LARGE)
def test_load_clusters(result, data_dir, data_set):
    events_by_tower = group_records(
        run_reference_sql("valid_events", data_dir), "tower_id"
    )
    event_counts = {
        tower: len(events)
        for (tower,), events in events_by_tower.items()
        if len(events) >= 24
    }
    result = sorted(result, key=lambda row: row["tower_id"])
    assert [(row["tower_id"], row["event_count"]) for row in result] == sorted(
        event_counts.items()
    )
    if not result:
        return
    tower_hours = [
        [event["publish_ts"].hour for event in events_by_tower[row["tower_id"],]]
        for row in result
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in tower_hours]
    )
    labels = values(result, "cluster_no")
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), labels - 1]
    assert values(result, "distance") == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    if data_set in REALISTIC_DATASETS:
        assert (assigned_distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_load_cluster_count_matches_distinct_profiles_up_to_four(spark, shapes):
    events = [
        make_event_row(min(n, shapes - 1) * HOUR, tower_id=f"T{n:02}")
        for n in range(30)
    ] * 24
    clusters = load.cluster_towers_by_load(make_enriched_df(spark, events))
    assert set(column(clusters, "cluster_no")) == set(range(1, shapes + 1))
    assert max(column(clusters, "distance")) < 1e-12


@parametrize_jobs("tower_adjusted_latency")
def test_adjusted_latency_matches_exact_ridge_solution(result, data_dir):
    events = run_reference_sql("valid_events", data_dir)
    events_by_tower = group_records(events, "tower_id")
    assert len(result) == len(events_by_tower)
    if not result:
        return
    factors = ("tower_id", "subscriber_id")
    effect_index = {
        key: n
        for n, key in enumerate({(f, event[f]) for event in events for f in factors})
    }
    mean = values(events, "latency_ms").mean()
    normal_matrix = 10 * np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    for event in events:
        indices = [effect_index[factor, event[factor]] for factor in factors]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += event["latency_ms"] - mean
    effects = np.linalg.solve(normal_matrix, rhs)
    for row in result:
        tower_events = events_by_tower[row["tower_id"],]
        assert row["event_count"] == len(tower_events)
        assert row["mean_latency_ms"] == pytest.approx(
            values(tower_events, "latency_ms").mean()
        )
        expected = mean + effects[effect_index["tower_id", row["tower_id"]]]
        assert row["adjusted_latency_ms"] == pytest.approx(expected, abs=1e-8 * mean)


@parametrize_jobs("event_outlier_scores")
def test_outlier_scores(result, data_dir):
    expected = {}
    for events in group_records(
        load_deduplicated_messages(data_dir), "technology"
    ).values():
        vectors = np.array([[event[name] for name in MEASURES] for event in events])
        vectors[:, :4] = np.log1p(vectors[:, :4])
        deviations = vectors - vectors.mean(axis=0)
        scores = [math.nan] * len(events)
        if len(events) >= 100:
            scores = (deviations @ np.linalg.inv(np.cov(vectors.T)) * deviations).sum(
                axis=1
            )
        expected.update(zip(values(events, "message_id").tolist(), scores))
    assert len(result) == len(expected)
    actual_scores = {
        row["message_id"]: row["score"] for row in result if row["score"] is not None
    }
    expected_scores = {
        message_id: score
        for message_id, score in expected.items()
        if not math.isnan(score)
    }
    assert actual_scores == pytest.approx(expected_scores, rel=1e-9)
    assert all(row["is_outlier"] is ((row["score"] or 0) > 20.515) for row in result)


def test_singular_covariance_yields_null_scores(strained):
    rng = random.Random(1)
    full_rank = [
        e | {"upload_mb": rng.random(), "latency_ms": rng.random()}
        for e in generate_two_weeks_of_events()
    ]
    constant = [
        e | {"technology": "constant", "latency_ms": 12.34} for e in full_rank[:111]
    ]
    collinear = [
        e | {"technology": "twin", "upload_mb": e["download_mb"]}
        for e in full_rank[111:222]
    ]
    events = make_enriched_df(strained, [*constant, *collinear, *full_rank[222:]])
    scored_df = outliers.outlier_scores(events).filter("score IS NOT NULL")
    assert set(column(scored_df, "technology")) == {"5G"}
    assert sum(column(scored_df, "score")) == pytest.approx(
        5 * (len(full_rank[222:]) - 1)
    )
