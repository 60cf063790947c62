"""Tests for the ML models: labels, train/test splits, test-set metrics and behaviour on degenerate data."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fleetsignals.learning.anomalies import FEATURES as ANOMALY_FEATURES
from fleetsignals.learning.anomalies import BaselineModel
from fleetsignals.learning.expected_load import ExpectedLoadModel
from fleetsignals.learning.modes import FEATURES as MODE_FEATURES
from fleetsignals.learning.modes import OperatingModes
from fleetsignals.learning.store import ModelStore
from fleetsignals.plans import detection_sql, learning, learning_sql
from fleetsignals.sources.dataset import INPUT_SCHEMAS
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    read_rows,
    make_reading,
    collect_rows,
    run_sql,
    write_tables,
)


def area_under_roc(rows):
    ranks = pd.Series([row["score"] for row in rows]).rank()
    is_positive = np.array([row["label"] for row in rows])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assign_split(label_id):
    return "unlabelled" if label_id is None else "train" if label_id % 5 else "test"


def test_crash_signals_are_labelled_by_latest_review_within_tolerance(spark, data_dir):
    reviews = [
        review
        for review in read_rows(data_dir, "crash_reviews")
        if None not in review.values()
    ]
    expected = []
    for signal in run_sql(detection_sql.CRASH_HISTORY, data_dir):
        vehicle_reviews = (
            review for review in reviews if review["vehicle_id"] == signal["vehicle_id"]
        )
        matches = [
            review
            for review in vehicle_reviews
            if abs(review["occurred_at"] - signal["signal_time"])
            <= timedelta(seconds=5)
        ]
        latest_review = max(
            matches,
            key=lambda review: (review["reviewed_at"], review["review_id"]),
            default={},
        )
        signal_keys = {
            name: signal[name] for name in ("record_id", "vehicle_id", "signal_time")
        }
        expected.append(
            {
                **signal_keys,
                "label": latest_review.get("confirmed"),
                "split": assign_split(latest_review.get("review_id")),
            }
        )
    result = learning.crash_confirm_model(spark, data_dir)
    assert_same_rows(result.where("score BETWEEN 0 AND 1").drop("score"), expected)


def test_inspections_use_only_prior_readings_and_are_split_by_vehicle(spark, data_dir):
    result = learning.engine_fault_model(spark, data_dir)
    has_valid_score = "if(readings = 0, score IS NULL, score BETWEEN 0 AND 1)"
    assert_same_rows(
        result.where(has_valid_score).drop("score"),
        run_sql(learning_sql.INSPECTION_SPLITS, data_dir),
    )


def test_signals_are_labelled_with_severity_of_latest_valid_alert(spark, data_dir):
    start_time = min(
        row["ingest_time"] for row in read_rows(data_dir, "vehicle_telemetry")
    )
    latest_alerts = {
        (row["kind"], row["vehicle_id"], row["alert_time"]): row
        for row in brute_force.deduplicate_feed(data_dir)
        if row["severity"] in brute_force.SEVERITY_ICONS
        and isinstance(row["value"].get("vehicle_id"), str)
        if row["alert_time"] and row["alert_time"] >= start_time
    }
    result = collect_rows(learning.severity_model(spark, data_dir))
    for row in result:
        truncated_time = row["alert_time"].replace(
            microsecond=row["alert_time"].microsecond // 1000 * 1000
        )
        alert = latest_alerts.get((row["kind"], row["vehicle_id"], truncated_time), {})
        assert (row["label"], row["split"]) == (
            alert.get("severity"),
            assign_split(alert.get("record_id")),
        )
        assert row["predicted"] in brute_force.SEVERITY_ICONS
    signals = [
        run_sql(sql, data_dir)
        for sql in (detection_sql.CRASH_SIGNALS, detection_sql.ENGINE_SIGNALS)
    ]
    assert len(result) == sum(map(len, signals))


@pytest.mark.parametrize(
    ("job", "bar"),
    [(learning.crash_confirm_model, 0.8), (learning.engine_fault_model, 0.7)],
)
def test_held_out_auc_meets_threshold(spark, large_sample_dir, folder, job, bar):
    auc = area_under_roc(
        collect_rows(
            job(spark, large_sample_dir, work_dir=folder.uri).where("split = 'test'")
        )
    )
    assert auc >= bar
    assert ModelStore(folder / "models").latest_description()[
        "test_area_under_roc"
    ] == pytest.approx(auc)


def test_held_out_severity_accuracy_beats_majority_class_baseline(
    spark, large_sample_dir
):
    predictions = collect_rows(learning.severity_model(spark, large_sample_dir))
    for kind in ("CRASH", "ENGINE"):
        train, test = (
            [row for row in predictions if (row["kind"], row["split"]) == (kind, s)]
            for s in ("train", "test")
        )
        ((majority_label, _),) = Counter(row["label"] for row in train).most_common(1)
        accuracy_gain = np.mean(
            [
                (row["predicted"] == row["label"]) - (majority_label == row["label"])
                for row in test
            ]
        )
        assert accuracy_gain >= 0.05


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    tables = {name: read_rows(sample_dir, name) for name in INPUT_SCHEMAS}
    first_inspection_ids = {}
    for inspection in sorted(
        tables["engine_inspections"], key=lambda row: row["inspection_id"]
    ):
        if (
            first_inspection_ids.setdefault(
                inspection["vehicle_id"], inspection["inspection_id"]
            )
            % 5
            == 0
        ):
            inspection["fault_found"] = not inspection["fault_found"]
    for review in tables["crash_reviews"]:
        if review["review_id"] % 5 == 0 and review["confirmed"] is not None:
            review["confirmed"] = not review["confirmed"]
    for record in tables["alert_records"]:
        if record["record_id"] % 5 == 0 and record["record_value"]:
            record["record_value"] = record["record_value"].replace(b"LOW", b"CRITICAL")
    relabelled_dir = write_tables(tmp_path, **tables)
    for job in (
        learning.crash_confirm_model,
        learning.engine_fault_model,
        learning.severity_model,
    ):
        assert_same_rows(
            *(
                job(spark, data_dir).drop("label", "split")
                for data_dir in (sample_dir, relabelled_dir)
            )
        )


def test_single_class_training_set_scores_one_half(spark, tmp_path):
    review = {
        "review_id": 1,
        "vehicle_id": "V1",
        "occurred_at": timestamp_at(0),
        "reviewed_at": timestamp_at(0),
        "confirmed": True,
    }
    data_dir = write_tables(
        tmp_path,
        vehicle_telemetry=[make_reading(0, 80), make_reading(1000, 0)],
        crash_reviews=[review],
    )
    assert learning.crash_confirm_model(spark, data_dir).select(
        "split", "score"
    ).collect() == [("train", 0.5)]


def load_complete_readings(data_dir, sensor_cols):
    readings = pd.read_parquet(f"{data_dir}/vehicle_telemetry.parquet").dropna(
        subset="vehicle_id"
    )
    readings = readings[np.isfinite(readings[sensor_cols]).all(axis=1)]
    return readings.assign(window_start=readings.ingest_time.dt.floor("10s"))


def test_expected_load_matches_least_squares_fit(spark, data_dir):
    readings = load_complete_readings(
        data_dir, ["engine_load_pct", "speed_kmph", "throttle_pct"]
    )
    design_matrix = np.column_stack(
        [np.ones(len(readings)), readings.speed_kmph, readings.throttle_pct]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, readings.engine_load_pct)[0]
    expected = (
        readings.assign(fitted=fitted, error=(readings.engine_load_pct - fitted) ** 2)
        .groupby("vehicle_id", as_index=False)
        .agg(
            readings=("fitted", "size"),
            avg_load=("engine_load_pct", "mean"),
            avg_expected=("fitted", "mean"),
            rmse=("error", lambda squared_errors: squared_errors.mean() ** 0.5),
        )
    )
    assert_same_rows(
        learning.expected_load_model(spark, data_dir), expected.to_dict("records")
    )


@pytest.mark.parametrize("throttle_per_speed", [0, 0.3])
def test_expected_load_handles_constant_or_collinear_predictor(
    spark, throttle_per_speed
):
    rows = [
        make_reading(
            0, s, throttle_pct=0.1 + throttle_per_speed * s, engine_load_pct=5 + s / 2
        )
        for s in range(9)
    ]
    telemetry = make_df(spark, rows)
    assert ExpectedLoadModel.fit(telemetry).compare_vehicles(
        telemetry
    ).first().rmse == pytest.approx(0, abs=1e-9)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, data_dir):
    sensor_cols = ["speed_kmph", "engine_rpm", "engine_load_pct", "coolant_temp_c"]
    groups = load_complete_readings(data_dir, sensor_cols).groupby(
        ["vehicle_id", "window_start"]
    )
    features = (
        groups[sensor_cols]
        .mean()
        .assign(deviation=groups.engine_load_pct.std())
        .dropna()
    )
    centred = (features - features.mean()).to_numpy()
    scores = np.einsum("ij,ji->i", centred, np.linalg.solve(features.cov(), centred.T))
    expected = (
        features[[]]
        .assign(readings=groups.size(), score=scores, unusual=scores > 20)
        .reset_index()
    )
    rows = [
        {**row, "window_start": row["window_start"].to_pydatetime()}
        for row in expected.to_dict("records")
    ]
    assert_same_rows(learning.window_anomaly_scores(spark, data_dir), rows)


@pytest.mark.parametrize(
    "flaw", ["too few windows", "constant feature", "collinear features"]
)
def test_singular_covariance_returns_null_scores(spark, flaw):
    values = np.random.default_rng(8).normal(
        50, 10, (5 if flaw == "too few windows" else 40, 5)
    )
    values[:, 1] = {
        "constant feature": 0.1,
        "collinear features": 33 * values[:, 0] + 800,
    }.get(flaw, values[:, 1])
    windows = pd.DataFrame(values, columns=ANOMALY_FEATURES).assign(
        vehicle_id="V1", window_start=timestamp_at(0), readings=2
    )
    windows = spark.createDataFrame(windows)
    scored = BaselineModel.fit(windows).score(windows)
    assert {(row.score, row.unusual) for row in scored.collect()} == {(None, False)}


def test_operating_modes_form_compact_clusters_ordered_by_speed(spark, sample_dir):
    sensor_cols = ["speed_kmph", "engine_load_pct", "throttle_pct"]
    expected_means = (
        load_complete_readings(sample_dir, sensor_cols)
        .groupby(["vehicle_id", "window_start"])[sensor_cols]
        .mean()
    )
    windows = pd.DataFrame(
        collect_rows(
            learning.operating_modes(spark, sample_dir).orderBy(
                "vehicle_id", "window_start"
            )
        )
    )
    features = windows[list(MODE_FEATURES)]
    np.testing.assert_allclose(features, expected_means)

    scaled = features / features.std()
    centroids = scaled.groupby(windows.mode_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == list(range(6))
        and centroids.avg_speed.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == windows.mode_id).mean() >= 0.95
    assert (
        distances[range(len(scaled)), windows.mode_id].sum()
        <= 0.25 * ((scaled - scaled.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_mode_count_equals_distinct_point_count_up_to_cluster_limit(spark, distinct):
    speeds = (
        [0.0] * 500
        + [n * 1e-3 for n in range(distinct - 1)]
        + [90.0] * (500 if distinct > 1 else 0)
    )
    windows = spark.createDataFrame(
        [(speed, 0.1, 0.1) for speed in speeds], list(MODE_FEATURES)
    )
    assignments = (
        OperatingModes.fit(windows).assign(windows).distinct().orderBy("avg_speed")
    )
    modes = [row.mode_id for row in assignments.collect()]
    assert (
        len(modes) == distinct
        and modes == sorted(modes)
        and set(modes) == set(range(min(distinct, 6)))
    )
