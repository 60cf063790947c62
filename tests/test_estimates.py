"""Tests that the approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetsignals.analysis.fleet import active_vehicles, hourly_vehicle_sketches
from fleetsignals.plans import detection_sql, fleet, tuning
from fleetsignals.tracking.chatty import VehicleHeavyHitters
from tests.support.rows import (
    assert_same_rows,
    make_df,
    read_rows,
    make_reading,
    collect_rows,
    run_sql,
)


def test_active_vehicle_counts_are_exact_for_small_fleet(spark, data_dir):
    ids_by_hour = defaultdict(list)
    for row in read_rows(data_dir, "vehicle_telemetry"):
        ids_by_hour[
            row["ingest_time"].replace(minute=0, second=0, microsecond=0)
        ].append(row["vehicle_id"])
    expected = [
        {
            "hour_start": hour,
            "readings": len(ids),
            "vehicles": len(set(ids) - {None}),
            "vehicles_24h": len(
                {
                    v
                    for n in range(24)
                    for v in ids_by_hour.get(hour - timedelta(hours=n), [])
                }
                - {None}
            ),
        }
        for hour, ids in ids_by_hour.items()
    ]
    assert_same_rows(fleet.active_vehicles_approx(spark, data_dir), expected)


def test_active_vehicle_counts_for_large_fleet_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    hours, per_hour = 6, 50_000
    telemetry = spark.range(hours * per_hour).select(
        F.col("id").cast("string").alias("vehicle_id"),
        F.timestamp_seconds(F.col("id") % hours * 3600).alias("ingest_time"),
    )
    baseline, with_duplicates = (
        active_vehicles(hourly_vehicle_sketches(df))
        .drop("readings")
        .orderBy("hour_start")
        for df in (telemetry, telemetry.union(telemetry).repartition(7))
    )
    estimates = [
        count
        for row in baseline.collect()
        for count in (row.vehicles, row.vehicles_24h)
    ]
    assert estimates == pytest.approx(
        [per_hour * k for n in range(hours) for k in (1, n + 1)], rel=0.05
    )
    assert_same_rows(with_duplicates, baseline)


def test_hour_with_only_null_ids_has_zero_vehicles(spark):
    (hour,) = active_vehicles(
        hourly_vehicle_sketches(make_df(spark, [make_reading(0, vehicle=None)]))
    ).collect()
    assert (hour.readings, hour.vehicles, hour.vehicles_24h) == (1, 0, 0)


def test_quantiles_are_within_rank_error(spark, data_dir):
    pairs = f"({detection_sql.READING_DELTAS}) WHERE gap_s <= 2"
    windows = f"{detection_sql.windows()} WHERE loads > 1"
    sources = {
        "speed_drop": f"-speed_delta AS value FROM {pairs}",
        "accel_mag": f"accel_mag AS value FROM {pairs}",
        "stddev_load": f"round(stddev_load, 9) AS value FROM {windows}",
        "load_range": f"load_range AS value FROM {windows}",
    }
    values = {
        measure: [
            row["value"]
            for row in run_sql(
                f"SELECT {source} AND value IS NOT NULL ORDER BY 1", data_dir
            )
        ]
        for measure, source in sources.items()
    }
    result = tuning.detector_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (m, p) for m in sorted(values) for p in (500, 900, 990, 999)
    ]
    for measure, permille, observations, estimate in result:
        estimate = round(estimate, 9) if measure == "stddev_load" else estimate
        min_rank = bisect_left(values[measure], estimate) + 1
        max_rank = bisect_right(values[measure], estimate)
        tolerance = 0.0005 * observations + 1
        assert observations == len(values[measure])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= permille * observations / 1000
            <= max_rank + tolerance
        )


def assert_heavy_hitters(actual, vehicle_ids):
    counts = Counter(vehicle for vehicle in vehicle_ids if vehicle is not None)
    total = counts.total()
    heavy_hitters = {
        vehicle for vehicle, count in counts.items() if count > 0.005 * total
    }
    assert heavy_hitters <= {row["vehicle_id"] for row in actual}
    for row in actual:
        assert row["total"] == total
        assert counts[row["vehicle_id"]] >= 0.003 * total
        assert abs(row["readings"] - counts[row["vehicle_id"]]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    vehicle_ids = [
        row["vehicle_id"] for row in read_rows(data_dir, "vehicle_telemetry")
    ]
    assert_heavy_hitters(
        collect_rows(fleet.chatty_vehicles_approx(spark, data_dir)), vehicle_ids
    )


def test_heavy_hitter_summary_stays_bounded_for_large_fleet_and_ignores_replayed_batches(
    spark, folder
):
    rng = random.Random(7)
    batches = [
        [str(int(30_000 ** rng.random())) for _ in range(20_000)] + [None, ""] * 150
        for _ in range(4)
    ]
    heavy_hitters = VehicleHeavyHitters(folder)
    for batch_id in (0, 1, 1, 2, 3, 3):
        heavy_hitters.merge(
            spark.createDataFrame(zip(batches[batch_id]), "vehicle_id string"), batch_id
        )
        assert heavy_hitters.summary.read().count() <= 1001
    assert_heavy_hitters(
        collect_rows(heavy_hitters.read()),
        [vehicle for batch in batches for vehicle in batch],
    )
