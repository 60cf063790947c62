"""Tests for physical plan structure and the handling of skewed vehicle keys."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fleetsignals.alerts.cooldown import apply_cooldown
from fleetsignals.analysis.fleet import daily_summary
from fleetsignals.detection.crash import detect_crashes, pair_readings
from fleetsignals.detection.engine import detect_engine_faults
from fleetsignals.functions.times import SECOND
from fleetsignals.operators.duplicates import deduplicate_records
from fleetsignals.plans import fleet, ingest
from fleetsignals.session import session_settings
from fleetsignals.sources.dataset import read_telemetry
from tests.support.rows import START, get_physical_plan


@pytest.mark.parametrize(
    ("detect", "columns"),
    [
        (
            detect_crashes,
            ["record_id", "ingest_time", "vehicle_id", "speed_kmph", "accel"],
        ),
        (detect_engine_faults, ["ingest_time", "vehicle_id", "engine_load_pct"]),
    ],
)
def test_detector_prunes_columns_and_shuffles_once(spark, sample_dir, detect, columns):
    plan = get_physical_plan(detect(read_telemetry(spark, sample_dir)))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == columns
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_daily_summary_pushes_down_date_filter(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            daily_summary(read_telemetry(spark, sample_dir), START.date())
        )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(ingest_time.*LessThan\(ingest_time",
        plan,
    )


def test_validation_parses_each_body_once(spark, sample_dir):
    assert (
        get_physical_plan(ingest.ingest_extra_fields(spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize("job", [fleet.vehicle_risk_ranking])
def test_top_ten_applies_partial_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("within", [None, 2 * SECOND])
def test_pair_readings_distributes_skewed_vehicle_across_partitions(spark, within):
    readings_df = spark.range(100_000).select(
        F.col("id").alias("record_id"),
        F.timestamp_seconds("id").alias("ingest_time"),
        F.lit("busy").alias("vehicle_id"),
        F.lit(50.0).alias("speed_kmph"),
        F.expr("named_struct('x', 0d, 'y', 0d, 'z', 1d)").alias("accel"),
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        pairs_df = pair_readings(readings_df, within=within).withColumn(
            "task", F.spark_partition_id()
        )
        pair_counts = [
            count
            for _, count in pairs_df.groupBy("task").agg(F.count("prev_time")).collect()
        ]
    assert sum(pair_counts) == 99_999 and max(pair_counts) < 10_000


def test_deduplication_aggregates_before_shuffle(spark):
    records_df = spark.range(100_000).select(
        F.when(F.col("id") % 1000 == 0, F.col("id")).alias("record_id")
    )
    deduplicated_df = deduplicate_records(records_df)
    assert deduplicated_df.count() == 101
    assert re.search(
        r"Exchange .*\n.*HashAggregate", get_physical_plan(deduplicated_df)
    )


def test_building_detector_triggers_no_spark_job(spark, sample_dir):
    telemetry_df = read_telemetry(spark, sample_dir)
    job_ids_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    detect_crashes(telemetry_df)
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        job_ids_before
    )


def test_ingest_receipts_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        ingest.ingest_receipts(spark, sample_dir)
    )


def test_cooldown_avoids_python_udfs_and_unknown_vehicle_skew(spark):
    alerts_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id AS record_id",
        "timestamp_millis(id) AS ingest_time",
        "'CRASH' AS kind",
        "'LOW' AS severity",
    )
    decisions_df = apply_cooldown(
        alerts_df.withColumn(
            "vehicle_id", F.when(F.col("record_id") % 4 == 0, "storm").otherwise("?")
        )
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(decisions_df))
    notified_by_vehicle = (
        decisions_df.withColumn("task", F.spark_partition_id())
        .where("decision = 'notify'")
        .groupBy("vehicle_id")
    )
    counts = {
        row[0]: row[1:]
        for row in notified_by_vehicle.agg(
            F.count("*"), F.count_distinct("task")
        ).collect()
    }
    assert (counts["?"], counts["storm"][0]) == ((75_000, 8), 2)
