"""Jobs for crash response and investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.analysis import crashes
from fleetsignals.detection.crash import detect_crashes
from fleetsignals.sources.dataset import read_telemetry


def crash_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize bursts of crash signals into incidents, so that a rollover is handled once.

    An incident continues while a vehicle's signals are at most 30 seconds apart, and takes its first signal's id.
    """
    return crashes.sessionize_incidents(detect_crashes(read_telemetry(spark, data_dir)))


def crash_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each crash signal with the speed before and after it and the last known position, for responders.

    Speeds come from the 30 seconds on either side. The position is the last valid GPS fix, regardless of age.
    """
    telemetry = read_telemetry(spark, data_dir)
    return crashes.with_telemetry_context(detect_crashes(telemetry), telemetry)


def multi_vehicle_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crash signals of different vehicles within 50 metres and 5 seconds of each other.

    Returns one row per pair of signals, with the lower record id first.
    """
    return crashes.find_collisions(
        crashes.geolocate_crashes(read_telemetry(spark, data_dir))
    )


def crash_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the other vehicles within 200 metres and 30 seconds of each crash signal.

    Returns one row per signal and nearby vehicle, with its minimum distance and first and last seen times.
    """
    telemetry = read_telemetry(spark, data_dir)
    return crashes.find_nearby_vehicles(crashes.geolocate_crashes(telemetry), telemetry)


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crash signal locations by density to find dangerous junctions and roads.

    Returns one row per signal with a valid GPS fix. Three signals within 100 metres form the core of a hotspot.
    """
    return crashes.cluster_hotspots(
        crashes.geolocate_crashes(read_telemetry(spark, data_dir))
    )
