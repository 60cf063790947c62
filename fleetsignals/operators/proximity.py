"""Spatiotemporal proximity join between rows of different vehicles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.geo import cartesian_m, distance_m
from fleetsignals.functions.times import to_micros, micros_between
from fleetsignals.sources.workspace import materialize

POINTS_PER_SALT = 100_000

# Cell width as a multiple of the search extent, so a probe overlaps 1.5 cells per axis on average and 2 at most.
_CELL_WIDTH = 4
_ROUNDING_MARGIN_M = 1e-3


def join_nearby(
    probes: DataFrame,
    points: DataFrame,
    radius_m: float,
    max_gap: timedelta,
    points_per_salt: int = POINTS_PER_SALT,
) -> DataFrame:
    """Join each probe to the points of other vehicles within ``radius_m`` in distance and ``max_gap`` in time.

    Both inputs must have non-null ``vehicle_id``, ``time``, ``lat`` and ``lon``; ``probes`` should be the smaller side.
    The result holds the matched rows as the structs ``probe`` and ``point``, plus ``distance_m``.

    This is an equi-join on the cells of a grid over 3D space and time. Each point is joined first to the other vehicles
    probing its cell and only then to their probes, so a high-volume vehicle's rows in a cell are never paired with each
    other. To spread skewed cells across tasks, each cell gets one salt per ``points_per_salt`` points, and its probes
    are replicated for each salt.
    """
    extents = [radius_m + _ROUNDING_MARGIN_M] * 3 + [to_micros(max_gap) + 1]

    point_cell = F.xxhash64(*map(_cell_index, _coordinates(F.col("point")), extents))
    points_by_cell = points.select(F.struct(*points.columns).alias("point")).withColumn(
        "cell", point_cell
    )
    salts_by_cell = points_by_cell.groupBy("cell").agg(
        F.ceil(F.count("*") / points_per_salt).alias("salts")
    )
    skewed_cells = materialize(salts_by_cell.filter(F.col("salts") > 1))
    num_salts = F.coalesce("salts", F.lit(1))

    exploded_probes = probes.select(F.struct(*probes.columns).alias("probe"))
    for axis, (value, extent) in enumerate(zip(_coordinates(F.col("probe")), extents)):
        cell_indices = F.sequence(
            _cell_index(value - extent, extent), _cell_index(value + extent, extent)
        )
        exploded_probes = exploded_probes.withColumn(
            f"index_{axis}", F.explode(cell_indices)
        )
    probes_by_cell = exploded_probes.select(
        "probe",
        F.xxhash64(*[f"index_{axis}" for axis in range(len(extents))]).alias("cell"),
        F.col("probe.vehicle_id").alias("prober"),
    )
    salted_probes = probes_by_cell.join(skewed_cells, "cell", "left").select(
        *probes_by_cell.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
    )

    return (
        points_by_cell.join(skewed_cells, "cell", "left")
        .select("point", "cell", F.pmod(F.xxhash64("point"), num_salts).alias("salt"))
        .join(
            salted_probes.select("cell", "salt", "prober").distinct(), ["cell", "salt"]
        )
        .filter(F.col("prober") != F.col("point.vehicle_id"))
        .join(salted_probes, ["cell", "salt", "prober"])
        .filter(F.abs(micros_between("probe.time", "point.time")) <= to_micros(max_gap))
        .select(
            "probe",
            "point",
            distance_m(F.col("probe"), F.col("point")).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def _coordinates(row: Column) -> list[Column]:
    return [*cartesian_m(row), F.unix_micros(row["time"])]


def _cell_index(value: Column, extent: float) -> Column:
    return F.floor(value / (_CELL_WIDTH * extent))
