"""Exact density-based clustering (DBSCAN) of geographic positions.

Comparing all nearby pairs is quadratic in dense regions, which is exactly where clusters form. Following the grid
method of Gan and Tao ("DBSCAN Revisited", 2015), cells are small enough that all points in a cell are neighbours. A
cell with enough points forms one group of core points (a ``clump``), so only clumps need to be connected. In sparser
cells, each position is its own clump.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.geo import EARTH_RADIUS_M, cartesian_m, distance_m
from fleetsignals.operators.components import with_component
from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.measures import min_measure, count_measure, total
from fleetsignals.session import task_slots
from fleetsignals.sources.workspace import materialize

_AXES = ("x", "y", "z")
_ROUNDING_MARGIN_M = 1e-6
_POSITIONS_PER_SALT = 500
# Width, in radii, of the coarse grid cells (zones) used as the join key between positions and nearby clumps.
_ZONE_WIDTH = 2
# Estimated width of a group of positions, as a multiple of their root-mean-square distance from the centroid.
_SCATTERS_ACROSS = 3


def cluster_by_density(
    points: DataFrame, id_col: str, radius_m: float, min_points: int
) -> DataFrame:
    """Add ``neighbours``, ``role``, ``cluster_id`` and ``cluster_size`` to points with ``lat`` and ``lon``.

    A point is ``core`` if at least ``min_points`` points, including itself, lie within ``radius_m``. Otherwise it is
    ``border`` if it has a core neighbour, and ``noise`` if not. A cluster's id is the minimum ``id_col`` of its core
    points, and a border point is assigned to the neighbouring cluster with the smallest id.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    positions = materialize(_assign_boxes(points, id_col, chord_m, min_points))
    neighbour_counts = materialize(_count_neighbours(positions, radius_m, chord_m))

    neighbour_totals = neighbour_counts.groupBy("position", "clump").agg(
        F.sum("reached").alias("neighbours")
    )
    core_clumps = materialize(
        neighbour_totals.filter(F.col("neighbours") >= min_points)
        .select("clump")
        .distinct()
    )
    core_edges = (
        neighbour_counts.select("clump", "other_clump")
        .distinct()
        .join(core_clumps, "clump", "left_semi")
        .join(core_clumps.toDF("other_clump"), "other_clump", "left_semi")
    )
    clusters = materialize(
        with_component(
            core_clumps.toDF("other_clump"), "other_clump", core_edges, "cluster_id"
        )
    )

    labelled = (
        neighbour_counts.join(clusters, "other_clump", "left")
        .groupBy("position")
        .agg(
            F.sum("reached").alias("neighbours"),
            F.min("cluster_id").alias("cluster_id"),
        )
        .join(positions.select("position", "lat", "lon", "weight"), "position")
    )
    with_sizes = with_group_measures(
        labelled, "cluster_id", {"cluster_size": total(F.col("weight"))}, "position"
    )
    role = F.when(F.col("neighbours") >= min_points, "core").when(
        F.isnotnull("cluster_id"), "border"
    )
    return points.join(with_sizes, ["lat", "lon"]).select(
        *points.columns,
        "neighbours",
        role.otherwise("noise").alias("role"),
        "cluster_id",
        "cluster_size",
    )


def _assign_boxes(
    points: DataFrame, id_col: str, chord_m: float, min_points: int
) -> DataFrame:
    """Return distinct positions with their point count (``weight``), ``clump`` and ``box`` within the clump.

    Positions and clumps are identified by their minimum point id. Cells with more positions are subdivided into
    smaller boxes and spread over more salt buckets (``lanes``).
    """
    cell_size = (chord_m - _ROUNDING_MARGIN_M) / math.sqrt(len(_AXES))
    positions = (
        points.groupBy("lat", "lon")
        .agg(F.min(id_col).alias("position"), F.count("*").alias("weight"))
        .withColumns(dict(zip(_AXES, cartesian_m(F.struct("lat", "lon")))))
        .withColumn("cell", _grid_cell(F.lit(cell_size)))
    )
    offsets = [F.col(axis) - F.col("cell")[axis] * cell_size for axis in _AXES]
    cell_measures = {
        "positions": count_measure(),
        "points": total(F.col("weight")),
        "least_position": min_measure(F.col("position")),
        "squared_offsets": total(_squared_length(offsets)),
        **{f"offsets_{axis}": total(offset) for axis, offset in zip(_AXES, offsets)},
    }
    count = F.col("positions")
    centroid = [F.col(f"offsets_{axis}") / count for axis in _AXES]
    rms_distance = F.sqrt(
        F.abs(F.col("squared_offsets") / count - _squared_length(centroid))
    )
    box_size = (
        _SCATTERS_ACROSS
        * F.greatest(rms_distance, F.lit(_ROUNDING_MARGIN_M))
        / F.cbrt(count)
    )
    n_salts = F.least(
        F.ceil(count / _POSITIONS_PER_SALT), F.lit(task_slots(points.sparkSession))
    )
    clump_id = F.when(F.col("points") >= min_points, F.col("least_position")).otherwise(
        F.col("position")
    )
    return (
        with_group_measures(positions, "cell", cell_measures, "position")
        .withColumns(
            {
                "clump": clump_id,
                "box": F.xxhash64(_grid_cell(box_size)),
                "lanes": n_salts,
            }
        )
        .drop("cell", *cell_measures)
    )


def _count_neighbours(
    positions: DataFrame, radius_m: float, chord_m: float
) -> DataFrame:
    """For each position and ``other_clump``, count that clump's points within the radius as ``reached``.

    The search is hierarchical: clumps, then boxes, then individual positions. Bounding boxes fully inside the radius
    are counted in bulk, and only partially overlapping ones are expanded to the next level.
    """
    min_dists = [
        F.greatest(
            F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0)
        )
        for a in _AXES
    ]
    max_dists = [
        F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a))
        for a in _AXES
    ]
    is_contained = _squared_length(max_dists) <= (chord_m - _ROUNDING_MARGIN_M) ** 2
    is_partial_overlap = (
        _squared_length(min_dists) <= (chord_m + _ROUNDING_MARGIN_M) ** 2
    ) & ~is_contained
    probe_cols = ["position", "clump", "lat", "lon", *_AXES]
    candidates = positions.withColumnRenamed("clump", "other_clump").withColumn(
        "other_fix", F.struct("lat", "lon")
    )

    clumps = materialize(
        _replicate_to_zones(
            _bounding_boxes(candidates, "other_clump", "lanes"), chord_m
        )
    )
    clump_matches = positions.select(*probe_cols, _zone(chord_m)).join(clumps, "zone")

    # This join costs far more than its input size suggests, so salt dense clumps and set the partition count explicitly.
    boxes = _bounding_boxes(candidates, "other_clump", "box", "lanes")
    box_matches = (
        clump_matches.filter(is_partial_overlap)
        .select(
            *probe_cols,
            "other_clump",
            F.pmod(F.xxhash64("position"), F.col("lanes")).alias("lane"),
        )
        .repartition(task_slots(positions.sparkSession), "other_clump", "lane")
        .join(
            boxes.withColumn("lane", F.explode(F.expr("sequence(0, lanes - 1)"))),
            ["other_clump", "lane"],
        )
    )
    position_matches = (
        box_matches.filter(is_partial_overlap)
        .select(*probe_cols, "other_clump", "box")
        .join(
            _bounding_boxes(candidates, "other_clump", "box", "other_fix"),
            ["other_clump", "box"],
        )
        .filter(
            is_contained
            | (
                is_partial_overlap
                & (distance_m(F.struct("lat", "lon"), F.col("other_fix")) <= radius_m)
            )
        )
    )
    group_keys = ["position", "clump", "other_clump"]
    match_dfs = [
        clump_matches.filter(is_contained),
        box_matches.filter(is_contained),
        position_matches,
    ]
    matches = reduce(
        DataFrame.union, [df.select(*group_keys, "reached") for df in match_dfs]
    )
    return matches.groupBy(*group_keys).agg(F.sum("reached").alias("reached"))


def _bounding_boxes(positions: DataFrame, *group_keys: str) -> DataFrame:
    """Compute each group's bounding box and total point count (``reached``)."""
    return positions.groupBy(*group_keys).agg(
        F.sum("weight").alias("reached"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )


def _zone(chord_m: float) -> Column:
    return _grid_cell(F.lit(_ZONE_WIDTH * chord_m)).alias("zone")


def _replicate_to_zones(bounds: DataFrame, chord_m: float) -> DataFrame:
    """Replicate each bounding box to every ``zone`` that may lie within the search radius of it."""
    zone_size = _ZONE_WIDTH * chord_m
    buffer_m = chord_m + _ROUNDING_MARGIN_M
    for axis in _AXES:
        first_zone = F.floor((F.col(f"low_{axis}") - buffer_m) / zone_size)
        last_zone = F.floor((F.col(f"high_{axis}") + buffer_m) / zone_size)
        bounds = bounds.withColumn(axis, F.explode(F.sequence(first_zone, last_zone)))
    return bounds.withColumn("zone", F.struct(*_AXES)).drop(*_AXES)


def _grid_cell(cell_size: Column) -> Column:
    return F.struct(*[F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES])


def _squared_length(components: list[Column]) -> Column:
    return sum(component * component for component in components)
