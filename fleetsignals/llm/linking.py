"""Cluster candidate groups into connected components without materializing all pairs in a group.

An index generates candidate *groups* such that any two similar nodes share a group. Each group is partitioned into
*tiles* of bounded size. A task compares the pairs in a tile that are not already connected and returns only a spanning
forest, so a large group of near duplicates costs about one comparison per member. Only members outside the group's
largest component are compared with all the others, after the caller has optionally filtered or split the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.llm.batches import (
    CHUNK_BYTES,
    map_batches,
    concat_ranges,
    run_start_mask,
    slices_by_weight,
)
from fleetsignals.operators.components import merge_roots, with_component
from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.measures import min_measure, total
from fleetsignals.sources.workspace import materialize

BLOCK_BYTES = 2**20
# Tiling replicates each member once per block, so shuffle size grows superlinearly for an unrefined group.
MAX_UNREFINED_BLOCKS = 1

# Fixed overhead added to each member's payload size. This bounds the number of members, and so of pairs, per tile.
_MEMBER_BYTES = 2048
_PAIR_BATCH_SIZE = 2**14

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def group_by_pivot(edges: DataFrame) -> DataFrame:
    """Convert edges from a pivot (``group``) to other nodes into distinct memberships, including the pivot's own.

    Posting lists with the same pivot are merged into one group, regardless of how many keys their members share.
    """
    non_self_edges = edges.filter(F.col("group") != F.col("node"))
    return non_self_edges.select(
        "group", F.explode(F.array("group", "node")).alias("node")
    ).distinct()


def prefilter_members(
    members: DataFrame, features: DataFrame, may_match: Column
) -> DataFrame:
    """Filter group ``members`` by their unique feature counts, without any pairwise comparison.

    ``features`` has columns ``node`` and ``feature``. ``may_match`` is a predicate over ``size`` (the node's feature
    count), ``unique`` (the number of features no other node has) and ``least_size`` (the minimum size in its group).
    """
    feature_stats = features.groupBy("feature").agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.count("*").alias("unique"),
    )
    unique = feature_stats.filter(F.col("node") == F.col("last")).select(
        "node", F.lit(0).alias("size"), "unique"
    )
    counts = (
        unique.union(features.select("node", F.lit(1), F.lit(0)))
        .groupBy("node")
        .sum("size", "unique")
    )
    with_counts = materialize(
        members.join(counts.toDF("node", "size", "unique"), "node")
    )
    with_min_size = with_group_measures(
        with_counts, "group", {"least_size": min_measure(F.col("size"))}, "node"
    )
    return materialize(with_min_size.filter(may_match).select(*members.columns))


@dataclass(frozen=True)
class PairwiseMatcher:
    """Compares members pairwise within groups, given as rows of ``group`` and ``node`` (both bigint).

    ``payloads`` has one row per node, with the value to compare in ``payload`` and its size in ``bytes``. ``prepare``
    takes the payloads of a batch of tiles and returns a predicate that maps two arrays of row indices to a match mask.
    ``refine`` takes the multi-block groups and their payloads and returns smaller groups that keep matches together.
    If payloads are expensive to shuffle, pass ``sizes`` (only ``node`` and ``bytes``) so that they are read just once.
    """

    payloads: DataFrame
    prepare: Callable[[pa.Array], PairPredicate]
    block_bytes: int = BLOCK_BYTES
    refine: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    sizes: DataFrame | None = None

    def narrow(self, groups: DataFrame) -> DataFrame:
        """Split each group that fits in one tile into connected components, dropping its unmatched members."""
        members = self._with_blocks(groups)
        fits_one_tile = F.col("blocks") == 1
        tiles = (
            members.filter(fits_one_tile)
            .select("group", "node", "node")
            .toDF("tile", "node", "known")
        )
        edges = self._links(tiles.join(self.payloads, "node"))
        return group_by_pivot(
            edges.toDF("group", "node").union(
                members.filter(~fits_one_tile).select("group", "node")
            )
        )

    def classes(self, groups: DataFrame) -> DataFrame:
        """Return each payload's ``node`` with ``class_id``, the smallest node in its connected component."""
        members = self._with_blocks(groups)
        # Hash each member of a large group to two tiles so that components found in different tiles can merge.
        block_ids = F.array(
            *[
                F.pmod(F.xxhash64("group", "node", F.lit(salt)), "blocks")
                for salt in range(2)
            ]
        )
        assigned = members.withColumn("block", F.explode(F.array_distinct(block_ids)))
        tiles, large_group_payloads = self._load(
            assigned.select(
                F.xxhash64("group", "block").alias("tile"), "node", "blocks"
            )
        )
        edges = self._links(tiles.withColumn("known", F.col("node")))
        components = materialize(
            with_component(self._weights().select("node"), "node", edges, "known")
        )

        large_groups = members.filter(F.col("blocks") > 1)
        if large_groups.isEmpty():
            return components.toDF("node", "class_id")
        edges = replace(
            self, payloads=large_group_payloads, sizes=None
        )._remaining_links(large_groups, components)
        return with_component(components, "known", edges, "class_id").select(
            "node", "class_id"
        )

    def _load(self, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``tiles`` joined with their payloads, and a payload table covering the multi-block groups.

        Expensive payloads are materialized with their tile ids, so those of large groups need a filter, not a new join.
        """
        if self.sizes is None:
            return tiles.join(self.payloads, "node"), self.payloads
        assignments = tiles.groupBy("node").agg(
            F.collect_list("tile").alias("tiles"), F.max("blocks").alias("blocks")
        )
        assigned_payloads = materialize(
            self.payloads.join(materialize(assignments), "node")
        )
        large_group_payloads = assigned_payloads.filter(F.col("blocks") > 1).select(
            *self.payloads.columns
        )
        return (
            assigned_payloads.withColumn("tile", F.explode("tiles")),
            large_group_payloads,
        )

    def _remaining_links(
        self, large_groups: DataFrame, components: DataFrame
    ) -> DataFrame:
        weighted = self._refined(large_groups).join(self._weights(), "node")
        return self._links(
            self._remaining_tiles(weighted.join(components, "node")).join(
                self.payloads, "node"
            )
        )

    def _refined(self, large_groups: DataFrame) -> DataFrame:
        is_oversized = F.col("blocks") > MAX_UNREFINED_BLOCKS
        oversized = large_groups.filter(is_oversized).drop("blocks")
        if self.refine is None or oversized.isEmpty():
            return large_groups.drop("blocks")
        refined = self.refine(
            oversized, self.payloads.join(oversized, "node", "left_semi")
        )
        return large_groups.filter(~is_oversized).drop("blocks").unionByName(refined)

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_bytes)

    def _weights(self) -> DataFrame:
        sizes = self.payloads if self.sizes is None else self.sizes
        return sizes.select(
            "node", (F.col("bytes").cast("bigint") + _MEMBER_BYTES).alias("weight")
        )

    def _with_blocks(self, groups: DataFrame) -> DataFrame:
        """Return the memberships with ``blocks``, the number of blocks their group occupies."""
        weighted = groups.join(self._weights(), "node")
        members = with_group_measures(
            weighted, "group", {"all": total(F.col("weight"))}, "node"
        )
        return materialize(
            members.select("group", "node", self._blocks(F.col("all")).alias("blocks"))
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build two-block tiles that pair each member outside its group's largest component with every other member."""
        component_weights = members.groupBy("group", "known").agg(
            F.sum("weight").alias("weight")
        )
        layouts = component_weights.groupBy("group").agg(
            F.max(F.struct("weight", "known"))["known"].alias("largest"),
            self._blocks(F.max("weight")).alias("inner"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        inner = F.col("inner")
        outer = F.col("outer")
        node_hash = F.xxhash64("node")
        in_largest = F.col("known") == F.col("largest")
        block_pairs = members.join(
            materialize(layouts.filter(outer > 0)), "group"
        ).select(
            "group",
            "node",
            "known",
            F.when(in_largest, outer + F.pmod(node_hash, inner))
            .otherwise(F.pmod(node_hash, outer))
            .alias("block"),
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
                )
            ).alias("partner"),
        )
        tile = F.xxhash64(
            "group", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return block_pairs.filter(F.col("block") != F.col("partner")).select(
            tile.alias("tile"), "node", "known"
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges between each tile's ``known`` components, with the same connectivity as all matching pairs."""
        prepare = self.prepare

        def find_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for table in _rebatch_by_tile(batches):
                predicate = prepare(table["payload"].combine_chunks())
                yield _spanning_links(
                    table["tile"].to_numpy(), table["known"].to_numpy(), predicate
                )

        projected = tiles.select("tile", "known", "payload", "bytes")
        partitioned = projected.repartition("tile").sortWithinPartitions(
            "tile", "known"
        )
        return map_batches(partitioned, find_edges, "least long, other long")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into moderately sized tables without splitting any tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(table["tile"].to_numpy()))
        tile_bytes = np.add.reduceat(table["bytes"].to_numpy().astype(np.int64), starts)
        for tile_slice in slices_by_weight(tile_bytes[:-1], CHUNK_BYTES):
            yield table[starts[tile_slice.start] : starts[tile_slice.stop]]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _spanning_links(
    tile_ids: np.ndarray, component_ids: np.ndarray, predicate: PairPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Link each known component to the lowest component id it is connected to within its tile.

    Each row is compared with the later rows of its tile in batches of increasing size, so most pairs in a dense
    component are already connected by the time they are reached and can be skipped.
    """
    is_tile_start = run_start_mask(tile_ids)
    is_component_start = is_tile_start | run_start_mask(component_ids)
    root, next_partner = _run_bounds(is_component_start)
    _, tile_end = _run_bounds(is_tile_start)
    step = 1
    while len(active_rows := np.flatnonzero(next_partner < tile_end)):
        counts = np.minimum(tile_end[active_rows] - next_partner[active_rows], step)
        left = np.repeat(active_rows, counts)
        right = concat_ranges(next_partner[active_rows], counts)
        is_disconnected = root[left] != root[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_match = predicate(left, right)
        root = merge_roots(root, left[is_match], right[is_match])
        next_partner[active_rows] += counts
        step = max(1, min(4 * step, _PAIR_BATCH_SIZE // len(active_rows)))
    is_merged = is_component_start & (component_ids[root] != component_ids)
    return component_ids[root[is_merged]], component_ids[is_merged]


def _run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each row's run."""
    bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    run_ids = np.cumsum(is_run_start)
    return bounds[run_ids - 1], bounds[run_ids]
