"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

At a sampling rate of 1.4, every document in a source is included once, and a second time with probability 0.4.
Independent sampling would randomly deviate from the target. Instead, documents are paired and probability mass,
measured in words, is randomly transferred until one has probability 0 or 1 (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998). Each transfer preserves the sum and both expectations.
In a tree reduction, each node passes its undecided document to its parent until only one remains per source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.evaluation import bind
from fleetsignals.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    materialize_lookup,
    text_or_empty,
)
from fleetsignals.sources.workspace import materialize

# Mass is stored as a fixed-point word count, so checking for probability 0 or 1 is an exact integer comparison.
_WORD_WEIGHT_SCALE = 2**24


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``share`` of the total word count, allocated across sources by ``weights``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned cyclically to
    the sources in code point order, nulls last. Each source is capped at ``max_repeats`` times its word count, and any
    shortfall is redistributed to the others by weight. ``fan_in`` is the branching factor of the reduction tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.share < 0
            or self.max_repeats < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "give weights and a share that are not negative, max_repeats >= 1 and fan_in >= 2"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` per document.

    Sizes are in words. Each source's sampled word count is within half a document of its target. Sampling is
    deterministic given the ids, sizes and seed, with ties broken by id. Null is treated as a regular source. Null or
    empty text has size 0 and no copies. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, other columns
    are ignored, and empty input returns an empty result.
    """
    return _build_plan(
        deduplicate_by_doc_id(documents.select("doc_id", "source", "text")), config
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document, with all its columns, by the number of copies that ``plan_mix`` assigns it."""
    documents = deduplicate_by_doc_id(documents)
    copy_counts = materialize_lookup(
        _build_plan(documents, config)
        .filter(F.col("copies") > 0)
        .select("doc_id", "copies")
    )
    packed = documents.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id"
    )
    return packed.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _build_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sizes = materialize(documents.select("doc_id", "source", word_count.alias("size")))
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = materialize(
        _with_source_index(totals).withColumn("weight", _source_weight(config.weights))
    )
    targets = sources.withColumnRenamed("source", "name").withColumn(
        "target", _target_words(sources, config)
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = sizes.join(
        targets, F.col("source").eqNullSafe(F.col("name"))
    ).withColumn("rate", rate)
    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    rounded_up = _round_fractional_copies(
        doc_rates, config, max_source_docs
    ).withColumn("extra", F.lit(1))
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    sampled_words = copies * F.col("size")
    return doc_rates.join(rounded_up, "doc_id", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words.alias("taken"),
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``source_no`` in code point order, nulls last. Range partitions are sorted in parallel."""
    order = F.col("source").asc_nulls_last()
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    running_count = F.sum("count").over(Window.orderBy("range"))
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", (running_count - F.col("count")).alias("before"))
    )
    source_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    return partitioned.join(offsets, "range").select(
        *sources.columns, source_index.alias("source_no")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        (F.col("source_no") % len(weights)).cast("int")
    ]


def _target_words(sources: DataFrame, config: MixConfig) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    limit = config.max_repeats * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = level * weight > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (config.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(level * weight, limit.cast("double"))
        level = next_level


def _round_fractional_copies(
    doc_rates: DataFrame, config: MixConfig, max_source_docs: int
) -> DataFrame:
    """Return the ids of the documents whose fractional copy count is rounded up."""
    capacity = F.col("size") * _WORD_WEIGHT_SCALE
    mass = F.round((F.col("rate") - F.floor("rate")) * capacity).cast("bigint")
    leaf = F.pmod(
        F.xxhash64(F.lit(config.seed), "doc_id"),
        F.ceil(F.col("documents") / config.fan_in),
    )
    entry = F.struct(capacity.alias("capacity"), "doc_id", mass.alias("mass"))
    undecided = doc_rates.filter(mass > 0).select(
        "source_no", leaf.alias("node"), entry.alias("held")
    )

    selected_by_level = []
    num_nodes = max_source_docs
    while num_nodes > 1:
        num_nodes = math.ceil(num_nodes / config.fan_in)
        # Process large documents first so that the last undecided one, and thus the rounding error, tends to be small.
        entries = F.sort_array(F.collect_list("held"), asc=False)
        grouped = undecided.groupBy("source_no", "node").agg(entries.alias("entries"))
        outcome = _pivotal_sample(
            F.col("entries"),
            F.xxhash64(F.lit(config.seed), F.lit(len(selected_by_level))),
        )
        level = materialize(
            grouped.select("source_no", "node", outcome.alias("outcome"))
        )
        selected_by_level.append(
            level.select(F.explode("outcome.winners").alias("doc_id"))
        )
        undecided = level.select(
            "source_no",
            F.floor(F.col("node") / config.fan_in).alias("node"),
            "outcome.held",
        )
    selected_at_root = undecided.filter(
        2 * F.col("held.mass") >= F.col("held.capacity")
    ).select("held.doc_id")
    return reduce(DataFrame.union, selected_by_level, selected_at_root)


def _pivotal_sample(entries: Column, salt: Column) -> Column:
    """Run sequential pivotal sampling, returning the undecided entry (``held``) and the selected ids (``winners``)."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        pivot = acc["held"]
        gain = F.least(pivot["capacity"] - pivot["mass"], entry["mass"])
        loss = F.least(pivot["mass"], entry["capacity"] - entry["mass"])
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(salt, entry["doc_id"]), 11) / 2**53
        )

        def transfer_mass(delta: Column) -> Column:
            new_pivot = pivot.withField("mass", pivot["mass"] + delta)
            new_entry = entry.withField("mass", entry["mass"] - delta)
            is_pivot_decided = (pivot["mass"] + delta) % pivot["capacity"] == 0
            return F.when(
                is_pivot_decided, build_state(new_pivot, new_entry)
            ).otherwise(build_state(new_entry, new_pivot))

        def build_state(decided: Column, undecided: Column) -> Column:
            is_selected = decided["mass"] > 0
            selected = F.when(
                is_selected, F.array_append(acc["winners"], decided["doc_id"])
            ).otherwise(acc["winners"])
            return F.struct(undecided.alias("held"), selected.alias("winners"))

        return bind(
            F.when(uniform_draw * (gain + loss) < loss, gain).otherwise(-loss),
            transfer_mass,
        )

    initial_state = F.struct(
        F.get(entries, 0).alias("held"),
        F.slice(entries["doc_id"], 1, 0).alias("winners"),
    )
    return F.aggregate(F.slice(entries, 2, F.size(entries)), initial_state, merge_entry)
