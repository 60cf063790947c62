"""Frequent itemset mining for pairs and triples.

Spark's FP-growth has no limit on itemset size, so two identical baskets of 180 items would make it enumerate 2**180
itemsets. This module builds itemsets level by level instead (Apriori) and stops at size three.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.session import task_slots
from fleetsignals.sources.workspace import materialize

ITEM_COLUMNS = ("item_a", "item_b", "item_c")


def frequent_pairs_and_triples(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: Fraction,
    min_baskets: int = 1,
) -> DataFrame:
    """Find the itemsets of size two or three that meet both the ``min_baskets`` and ``min_support`` thresholds.

    ``df`` lists the items of each basket. Each output row holds the items in ascending order in ``ITEM_COLUMNS`` (the
    last is null for a pair), followed by ``baskets``, ``support`` and ``lift``.

    Only frequent items are combined. Their number is at most the mean basket size divided by ``min_support``, which
    bounds the size of every filtered basket. Identical baskets are expanded only once.
    """
    basket_items = materialize(
        df.select(*basket_cols, F.col(item_col).alias("item")).distinct()
    )
    n_baskets = basket_items.select(*basket_cols).distinct().count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(min_support * n_baskets)
    )

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    baskets = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy(*basket_cols)
        .agg(
            F.sort_array(F.collect_list("item")).alias("rest"),
            F.lit(1).alias("baskets"),
        )
    )
    suffixes = materialize(
        _sum_basket_counts(
            _explode_next_item(_sum_basket_counts(baskets, "rest"), "item_a"),
            "item_a",
            "rest",
        )
    )
    pairs = suffixes.withColumn("item_b", F.explode("rest"))
    pairs = materialize(
        _sum_basket_counts(pairs, "item_a", "item_b").filter(is_frequent)
    )

    paired_items = pairs.groupBy("item_a").agg(
        F.collect_list("item_b").alias("partners")
    )
    pruned_suffixes = (
        suffixes.join(paired_items, "item_a")
        .select(
            "item_a",
            F.sort_array(F.array_intersect("rest", "partners")).alias("rest"),
            "baskets",
        )
        .repartition(task_slots(df.sparkSession), "item_a", "rest")
    )
    triples = _explode_next_item(
        _sum_basket_counts(pruned_suffixes, "item_a", "rest"), "item_b"
    )
    triples = _sum_basket_counts(
        triples.withColumn("item_c", F.explode("rest")), *ITEM_COLUMNS
    ).filter(is_frequent)

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    expected_support = F.lit(1.0)
    support = F.col("baskets") / n_baskets
    for name in ITEM_COLUMNS:
        item_supports = frequent_items.select(
            F.col("item").alias(name), support.alias(f"{name}_support")
        )
        itemsets = itemsets.join(item_supports, name, "left")
        expected_support *= F.coalesce(f"{name}_support", F.lit(1.0))
    return itemsets.select(
        *ITEM_COLUMNS,
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _sum_basket_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def _explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``rest`` into ``output_col``, keeping only later items in ``rest`` and dropping rows with none left."""
    return (
        df.select("*", F.posexplode("rest").alias("index", output_col))
        .withColumn("rest", F.slice("rest", F.col("index") + 2, F.size("rest")))
        .filter(F.size("rest") > 0)
        .drop("index")
    )
