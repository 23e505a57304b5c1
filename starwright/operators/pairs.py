"""Exact co-occurrence counts for item pairs that share more than one basket.

Enumerating all pairs is quadratic in the size of the largest basket. This uses prefix filtering
instead (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
An item's ``home`` basket is the largest basket containing it. Two items that share two baskets
share at least one that is neither item's home, so each item can be excluded from its home basket
during candidate generation. The largest basket then generates no pairs, and the second largest
generates only pairs that are in the result. This misses at most one shared basket per pair, the
smaller of the two home baskets, which a lookup adds back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starwright.operators.lookup import lookup
from starwright.operators.skew import shuffle_partitions
from starwright.sources.scratch import Scratch

# Baskets with more items than this left to pair are split across tasks.
_TILE_ITEMS = 256


def find_frequent_pairs(basket_items: DataFrame, scratch: Scratch) -> DataFrame:
    """Return pairs (``item_1`` < ``item_2``) with their count of shared ``baskets``, if at least 2.

    ``basket_items`` must be materialized, with distinct, non-null ``basket`` and ``item`` rows.
    """
    candidates = scratch.keep(generate_candidate_pairs(basket_items, scratch))
    membership = basket_items.withColumn("at_home", lit(1))
    basket_count = col("away") + coalesce("at_home", lit(0))
    counts = lookup(candidates, membership, ["basket", "item"]).withColumn(
        "baskets", basket_count
    )
    return counts.filter(col("baskets") > 1).select("item_1", "item_2", "baskets")


def generate_candidate_pairs(basket_items: DataFrame, scratch: Scratch) -> DataFrame:
    """Return candidate pairs with their count of shared non-home baskets as ``away``.

    A pair's total count is one higher if the returned ``basket`` contains the returned ``item``.
    """
    probe_item = when(col("home_1") < col("home_2"), col("item_2")).otherwise(
        col("item_1")
    )
    return (
        generate_tiled_pairs(scratch.keep(_exclude_home_baskets(basket_items)))
        .groupBy(
            "item_1",
            "item_2",
            least("home_1", "home_2")["basket"].alias("basket"),
            probe_item.alias("item"),
        )
        .agg(count("*").alias("away"))
    )


def generate_tiled_pairs(basket_items: DataFrame) -> DataFrame:
    """Self-join a materialized table on ``basket``, suffixing other columns with ``_1`` and ``_2``.

    Only pairs with ``item_1`` < ``item_2`` are returned. Large baskets are split across tasks.
    """
    tiles = basket_items.groupBy("basket").agg(
        ceil(count("*") / _TILE_ITEMS).alias("tiles")
    )
    tiled = lookup(basket_items, tiles.filter(col("tiles") > 1), "basket").fillna(
        {"tiles": 1}
    )

    def build_join_side(suffix: int, tile) -> DataFrame:
        columns = (
            col(name).alias(f"{name}_{suffix}")
            for name in basket_items.drop("basket").columns
        )
        df = tiled.select("basket", tile.alias("tile"), *columns)
        # Fix the partition count: Spark cannot tell that the join output far exceeds its input.
        return df.repartition(
            shuffle_partitions(basket_items.sparkSession), "basket", "tile"
        )

    salted = build_join_side(1, pmod(xxhash64("item"), "tiles"))
    replicated = build_join_side(2, explode(sequence(lit(0), col("tiles") - 1)))
    return salted.join(replicated, ["basket", "tile"]).filter(
        col("item_1") < col("item_2")
    )


def _exclude_home_baskets(basket_items: DataFrame) -> DataFrame:
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    with_size = lookup(basket_items, sizes, "basket", "inner")
    largest_baskets = with_size.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("home")
    )
    joined = lookup(with_size, largest_baskets, "item", "inner", profile=basket_items)
    return joined.filter(col("basket") != col("home.basket")).drop("size")
