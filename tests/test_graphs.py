"""Test connected components and frequent pairs against brute-force results.

The inputs are chosen to break naive implementations.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

from pyspark.sql.functions import lit

from starwright.operators.components import connected_components, star_edges
from starwright.operators.pairs import generate_candidate_pairs, find_frequent_pairs
from starwright.sources.scratch import Scratch


class CountingScratch(Scratch):
    tables = 0

    def keep(self, rows):
        self.tables += 1
        return super().keep(rows)


def test_connected_components_converge_in_few_iterations_on_long_chains(spark):
    nodes = random.Random(7).sample(range(10_000), 1500)
    chains = [nodes[:1000], sorted(nodes[1000:1498]), nodes[1498:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    scratch = CountingScratch(spark)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long"), scratch
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)
    assert scratch.tables <= 12


def test_star_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(50_000).withColumn("phone", lit("switchboard"))
    assert star_edges(members_df.union(members_df), "phone", "id").count() == 49_999


def contents(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return Scratch(spark).keep(spark.createDataFrame(rows, "basket long, item long"))


def test_frequent_pairs_match_brute_force_with_several_large_baskets(spark):
    rng = random.Random(3)
    sizes = [450, 400, 400, 300, *(rng.randint(1, 6) for _ in range(300))]
    baskets = [sorted(rng.sample(range(500), size)) for size in sizes]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    actual = (
        find_frequent_pairs(contents(spark, baskets), Scratch(spark))
        .toArrow()
        .to_pydict()
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert sorted(zip(*actual.values())) == expected


def test_oversized_basket_adds_support_but_generates_no_candidate_pairs(spark):
    baskets_df = contents(spark, [range(30_000), [1, 2], [2, 3, 40_000]])
    assert generate_candidate_pairs(baskets_df, Scratch(spark)).count() == 2
    actual = find_frequent_pairs(baskets_df, Scratch(spark)).collect()
    assert sorted(map(tuple, actual)) == [(1, 2, 2), (2, 3, 2)]
