from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from starwright.operators.keys import assign_surrogate_keys, get_max_key, build_key_map
from starwright.sources.scratch import Scratch


@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(5000)
        .withColumn("source", col("id") % 3)
        .repartition(partitions + 2)
    )
    keyed_df = assign_surrogate_keys(
        df, "key", ["source", "id"], Scratch(session), after=2**40
    )
    sorted_ids = sorted(range(5000), key=lambda id_: (id_ % 3, id_))
    assert dict(keyed_df.select("key", "id").collect()) == dict(
        enumerate(sorted_ids, 2**40 + 1)
    )


def test_assign_surrogate_keys_handles_empty_input(spark):
    keyed_df = assign_surrogate_keys(spark.range(0), "key", ["id"], Scratch(spark))
    assert keyed_df.dtypes == [("key", "bigint"), ("id", "bigint")]
    assert keyed_df.isEmpty() and get_max_key(keyed_df, "key") == 0


def test_duplicate_natural_key_maps_to_lowest_surrogate_key(spark):
    dim_df = spark.createDataFrame(
        [(9, "x"), (4, "x"), (7, "y")], "key long, id string"
    )
    assert dict(build_key_map(dim_df, "id", "key").collect()) == {"x": 4, "y": 7}
