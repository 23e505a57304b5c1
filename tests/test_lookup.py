from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, struct, when

from starwright.operators.lookup import lookup, prefilter_by_keys
from starwright.operators.skew import fits_broadcast, hot_keys, inputs_fit_broadcast
from starwright.plans.build import fact_orders
from starwright.reports.products import reorder_alerts
from starwright.sources.scratch import Scratch
from tests.support import assert_same_rows, get_max_partition_rows

NUM_ROWS = 96_000


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which a third of the rows are exact duplicates with key ``hot_key``."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=48).select(key.alias("key"))


def make_dimension_df(spark):
    return spark.range(0, NUM_ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot", [6, None])
def test_salted_join_matches_unsalted_join(spark_at_scale, how, hot):
    df = make_skewed_df(spark_at_scale, hot)
    dim_df = make_dimension_df(spark_at_scale)
    assert_same_rows(lookup(df, dim_df, "key", how), df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot", [6, None])
def test_lookup_spreads_hot_key_across_partitions(wide_cluster, hot):
    df = make_skewed_df(wide_cluster, hot)
    dim_df = make_dimension_df(wide_cluster)
    assert get_max_partition_rows(df.join(dim_df, "key", "left")) > NUM_ROWS / 3
    assert get_max_partition_rows(lookup(df, dim_df, "key")) < 2.5 * NUM_ROWS / 32


def test_only_hot_keys_are_salted(wide_cluster):
    assert dict(hot_keys(make_skewed_df(wide_cluster, 6), ["key"]).collect()) == {6: 43}
    assert hot_keys(make_dimension_df(wide_cluster), ["key"]) is None
    assert hot_keys(make_dimension_df(wide_cluster).limit(0), ["key"]) is None


def test_table_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")
    small, large = (
        Scratch(session).keep(make_dimension_df(session).limit(n))
        for n in (10, NUM_ROWS)
    )
    assert fits_broadcast(small) and fits_broadcast(
        small.join(small, "key").join(small, "key")
    )
    assert not fits_broadcast(large) and not fits_broadcast(small.join(large, "key"))
    assert prefilter_by_keys(large, small.select("key").filter("key <> 4")).count() == 9
    assert (
        prefilter_by_keys(
            large, large.select("key").filter("key <> 4 AND key < 20")
        ).count()
        == 10
    )
    assert prefilter_by_keys(large, small.select("key").limit(0)).isEmpty()
    assert prefilter_by_keys(small, large.select("key")) is small


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(make_dimension_df(spark), make_dimension_df(spark), "key", "full")


def test_wide_join_output_is_measured_and_not_broadcast(spark):
    materialize = Scratch(spark).keep
    changes = materialize(spark.range(20_000).withColumn("category", lit(1)))
    pictures = materialize(
        spark.sql("SELECT 1 AS category, binary(repeat('x', 12000)) AS picture")
    )
    wide_df = changes.join(pictures, "category").select(
        "id", struct("picture").alias("change")
    )
    assert inputs_fit_broadcast(wide_df) and not fits_broadcast(wide_df, ["id"])
    assert fits_broadcast(wide_df.filter("id < 100"), ["id"])
    plan = (
        lookup(changes, materialize(wide_df), "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan


def test_build_profiles_each_table_once(spark_at_scale, odd_location, monkeypatch):
    df_class = type(spark_at_scale.range(0))
    sampled_files = []

    def spy_on_sample(df, *args, original=df_class.sample, **kwargs):
        sampled_files.append(
            sorted(path.rpartition("/")[2] for path in df.inputFiles())
        )
        return original(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", spy_on_sample)
    fact_orders(spark_at_scale, odd_location)
    assert len(sampled_files) <= 9
    for table in ("src_orders", "src_order_details", "src_products"):
        assert sampled_files.count([f"{table}.parquet"]) == 1


def test_reorder_alerts_push_down_date_filter_to_fact_scan(
    spark_at_scale, odd_location
):
    plan = reorder_alerts(spark_at_scale, odd_location)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(order_date_key,19701229)" in plan
