"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from starwright.operators.shuffles import repartition_by_keys, estimate_task_count
from starwright.operators.skew import (
    KeyProfile,
    fits_broadcast,
    inputs_fit_broadcast,
    with_salt_count,
)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    profile: KeyProfile | DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise both
    sides are shuffled and hot keys are salted: their rows are split across several tasks, and the
    matching lookup row is replicated to each. Both strategies give the same result.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``profile`` approximates the key
    distribution of ``df`` and is cheaper to scan; typically it is the source table of ``df``.
    ``tasks`` is the number of shuffle partitions, if a shuffle is needed.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df, keys):
        return df.join(broadcast(lookup_df), keys, how)
    if inputs_fit_broadcast(lookup_df):
        # Too large once decoded, but Spark would still broadcast it based on its on-disk size.
        lookup_df = lookup_df.hint("merge")

    if not isinstance(profile, KeyProfile):
        profile = KeyProfile(df if profile is None else profile, keys)
    hot_keys_df = profile.hot_keys(keys)
    if hot_keys_df is None:
        return repartition_by_keys(df, keys, tasks).join(
            repartition_by_keys(lookup_df, keys, tasks), keys, how
        )
    # Salt by input partition ID. Unlike a hash it splits exact duplicates, and unlike a random
    # number it is stable across task retries.
    row_salt = spark_partition_id() % col("_pieces")
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted = (
        with_salt_count(df, hot_keys_df).withColumn("_salt", row_salt).drop("_pieces")
    )
    replicated = (
        with_salt_count(lookup_df, hot_keys_df)
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    keys = [*keys, "_salt"]
    return (
        repartition_by_keys(salted, keys, tasks)
        .join(repartition_by_keys(replicated, keys, tasks), keys, how)
        .drop("_salt")
    )


def lookup_star(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], key_pair: Sequence[str]
) -> DataFrame:
    """Left-join each dimension on its own integer key, minimizing shuffles of the fact table.

    ``key_pair`` should have far fewer distinct combinations than there are facts. If neither of
    its dimensions can be broadcast, both are joined to those combinations, so the facts are
    shuffled once for the pair. That join follows the other shuffle joins, and broadcast joins run
    last, so few dimension columns are shuffled.
    """
    broadcast_keys = [
        key for key, dim in dimensions.items() if fits_broadcast(dim, [key])
    ]
    paired_keys = [] if set(key_pair) & set(broadcast_keys) else list(key_pair)
    single_keys = [
        key for key in dimensions if key not in (*broadcast_keys, *paired_keys)
    ]
    # A pair with one null key must still match on the other, so encode nulls as zero plus a flag.
    null_flags = {f"_no_{key}": key for key in paired_keys}

    def encode_nulls(df: DataFrame) -> DataFrame:
        filled = {key: coalesce(key, lit(0)) for key in paired_keys}
        return df.withColumns(
            {flag: isnull(key) for flag, key in null_flags.items()} | filled
        )

    composite_key = [*paired_keys, *null_flags]
    key_sets = [[key] for key in (*single_keys, *paired_keys)] + (
        [composite_key] if paired_keys else []
    )
    profile = KeyProfile(encode_nulls(facts), *key_sets)
    tasks = estimate_task_count(facts)
    joined = facts
    for key in single_keys:
        joined = lookup(joined, dimensions[key], key, profile=profile, tasks=tasks)
    if paired_keys:
        pair_lookup = facts.select(*paired_keys).distinct()
        for key in paired_keys:
            pair_lookup = lookup(pair_lookup, dimensions[key], key, profile=profile)
        joined = lookup(
            encode_nulls(joined),
            encode_nulls(pair_lookup),
            composite_key,
            profile=profile,
            tasks=tasks,
        )
        restored_keys = {
            key: when(~col(flag), col(key)) for flag, key in null_flags.items()
        }
        joined = joined.withColumns(restored_keys).drop(*null_flags)
    for key in broadcast_keys:
        joined = joined.join(broadcast(dimensions[key]), key, "left")
    return joined


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Cheaply filter out most rows of a large table whose key is not in ``keys_df``.

    This avoids shuffling the whole table for a join with a small batch. A min/max filter enables
    file skipping, and a semi join filters the remaining rows if the keys can be broadcast.
    """
    if inputs_fit_broadcast(df):
        return df
    bounds = keys_df.agg(
        *(struct(F.min(key), F.max(key)) for key in keys_df.columns)
    ).first()
    for key, (min_value, max_value) in zip(keys_df.columns, bounds):
        df = df.filter(col(key).between(min_value, max_value))
    distinct_keys = keys_df.distinct()
    if fits_broadcast(distinct_keys, distinct_keys.columns):
        return df.join(broadcast(distinct_keys), distinct_keys.columns, "semi")
    return df
