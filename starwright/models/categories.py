"""Product category prediction from the words in the product name.

The naive Bayes model consists only of product counts per category and word. Each product's own
contribution is subtracted before it is scored, which gives exact leave-one-out predictions from a
single training pass. This allows a prediction to disagree with the product's assigned category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    first,
    inline,
    lit,
    log,
    log1p,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    upper,
    when,
)

from starwright.operators.lookup import lookup
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import checkpointed
from starwright.tables import CATEGORIES, PRODUCTS

# The empty token is added to every name, so its counts are the category sizes.
_PRIOR_TOKEN = ""
# Pseudo-count per word, distributed across categories in proportion to their priors.
_SMOOTHING = 2.0


def product_category_model(spark: SparkSession, location: Location) -> DataFrame:
    """Predict each product's category, to fill in missing categories and flag incorrect ones.

    ``known_category_id`` is the assigned category if it exists in the product's source, and
    ``confidence`` is the probability of the predicted category.
    """
    extracts = open_extracts(spark, location)
    categories = extracts.distinct(CATEGORIES).select(
        *CATEGORIES.primary_key, col("category_id").alias("known_category_id")
    )
    products = lookup(extracts.table(PRODUCTS), categories, CATEGORIES.primary_key)

    is_prior = col("word") == _PRIOR_TOKEN
    leave_one_out_counts = col("others")
    scored = (
        _with_leave_one_out_counts(checkpointed(_product_words(products)))
        .select("product_id", "word", "others", inline("listings"))
        .groupBy(*PRODUCTS.primary_key, "known_category_id")
        .agg(
            first(when(is_prior, leave_one_out_counts), ignorenulls=True).alias(
                "sizes"
            ),
            collect_list(when(~is_prior, leave_one_out_counts)).alias("word_counts"),
        )
        .withColumn("catalogue", _deterministic_sum(map_values("sizes")))
        .withColumn("scores", _log_posteriors())
        .withColumn("best", array_max("scores"))
    )
    best = col("best")
    sum_exp = _deterministic_sum(
        transform("scores", lambda x: exp(x["score"] - best["score"]))
    )
    # A catalogue's only labelled product has no scores, so fall back to the only available label.
    return scored.select(
        *PRODUCTS.primary_key,
        "known_category_id",
        coalesce(best["label"], array_min(map_keys("sizes"))).alias(
            "predicted_category_id"
        ),
        when(best.isNull(), 0.0).otherwise(1 / sum_exp).alias("confidence"),
    )


def _product_words(products: DataFrame) -> DataFrame:
    """Return one row per product and word, with the ``listings`` (source and label) that use it."""
    name = upper(coalesce("product_name", lit("")))
    words = array_union(split(name, r"[^\p{L}\p{N}]+"), array(lit(_PRIOR_TOKEN)))
    return (
        products.withColumn("word", explode(words))
        .groupBy("product_id", "word")
        .agg(collect_set(struct("source_db", "known_category_id")).alias("listings"))
        .withColumn(
            "labels", array_distinct(array_compact("listings.known_category_id"))
        )
    )


def _with_leave_one_out_counts(product_words: DataFrame) -> DataFrame:
    """Add ``others``, which maps each label to the number of other products that have the word."""
    # Each word's map has at most one entry per category, regardless of how many products use it.
    counts = (
        product_words.select("word", explode("labels").alias("label"))
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(map_from_entries(collect_list(struct("label", "count"))).alias("counts"))
    )
    leave_one_out_counts = transform_values(
        "counts",
        lambda label, count: count - array_contains("labels", label).cast("int"),
    )
    return lookup(product_words, counts, "word").withColumn(
        "others", leave_one_out_counts
    )


def _log_posteriors() -> Column:
    """Return the unnormalised log posterior of each ``label`` assigned to another product."""

    def score_category(category: Column) -> Column:
        label = category["key"]
        prior = category["value"] / col("catalogue")
        log_likelihoods = transform(
            "word_counts",
            lambda counts: log1p(
                coalesce(counts[label], lit(0)) / (_SMOOTHING * prior)
            ),
        )
        return struct(
            (log(prior) + _deterministic_sum(log_likelihoods)).alias("score"),
            label.alias("label"),
        )

    return transform(
        map_entries(map_filter("sizes", lambda _, size: size > 0)), score_category
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum an array in sorted order so that floating-point rounding is independent of row order."""
    return aggregate(sort_array(values), lit(0.0), lambda acc, value: acc + value)
