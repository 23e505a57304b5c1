"""Predicting at order time whether an order will ship after its required date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    dayofweek,
    lit,
    log1p,
    month,
    signum,
)

from starwright.functions.dates import day_of
from starwright.operators.constraints import any_null
from starwright.plans.staging import DATE_ROLES
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.tables import ORDERS


def late_shipment_model(
    spark: SparkSession, location: Location, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the probability of late shipment for each order placed on or after ``cutoff``.

    A logistic regression is trained on orders shipped before the cutoff. ``was_late`` is the
    actual outcome, for evaluation, and is null for orders that have not shipped.
    """
    order_date, required_date, shipped_date = map(day_of, DATE_ROLES)
    features = _build_features(order_date, required_date)
    orders = (
        open_extracts(spark, location)
        .distinct(ORDERS, *DATE_ROLES, "ship_via")
        .filter(~any_null(["order_date", "required_date"]))
        .withColumns({"was_late": shipped_date > required_date, **features})
    )
    # Aggregate orders with the same features and label into one weighted row, so the cost per
    # training iteration is independent of order count. Sorting makes the sums deterministic.
    train_df = (
        orders.filter((order_date < cutoff) & (shipped_date < cutoff))
        .groupBy(*features, col("was_late").cast("double").alias("label"))
        .count()
        .orderBy(*features, "label")
    )
    with Scratch(spark) as scratch:
        scored = _predict_late_probability(
            orders.filter(order_date >= cutoff), scratch.keep(train_df), list(features)
        )
    return scored.select(*ORDERS.primary_key, "was_late", "late_probability")


def _build_features(order_date: Column, required_date: Column) -> dict[str, Column]:
    """Build the features available at order time. String columns are treated as categorical."""
    lead_days = datediff(required_date, order_date)
    carrier = coalesce(col("ship_via").cast("string"), lit("none"))
    return {
        "log_lead": signum(lead_days) * log1p(F.abs(lead_days)),
        "lead": lead_days.cast("string"),
        "carrier": carrier,
        "carrier_and_lead": concat_ws(" ", carrier, lead_days.cast("string")),
        "carrier_and_source": concat_ws(" ", carrier, "source_db"),
        "weekday": dayofweek(order_date).cast("string"),
        "month": month(order_date).cast("string"),
    }


def _predict_late_probability(
    orders: DataFrame, train_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Add ``late_probability``, using a smoothed base rate if the training data lacks a class."""
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        return orders.withColumn(
            "late_probability", lit((label_counts.get(1, 0) + 1) / (total + 2))
        )

    # Feature hashing needs no vocabulary, so an unseen carrier simply gets zero weight.
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=1 << 14
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=1 / total,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(hasher.transform(orders)).withColumn(
        "late_probability", probability
    )
