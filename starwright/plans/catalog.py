"""Register the warehouse tables in the catalog for SQL users and reporting tools.

Each table is a view over its published directories only, so staged and superseded writes are never
visible. Later loads at the same location update the views, and ``Store.attach`` registers them in
another session.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starwright.functions.money import sum_amount, sum_units
from starwright.operators.reshape import union_with_label
from starwright.plans.build import STAR_TABLES
from starwright.plans.refresh import warehouse_refresh
from starwright.schema import TableSpec
from starwright.sources.locations import Location
from starwright.sources.scratch import checkpointed
from starwright.sources.store import Store
from starwright.sources.views import view_name
from starwright.sources.warehouse import Warehouse, open_warehouse
from starwright.tables import FACT_ORDERS


def publish_to_catalog(warehouse: Warehouse, store: Store, database: str) -> None:
    """Copy the five star schema tables to ``store`` and register them as views in ``database``."""
    warehouse.copy_to(store, STAR_TABLES)
    store.show_in_catalog(database, (spec.name for spec in STAR_TABLES))


def warehouse_catalog(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    database: str = "",
) -> DataFrame:
    """Publish the warehouse to the catalog, refresh it, and summarise the views before and after.

    The summary has each table's row count and the count and total price of the facts that reference
    it. If ``database`` is not given, the views are registered in a new database.
    """
    store = Store(spark, output)
    database = database or f"sales_{uuid4().hex[:12]}"
    publish_to_catalog(open_warehouse(spark, location), store, database)
    before = checkpointed(_summarise_catalog_tables(spark, database))
    warehouse_refresh(spark, location, store.location, store.location)
    return union_with_label(
        {"before": before, "after": _summarise_catalog_tables(spark, database)},
        "moment",
    )


def _summarise_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    facts = spark.table(view_name(database, FACT_ORDERS.name)).withColumn(
        "facts", lit(1)
    )

    def summarise_table(spec: TableSpec) -> DataFrame:
        df = facts
        if spec != FACT_ORDERS:
            foreign_key = next(
                field.name for field in FACT_ORDERS.fields if field.references == spec
            )
            fact_totals = facts.groupBy(foreign_key).sum("facts", "total_price")
            fact_totals = fact_totals.toDF(*spec.primary_key, "facts", "total_price")
            dimension_df = spark.table(view_name(database, spec.name))
            df = dimension_df.join(fact_totals, list(spec.primary_key), "left")
        return df.agg(
            count("*").alias("row_counts"),
            sum_units("facts").alias("linked_facts"),
            sum_amount("total_price").alias("linked_total"),
        )

    return union_with_label(
        {spec.name: summarise_table(spec) for spec in STAR_TABLES}, "table_name"
    )
