"""Revenue by period, category, product, supplier and customer.

Every report uses the facts whose order date is in the calendar, including duplicates. Facts are
aggregated before window functions are applied, so hot keys do not skew window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from starwright.functions import dates
from starwright.functions.money import (
    amount_or_zero,
    discount_rate,
    gross_total,
    apply_rate,
    sum_amount,
    sum_units,
)
from starwright.operators.lookup import lookup
from starwright.reports.star import dated_facts, with_category, with_order_day
from starwright.sources.locations import Location
from starwright.sources.warehouse import open_warehouse

_DAYS_PER_WEEK = 7
# A 52-week offset aligns weekdays for year-over-year comparisons.
_DAYS_IN_52_WEEKS = 364


def revenue_by_category_quarter(spark: SparkSession, location: Location) -> DataFrame:
    """Report revenue by year, quarter and category, with subtotals.

    ``level`` is the number of rollup columns a row is grouped by; 0 is the grand total.
    """
    warehouse = open_warehouse(spark, location)
    rollup_columns = ("year", "quarter_label", "category_name")
    daily = (
        with_category(dated_facts(warehouse), warehouse)
        .groupBy("order_date_key", "category_name")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_price").alias("revenue"),
        )
    )
    totals = (
        with_order_day(daily, warehouse)
        .withColumns(
            {
                "year": year("order_day"),
                "quarter_label": dates.quarter_label("order_day"),
            }
        )
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("level"),
            F.sum("fact_rows").alias("fact_rows"),
            sum_units("quantity").alias("total_quantity"),
            sum_amount("revenue").alias("revenue"),
        )
    )
    return totals.select(
        "level", *rollup_columns, "fact_rows", "total_quantity", "revenue"
    )


def weekly_revenue_by_country(spark: SparkSession, location: Location) -> DataFrame:
    """Report weekly revenue, order count and customer count per customer country.

    Weeks start on Sunday and never span two years. Both counts are exact distinct counts, and
    unknown customers are grouped under a null country.
    """
    warehouse = open_warehouse(spark, location)
    countries = warehouse.customers.select("customer_key", "country")
    # Pre-aggregate lines to order grain, which is sufficient for both distinct counts.
    orders = (
        dated_facts(warehouse)
        .groupBy("order_id", "customer_key", "order_date_key")
        .agg(F.sum("total_price").alias("revenue"))
    )
    orders = with_order_day(orders, warehouse)
    return (
        lookup(orders, countries, "customer_key", profile=warehouse.facts)
        .groupBy(
            year("order_day").alias("year"),
            dates.week_of_year("order_day").alias("week_of_year"),
            "country",
        )
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
            sum_amount("revenue").alias("revenue"),
        )
    )


def daily_revenue_calendar(spark: SparkSession, location: Location) -> DataFrame:
    """Return gap-filled daily revenue with trailing 7-day, year-to-date and prior-year figures.

    Days without facts have 0 revenue. ``revenue_year_ago`` is the revenue on the same weekday 52
    weeks earlier, and is null for the first 52 weeks of the series.
    """
    warehouse = open_warehouse(spark, location)
    totals_by_date_key = (
        dated_facts(warehouse)
        .groupBy("order_date_key")
        .agg(count("*").alias("fact_rows"), F.sum("total_price").alias("revenue"))
    )
    daily = with_order_day(totals_by_date_key, warehouse)
    date_spine = daily.agg(
        F.min("order_day").alias("start"), F.max("order_day").alias("end")
    ).select("start", explode(sequence("start", "end")).alias("day"))
    # Explode each day's revenue onto the dates it contributes to, avoiding an unpartitioned window.
    lag_days = col("delay")
    revenue = col("revenue")
    daily_metrics = (
        daily.withColumn(
            "delay", explode(lit([*range(_DAYS_PER_WEEK), _DAYS_IN_52_WEEKS]))
        )
        .groupBy(date_add("order_day", lag_days).alias("day"))
        .agg(
            F.sum(when(lag_days == 0, col("fact_rows"))).alias("fact_rows"),
            F.sum(when(lag_days == 0, revenue)).alias("revenue"),
            F.sum(when(lag_days < _DAYS_PER_WEEK, revenue)).alias("revenue_7d"),
            F.sum(when(lag_days == _DAYS_IN_52_WEEKS, revenue)).alias("year_ago"),
        )
    )
    ytd_window = Window.partitionBy(year("day")).orderBy("day")
    has_year_ago = datediff("day", "start") >= _DAYS_IN_52_WEEKS
    return date_spine.join(daily_metrics, "day", "left").select(
        dates.date_key("day").alias("time_key"),
        coalesce("fact_rows", lit(0)).alias("fact_rows"),
        amount_or_zero(revenue).alias("revenue"),
        amount_or_zero("revenue_7d").alias("revenue_7d"),
        amount_or_zero(F.sum(revenue).over(ytd_window)).alias("revenue_ytd"),
        when(has_year_ago, amount_or_zero("year_ago")).alias("revenue_year_ago"),
    )


def top_products_per_category(
    spark: SparkSession, location: Location, top: int = 5
) -> DataFrame:
    """Rank the top products by revenue per category and year, breaking ties by lowest key."""
    warehouse = open_warehouse(spark, location)
    yearly = (
        dated_facts(warehouse)
        .groupBy("product_key", dates.key_year("order_date_key").alias("year"))
        .agg(sum_amount("total_price").alias("revenue"))
    )
    # Spark applies the top-N limit in each task before this window, regardless of category size.
    rank_window = Window.partitionBy("year", "category_name").orderBy(
        desc("revenue"), "product_key"
    )
    return (
        yearly.join(warehouse.products, "product_key")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(
            "year",
            "category_name",
            "position",
            "product_key",
            "product_name",
            "revenue",
        )
    )


def supplier_yearly_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Report each supplier's yearly gross revenue, discounts and prior-year gross revenue.

    Stored totals ignore discounts, so both amounts are computed from price and quantity.
    ``previous_gross`` is null if the supplier had no sales in the immediately preceding year.
    """
    warehouse = open_warehouse(spark, location)
    yearly = (
        dated_facts(warehouse)
        .groupBy("supplier_key", dates.key_year("order_date_key").alias("year"))
        .agg(
            sum_amount(gross_total()).alias("gross"),
            sum_amount(apply_rate(gross_total(), discount_rate())).alias(
                "discount_given"
            ),
        )
    )
    prior_year_window = (
        Window.partitionBy("supplier_key").orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.join(warehouse.suppliers, "supplier_key").select(
        "supplier_key",
        "year",
        "company_name",
        "gross",
        "discount_given",
        F.max("gross").over(prior_year_window).alias("previous_gross"),
    )


def customer_cohorts(spark: SparkSession, location: Location) -> DataFrame:
    """Report active customers and revenue per cohort by months since first order.

    Customers present in the dimension are assigned to a cohort by the month of their first order.
    """
    warehouse = open_warehouse(spark, location)
    monthly = (
        dated_facts(warehouse)
        .groupBy("customer_key", dates.key_month("order_date_key").alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
        .join(warehouse.customers.select("customer_key"), "customer_key")
    )
    # In both windows, each partition has at most one row per calendar month.
    cohorts = (
        monthly.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"), sum_amount("revenue").alias("revenue")
        )
    )
    cohort_month = dates.month_key_to_date("cohort")
    order_month = dates.month_key_to_date("month")
    return cohorts.select(
        cohort_month.alias("cohort_month"),
        dates.months_apart(order_month, cohort_month).alias("months_since"),
        "active_customers",
        F.max("active_customers")
        .over(Window.partitionBy("cohort"))
        .alias("cohort_size"),
        "revenue",
    )
