"""Registry of jobs by name, used by the CLI and schedulers.

A job takes a Spark session and the location of its tables, and returns a DataFrame.
"""

from starwright.audits import (
    counts,
    differences,
    drift,
    integrity,
    readiness,
    reconcile,
    sizing,
)
from starwright.models import categories, demand, duplicates, lateness, matching
from starwright.plans import (
    build,
    catalog,
    consolidation,
    dimensions,
    facts,
    feed,
    history,
    inferred,
    lines,
    maintenance,
    previews,
    refresh,
    staging,
    summary,
)
from starwright.reports import calendar, estimates, fulfilment, products, revenue, star
from starwright.streaming import order_lines, orders, product_feed

JOBS = {
    job.__name__: job
    for job in (
        build.warehouse_build,
        build.dim_products,
        build.dim_customers,
        build.dim_suppliers,
        build.fact_orders,
        build.quarantine_summary,
        build.warehouse_build_configured,
        catalog.warehouse_catalog,
        consolidation.order_consolidation,
        history.dim_products_history,
        inferred.fact_inferred_members,
        summary.sales_summary_refresh,
        refresh.warehouse_refresh,
        refresh.dropped_lines_retry,
        dimensions.dim_products_upsert,
        dimensions.dim_customers_upsert,
        dimensions.dim_suppliers_upsert,
        facts.fact_orders_upsert,
        facts.fact_order_lines,
        maintenance.shipped_date_backfill,
        maintenance.fact_period_reload,
        maintenance.fact_constrained_rewrite,
        maintenance.dimension_duplicate_repair,
        staging.fact_staging_join,
        staging.dropped_lines,
        staging.order_line_join,
        staging.date_role_lookup,
        previews.product_category_join,
        previews.merge_match_split,
        previews.surrogate_keys,
        lines.line_totals,
        lines.union_distinct,
        feed.conform_schema,
        feed.multi_load_merge,
        counts.reconcile_row_counts,
        reconcile.reconcile_line_flow,
        reconcile.reconcile_daily_totals,
        integrity.check_primary_key,
        integrity.check_foreign_keys,
        integrity.check_not_null,
        integrity.check_total_price,
        readiness.check_domains,
        readiness.check_merge_keys,
        readiness.check_fact_merge_keys,
        readiness.check_source_references,
        readiness.source_profile,
        differences.source_conflicts,
        differences.source_order_diff,
        differences.renumbered_orders,
        drift.dimension_drift,
        drift.fact_drift,
        sizing.approx_source_overlap,
        sizing.approx_hot_keys,
        star.star_flat_export,
        calendar.order_calendar_attributes,
        calendar.weekday_occurrence,
        calendar.calendar_activity,
        revenue.revenue_by_category_quarter,
        revenue.weekly_revenue_by_country,
        revenue.daily_revenue_calendar,
        revenue.top_products_per_category,
        revenue.supplier_yearly_revenue,
        revenue.customer_cohorts,
        products.reorder_alerts,
        products.products_bought_together,
        fulfilment.shipper_punctuality,
        fulfilment.open_order_backlog,
        estimates.approx_line_total_quantiles,
        estimates.approx_active_customers,
        order_lines.stream_fact_orders,
        order_lines.stream_line_validation,
        orders.stream_order_line_join,
        orders.stream_reconcile_counts,
        orders.stream_daily_orders,
        product_feed.stream_dim_products,
        duplicates.customer_duplicate_groups,
        matching.customer_match_model,
        categories.product_category_model,
        lateness.late_shipment_model,
        demand.category_demand_forecast,
    )
}
