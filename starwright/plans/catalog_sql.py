"""DuckDB SQL for summarising the catalog views before and after a warehouse refresh."""

from starwright.functions.expressions_sql import CALENDAR, total, union_all
from starwright.plans.dimensions_sql import REFRESHED_DIMENSIONS
from starwright.plans.facts_sql import merged_facts
from starwright.plans.staging_sql import resolved_lines


def _catalog_summary_sql(snapshot_label: str, prefix: str, fact_table: str) -> str:
    tables = {
        f"dim_{entity}s": (
            f"{prefix}{entity}s",
            f"{entity}_key IN (SELECT {entity}_key FROM {prefix}{entity}s)",
        )
        for entity in ("product", "customer", "supplier")
    }
    tables["dim_time"] = (
        "calendar",
        "order_date_key IN (SELECT time_key FROM calendar)",
    )
    tables["fact_orders"] = (fact_table, "true")
    return union_all(
        f"""SELECT '{snapshot_label}' AS moment, '{name}' AS table_name,
                   (SELECT count(*) FROM {table}) AS row_counts, count(*) AS linked_facts,
                   {total("total_price")} AS linked_total
            FROM {fact_table} WHERE {predicate}"""
        for name, (table, predicate) in tables.items()
    )


WAREHOUSE_CATALOG_SQL = f"""
WITH {CALENDAR}, {REFRESHED_DIMENSIONS}, {resolved_lines("lines", "")},
     {merged_facts(keep_stored=True)}
FROM ({_catalog_summary_sql("before", "dw_", "dw_order_facts")} UNION ALL {_catalog_summary_sql("after", "", "facts")})
"""
