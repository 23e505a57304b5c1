"""Row count reconciliation in DuckDB SQL."""

from starwright.functions.expressions_sql import union_all

_SOURCE_TABLES = ("products", "customers", "suppliers", "order_details")
_TARGET_TABLES = ("dim_products", "dim_customers", "dim_suppliers", "fact_orders")
_SOURCE_DATABASES_SQL = " UNION ".join(
    f"SELECT source_db FROM src_{table}" for table in _SOURCE_TABLES
)


def build_row_count_sql(*warehouse_tables: str) -> str:
    source_queries = (
        f"""SELECT 'OLTP' AS source_type, d.source_db || '.{table}' AS table_name,
                   (SELECT count(*) FROM src_{table} WHERE source_db = d.source_db) AS row_counts
            FROM ({_SOURCE_DATABASES_SQL}) d""" for table in _SOURCE_TABLES
    )
    warehouse_queries = (
        f"SELECT 'OLAP', 'dw.{label}', count(*) FROM {table}"
        for label, table in zip(_TARGET_TABLES, warehouse_tables)
    )
    return f"SELECT * FROM ({union_all([*source_queries, *warehouse_queries])})"


RECONCILE_ROW_COUNTS_SQL = build_row_count_sql(
    "dw_products", "dw_customers", "dw_suppliers", "dw_order_facts"
)
