"""DuckDB SQL for the fulfilment reports."""

from starwright.functions.expressions_sql import CALENDAR

SHIPPER_PUNCTUALITY_SQL = """
SELECT o.source_db, shipper_id, date_trunc('month', order_date)::DATE AS order_month,
       company_name AS shipper_company, count(*) AS order_count,
       count(shipped_date) AS shipped_count,
       count(*) FILTER (shipped_date::DATE > required_date::DATE) AS late_count,
       median(shipped_date::DATE - order_date::DATE)::DOUBLE AS median_days
FROM (SELECT DISTINCT * FROM src_orders) o
JOIN (SELECT DISTINCT * FROM src_shippers) s ON s.source_db = o.source_db AND shipper_id = ship_via
WHERE order_date IS NOT NULL AND required_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH {CALENDAR},
orders AS (
    SELECT source_db, order_date::DATE AS ordered, required_date::DATE AS due,
           coalesce(shipped_date::DATE, DATE 'infinity') AS shipped, count(*) AS alike
    FROM (SELECT DISTINCT * FROM src_orders) GROUP BY ALL
),
days AS (
    SELECT unnest((SELECT list(DISTINCT source_db) FROM src_orders)) AS source_db, day AS as_of
    FROM calendar
    WHERE day BETWEEN (SELECT min(entered_at)::DATE FROM src_orders)
                  AND (SELECT max(entered_at)::DATE FROM src_orders)
)
SELECT d.source_db, as_of, coalesce(sum(alike), 0)::BIGINT AS open_orders,
       coalesce(sum(alike) FILTER (due < as_of), 0)::BIGINT AS overdue_orders
FROM days d
LEFT JOIN orders o ON o.source_db = d.source_db AND ordered <= as_of AND shipped > as_of
GROUP BY 1, 2
"""
