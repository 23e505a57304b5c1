"""DuckDB SQL for matching renumbered orders and consolidating duplicates."""

from starwright.functions.expressions_sql import GROSS_AMOUNT, code, total


def _match_step_sql(step: int, match_columns: str) -> str:
    group_keys = f"later_source, customer, order_date, products, {match_columns}"
    return f"""
ranked_{step} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {group_keys}, source_db ORDER BY order_id) AS place
    FROM unpaired_{step - 1}
),
partnered_{step} AS MATERIALIZED (
    SELECT one.*, other.order_id AS partner
    FROM ranked_{step} one JOIN ranked_{step} other USING ({group_keys}, place)
    WHERE one.source_db <> other.source_db
),
unpaired_{step} AS (
    FROM unpaired_{step - 1} ANTI JOIN partnered_{step} USING (later_source, source_db, order_id)
)"""


# Defines the CTEs headers, twins (exact matches) and pairs (renumbered matches).
RENUMBERED_PAIRS = f"""
headers AS MATERIALIZED (SELECT DISTINCT *, {code()} AS customer FROM src_orders),
twins AS (
    SELECT one.order_id, one.source_db, other.source_db AS twin_source
    FROM headers one JOIN headers other ON one.order_id = other.order_id
    WHERE one.customer IS NOT DISTINCT FROM other.customer
      AND one.order_date IS NOT DISTINCT FROM other.order_date
),
orders AS (
    SELECT *, min(source_db) OVER (PARTITION BY customer, order_date, products) AS first_source
    FROM (
        SELECT source_db, order_id, customer, order_date,
               (required_date, shipped_date)::VARCHAR AS dates,
               list(product_id ORDER BY product_id) AS products,
               list((unit_price, quantity, discount) ORDER BY product_id)::VARCHAR AS measures
        FROM headers JOIN (SELECT DISTINCT * FROM src_order_details) USING (source_db, order_id)
        GROUP BY 1, 2, 3, 4, 5
    )
),
unpaired_0 AS MATERIALIZED (
    SELECT DISTINCT o.*, later.source_db AS later_source
    FROM orders o JOIN orders later USING (customer, order_date, products)
    WHERE later.source_db > o.first_source AND o.source_db IN (o.first_source, later.source_db)
      AND NOT EXISTS (
          FROM twins t WHERE t.order_id = o.order_id AND t.source_db = o.source_db
           AND t.twin_source <> o.source_db AND t.twin_source IN (o.first_source, later.source_db))
),
{_match_step_sql(1, "measures, dates")}, {_match_step_sql(2, "measures")}, {_match_step_sql(3, "dates")},
pairs AS MATERIALIZED (
    SELECT source_db, order_id, first_source, partner AS first_order_id, len(products) AS line_count
    FROM (FROM partnered_1 UNION ALL FROM partnered_2 UNION ALL FROM partnered_3)
    WHERE source_db = later_source
)"""

ORDER_CONSOLIDATION_SQL = f"""
WITH RECURSIVE {RENUMBERED_PAIRS},
links(source_db, order_id, next_source, next_id) AS MATERIALIZED (
    FROM (SELECT source_db, order_id, twin_source, order_id FROM twins
          UNION ALL SELECT source_db, order_id, first_source, first_order_id FROM pairs
          UNION ALL SELECT first_source, first_order_id, source_db, order_id FROM pairs)
),
reached(source_db, order_id, origin) AS (
    SELECT source_db, order_id, {{'source_db': source_db, 'order_id': order_id}} FROM headers
    UNION SELECT next_source, next_id, origin FROM reached JOIN links USING (source_db, order_id)
),
masters AS (SELECT source_db, order_id, min(origin) AS master FROM reached GROUP BY ALL),
sold AS (
    SELECT master, {GROSS_AMOUNT} AS amount,
           row_number() OVER (PARTITION BY master, product_id ORDER BY source_db, order_id) AS place
    FROM (SELECT DISTINCT * FROM src_order_details) JOIN masters USING (source_db, order_id)
)
SELECT source_db, order_id, customer_id, order_date, header_count,
       count(*) FILTER (place = 1) AS line_count,
       {total("CASE WHEN place = 1 THEN amount END")} AS gross,
       {total("CASE WHEN place > 1 THEN amount END")} AS surplus_gross
FROM (SELECT master, master.source_db, master.order_id, count(*) AS header_count
      FROM masters GROUP BY ALL)
JOIN headers USING (source_db, order_id) LEFT JOIN sold USING (master)
GROUP BY 1, 2, 3, 4, 5
"""
