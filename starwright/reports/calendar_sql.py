"""DuckDB SQL for the calendar reports."""

from starwright.functions.expressions_sql import CALENDAR, quarter, week_of_year

ORDER_CALENDAR_ATTRIBUTES_SQL = f"""
SELECT DISTINCT source_db, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key,
       dayname(order_date) AS day_name, (dayofweek(order_date) + 1)::INT AS day_of_week,
       day(order_date)::INT AS day_of_month, dayofyear(order_date)::INT AS day_of_year,
       {week_of_year("order_date")} AS week_of_year, monthname(order_date) AS month_name,
       month(order_date)::INT AS month_of_year, {quarter("order_date")} AS quarter_label,
       year(order_date)::INT AS year
FROM src_orders
"""

_OCCURRENCES = ", ".join(
    f"""(row_number() OVER (PARTITION BY date_trunc('{period}', day), dayofweek(day) ORDER BY day)
        )::INT AS in_{period}"""
    for period in ("month", "quarter", "year")
)

WEEKDAY_OCCURRENCE_SQL = f"""
WITH {CALENDAR},
orders AS (
    SELECT order_date::DATE AS day, count(DISTINCT (source_db, order_id)) AS placed
    FROM src_orders GROUP BY 1
)
SELECT time_key, (dayofweek(day) + 1)::INT AS day_of_week, {_OCCURRENCES},
       coalesce(placed, 0) AS order_count
FROM calendar LEFT JOIN orders USING (day)
"""

CALENDAR_ACTIVITY_SQL = f"""
WITH {CALENDAR}
SELECT time_key, midnight AS date, dayname(midnight) AS day,
       (dayofweek(midnight) + 1)::VARCHAR AS day_of_week, day(midnight)::VARCHAR AS day_of_month,
       dayofyear(midnight)::VARCHAR AS day_of_year, {week_of_year("midnight")}::VARCHAR AS week_of_year,
       monthname(midnight) AS month, month(midnight)::VARCHAR AS month_of_year,
       {quarter("midnight")} AS quarter_of_year, year(midnight)::VARCHAR AS year,
       (SELECT count(*) FROM dw_order_facts WHERE order_date_key = time_key) AS facts_ordered,
       (SELECT count(*) FROM dw_order_facts WHERE required_date_key = time_key) AS facts_due,
       (SELECT count(*) FROM dw_order_facts WHERE shipped_date_key = time_key) AS facts_shipped
FROM calendar
"""
