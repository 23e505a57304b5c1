"""DuckDB SQL for the revenue reports."""

from starwright.functions.expressions_sql import (
    DATED_FACTS,
    GROSS_AMOUNT,
    DISCOUNT_RATE,
    quarter,
    total,
    units,
    week_of_year,
)

REVENUE_BY_CATEGORY_QUARTER_SQL = f"""
WITH {DATED_FACTS}
SELECT (3 - grouping(year) - grouping(quarter_label) - grouping(category_name))::INT AS level,
       year, quarter_label, category_name, count(*) AS fact_rows,
       {units("quantity")} AS total_quantity, {total("total_price")} AS revenue
FROM (SELECT *, year(day)::INT AS year, {quarter("day")} AS quarter_label FROM dated_facts)
LEFT JOIN dw_products USING (product_key)
GROUP BY ROLLUP (year, quarter_label, category_name)
HAVING count(*) > 0
"""

WEEKLY_REVENUE_BY_COUNTRY_SQL = f"""
WITH {DATED_FACTS}
SELECT year(day)::INT AS year, {week_of_year("day")} AS week_of_year, country,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS customer_count,
       {total("total_price")} AS revenue
FROM dated_facts LEFT JOIN dw_customers USING (customer_key)
GROUP BY 1, 2, 3
"""

DAILY_REVENUE_CALENDAR_SQL = f"""
WITH {DATED_FACTS},
series AS (
    SELECT time_key, day, count(order_date_key) AS fact_rows, {total("total_price")} AS revenue
    FROM calendar LEFT JOIN dated_facts USING (day)
    WHERE day BETWEEN (SELECT min(day) FROM dated_facts) AND (SELECT max(day) FROM dated_facts)
    GROUP BY 1, 2
)
SELECT time_key, fact_rows, revenue,
       sum(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY year(day) ORDER BY day) AS revenue_ytd,
       lag(revenue, 364) OVER (ORDER BY day) AS revenue_year_ago
FROM series
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {DATED_FACTS},
yearly AS (
    SELECT year(day)::INT AS year, category_name, product_key, product_name,
           {total("total_price")} AS revenue
    FROM dated_facts JOIN dw_products USING (product_key)
    GROUP BY 1, 2, 3, 4
)
SELECT year, category_name, (row_number() OVER ranking)::INT AS position, product_key,
       product_name, revenue
FROM yearly
WINDOW ranking AS (PARTITION BY year, category_name ORDER BY revenue DESC, product_key)
QUALIFY row_number() OVER ranking <= 5
"""

SUPPLIER_YEARLY_REVENUE_SQL = f"""
WITH {DATED_FACTS},
yearly AS (
    SELECT supplier_key, year(day)::INT AS year, company_name, {total(GROSS_AMOUNT)} AS gross,
           {total(f"round({GROSS_AMOUNT} * {DISCOUNT_RATE}, 4)")} AS discount_given
    FROM dated_facts JOIN dw_suppliers USING (supplier_key)
    GROUP BY 1, 2, 3
)
SELECT this.*, earlier.gross AS previous_gross
FROM yearly this
LEFT JOIN yearly earlier ON earlier.supplier_key = this.supplier_key
                        AND earlier.year = this.year - 1
"""

CUSTOMER_COHORTS_SQL = f"""
WITH {DATED_FACTS},
members AS (
    SELECT customer_key, date_trunc('month', min(day))::DATE AS cohort_month
    FROM dated_facts SEMI JOIN dw_customers USING (customer_key)
    GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, day)::INT AS months_since,
       count(DISTINCT customer_key) AS active_customers, cohort_size,
       {total("total_price")} AS revenue
FROM dated_facts JOIN members USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 4
"""
