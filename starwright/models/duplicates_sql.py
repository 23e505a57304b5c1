"""DuckDB SQL that groups duplicate customers by the transitive closure of their matches."""

from starwright.functions.expressions_sql import code

CUSTOMER_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE traits AS (
    SELECT DISTINCT {code()} AS code,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
           nullif(upper(trim(company_name, ' ')), '') AS name,
           nullif(upper(trim(postal_code, ' ')), '') AS postal_code
    FROM src_customers
),
links AS (
    SELECT a.code AS here, b.code AS there FROM traits a JOIN traits b USING (phone)
    UNION
    SELECT a.code, b.code FROM traits a JOIN traits b USING (name, postal_code)
),
reach(code, other) AS (
    SELECT code, code FROM traits
    UNION
    SELECT code, there FROM reach JOIN links ON here = other
)
SELECT code AS customer_code, min(other) AS group_code, count(*) AS group_size
FROM reach GROUP BY code
"""
