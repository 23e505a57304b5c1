"""Compare estimates with exact results on tables large enough for the sketches to approximate."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from starwright.audits.sizing import approx_hot_keys, approx_source_overlap
from starwright.functions.expressions_sql import DATED_FACTS, code
from starwright.reports.estimates import (
    approx_active_customers,
    approx_line_total_quantiles,
)
from tests.support import get_test_data_path, run_sql


@pytest.fixture(params=["given", "odd"])
def location(request, odd_location):
    return get_test_data_path("sf0.1") if request.param == "given" else odd_location


def query_exact_rows(sql, location):
    return list(zip(*run_sql(sql, location).to_pydict().values()))


def test_approx_source_overlap_is_within_five_percent(spark, location):
    keys = {
        "src_products": "product_id",
        "src_customers": code(),
        "src_suppliers": "supplier_id",
        "src_order_details": "order_id, product_id",
    }
    estimates = {
        row[0]: row[1:] for row in approx_source_overlap(spark, location).collect()
    }
    assert estimates.keys() == keys.keys()
    for table, key in keys.items():
        [exact] = query_exact_rows(
            f"""SELECT count_if(a)::INT, count_if(b)::INT,
                       count_if(a OR b)::INT, count_if(a AND b)::INT
                FROM (SELECT bool_or(source_db = 'a') AS a, bool_or(source_db = 'b') AS b
                      FROM {table} GROUP BY {key})""",
            location,
        )
        assert estimates[table] == pytest.approx(exact, rel=0.05)


def test_approx_hot_keys_are_complete_and_within_tolerance(spark, location):
    actual = approx_hot_keys(spark, location).collect()
    for column, key_expr, table in (
        ("product_id", "product_id::VARCHAR", "src_order_details"),
        ("customer_id", code(), "src_orders"),
    ):
        exact = dict(
            query_exact_rows(
                f"SELECT {key_expr}, count({column}) FROM {table} GROUP BY 1", location
            )
        )
        total = sum(exact.values())
        estimates = {
            row.key_value: row.estimated_rows for row in actual if row[0] == column
        }
        assert {
            key for key, count in exact.items() if count >= total / 100
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert exact[key] >= total / 200 >= abs(estimate - exact[key])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, location):
    sql = """SELECT category_name, list(total_price ORDER BY total_price)
             FROM dw_order_facts LEFT JOIN dw_products USING (product_key)
             WHERE total_price IS NOT NULL GROUP BY 1"""
    totals_by_category = dict(query_exact_rows(sql, location))
    actual = approx_line_total_quantiles(spark, location).collect()
    assert len(actual) == len(totals_by_category)
    for category, count, *estimates in actual:
        totals = totals_by_category[category]
        assert count == len(totals) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            tol = 1 + count / 200
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * count <= max_rank + tol
            )


def test_approx_active_customers_are_within_five_percent_for_every_period(
    spark, location
):
    sql = f"""
        WITH {DATED_FACTS}
        SELECT category_name, period, count(*), count(DISTINCT customer_key)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
              FROM dated_facts WHERE customer_key IS NOT NULL)
        LEFT JOIN dw_products USING (product_key) GROUP BY 1, 2"""
    exact = {row[:3]: row[3] for row in query_exact_rows(sql, location)}
    estimates = {
        row[:3]: row[3] for row in approx_active_customers(spark, location).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05)
