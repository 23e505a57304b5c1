"""Test audits and reports against hand-computed results. All names in the data are fictional."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from starwright.errors import SchemaMismatch
from starwright.jobs import JOBS
from tests.support import to_multiset, write_tables
from tests.test_build import SOURCES

ORDER = "source_db order_id customer_id order_date"
LINE_COLUMNS = "source_db order_id product_id unit_price quantity"
NAN = float("nan")


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_may_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 5, day, hour)


# 2022-12-31 is a Saturday. Key 9 is missing from every dimension; 20230230 is an invalid date.
STAR = {
    "dw_products": table(
        "product_key product_name category_name units_in_stock reorder_level discontinued",
        (1, "Tea", "Drinks", 5, 5, False),
        (2, "Ale", "Drinks", 6, 5, False),
        (3, "Jam", None, None, 0, False),
        (4, "Rye", "Grain", 0, 5, None),
    ),
    "dw_customers": table(
        "customer_key company_name country", (1, "Inn", "Peru"), (2, "Pub", "PERU")
    ),
    "dw_suppliers": table("supplier_key company_name country", (1, "Mill", "Chad")),
    "dw_order_facts": table(
        "order_id order_date_key product_key customer_key supplier_key"
        " unit_price quantity discount total_price",
        (1, 20221231, 1, 1, 1, 10, 2, 0.25, 20),
        (2, 20230102, 1, 1, 9, 10, 4, 0.25, 30),
        (2, 20230102, 2, 2, 1, 15, 1, 15.0, 30),
        (3, 20230102, 1, 9, None, 10, None, 0.0, None),
        (4, 20230102, 9, 9, 1, 7, 1, NAN, 7),
        (5, 20230230, 1, 1, 1, 99, 1, 0.0, 99),
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, where: str = "true", **tables) -> Counter:
        return to_multiset(
            JOBS[job](spark, write_tables(tmp_path, tables)).filter(where)
        )

    return run_job


STAR_REPORTS = {
    "revenue_by_category_quarter": [
        (3, 2022, "Fourth", "Drinks", 1, 2, 20),
        (3, 2023, "First", "Drinks", 3, 5, 60),
        (3, 2023, "First", None, 1, 1, 7),
        (2, 2022, "Fourth", None, 1, 2, 20),
        (2, 2023, "First", None, 4, 6, 67),
        (1, 2022, None, None, 1, 2, 20),
        (1, 2023, None, None, 4, 6, 67),
        (0, None, None, None, 5, 8, 87),
    ],
    "weekly_revenue_by_country": [
        (2022, 53, "Peru", 1, 1, 20),
        (2023, 1, "Peru", 1, 1, 30),
        (2023, 1, "PERU", 1, 1, 30),
        (2023, 1, None, 2, 1, 7),
    ],
    "daily_revenue_calendar": [
        (20221231, 1, 20, 20, 20, None),
        (20230101, 0, 0, 20, 0, None),
        (20230102, 4, 67, 87, 67, None),
    ],
    "top_products_per_category": [
        (2022, "Drinks", 1, 1, "Tea", 20),
        (2023, "Drinks", 1, 1, "Tea", 30),
        (2023, "Drinks", 2, 2, "Ale", 30),
    ],
    "supplier_yearly_revenue": [
        (1, 2022, "Mill", 20, 5, None),
        (1, 2023, "Mill", 22, 0, 20),
    ],
    "customer_cohorts": [
        (date(2022, 12, 1), 0, 1, 1, 20),
        (date(2022, 12, 1), 1, 1, 1, 30),
        (date(2023, 1, 1), 0, 1, 1, 30),
    ],
    "check_total_price": [
        (202212, "gross", 1, 0),
        (202301, "net", 1, -10),
        (202301, "wrong", 1, 15),
        (202301, "incomplete", 1, None),
        (202301, "gross", 1, 0),
        (202302, "gross", 1, 0),
    ],
    "reorder_alerts": [
        (1, "Tea", 5, 5, 6, 20230102, 9),
        (3, "Jam", 0, 0, 0, None, None),
    ],
}


@pytest.mark.parametrize("job", STAR_REPORTS)
def test_star_schema_reports_match_expected_rows(run, job):
    assert run(job, **STAR) == Counter(STAR_REPORTS[job])


def test_flat_export_keeps_facts_with_orphaned_keys(run):
    day = date(2023, 1, 2)
    assert run("star_flat_export", "order_id > 3", **STAR) == {
        (4, day, None, None, None, None, None, None, "Mill", "Chad", None, 1, 7): 1,
        (
            5,
            None,
            None,
            None,
            "Tea",
            "Drinks",
            "Inn",
            "Peru",
            "Mill",
            "Chad",
            None,
            1,
            99,
        ): 1,
    }


def test_nan_is_not_null(run):
    column_filter = "column_name IN ('category_name', 'quantity', 'discount')"
    assert set(run("check_not_null", column_filter, **STAR)) == {
        ("dw_products", "category_name", 1, 4),
        ("dw_order_facts", "quantity", 1, 6),
        ("dw_order_facts", "discount", 0, 6),
    }


def test_width_check_counts_code_points_and_signs_but_not_trailing_spaces(run):
    actual = run(
        "check_domains",
        "bad_rows > 0",
        src_customers=table(
            "customer_id", ("🧀" * 5,), ("ABCDE  ",), (" ABCDE",), (" ABCDE",)
        ),
        src_suppliers=table("supplier_id", (99999,), (-10000,)),
        src_order_details=table("quantity", (-32768,), (32768,), (None,)),
    )
    assert set(actual) == {
        ("src_customers", "customer_id", 2),
        ("src_suppliers", "supplier_id", 1),
        ("src_order_details", "quantity", 1),
    }


CUSTOMERS = table(
    "source_db customer_id company_name city",
    ("a", "AB", "Inn", None),
    ("a", "AB", "Inn", None),
    ("a", "ab ", "Bar", "  "),
    ("b", "AB", "Inn", ""),
    ("b", " AB", "Pub", "Lima "),
)


def test_id_variants_within_a_source_are_duplicate_merge_keys(run):
    actual = run("check_merge_keys", src_customers=CUSTOMERS)
    assert actual == {("src_customers", "a", "AB", 3, 2): 1}


def test_source_profile_distinguishes_null_from_blank(run):
    assert set(
        run("source_profile", "column_name = 'city'", src_customers=CUSTOMERS)
    ) == {
        ("src_customers", "city", "a", 3, 2, 1, 1, 0),
        ("src_customers", "city", "b", 2, 0, 1, 2, 4),
    }


def test_source_conflicts_use_lowest_id_variant_and_distinguish_null_from_empty(run):
    conflict = ("src_customers", "AB", "city", "a", "b", None, "")
    assert run("source_conflicts", src_customers=CUSTOMERS) == {conflict: 1}


def test_merge_match_is_unchanged_only_if_all_target_names_match(run):
    columns = "customer_key customer_id company_name"
    target = table(columns, (7, "ab   ", "Inn"), (4, "AB   ", "Inn"))
    assert set(
        run("merge_match_split", src_customers=CUSTOMERS, dw_customers=target)
    ) == {
        ("a", "AB", 2, 4, "unchanged"),
        ("a", "ab ", 2, 4, "update"),
        ("b", "AB", 2, 4, "unchanged"),
        ("b", " AB", 0, None, "insert"),
    }


def test_foreign_keys_are_classified_as_same_source_cross_source_or_orphaned(run):
    ids = ["Ab", "Ab", " ab", None, "ZZ", "YY"]
    orders = table(ORDER, *(("a", max(n, 1), id_, None) for n, id_ in enumerate(ids)))
    fk_filter = "column_name = 'customer_id'"
    actual = run(
        "check_source_references", fk_filter, src_orders=orders, src_customers=CUSTOMERS
    )
    assert actual == {("src_orders", "customer_id", "a", 1, 1, 1, 2): 1}


SALES = {
    "src_orders": table(
        ORDER,
        *(("a", 1, "AB", make_may_datetime(1)), ("b", 1, "ab ", make_may_datetime(1))),
        *(
            ("a", 2, "ab", make_may_datetime(1, 9)),
            ("b", 2, "AB", make_may_datetime(2)),
        ),
        *(("a", 3, None, make_may_datetime(1)), ("b", 3, None, make_may_datetime(1))),
        ("b", 4, "AB", make_may_datetime(3)),
    ),
    "src_order_details": table(
        LINE_COLUMNS,
        *(("a", 1, 7, 10, 2), ("a", 1, 7, 10, 2), ("b", 1, 7, 10, 2)),
        *(("a", 2, 7, 10, 5), ("b", 2, 7, 10, 1)),
        *(("a", 3, 7, None, 1), ("b", 3, 8, None, 1)),
        *(("a", 4, 7, 10, 1), ("b", 4, 7, 10, 1)),
    ),
}


def test_same_day_orders_collide_on_merge_key_regardless_of_time(run):
    actual = run("check_fact_merge_keys", **SALES)
    assert actual == {("a", 7, "AB", date(2024, 5, 1), 2, 1, 2, 5): 1}


def test_order_diff_compares_headers_then_lines(run):
    assert set(run("source_order_diff", **SALES)) == {
        (1, "same", 1, 1, 0),
        (2, "other_order", 1, 1, 1),
        (3, "lines_differ", 1, 1, 2),
        (4, "only_b", 1, 1, 0),
    }


def test_union_counts_distinct_sources_not_duplicate_rows(run):
    assert set(run("union_distinct", "order_id < 3", **SALES)) == {
        (1, 7, 10, 2, None, 2),
        (2, 7, 10, 5, None, 1),
        (2, 7, 10, 1, None, 1),
    }


def test_daily_totals_count_one_line_per_product_customer_and_day(run):
    columns = "order_date_key total_price"
    facts = table(columns, (20240501, 20), (20240502, 11), (0, None), (None, 5))
    assert set(run("reconcile_daily_totals", **SALES, dw_order_facts=facts)) == {
        (20240501, 1, 20, 1, 20, "equal"),
        (20240502, 1, 10, 1, 11, "different"),
        (20240503, 1, 10, 0, 0, "source_only"),
        (0, 0, 0, 1, 0, "warehouse_only"),
    }


def test_line_reconciliation_assigns_one_outcome_per_line(run):
    actual = run("reconcile_line_flow", **SOURCES)
    assert set(actual) == {("a", 8, 1, 3, 1, 0, 1, 2), ("b", 2, 0, 0, 0, 1, 0, 1)}


def test_dimension_drift_compares_products_with_first_source(run):
    target = table(
        "product_key product_id unit_price", (1, 10, 5), (2, 20, 5), (3, 30, 5)
    )
    source = table(
        "source_db product_id unit_price", ("a", 10, 5), ("b", 10, 6), ("b", 20, None)
    )
    actual = run("dimension_drift", dw_products=target, src_products=source)
    assert set(actual) == {(2, 20, "stale", "unit_price"), (3, 30, "retired", "")}


def test_fact_drift_reports_missing_source_lines_only_for_covered_dates(run):
    columns = "order_id product_key order_date_key quantity total_price"
    stale = (10, 1, 19970903, 2, 20)
    deleted = (8, 2, 19970903, 1, 10)
    facts = table(columns, stale, deleted, (9, 2, 19970902, 1, 10))
    shared = {
        "customer_key": 1,
        "supplier_key": 1,
        "required_date_key": 19970903,
        "discount": 0.1,
    }
    shared |= {
        "unit_price": Decimal(10),
        "shipper_company": "Vans a",
        "shipper_phone": "1",
    }
    actual = run(
        "fact_drift",
        **SOURCES,
        dw_products=table("product_key product_id", (1, 1), (2, 2)),
        dw_customers=table("customer_key customer_id", (1, "ABCD")),
        dw_suppliers=table("supplier_key supplier_id", (1, 1)),
        dw_order_facts=[fact | shared for fact in facts],
    )
    assert set(actual) == {
        (1, 1, 19970903, 10, "stale", "quantity,total_price", 20, 30),
        (2, 1, 19970903, 8, "gone", "", 10, None),
    }


# Order 2 repeats order 1, which exists in both a and b. Orders 12 and 13 are candidate matches
# for 11, but only 13 is an exact match. Order 22 differs from 21 in quantity and shipped date.
# Order 31 matches source c transitively through b.
RENUMBERED_ORDERS = table(
    f"{LINE_COLUMNS} customer_id order_date shipped_date",
    *(
        (
            source,
            order_id,
            7,
            10,
            quantity,
            "AB",
            make_may_datetime(order_id // 10 + 1),
            shipped,
        )
        for source, order_id, quantity, shipped in (
            *(("a", 1, 1, None), ("b", 1, 1, None), ("b", 2, 1, None)),
            *(("a", 11, 2, None), ("b", 12, 3, None), ("b", 13, 2, None)),
            *(("a", 21, 1, None), ("b", 22, 2, make_may_datetime(9))),
            *(
                ("a", 31, 4, None),
                ("b", 32, 5, None),
                ("c", 32, 6, make_may_datetime(9)),
            ),
        )
    ),
)


def test_renumbered_orders_match_one_to_one(run):
    actual = run(
        "renumbered_orders",
        src_orders=RENUMBERED_ORDERS,
        src_order_details=RENUMBERED_ORDERS,
    )
    assert actual == {("b", 13, "a", 11, 1): 1, ("b", 32, "a", 31, 1): 1}


def test_consolidation_merges_transitive_matches_and_deduplicates_lines(run):
    lines = [
        *RENUMBERED_ORDERS,
        *table(LINE_COLUMNS, ("b", 1, 8, 3, 1), ("a", 99, 7, 10, 1)),
    ]
    tables = {"src_orders": RENUMBERED_ORDERS, "src_order_details": lines}
    merged = run("order_consolidation", "header_count > 1", **tables)
    assert set(merged) == {
        ("a", 1, "AB", make_may_datetime(1), 2, 2, 13, 10),
        ("a", 11, "AB", make_may_datetime(2), 2, 1, 20, 20),
        ("a", 31, "AB", make_may_datetime(4), 3, 1, 40, 110),
    }


SHIPMENTS = table(
    "source_db order_id ship_via order_date required_date shipped_date entered_at",
    (
        "a",
        1,
        1,
        make_may_datetime(1),
        make_may_datetime(2),
        make_may_datetime(2, 23),
        make_may_datetime(1),
    ),
    (
        "a",
        2,
        1,
        make_may_datetime(1),
        make_may_datetime(1),
        make_may_datetime(3),
        make_may_datetime(1),
    ),
    (
        "a",
        3,
        1,
        make_may_datetime(2),
        make_may_datetime(9),
        None,
        make_may_datetime(3, 8),
    ),
    ("a", 4, 2, make_may_datetime(2), None, make_may_datetime(1), make_may_datetime(2)),
)


def test_order_shipped_on_required_date_is_not_late(run):
    shippers = table(
        "source_db shipper_id company_name", ("a", 1, "Vans"), ("b", 2, "Boats")
    )
    actual = run("shipper_punctuality", src_orders=SHIPMENTS * 2, src_shippers=shippers)
    assert actual == {("a", 1, date(2024, 5, 1), "Vans", 3, 2, 1, 1.5): 1}


def test_backlog_counts_orders_until_shipped_date(run):
    assert set(run("open_order_backlog", src_orders=SHIPMENTS)) == {
        ("a", date(2024, 5, 1), 2, 0),
        ("a", date(2024, 5, 2), 2, 1),
        ("a", date(2024, 5, 3), 1, 0),
    }


def test_backlog_requires_entered_at(run):
    with pytest.raises(SchemaMismatch, match="entered_at"):
        run(
            "open_order_backlog",
            src_orders=[order | {"entered_at": None} for order in SHIPMENTS],
        )
