from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starwright.functions import dates, money, text
from starwright.schema import BOOLEAN, MONEY, SMALLINT
from starwright.sources.calendar import build_calendar, date_spine


def evaluate(spark, schema, inputs, *expressions):
    df = spark.createDataFrame(
        [v if isinstance(v, tuple) else (v,) for v in inputs], schema
    )
    results = df.select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


def calendar_days():
    num_days = (dates.LAST_DAY - dates.FIRST_DAY).days + 1
    return [dates.FIRST_DAY + timedelta(offset) for offset in range(num_days)]


def test_calendar_matches_python_reference(spark):
    expected, week = [], 53
    for day in calendar_days():
        weekday = day.isoweekday() % 7 + 1
        week = 1 if (day.month, day.day) == (1, 1) else week + (weekday == 1)
        date_parts = (weekday, day.day, day.timetuple().tm_yday, week)
        expected.append(
            (int(f"{day:%Y%m%d}"), datetime(day.year, day.month, day.day), f"{day:%A}")
            + (*map(str, date_parts), f"{day:%B}", str(day.month))
            + (dates.QUARTER_LABELS[(day.month - 1) // 3], str(day.year))
        )
    assert len(expected) == 28858
    assert [tuple(row) for row in build_calendar(spark).collect()] == expected


@pytest.mark.parametrize("days, expected", [(2, 2), (0, 0), (-3, 0)])
def test_date_spine_is_end_exclusive_and_empty_for_reversed_range(
    spark, days, expected
):
    start = date(2024, 2, 28)
    assert date_spine(spark, start, start + timedelta(days)).count() == expected


def test_weekday_numbers_match_running_counts(spark):
    counts, expected = Counter(), []
    for day in calendar_days():
        periods = (("month", day.month), ("quarter", (day.month - 1) // 3), ("year", 0))
        keys = [(day.year, day.weekday(), period) for period in periods]
        counts.update(keys)
        expected.append(tuple(counts[key] for key in keys))
    columns = (
        dates.weekday_number("day", period) for period in ("month", "quarter", "year")
    )
    assert [
        tuple(row) for row in date_spine(spark).select(*columns).collect()
    ] == expected


def test_calendar_day_resolves_only_valid_date_keys_in_range(spark):
    keys_df = spark.range(19690000, 20510000).select(col("id").cast("int").alias("key"))
    resolved = keys_df.select("key", dates.calendar_day("key")).dropna().collect()
    assert dict(resolved) == {dates.date_to_key(day): day for day in calendar_days()}
    edge_cases = [None, 0, -20240101, 2**31 - 1, -(2**31)]
    assert set(evaluate(spark, "key int", edge_cases, dates.calendar_day("key"))) == {
        None
    }


def test_calendar_key_resolves_only_midnight_timestamps_in_range(spark):
    cases = {
        datetime(1970, 12, 28): None,
        datetime(1970, 12, 29): 19701229,
        datetime(2024, 9, 29): 20240929,
        datetime(2024, 9, 29, 0, 0, 0, 1): None,
        datetime(2049, 12, 31): 20491231,
        datetime(2050, 1, 1): None,
        None: None,
    }
    assert evaluate(spark, "at timestamp_ntz", cases, dates.calendar_key("at")) == [
        *cases.values()
    ]


def test_null_date_has_null_labels(spark):
    labels = (
        label("day")
        for label in (dates.day_name, dates.month_name, dates.quarter_label)
    )
    assert evaluate(spark, "day date", [None], *labels) == [(None, None, None)]


def test_month_partitions_cover_invalid_date_keys_within_period():
    months = dates.month_partitions(date(2023, 12, 15), date(2024, 1, 15))
    assert {202312, 202313, 202400, 202401} <= months
    assert not {202311, 202402, dates.UNDATED_PARTITION} & months
    assert dates.UNDATED_PARTITION in dates.month_partitions(
        date(1960, 1, 1), date(1971, 1, 1)
    )


def test_totals_are_exact_and_round_half_away_from_zero(spark):
    max_price = "999999999999999.9999"
    cases = {
        ("10", 3, 0.1): ("30", "27"),
        ("0.0001", 1, 0.5): ("0.0001", "0.0001"),
        ("0.0001", -1, 0.5): ("-0.0001", "-0.0001"),
        ("10000", 1, 0.03125): ("10000", "9687"),
        (max_price, 2**31 - 1, 0.0): ("2147483646999999999785251.6353",) * 2,
        ("10", 3, 15.0): ("30", None),
        ("10", 3, float("nan")): ("30", None),
        ("10", None, 0.0): (None, None),
    }
    lines = [
        (Decimal(price), quantity, discount) for price, quantity, discount in cases
    ]
    schema = "unit_price decimal(19,4), quantity int, discount float"
    gross = money.gross_total()
    expected = [
        tuple(value and Decimal(value) for value in totals) for totals in cases.values()
    ]
    assert evaluate(spark, schema, lines, gross, money.net_total(gross)) == expected


def test_pad_right_pads_and_truncates_only_trailing_spaces(spark):
    cases = {
        "AB": "AB   ",
        "ABCDE  ": "ABCDE",
        "ABCDEFG": "ABCDEFG",
        " 🧀": " 🧀   ",
        None: None,
    }
    assert evaluate(spark, "code string", cases, text.pad("code", 5)) == [
        *cases.values()
    ]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    "target, accepted, rejected",
    [
        (
            MONEY,
            {" 18.50 ": Decimal("18.5"), "-0.00005": Decimal("-0.0001"), "+7": 7},
            ["18,50", "$1", "1e3", ".5", "5.", "1\n", "999999999999999.99995"],
        ),
        (SMALLINT, {"-32768": -32768, "007": 7}, ["32768", "12.0", "\t1", "٧"]),
        (
            BOOLEAN,
            {"TRUE": True, " false": False, "1": True, "0": False},
            ["Y", "t", "2"],
        ),
    ],
)
def test_parse_rejects_malformed_values_and_treats_blank_as_null(
    spark, target, accepted, rejected
):
    cases = {
        value: (parsed, False)
        for value, parsed in (accepted | {"": None, " ": None}).items()
    }
    cases |= dict.fromkeys(rejected, (None, True))
    parsed = text.parse("raw", target)
    results = evaluate(
        spark, "raw string", cases, parsed, text.failed_to_parse("raw", parsed)
    )
    assert dict(zip(cases, results)) == cases
