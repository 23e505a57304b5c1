"""Compare models with simple baselines on held-out data and check for data leakage."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from starwright.functions.dates import date_to_key
from starwright.functions.expressions_sql import DATED_FACTS
from starwright.models import matching
from starwright.models.categories import _SMOOTHING, product_category_model
from starwright.models.demand import category_demand_forecast
from starwright.models.lateness import late_shipment_model
from starwright.models.matching import customer_match_model
from starwright.plans.staging import DATE_ROLES
from starwright.sources.scratch import Scratch
from tests.support import get_test_data_path, run_sql, write_tables


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def collect_by_key(df, key_length: int, column: str) -> dict:
    return {row[:key_length]: row[column] for row in df.collect()}


def write_modified_tables(
    directory: Path, tables: dict, table: str, predicate, **updates
) -> str:
    updated = [row | updates if predicate(row) else row for row in tables[table]]
    assert updated != tables[table]
    return write_tables(directory, tables | {table: updated})


def test_late_shipment_auc_beats_carrier_and_lead_time_baseline(spark):
    location = get_test_data_path("sf0.1")
    baseline = run_sql(
        """WITH orders AS (
               SELECT DISTINCT *, required_date::DATE - order_date::DATE AS lead,
                      (shipped_date::DATE > required_date::DATE)::INT AS late FROM src_orders),
           past AS (FROM orders WHERE order_date < '2025-07-01' AND shipped_date < '2025-07-01')
           SELECT source_db, order_id, late = 1 AS late,
                  coalesce(share, (SELECT avg(late) FROM past)) AS share
           FROM orders LEFT JOIN (SELECT ship_via, lead, avg(late) AS share FROM past GROUP BY ALL)
               USING (ship_via, lead)
           WHERE order_date >= '2025-07-01' AND required_date IS NOT NULL""",
        location,
    ).to_pandas()
    predicted = late_shipment_model(spark, location).toArrow().to_pandas()
    joined = baseline.merge(predicted, on=["source_db", "order_id"])
    assert len(joined) == len(baseline) == len(predicted) and joined.late.equals(
        joined.was_late
    )
    assert joined.late_probability.between(0, 1).all()
    shipped = joined.dropna(subset="late")
    is_late = shipped.late.astype(bool)
    assert compute_roc_auc(is_late, shipped.late_probability) > compute_roc_auc(
        is_late, shipped.share
    )


def test_late_shipment_model_learns_slow_carrier_and_scores_unseen_carriers(
    spark, tmp_path
):
    rng, orders = random.Random(5), []
    for order_id in range(900):
        ordered_at = datetime(2025, 1, 1) + timedelta(
            rng.randrange(300), hours=rng.choice([0, 9])
        )
        carrier = rng.choice([1, 2, None] if ordered_at.month < 7 else [1, 2, None, 99])
        days_to_ship = rng.randint(6, 12) if carrier == 2 else rng.randint(-1, 8)
        shipped_at = ordered_at + timedelta(days_to_ship) if order_id % 20 else None
        dates = dict(
            zip(DATE_ROLES, (ordered_at, ordered_at + timedelta(7), shipped_at))
        )
        orders.append(
            {"source_db": "a", "order_id": order_id, "ship_via": carrier, **dates}
        )
    location = write_tables(tmp_path, {"src_orders": orders + orders[:50]})

    scored = late_shipment_model(spark, location).toArrow().to_pandas()
    assert len(scored) == sum(order["order_date"].month >= 7 for order in orders)
    is_slow_carrier = scored.order_id.map(
        lambda order_id: orders[order_id]["ship_via"] == 2
    )
    assert scored.late_probability[is_slow_carrier].mean() == pytest.approx(
        5 / 7, abs=0.1
    )
    assert compute_roc_auc(is_slow_carrier, scored.late_probability) > 0.99


def test_late_shipment_model_has_no_temporal_leakage(
    spark, odd_rows, odd_location, tmp_path
):
    def is_held_out(order):
        return (order["order_date"] or datetime.min) >= datetime(2025, 7, 1)

    modified_location = write_modified_tables(
        tmp_path, odd_rows, "src_orders", is_held_out, shipped_date=datetime(2020, 1, 1)
    )
    original, modified = (
        collect_by_key(late_shipment_model(spark, location), 2, "late_probability")
        for location in (odd_location, modified_location)
    )
    assert original and modified == pytest.approx(original)


def test_category_model_beats_majority_class_baseline(spark):
    rows = product_category_model(spark, get_test_data_path("sf0.01")).collect()
    labelled = [row for row in rows if row.known_category_id is not None]
    label_counts = Counter(row.known_category_id for row in labelled)
    assert all(
        row.predicted_category_id in label_counts and 0 < row.confidence <= 1
        for row in rows
    )
    correct = sum(
        row.predicted_category_id == row.known_category_id for row in labelled
    )
    assert (correct - max(label_counts.values())) / len(labelled) > 0.4


def test_category_predictions_match_leave_one_out_retraining(
    spark, odd_rows, odd_location
):
    def tokenize(product):
        return set(re.findall(r"[^\W_]+", (product["product_name"] or "").upper()))

    category_keys = {
        (row["source_db"], row["category_id"]) for row in odd_rows["src_categories"]
    }
    products = {
        (row["source_db"], row["product_id"]): row for row in odd_rows["src_products"]
    }
    labelled = [
        row
        for row in products.values()
        if (row["source_db"], row["category_id"]) in category_keys
    ]
    predictions = product_category_model(spark, odd_location).collect()
    assert len(predictions) == len(products)

    for db, product_id, _, predicted_label, confidence in predictions:
        train_rows = [row for row in labelled if row["product_id"] != product_id]
        label_counts = count_products_per_label(train_rows)
        scores = {
            label: size / label_counts.total() for label, size in label_counts.items()
        }
        for token in tokenize(products[db, product_id]):
            for label, count in count_products_per_label(
                r for r in train_rows if token in tokenize(r)
            ).items():
                scores[label] *= 1 + count / (
                    _SMOOTHING * label_counts[label] / label_counts.total()
                )
        assert scores[predicted_label] == pytest.approx(max(scores.values()))
        assert confidence == pytest.approx(
            scores[predicted_label] / sum(scores.values())
        )


def count_products_per_label(rows) -> Counter:
    return Counter(
        label for _, label in {(row["product_id"], row["category_id"]) for row in rows}
    )


def test_category_model_has_no_label_leakage(spark, odd_rows, odd_location, tmp_path):
    def should_relabel(product):
        return product["product_id"] == 5

    modified_location = write_modified_tables(
        tmp_path, odd_rows, "src_products", should_relabel, category_id=2
    )
    original, modified = (
        product_category_model(spark, location)
        .where("product_id = 5")
        .drop("known_category_id")
        for location in (odd_location, modified_location)
    )
    assert collect_by_key(modified, 3, "confidence") == pytest.approx(
        collect_by_key(original, 3, "confidence")
    )


def test_single_training_label_is_predicted_for_all_products(spark, tmp_path):
    tables = {
        "src_categories": [
            {"source_db": "a", "category_id": id_} for id_ in (1, 2**40)
        ],
        "src_products": [
            {
                "source_db": "a",
                "product_id": 1,
                "product_name": "Tea",
                "category_id": 2**40,
            },
            {"source_db": "b", "product_id": 2, "product_name": None, "category_id": 1},
        ],
    }
    actual = product_category_model(spark, write_tables(tmp_path, tables)).collect()
    assert sorted(map(tuple, actual)) == [
        ("a", 1, 2**40, 2**40, 0.0),
        ("b", 2, None, 2**40, 1.0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_four_week_weekday_average(spark, scale):
    location = get_test_data_path(scale)
    daily = run_sql(
        f"""WITH {DATED_FACTS}
            SELECT category_name, day, coalesce(sum(quantity), 0)::BIGINT AS units
            FROM dated_facts JOIN dw_products USING (product_key)
            WHERE category_name IS NOT NULL GROUP BY ALL""",
        location,
    ).to_pydict()
    demand = Counter(
        {(name, day.toordinal()): units for name, day, units in zip(*daily.values())}
    )
    cutoff = datetime(2024, 3, 1).toordinal()
    forecasts = category_demand_forecast(spark, location).collect()
    assert len(forecasts) == 28 * len(
        {category for category, day in demand if day < cutoff}
    )

    model_error = baseline_error = 0
    for category, day, actual, forecast in forecasts:
        assert actual == demand[category, day.toordinal()]
        same_weekdays = [
            past_day
            for past_day in range(cutoff - 28, cutoff)
            if (day.toordinal() - past_day) % 7 == 0
        ]
        model_error += abs(forecast - actual)
        baseline_error += abs(
            sum(demand[category, past_day] for past_day in same_weekdays) / 4 - actual
        )
    assert model_error < baseline_error


@pytest.mark.parametrize("weeks", [3, 70])
def test_forecast_reproduces_constant_weekly_seasonality(spark, tmp_path, weeks):
    days = [date(2024, 3, 28) - timedelta(offset) for offset in range(7 * weeks + 28)]
    facts = [
        {
            "product_key": key,
            "order_date_key": date_to_key(day),
            "quantity": key * day.weekday(),
        }
        for day in days
        for key in (1, 2, 3, 4)
    ]
    invalid_facts = [
        {"product_key": 1, "order_date_key": key, "quantity": 999}
        for key in (None, 20240230)
    ]
    tables = {
        "dw_order_facts": [
            *facts,
            *invalid_facts,
            {"product_key": 1, "order_date_key": 20240229},
        ],
        "dw_products": [
            {"product_key": key, "category_name": name}
            for key, name in enumerate(["Tea", "Rye", None], start=1)
        ],
    }
    forecasts = category_demand_forecast(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert len(forecasts) == 2 * 28
    assert [row[3] for row in forecasts] == pytest.approx([row[2] for row in forecasts])


def test_forecast_has_no_temporal_leakage(spark, odd_rows, odd_location, tmp_path):
    def is_held_out(fact):
        return (fact["order_date_key"] or 0) >= 20240301

    modified_location = write_modified_tables(
        tmp_path, odd_rows, "dw_order_facts", is_held_out, order_date_key=20240301
    )
    original, modified = (
        collect_by_key(
            category_demand_forecast(spark, location), 2, "forecast_quantity"
        )
        for location in (odd_location, modified_location)
    )
    assert original and all(
        math.isfinite(units) and units >= 0 for units in original.values()
    )
    assert modified == pytest.approx(original)


def test_matching_links_companies_with_masked_customer_codes(spark, tmp_path):
    def normalize_code(row):
        return row["customer_id"].upper().rstrip(" ")

    def should_mask(row):
        return zlib.crc32(normalize_code(row).encode()) % 4 == 0

    location = get_test_data_path("sf0.01")
    src_rows, dw_rows = (
        pq.read_table(f"{location}/{name}.parquet").to_pylist()
        for name in ("src_customers", "dw_customers")
    )
    masked_rows = [
        row | {"customer_id": f"#{normalize_code(row)}"} if should_mask(row) else row
        for row in dw_rows
    ]
    tables = {"src_customers": src_rows, "dw_customers": masked_rows}
    matches = customer_match_model(spark, write_tables(tmp_path, tables)).collect()

    held_out = {normalize_code(row) for row in dw_rows if should_mask(row)} & set(
        map(normalize_code, src_rows)
    )
    predicted_pairs = {
        (match.customer_code, match.other_customer_code[1:])
        for match in matches
        if match.other_customer_code.startswith("#")
        and not match.customer_code.startswith("#")
    }
    true_positives = {left for left, right in predicted_pairs if left == right}
    assert len(true_positives) > 0.95 * len(held_out) > 100
    assert len(true_positives) > 0.9 * len(predicted_pairs)
    assert len({(match.record, match.other_record) for match in matches}) == len(
        matches
    )


def test_matching_links_name_variants_but_not_companies_sharing_only_a_phone(
    spark, tmp_path
):
    # All companies, people, addresses and numbers are synthetic test data.
    rng = random.Random(11)

    def generate_word():
        return "".join(rng.choices("abcdefghijklmnopé", k=8)).title()

    def make_company(index):
        return {
            "source_db": "a",
            "customer_id": f"C{index:03d}",
            "company_name": f"{generate_word()} Foods",
            "contact_name": generate_word(),
            "address": f"{index} {generate_word()} Lane",
            "city": generate_word(),
            "postal_code": f"{rng.randrange(10**5):05d}",
            "phone": "555-0100" if index % 3 == 0 else f"555-{1000 + index}",
        }

    def make_variant(row, **overrides):
        name = f"{row['company_name'].upper()}, Inc."
        phone = row["phone"].replace("-", " ")
        return (
            row | {"source_db": "b", "company_name": name, "phone": phone} | overrides
        )

    companies = [make_company(index) for index in range(90)]
    new_id_variant = make_variant(companies[81], customer_id="TWIN", contact_name=None)
    blank = {
        "source_db": "b",
        "customer_id": "BLANK",
        "company_name": " ",
        "phone": "n/a",
    }
    customers = [
        *companies,
        *map(make_variant, companies[:60]),
        new_id_variant,
        new_id_variant,
        blank,
    ]
    matches = customer_match_model(
        spark, write_tables(tmp_path, {"src_customers": customers})
    )
    pairs = {(row.record, row.other_record) for row in matches.collect()}
    assert pairs == {(f"a:C{n:03d}", f"b:C{n:03d}") for n in range(60)} | {
        ("a:C081", "b:TWIN")
    }


def test_blocking_skips_high_frequency_phone_and_still_pairs_near_duplicates(
    spark, tmp_path
):
    # All companies, people, addresses and numbers are synthetic test data.
    rng = random.Random(3)

    def make_company(code, name, contact, address):
        columns = (
            "customer_id",
            "company_name",
            "contact_name",
            "address",
            "source_db",
            "phone",
        )
        return dict(zip(columns, (code, name, contact, address, "a", "555-0100")))

    def generate_words():
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(2))

    unrelated = [
        make_company(
            f"A{n}", f"{generate_words()} Traders", generate_words(), generate_words()
        )
        for n in range(600)
    ]
    near_duplicates = [
        make_company("X1", "Harbour Cheese Traders", "Jon Smyth", "1 Quay St"),
        make_company("X2", "Harbor Cheese Traders", "John Smith", "1 Quay Street"),
    ]
    records = matching._load_normalized_customers(
        spark, write_tables(tmp_path, {"src_customers": unrelated + near_duplicates})
    )
    assert matching._generate_candidate_pairs(records, Scratch(spark)).collect() == [
        ("a:X2", "a:X1")
    ]


def test_forecast_extrapolates_from_stale_history(spark, tmp_path):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(70)]
    tables = {
        "dw_order_facts": [
            {"product_key": 1, "order_date_key": date_to_key(day), "quantity": 5}
            for day in days
        ],
        "dw_products": [{"product_key": 1, "category_name": "Tea"}],
    }
    forecasts = category_demand_forecast(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert [row.forecast_quantity for row in forecasts] == pytest.approx([5] * 28)
