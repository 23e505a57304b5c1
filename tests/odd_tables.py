"""Generate small input tables dense with edge cases. All values, even corrupt ones, are synthetic.

IDs, dates and names come from short lists so that keys collide within and across three databases.
Only the real tables' guarantees hold: keys are not null, and rows sharing a key are identical.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from starwright.tables import CONTACT_FIELDS

DATABASES = ("a", "b", "c")

_CODES = (
    "ALFA",
    "BRAVO",
    "CH4RL",
    "DÉLTA",
    "ECHO",
    " FOX",
    "GOLF1",
    "HOTEL",
    "TOOLONG",
    "",
)
_DAYS = [
    datetime(2024, month, day)
    for month, day in ((1, 1), (2, 29), (3, 31), (4, 1), (12, 31))
]
_EDGE_CASE_DAYS = (
    None,
    datetime(2024, 2, 29, 10, 30),
    datetime(2024, 3, 31, 0, 0, 0, 1),
    datetime(2025, 7, 1),
    datetime(1900, 1, 1),
    datetime(1970, 12, 28),
    datetime(1970, 12, 29),
    datetime(2000, 12, 31),
    datetime(2049, 12, 31),
    datetime(2050, 1, 1),
)
_DATE_KEYS = (
    19701229,
    20221231,
    20230101,
    20230302,
    20240101,
    20240229,
    20240331,
    20240401,
)
_EDGE_CASE_DATE_KEYS = (
    None,
    0,
    -150,
    20230230,
    20240230,
    20241301,
    20240100,
    20500101,
    2**31 - 1,
)
_PRICES = tuple(map(Decimal, ("10", "0.0001", "19.9999", "2.5")))
_EDGE_CASE_PRICES = (
    None,
    *map(Decimal, ("0", "-3.3333", "999999999999999.9999", "500000000000000")),
)
_DISCOUNTS = (0.0, 0.1, 0.03125, 0.5)
_EDGE_CASE_DISCOUNTS = (None, 1.0, 15.0, -0.1, float("nan"), float("inf"))
_NUMERIC_STRINGS = (
    None,
    "",
    "  ",
    " 7 ",
    "+7",
    "-0",
    "007",
    "12.0",
    "1e3",
    "7\n",
    "\t7",
    "٧",
    "n/a",
)


class _Generator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases=(None,), odds=0.1):
        return self.random.choice(
            edge_cases if self.random.random() < odds else typical_values
        )

    def keys(self, ids, fraction=0.85):
        """Sample (database, ID) keys for each database, plus one in a rarely used database."""
        sampled = [
            (db, key)
            for db in DATABASES
            for key in ids
            if self.random.random() < fraction
        ]
        return [*sampled, (self.random.choice(("B", "d", "e", "f")), ids[0])]

    def delivered(self, rows):
        rows = [row for row in rows for _ in range(self.pick([1], [2, 3], 0.15))]
        self.random.shuffle(rows)
        return rows

    def text(self, width, odds=0.08):
        edge_cases = (
            None,
            "",
            "  ",
            "x" * (width + 1),
            "🧀" * width,
            "y" * width + "   ",
            'a,"b"\nc',
        )
        return self.pick(("Pâté", "pâté", "Tea", "Tea ", "Rye"), edge_cases, odds)

    def spelling(self, code):
        return self.pick([code], [code.lower(), code + " ", code.lower() + "   "], 0.3)

    def moment(self):
        offset_days = self.pick(range(-9, 10), (-40, 25, 400))
        return datetime(2024, 12, 3) + timedelta(
            offset_days, microseconds=self.pick([0], [1], 0.3)
        )

    def contact(self):
        values = {field.name: self.text(field.width) for field in CONTACT_FIELDS}
        phones = [f"+0 555 {number:04d}" for number in range(60)]
        return values | {
            "company_name": self.pick(
                [f"Firm {n}" for n in range(9)], [self.text(40, 1)], 0.3
            ),
            "phone": self.pick(phones, (None, "n/a", "(0555) 0001", "9" * 25), 0.2),
        }

    def product(self):
        stock_columns = ("units_in_stock", "units_on_order", "reorder_level")
        return {
            "product_name": self.text(40, 0.3),
            "supplier_id": self.pick(range(1, 5), (None, 99, 1234567, -1234)),
            "category_id": self.pick(range(1, 5), (None, 99)),
            "quantity_per_unit": self.text(20),
            "unit_price": self.pick(_PRICES),
            **{name: self.pick((0, 2, 9), (None, 32767)) for name in stock_columns},
            "discontinued": self.pick((False, False, True)),
        }

    def order(self):
        order_date = self.pick(_DAYS, _EDGE_CASE_DAYS)
        offset_dates = [
            (order_date or _DAYS[0]) + timedelta(days) for days in (-3, 0, 7, 14, 280)
        ]
        return {
            "customer_id": self.pick(
                [self.spelling(self.pick(_CODES[:4], _CODES))], (None, "WHO")
            ),
            "order_date": order_date,
            "required_date": self.pick(offset_dates, _EDGE_CASE_DAYS),
            "shipped_date": self.pick(
                offset_dates, (*_EDGE_CASE_DAYS, None, None, None), 0.3
            ),
            "ship_via": self.pick(range(1, 6), (None, 99), 0.05),
            "entered_at": self.moment(),
        }

    def line(self):
        return {
            "unit_price": self.pick(_PRICES, _EDGE_CASE_PRICES),
            "quantity": self.pick(
                (1, 2, 3), (None, 0, -5, 32767, 32768, -32769, 2**31 - 1)
            ),
            "discount": self.pick(_DISCOUNTS, _EDGE_CASE_DISCOUNTS),
            "entered_at": self.moment(),
        }

    def change(self):
        prices = (
            "18,50",
            "$18.50",
            ".5",
            "5.",
            "-0.00005",
            "999999999999999.99995",
            "9" * 40,
        )
        counts = (*_NUMERIC_STRINGS, "32767", "32768", "-32768", "9" * 25)
        return self.product() | {
            "source_db": self.random.choice(DATABASES),
            "changed_at": self.random.choice(_DAYS),
            "landed_at": self.moment(),
            "product_id": self.pick(range(1, 25)),
            "unit_price": self.pick(
                ("18.50", "3", "0.12345"), _NUMERIC_STRINGS + prices, 0.25
            ),
            "units_in_stock": self.pick(("0", "12"), counts),
            "units_on_order": self.pick(("0", "12"), counts),
            "reorder_level": self.pick(("0", "12"), counts),
            "discontinued": self.pick(
                ("0", "1", "TRUE", " False "), (None, "", "Y", "t", "2")
            ),
        }

    def fact(self):
        price = self.random.choice(_PRICES)
        quantity = self.random.choice((1, 2, 3))
        totals = (
            price * quantity,
            price * quantity,
            round(price * quantity * Decimal("0.9"), 4),
        )
        return {
            "product_key": self.pick(range(3, 40, 3), (None, 1000), 0.05),
            "customer_key": self.pick(range(3, 25, 3), (None, 1000), 0.05),
            "supplier_key": self.pick(range(3, 16, 3), (None, -1), 0.05),
            "order_date_key": self.pick(_DATE_KEYS, _EDGE_CASE_DATE_KEYS),
            "required_date_key": self.pick(_DATE_KEYS, _EDGE_CASE_DATE_KEYS, 0.05),
            "shipped_date_key": self.pick(
                (None, None, 20240401), _EDGE_CASE_DATE_KEYS, 0.05
            ),
            "order_id": self.pick(range(1, 70), odds=0.05),
            "unit_price": self.pick([price], _EDGE_CASE_PRICES, 0.05),
            "quantity": self.pick([quantity], (None, 32767, -5), 0.05),
            "discount": self.pick(_DISCOUNTS, _EDGE_CASE_DISCOUNTS),
            "total_price": self.pick(totals, _EDGE_CASE_PRICES),
            "shipper_company": self.text(40),
            "shipper_phone": self.text(40),
        }


def _make_cross_database_duplicates(rows: list[dict]) -> list[dict]:
    """Duplicate some orders, using the same new ID in two databases and another in the third."""
    originals = [
        row for row in rows if row["source_db"] == "a" and row["order_id"] < 10
    ]
    return [
        row | {"source_db": db, "order_id": row["order_id"] + id_offset}
        for row in originals
        for db, id_offset in zip(DATABASES, (100, 100, 200))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    gen = _Generator(seed)

    def make_extract(key_column, keys, make_values):
        return gen.delivered(
            {"source_db": db, key_column: key, **make_values()} for db, key in keys
        )

    def make_dimension(entity, ids, make_values):
        gen.random.shuffle(ids)
        return [
            {
                **make_values(),
                f"{entity}_key": 3 * row_number,
                f"{entity}_id": natural_id,
            }
            for row_number, natural_id in enumerate(ids, start=1)
        ]

    def make_category():
        return {
            "category_name": gen.text(15, 0.2),
            "description": gen.text(300, 0.5),
            "picture": gen.pick((b"\x00\xff", b"", b"GIF")),
        }

    def make_shipper():
        return {"company_name": gen.text(40, 0.2), "phone": gen.text(40, 0.2)}

    def make_supplier():
        return gen.contact() | {"homepage": gen.text(200, 0.5)}

    customer_keys = {(db, gen.spelling(code)) for db, code in gen.keys(_CODES * 2, 0.6)}
    line_keys = [
        (order_id, product_id)
        for order_id in range(1, 70)
        for product_id in range(1, 15)
    ]
    orders = [
        {"source_db": db, "order_id": order_id, **gen.order()}
        for db, order_id in gen.keys(range(1, 72), 0.93)
    ]
    lines = [
        {"source_db": db, "order_id": order_id, "product_id": product_id, **gen.line()}
        for db, (order_id, product_id) in gen.keys(line_keys, 0.2)
    ]
    return {
        "src_categories": make_extract(
            "category_id", gen.keys(range(1, 5)), make_category
        ),
        "src_shippers": make_extract(
            "shipper_id", gen.keys(range(1, 6), 0.95), make_shipper
        ),
        "src_customers": make_extract(
            "customer_id", sorted(customer_keys), gen.contact
        ),
        "src_suppliers": make_extract(
            "supplier_id", gen.keys((1, 2, 3, 4, 1234567, -1234)), make_supplier
        ),
        "src_products": make_extract("product_id", gen.keys(range(1, 14)), gen.product),
        "src_orders": gen.delivered(orders + _make_cross_database_duplicates(orders)),
        "src_order_details": gen.delivered(
            lines + _make_cross_database_duplicates(lines)[4:]
        ),
        "src_product_feed": gen.delivered(
            {"feed_id": n, **gen.change()} for n in range(200)
        ),
        "dw_products": make_dimension(
            "product",
            [*range(1, 11), 1, 1, 2, 50],
            lambda: gen.product() | make_category(),
        ),
        "dw_customers": make_dimension(
            "customer",
            [*_CODES[1:3], *_CODES[4:7], "alfa ", "ALFA ", "bravo"],
            gen.contact,
        ),
        "dw_suppliers": make_dimension("supplier", [1, 2, 3, 3, 77], make_supplier),
        "dw_order_facts": gen.delivered(gen.fact() for _ in range(400)),
    }
