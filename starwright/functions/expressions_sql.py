"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules provide a SQL reference implementation of each job for the tests to compare against.
They deliberately take a different approach: joining a calendar table, aggregating with window
functions and processing sources one at a time.
"""


def calendar(start: str = "1970-12-29", end: str = "2050-01-01") -> str:
    return f"""
calendar AS (
    SELECT midnight, midnight::DATE AS day, strftime(midnight, '%Y%m%d')::INT AS time_key
    FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) AS t(midnight)
)"""


CALENDAR = calendar()

DATED_FACTS = f"""{CALENDAR},
dated_facts AS (
    SELECT f.*, c.day FROM dw_order_facts f JOIN calendar c ON c.time_key = f.order_date_key
)"""

CONTACT_WIDTHS = {
    "company_name": 40,
    "contact_name": 30,
    "contact_title": 30,
    "address": 60,
    "city": 15,
    "region": 15,
    "postal_code": 10,
    "country": 15,
    "phone": 24,
    "fax": 24,
}

GROSS_AMOUNT = "(unit_price * quantity)::DECIMAL(30, 4)"
DISCOUNT_RATE = "CASE WHEN discount BETWEEN 0 AND 1 THEN TRY_CAST(discount::DOUBLE AS DECIMAL(5, 4)) END"
NET_AMOUNT = (
    f"round({GROSS_AMOUNT} * (1 - {DISCOUNT_RATE})::DECIMAL(5, 4), 4)::DECIMAL(30, 4)"
)


def code(customer_id: str = "customer_id") -> str:
    return f"upper(rtrim({customer_id}, ' '))"


def width(text: str) -> str:
    return f"length(rtrim({text}, ' '))"


def fits_widths(**widths: int) -> str:
    """Build a predicate that checks that no given column exceeds its maximum width."""
    return " AND ".join(
        f"coalesce({width(name)} <= {limit}, true)" for name, limit in widths.items()
    )


def pad_to_five_chars(value: str) -> str:
    text = f"rtrim({value}::VARCHAR, ' ')"
    return f"({text} || repeat(' ', 5 - length({text})))"


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 4)"


def units(quantity: str) -> str:
    return f"coalesce(sum({quantity}), 0)::BIGINT"


def week_of_year(day: str) -> str:
    """Build a 1-based week number, adjusting for ``%U``'s week 0 before the first Sunday."""
    return f"(strftime({day}, '%U')::INT + (dayofweek(date_trunc('year', {day})) <> 0)::INT)"


def quarter(day: str) -> str:
    return f"['First', 'Second', 'Third', 'Fourth'][quarter({day})]"


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
