"""Exact decimal arithmetic. Amounts never use floating point, and ties round away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from starwright.functions import ColumnOrName, as_column

RATE_TYPE = "decimal(5,4)"
LINE_TOTAL_TYPE = "decimal(30,4)"
GRAND_TOTAL_TYPE = "decimal(38,4)"


def gross_total(
    price: ColumnOrName = "unit_price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Multiply price by quantity, using a type wide enough for any money value and any int."""
    return (as_column(price) * as_column(quantity)).cast(LINE_TOTAL_TYPE)


def discount_rate(discount: ColumnOrName = "discount") -> Column:
    """Cast a floating-point discount to four decimal places, or null if it is not in [0, 1]."""
    discount = as_column(discount)
    return when(discount.between(0, 1), discount.try_cast(RATE_TYPE))


def apply_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by a rate exactly, then round to four decimal places."""
    return F.round(as_column(amount) * as_column(rate).cast(RATE_TYPE), 4).cast(
        LINE_TOTAL_TYPE
    )


def net_total(gross: ColumnOrName, discount: ColumnOrName = "discount") -> Column:
    """Apply a discount to a gross total. Return null if the discount is not in [0, 1]."""
    return apply_rate(gross, 1 - discount_rate(discount))


def sum_amount(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def sum_units(units: ColumnOrName) -> Column:
    """Sum the non-null integer values, returning 0 if there are none."""
    return coalesce(F.sum(units), lit(0))


def amount_or_zero(amount: ColumnOrName) -> Column:
    return coalesce(
        as_column(amount).cast(GRAND_TOTAL_TYPE), lit(0).cast(GRAND_TOTAL_TYPE)
    )
