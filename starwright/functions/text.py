"""String functions for normalization, fixed-width padding and strict parsing of exported values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rpad,
    rtrim,
    trim,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DecimalType, IntegralType

from starwright.functions import ColumnOrName, as_column

# Accepted numeric formats. Spark's built-in cast would also accept "1e3", ".5" and tabs.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def customer_code(customer_id: ColumnOrName = "customer_id") -> Column:
    """Return the customer join key: the uppercased ID without trailing spaces."""
    return upper(rtrim(customer_id))


def text_width(text: ColumnOrName) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def pad(value: ColumnOrName, width: int) -> Column:
    """Right-pad a value to a fixed width. Unlike ``rpad``, this only truncates trailing spaces."""
    text = rtrim(as_column(value).cast("string"))
    return rpad(text, greatest(length(text), lit(width)), " ")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, returning null if the result is empty."""
    return nullif(upper(trim(text)), lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Extract the digits from a string such as a phone number, or null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def parse(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse exported text as a boolean, decimal or integer, or null if invalid or out of range."""
    text = trim(text)
    if isinstance(data_type, BooleanType):
        lowered = lower(text)
        return when(lowered.isin("1", "true"), True).when(
            lowered.isin("0", "false"), False
        )
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    raise TypeError(f"text cannot be parsed as {data_type.simpleString()}")


def failed_to_parse(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether ``parse`` rejected a value. Null and blank inputs do not count as failures."""
    return as_column(parsed).isNull() & (trim(text) != "")
