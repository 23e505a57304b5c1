from __future__ import annotations

import pytest

from starwright.errors import ConstraintViolation
from starwright.operators.conform import conform_to_schema
from starwright.operators.constraints import (
    enforce_constraints,
    field_violations,
    first_violation,
)
from starwright.schema import BIGINT, SMALLINT, TEXT, Field, TableSpec

PARENTS = TableSpec("parents", (Field("id", BIGINT),), primary_key=("id",))
CHILDREN = TableSpec(
    "children",
    (
        Field("id", BIGINT),
        Field("parent", BIGINT, references=PARENTS),
        Field("code", TEXT, required=True, width=3, pad_to=3),
        Field("units", SMALLINT),
    ),
    primary_key=("id",),
)
VALID_ROWS = [(1, 0, "🧀🧀🧀  ", 1), (2, None, "", None)]


def check(spark, rows):
    enforce_constraints(
        spark.createDataFrame(rows, CHILDREN.schema), CHILDREN, lambda _: spark.range(2)
    )


def test_valid_rows_satisfy_constraints(spark):
    check(spark, VALID_ROWS)


@pytest.mark.parametrize(
    "row, message",
    [
        ((1, 0, "x", 1), r"primary key: repeated \(2 rows\)"),
        ((None, 0, "x", 1), "primary key: null_key"),
        ((3, 7, "x", 1), "parent: unknown"),
        ((3, 0, None, 1), "code: null"),
        ((3, 0, " xyz", 1), "code: too long"),
    ],
)
def test_each_constraint_violation_is_reported(spark, row, message):
    with pytest.raises(ConstraintViolation, match=f"declaration: {message}[^;]*$"):
        check(spark, [*VALID_ROWS, row])


def test_numbers_are_range_checked_against_narrower_target_type(spark):
    df = spark.createDataFrame([(32767,), (32768,), (None,)], "units int")
    violations = df.select(
        first_violation(field_violations(df, CHILDREN.fields))
    ).collect()
    assert [row[0] for row in violations] == [None, "units: out of range", None]


def test_conform_to_schema_casts_pads_and_adds_missing_columns(spark):
    conformed_df = conform_to_schema(
        spark.createDataFrame([(7, "12")], "code int, id string"), CHILDREN
    )
    assert tuple(conformed_df.first()) == (12, None, "7  ", None)
