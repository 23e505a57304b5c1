"""Validate declared constraints with Spark expressions and jobs.

Row-level checks let a load reject individual rows. Table-level checks audit a whole table.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    elt,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from starwright.errors import ConstraintViolation
from starwright.functions.text import text_width
from starwright.operators.reshape import union_all
from starwright.schema import TEXT, Field, TableReader, TableSpec


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, map(isnull, columns))


def no_violation() -> Column:
    return lit(None).cast("string")


def first_violation(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first violation whose condition is true for a row, or null."""
    return coalesce(
        *(when(failed, name) for name, failed in checks.items()), no_violation()
    )


def domain_violations(df: DataFrame, fields: Iterable[Field]) -> dict[str, Column]:
    """Return a condition per column that flags values that are too long or out of range.

    Nulls pass. Columns that cannot hold such a value are omitted.
    """
    checks = {}
    for field in fields:
        actual_type = df.schema[field.name].dataType
        if field.width:
            text = field.name if actual_type == TEXT else col(field.name).cast("string")
            checks[field.name] = text_width(text) > field.width
        elif actual_type != field.type:
            value = col(field.name)
            checks[field.name] = value.isNotNull() & value.try_cast(field.type).isNull()
    return checks


def field_violations(df: DataFrame, fields: Iterable[Field]) -> dict[str, Column]:
    """Return violation conditions for the ``fields`` in ``df``, keyed like ``phone: too long``."""
    fields = {field.name: field for field in fields if field.name in df.columns}
    checks = {
        f"{name}: null": isnull(name)
        for name, field in fields.items()
        if field.required
    }
    for name, failed in domain_violations(df, fields.values()).items():
        checks[f"{name}: {'too long' if fields[name].width else 'out of range'}"] = (
            failed
        )
    return checks


def null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per required column, with its ``null_rows`` and the table's ``total_rows``."""
    required = [field.name for field in spec.fields if field.required]
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *(count_if(isnull(name)).alias(name) for name in required),
    )
    return counts.unpivot("total_rows", required, "column_name", "null_rows")


def domain_violation_counts(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Count the length or range violations of each constrained column as ``bad_rows``."""
    checks = domain_violations(df, fields)
    counts = df.agg(*(count_if(failed).alias(name) for name, failed in checks.items()))
    return counts.unpivot([], list(checks), "column_name", "bad_rows")


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``row_count`` and ``problem``."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts.withColumn("problem", _classify_key_violation(keys)).filter(
        col("problem").isNotNull()
    )


def foreign_key_violations(
    df: DataFrame, spec: TableSpec, read_table: TableReader
) -> DataFrame:
    """Return the ``column_name``, ``key_value`` and ``row_count`` of each orphaned foreign key.

    All foreign keys are checked in one scan and aggregated before the join to the parent tables,
    so each value is joined only once. Nulls pass.
    """
    fk_columns = [field.name for field in spec.foreign_keys]
    fk_counts = (
        df.select(posexplode(array(*fk_columns)).alias("position", "key_value"))
        .filter(isnotnull("key_value"))
        .groupBy("key_value", "position")
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = union_all(
        read_table(parent)
        .select(*parent.primary_key, lit(index))
        .toDF("key_value", "position")
        for index, parent in enumerate(field.references for field in spec.foreign_keys)
    )
    return fk_counts.join(parent_keys, ["key_value", "position"], "anti").select(
        get(lit(fk_columns), "position").alias("column_name"),
        col("key_value").cast("bigint"),
        "row_count",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and number of ``distinct_rows``."""
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def enforce_constraints(
    df: DataFrame, spec: TableSpec, read_table: TableReader
) -> None:
    """Raise if ``df`` violates a declared constraint. Only per-rule counts are collected."""
    # Column checks share the primary key aggregation, encoded as integers to avoid a sort.
    checks = field_violations(df, spec.fields)
    rule_ids = (
        when(failed, rule_id) for rule_id, failed in enumerate(checks.values(), 1)
    )
    checked = df.withColumn("_fault", coalesce(*rule_ids, lit(None).cast("int")))
    column_rule = elt(F.min("_fault"), *map(lit, checks), no_violation()).alias("rule")
    per_key = checked.groupBy(*spec.primary_key).agg(
        F.count("*").alias("row_count"),
        struct(column_rule, F.count("_fault").alias("row_count")).alias("_rule"),
    )
    key_rule = concat(
        lit("primary key: "), _classify_key_violation(spec.primary_key)
    ).alias("rule")
    both_rules = inline(array("_rule", struct(key_rule, "row_count")))
    results = [per_key.select(both_rules).dropna()]
    if spec.foreign_keys:
        results.append(
            foreign_key_violations(df, spec, read_table).select(
                concat("column_name", lit(": unknown")).alias("rule"), "row_count"
            )
        )
    violations = union_all(results).groupBy("rule").sum("row_count").collect()
    if violations:
        details = "; ".join(
            f"{rule} ({count} rows)" for rule, count in sorted(violations)
        )
        raise ConstraintViolation(f"{spec.name} breaks its declaration: {details}")


def _classify_key_violation(keys: Sequence[str]) -> Column:
    return first_violation(
        {"null_key": any_null(keys), "repeated": col("row_count") > 1}
    )
