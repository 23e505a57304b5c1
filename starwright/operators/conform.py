"""Conform DataFrames to a declared table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starwright.errors import SchemaMismatch
from starwright.functions.text import pad
from starwright.schema import TableSpec


def select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name, in schema order and cast to their declared types.

    Missing optional columns are filled with null. Missing required ones raise ``SchemaMismatch``.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    missing = [
        field.name
        for field in spec.fields
        if field.required and field.name not in dtypes
    ]
    if missing:
        raise SchemaMismatch(
            f"rows for {spec.name} lack the columns {', '.join(missing)}"
        )

    def resolve_column(field):
        if dtypes.get(field.name) == field.type:
            return field.name
        value = col(field.name) if field.name in dtypes else lit(None)
        return value.cast(field.type).alias(field.name)

    return df.select(*map(resolve_column, spec.fields))


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Prepare rows for insert by selecting the declared columns and padding fixed-width ones."""
    padded = {
        field.name: pad(field.name, field.pad_to)
        for field in spec.fields
        if field.pad_to
    }
    return select_declared_columns(df, spec).withColumns(padded)
