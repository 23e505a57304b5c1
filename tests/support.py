"""Test helpers for building small input tables and comparing results against DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright import tables
from starwright.sources.extracts import extract_name
from starwright.sources.warehouse import EXPORT_NAMES

_EXTRACTS = (
    tables.CATEGORIES,
    tables.SHIPPERS,
    tables.CUSTOMERS,
    tables.SUPPLIERS,
    tables.PRODUCTS,
    tables.ORDERS,
    tables.ORDER_DETAILS,
    tables.PRODUCT_FEED,
)
SCHEMAS = {
    name: to_arrow_schema(
        StructType([f for f in spec.schema if f.name != "supplier_code"])
    )
    for spec, name in (
        {spec: extract_name(spec) for spec in _EXTRACTS} | EXPORT_NAMES
    ).items()
}


def get_test_data_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write all twelve input tables. Omitted tables are empty and omitted columns are null."""
    assert set(rows_by_table) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def read_reference_sql(job) -> str | None:
    """Return the job's reference SQL from its companion `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def run_sql(sql: str, location: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{location}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(map(_comparable, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:5]}, missing: {missing[:5]}"


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def _comparable(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
