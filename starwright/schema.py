"""Table specs: columns, constraints and physical layout.

Parquet does not enforce key, length or not-null constraints, so they are declared in the spec and
converted to Spark expressions by the loads and audits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
FLOAT = FloatType()
INT = IntegerType()
MONEY = DecimalType(19, 4)
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``width`` is the maximum string length in code points, excluding trailing spaces. ``pad_to``
    makes the column fixed-width by padding shorter strings with spaces. ``references`` declares a
    foreign key to the given table's primary key.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    pad_to: int | None = None
    references: TableSpec | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, primary key and storage layout.

    ``partition`` builds the integer expression that assigns rows to partition directories; it must
    be non-null and have a bounded range. ``sort_by`` sorts rows within each file to enable data
    skipping with Parquet statistics.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    sort_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> TableSpec:
        """Create a spec from the schema of ``df``, with no column constraints."""
        return cls(name, tuple(Field(f.name, f.dataType) for f in df.schema), **options)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    def extended(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


TableReader = Callable[[TableSpec], DataFrame]
