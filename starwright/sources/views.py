"""Spark catalog views that let SQL users query published tables by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def update_views(
    spark: SparkSession,
    database: str,
    location: str,
    tables: Mapping[str, Mapping | None],
) -> None:
    """Create or replace a view over each table's ``folders``; drop it if the table is ``None``."""
    database_path = f"{location}/_database".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{database_path}'"
    )
    for name, table in tables.items():
        view = view_name(database, name)
        if table is None:
            spark.sql(f"DROP VIEW IF EXISTS {view}")
        else:
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_build_view_query(location, **table)}"
            )


def view_name(database: str, table: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def _build_view_query(location: str, schema: dict, folders: list[str]) -> str:
    fields = StructType.fromJson(schema)
    if not folders:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in fields
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    path_glob = f"{location}/{{{','.join(folders)}}}"
    return f"SELECT {', '.join(map(_quote_identifier, fields.names))} FROM parquet.{_quote_identifier(path_glob)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
