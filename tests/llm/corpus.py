"""Small test corpora and helpers. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_test_data_path

Document = tuple[int | None, str | None]

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()
# Names that the operators use for intermediate columns, and one that needs quoting.
COLLIDING_COLUMNS = (
    "block bucket words lines votes kept row size digest home score n_words a.b".split()
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "." for start in starts
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "x"),
    (9005, "É é ß \x00 \x1c\x85 😀😀 漢字 end\r\n"),
    (None, generate_text(9006, 70)),
    (None, None),
    (9007, generate_text(9007, 80)),
    (9007, generate_text(9007, 80)),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
    (9008, generate_text(9008, 30_000)),
    (9009, "z" * 20_000),
]


def create_documents_df(
    spark: SparkSession, docs: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def read_input_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{get_test_data_path(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_corpus(
    folder: Path, docs: Iterable[Document], items: Iterable[Document] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables as Parquet and return their location."""
    for name, id_column, rows in (
        ("documents", "doc_id", docs),
        ("benchmark", "item_id", items),
    ):
        schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, location: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{location}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
