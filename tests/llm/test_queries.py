"""Compare reports that can be expressed in SQL against their reference queries."""

from __future__ import annotations

import pytest

from starwright.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, run_sql, write_corpus
from tests.support import assert_same_rows, get_test_data_path

REPETITIVE_DOCS = [
    (1, "a a a a"),
    (2, "a b c x a b c"),
    (3, "a b\n \n \na b\na b \nA B"),
    (4, "#*$%&|<>@"),
]


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.document_quality, queries_sql.QUALITY_SIGNALS_SQL),
        (queries.common_lines, queries_sql.COMMON_LINES_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["quality", "lines", "near_duplicates"],
)
def test_report_matches_reference_sql(spark, tmp_path, query, sql, tables):
    edge_case_location = write_corpus(
        tmp_path, [*EDGE_CASE_DOCUMENTS, *REPETITIVE_DOCS]
    )
    location = get_test_data_path("sf0.01") if tables == "given" else edge_case_location
    expected = run_sql(sql, location)
    assert_same_rows(query(spark, location).select(expected.column_names), expected)
