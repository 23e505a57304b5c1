"""Compare each job with its reference SQL and check its query plans for scalability issues."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starwright.jobs import JOBS
from tests.support import (
    assert_same_rows,
    get_test_data_path,
    run_sql,
    read_reference_sql,
)

UNSCALABLE_PLAN_PATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python in the data path": r"EvalPython|InPandas|InArrow",
    "window or sort in one task": r"Sort [^\n]*\n[^\n]*Exchange SinglePartition",
}


def find_scalability_issues(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]


@pytest.fixture(scope="module")
def results(request, spark, spark_at_scale, odd_location, empty_location):
    """Map each selected test to a future holding its job output and reference SQL output.

    Jobs run concurrently to reduce test time. The physical plan of every DataFrame that a job
    writes or returns is checked for scalability issues.
    """
    inputs = {
        "given": (spark, get_test_data_path("sf0.01")),
        "odd_without_broadcasts": (spark_at_scale, odd_location),
        "empty": (spark, empty_location),
    }

    def check_plan_and_write(writer, path, original_write=DataFrameWriter.parquet):
        assert not find_scalability_issues(writer._df)
        original_write(writer, path)

    def run_job(name, tables):
        (session, location), sql = inputs[tables], read_reference_sql(JOBS[name])
        result_df = JOBS[name](session, location)
        assert not find_scalability_issues(result_df)
        return result_df.toArrow(), sql and run_sql(sql, location)

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            item: pool.submit(run_job, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd_without_broadcasts", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_has_scalable_plan_and_matches_reference_sql(
    request, results, name, tables
):
    actual, expected = results[request.node].result()
    assert actual.num_rows or tables == "empty", f"{name} has nothing to be checked on"
    if expected is not None:
        assert_same_rows(actual, expected)


def test_unscalable_plans_are_detected(spark):
    df = spark.range(100)
    assert find_scalability_issues(df.crossJoin(df)) == ["cross join"]
    assert find_scalability_issues(
        df.mapInArrow(lambda batches: batches, df.schema)
    ) == ["Python in the data path"]
    assert find_scalability_issues(df.selectExpr("rank() OVER (ORDER BY -id)")) == [
        "window or sort in one task"
    ]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
