from __future__ import annotations

import pytest

from starwright.cli import main
from starwright.jobs import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_status_show_and_run_work_after_build(spark, odd_location, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    save_path = str(tmp_path / "top")
    assert main(["build", odd_location, warehouse]) == 0
    assert "dw.fact_orders" in capsys.readouterr().out
    assert main(["status", warehouse]) == 0
    assert "28858" in capsys.readouterr().out
    assert main(["show", warehouse, "dim_products_quarantine"]) == 0
    assert "category_id: unknown" in capsys.readouterr().out

    argv = [
        "run",
        "top_products_per_category",
        warehouse,
        "--set",
        "top=1",
        "--save",
        save_path,
    ]
    assert main(argv) == 0
    assert {row.position for row in spark.read.parquet(save_path).collect()} == {1}


def test_archive_is_idempotent(odd_location, tmp_path, capsys):
    summaries = []
    for _ in range(2):
        assert main(["archive", odd_location, str(tmp_path)]) == 0
        summaries.append(sorted(capsys.readouterr().out.splitlines()))
    assert summaries[0] == summaries[1] and len(summaries[0]) > 10


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["line_totals", "/nowhere"], "no table at /nowhere/src_order_details.parquet"),
        (["line_totals", "a=/east,b=/west"], "no table at /east/Order Details"),
        (["line_totals", "/nowhere", "--output", "/x"], "publishes no tables"),
        (["line_totals", "/nowhere", "--every", "1 minute"], "is not a stream"),
        (["late_shipment_model", "/nowhere", "--set", "top=1"], "this job has: cutoff"),
        (
            ["late_shipment_model", "/nowhere", "--set", "cutoff=May"],
            "a value like 2025-07-01",
        ),
    ],
)
def test_invalid_arguments_fail_with_error_message(arguments, message, capsys):
    assert main(["run", *arguments]) == 1
    assert message in capsys.readouterr().err
