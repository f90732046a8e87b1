"""Tests for the command-line interface."""

from datetime import date

import pytest

from loadwright.cli import build_parser, main
from loadwright.jobs.registry import JOBS
from loadwright.sources.jdbc import Database
from tests.odd_rows import EARLY, LATE
from tests.support import collect_sorted_rows, write_source


def test_cli_options_are_passed_as_job_parameters(spark, warehouse, tmp_path):
    customers = [
        dict(customer_id="old", inserted_at=EARLY),
        dict(customer_id="new", inserted_at=LATE),
    ]
    source_dir = write_source(tmp_path / "source", crm_customers=customers)
    output_dir = str(tmp_path / "result")
    path_args = [
        "--source-dir",
        source_dir,
        "--warehouse-dir",
        warehouse.root.path,
        "--output",
        output_dir,
    ]
    assert main(["customer_upsert", *path_args, "--since", "2025-06-01"]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir), "customer_id") == [
        ("new",)
    ]
    assert warehouse.keyed_table("customers", "customer_id").read().count() == 1


def test_failed_quality_gate_exits_nonzero_with_require_passed(spark, odd_source):
    trial_args = ["quality_gated_publish", "--source-dir", odd_source, "--trial"]
    assert (main(trial_args), main([*trial_args, "--require-passed"])) == (0, 1)


def test_options_are_parsed_to_typed_values(monkeypatch):
    monkeypatch.setenv("CRM_URL", "jdbc:none")
    options = "--source-dir in --trial --row-counts customers=5,orders=9 --as-of 2025-02-03 --destination env:CRM"
    parsed = build_parser().parse_args(["source_population", *options.split()])
    assert (parsed.row_counts, parsed.as_of) == (
        {"customers": 5, "orders": 9},
        date(2025, 2, 3),
    )
    assert (parsed.destination, parsed.warehouse_dir) == (Database("jdbc:none"), None)


def test_write_job_requires_warehouse_dir_or_trial(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["customer_upsert", "--source-dir", "in"])
    assert "--warehouse-dir --trial is required" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in JOBS:
        assert job in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
