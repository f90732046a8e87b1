"""Tests for the corpus jobs: SQL equivalence, empty inputs and CLI invocation."""

from datetime import datetime

import pytest
from loadwright.cli import main
from loadwright.llm import equivalent_sql
from loadwright.llm.jobs import JOBS
from loadwright.sources.tables import read_table
from tests.support import (
    assert_same_as_sql,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    write_source,
)

EQUIVALENT_QUERIES = {
    "near_duplicate_classes": equivalent_sql.NEAR_DUPLICATE_CLASSES,
    "benchmark_contamination": equivalent_sql.BENCHMARK_CONTAMINATION,
    "warc_round_trip": equivalent_sql.ARCHIVED_PAGES,
    "quality_rule_verdicts": equivalent_sql.BASE_RULE_COUNTS,
    "shared_line_removal": equivalent_sql.LINES_AFTER_REMOVAL,
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    tables = "documents", "labels", "benchmark", "pages", "conversations"
    return write_source(
        tmp_path_factory.mktemp("empty_corpus"), **dict.fromkeys(tables, [])
    )


@pytest.mark.parametrize("job", EQUIVALENT_QUERIES)
def test_job_matches_equivalent_sql(spark, sample_source, job):
    with connect_duckdb(sample_source) as connection:
        sql_columns = connection.sql(EQUIVALENT_QUERIES[job]).columns
    assert_same_as_sql(
        JOBS[job](spark, sample_source).select(sql_columns),
        sample_source,
        EQUIVALENT_QUERIES[job],
    )


@pytest.mark.parametrize("job", sorted(JOBS.keys() - {"url_verdicts"}))
def test_empty_input_returns_empty_result(spark, empty_corpus, job):
    assert JOBS[job](spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "captures", [[], [(1, "http://made-up.test/", datetime(2025, 1, 1))]]
)
def test_cli_keeps_all_captures_when_url_list_is_empty(spark, tmp_path, captures):
    entries_schema = "list_name string, effect string, pattern string, action string, dated_at date, expires_at date"
    make_df(spark, entries_schema, []).write.parquet(f"{tmp_path}/entries")
    make_df(
        spark, "page_id long, url string, fetched_at timestamp_ntz", captures
    ).write.parquet(f"{tmp_path}/captures")
    options = f"--captures-path {tmp_path}/captures --entries-path {tmp_path}/entries --output {tmp_path}/verdicts"
    assert main(["url_verdicts", *options.split()], JOBS) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), "verdict"
    ) == [("unlisted",)] * len(captures)
