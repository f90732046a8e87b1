"""Tests for impact analysis on small synthetic catalogs and definition edits."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, inline, lit

from loadwright.functions.definitions import MAX_NESTING, parse_declared_columns
from loadwright.jobs.impact.analysis import impact_summary
from loadwright.jobs.impact.columns import column_change_impact, detect_column_changes
from loadwright.jobs.impact.links import build_asset_link
from loadwright.jobs.impact.report import impact_report
from tests.support import make_df, collect_sorted_rows, write_source

EXPECTED_REPORT = """## Impact Analysis Report

### File: a
**Job:** a

#### Directly Impacted (2)
- [t1](http://q.example/observe/data/1/measures)
- [t3](#)

#### Indirectly Impacted (1)
- [t2](#)



## Summary of Impacts
- **Total Directly Impacted:** 2
- **Total Indirectly Impacted:** 1
- **Files Changed:** 1
- **Jobs Matched:** 2
"""


def test_push_event_generates_impact_report(spark, tmp_path):
    job = dict(is_job=True, connection_type="scheduler", item_name="a")
    assets = [
        job | dict(asset_id="j1", downstream_ids=["1", "2 shadowed"]),
        job | dict(asset_id="j2", downstream_ids=["3"]),
        job
        | dict(
            asset_id="j3", downstream_ids=["9"], item_name="b", connection_type="manual"
        ),
        dict(
            asset_id="1",
            item_name="t1",
            downstream_ids=["2", "3"],
            asset_group="data",
            redirect_id="1",
        ),
        *(
            dict(asset_id=asset_id, item_name=f"t{asset_id[0]}")
            for asset_id in ("2", "2 shadowed", "3", "9")
        ),
    ]
    event_path = tmp_path / "push.json"
    event_path.write_text(
        json.dumps(
            {"event_id": 1, "commits": [{"modified": ["dags/a.py", "b.py"]}]}, indent=2
        )
    )
    source = write_source(tmp_path / "source", catalog_assets=assets)
    reports_df = impact_report(
        spark, source, events_json=str(event_path), base_url="http://q.example"
    )
    assert collect_sorted_rows(reports_df) == [(1, EXPECTED_REPORT)]


def test_missing_catalog_raises_instead_of_returning_empty_report(spark, tmp_path):
    with pytest.raises(AnalysisException, match="catalog_assets"):
        impact_report(spark, write_source(tmp_path, change_events=[dict(event_id=1)]))


@pytest.mark.parametrize(
    ("base_url", "link"),
    [
        (
            "https://q.example:8443/a/b?org=1#top",
            "https://q.example:8443/observe/pipeline/task/null/run?org=1#top",
        ),
        *(
            (invalid_url, "#")
            for invalid_url in (
                None,
                "",
                "q.example/home",
                "https://",
                "https://q:port",
                "http://a b",
            )
        ),
    ],
)
def test_asset_link_replaces_only_path_of_valid_base_url(spark, base_url, link):
    asset_df = make_df(
        spark,
        "asset_group string, is_transform boolean, redirect_id string",
        [("pipeline", None, None)],
    )
    assert asset_df.select(build_asset_link(base_url)).first().link == link


TABLE_DEFINITION = """
-- orders, as (loaded daily)
CREATE OR REPLACE TABLE sales.orders (
    "Id" BIGINT NOT NULL,
    amount DECIMAL(10, 2) CHECK (amount between 0 and 9),
    note VARCHAR(50) DEFAULT 'none, so far', /* , old int */
    PRIMARY KEY (id)
)
"""
MODEL_FILE = """
models:
  - name: orders
    columns:
      - name: id
        description: the key  # data_type: wrong
        data_type: bigint
      - name: untyped
      - name: "amount"
        data_type: decimal(10, 2)
      - name: note
        data_type: varchar(50)
"""


@pytest.mark.parametrize(
    ("path", "text"),
    [("a.sql", TABLE_DEFINITION), ("a.yml", MODEL_FILE)],
    ids=["sql", "yml"],
)
def test_parses_columns_from_sql_and_yaml_definitions(spark, path, text):
    columns_df = spark.range(1).select(
        inline(parse_declared_columns(lit(path), lit(text)))
    )
    assert collect_sorted_rows(columns_df.where("type IS NULL"), "name") == [
        ("untyped",)
    ] * path.endswith("ml")
    typed_columns = collect_sorted_rows(
        columns_df.where("type IS NOT NULL"), "name", "type"
    )
    assert typed_columns == [
        ("amount", "decimal(10,2)"),
        ("id", "bigint"),
        ("note", "varchar(50)"),
    ]


def test_column_changes_propagate_through_lineage_with_renames_and_cycles(
    spark, tmp_path
):
    edits = [
        (
            *(1, "t.sql", "t"),
            "CREATE TABLE t (a int, b int, same decimal(5,2))",
            "create table t (a text, c int, SAME DECIMAL(5, 2))",
        ),
        (2, "u.sql", "u", "CREATE TABLE u (z date)", None),
        (3, "notes.md", "t", "CREATE TABLE t (a int)", None),
    ]
    links = [
        tuple(link.split())
        for link in ("t A u x", "u x v y", "v y u x", "t same u s", "t b v y")
    ]
    edit_schema = "event_id int, file_path string, asset_id string, text_before string, text_after string"
    edits_df = make_df(spark, edit_schema, edits).withColumn("edit_id", col("event_id"))
    edits_df.write.parquet(f"{tmp_path}/definition_edits.parquet")
    link_schema = (
        "src_asset_id string, src_column string, dst_asset_id string, dst_column string"
    )
    make_df(spark, link_schema, links).write.parquet(f"{tmp_path}/column_links.parquet")
    assert collect_sorted_rows(
        column_change_impact(spark, str(tmp_path)).drop(
            "edit_id", "file_path", "asset_id"
        )
    ) == [
        (1, "a", "int", "text", "retyped", "u", "x", 1),
        (1, "a", "int", "text", "retyped", "v", "y", 2),
        (1, "b", "int", None, "dropped", "u", "x", 2),
        (1, "b", "int", None, "dropped", "v", "y", 1),
        (1, "c", None, "int", "added", None, None, None),
        (2, "z", "date", None, "dropped", None, None, None),
        (3, None, None, None, "unparsed", None, None, None),
    ]


def test_detects_column_changes_in_queries_views_alter_statements_and_yaml_lists(spark):
    table_ddl = "create table t (a array<int>, `b, c` struct<x:int, y:decimal(6, 2)> comment 'no (real; one', unique (a));"
    query = "with r as (select * from s) select distinct s.a, coalesce(b, 'x, from') b{} from r s"
    model_yaml = "models:\n  - name: t\n    columns:\n    - a  # it's kept\n{}    tags:\n      - daily\n"
    cases = [
        (
            "sql",
            query.format(', (select 1 from u) "from"'),
            query.format(" -- , c\n"),
            ("from", "dropped", None),
        ),
        (
            "sql",
            "create view v as select a, b from s",
            "CREATE VIEW v AS SELECT B FROM s",
            ("a", "dropped", None),
        ),
        (
            "sql",
            table_ddl,
            f"{table_ddl} alter table t drop column `b, c`;",
            ("b, c", "dropped", None),
        ),
        (
            "sql",
            table_ddl,
            f"{table_ddl} ALTER TABLE t ADD COLUMN d map<int, int>",
            ("d", "added", "map<int,int>"),
        ),
        (
            "sql",
            table_ddl,
            f"{table_ddl} alter table t alter column a type date;",
            ("a", "retyped", "date"),
        ),
        (
            "sql",
            table_ddl,
            table_ddl.replace("array<int>", "array<string>"),
            ("a", "retyped", "array<string>"),
        ),
        (
            "sql",
            " ",
            "create table t as select cast(a as int) x from s",
            ("x", "added", "int"),
        ),
        (
            "yml",
            model_yaml.format("    - b\n"),
            model_yaml.format(""),
            ("b", "dropped", None),
        ),
        (
            "sql",
            "select a from s",
            "select s.*, 1 as b from s",
            (None, "unparsed", None),
        ),
        ("sql", table_ddl, "call rebuild('t');", (None, "unparsed", None)),
        (
            "sql",
            table_ddl,
            f"{table_ddl} alter table t rename column a to z;",
            (None, "unparsed", None),
        ),
    ]
    schema = "edit_id int, event_id int, asset_id string, file_path string, text_before string, text_after string"
    edits_df = make_df(
        spark,
        schema,
        [(n, 1, "t", f"t.{case[0]}", *case[1:3]) for n, case in enumerate(cases)] * 2,
    )
    changes = collect_sorted_rows(
        detect_column_changes(edits_df),
        "edit_id",
        "column_name",
        "change_type",
        "new_type",
    )
    assert changes == [(n, *case[3]) for n, case in enumerate(cases)]


def test_unbalanced_or_too_deeply_nested_select_list_is_marked_unparsed(spark):
    def make_nested_expr(depth):
        return "trim(" * depth + "x" + ")" * depth

    dropped = ("c", "dropped")
    unparsed = (None, "unparsed")
    cases = [
        *(
            (make_nested_expr(MAX_NESTING), suffix, dropped)
            for suffix in (" from t", " union select 1", ";", "\n", "")
        ),
        (make_nested_expr(MAX_NESTING + 1), " from t", unparsed),
        ("trim(x", " from t", unparsed),
        ("x)", " from t", unparsed),
    ]
    rows = [
        (
            n,
            1,
            "t",
            "t.sql",
            f"select a, {expr} as b, c{suffix}",
            f"select a, {expr} as b{suffix}",
        )
        for n, (expr, suffix, _) in enumerate(cases)
    ]
    schema = "edit_id int, event_id int, asset_id string, file_path string, text_before string, text_after string"
    changes = collect_sorted_rows(
        detect_column_changes(make_df(spark, schema, rows)),
        "edit_id",
        "column_name",
        "change_type",
    )
    assert changes == [(n, *case[2]) for n, case in enumerate(cases)]


def test_counts_impacts_for_push_event_without_id(spark, tmp_path):
    job = dict(
        asset_id="j",
        item_name="load",
        is_job=True,
        connection_type="scheduler",
        downstream_ids=["t"],
    )
    source = write_source(
        tmp_path, catalog_assets=[job, dict(asset_id="t", item_name="t", is_job=False)]
    )
    (tmp_path / "push.json").write_text(
        json.dumps({"commits": [{"modified": ["dags/load.py"]}]})
    )
    summary_df = impact_summary(spark, source, events_json=f"{tmp_path}/push.json")
    assert collect_sorted_rows(summary_df, "total_direct", "jobs_matched") == [(1, 1)]
