"""Publish tables downstream only when all of their quality gates pass."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from loadwright.errors import QualityGateError, SpecError
from loadwright.operators.gates import PASSED, evaluate_gate, require_passed
from loadwright.operators.profiling import completeness, per_table
from loadwright.plans.specs import read_configuration
from loadwright.sinks.folder import FolderTable
from loadwright.sources.tables import create_literal_df, read_tables
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISH_FLOWS = "builtin:publish_flows"
RULE_COLUMNS = (
    "flow string, rule_no int, table_name string, comparison string, threshold double"
)


@dataclass(frozen=True)
class CompletenessRule:
    """A rule that compares a table's completeness percentage with a threshold."""

    table_name: str
    comparison: str
    threshold: float


@dataclass(frozen=True)
class PublishFlow:
    """A table to publish, and the rules that must all pass first."""

    name: str
    publishes: str
    rules: tuple[CompletenessRule, ...]


def read_flows(path: str) -> list[PublishFlow]:
    try:
        return [
            PublishFlow(
                name,
                flow_config["publishes"],
                tuple(CompletenessRule(**rule) for rule in flow_config["rules"]),
            )
            for name, flow_config in read_configuration(path).items()
        ]
    except (KeyError, TypeError) as error:
        raise SpecError(f"a flow in {path} is malformed: {error}") from error


def evaluate_flow_rules(
    spark: SparkSession, flows: Sequence[PublishFlow], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return every rule with its `metric` and `passed` flag. Completeness is computed once per table."""
    rules = [
        dict(asdict(rule), flow=flow.name, rule_no=rule_no)
        for flow in flows
        for rule_no, rule in enumerate(flow.rules, start=1)
    ]
    rules_df = create_literal_df(spark, rules, RULE_COLUMNS)
    metrics_df = per_table(
        {rule["table_name"]: tables[rule["table_name"]] for rule in rules}, completeness
    )
    passed = evaluate_gate(col("metric"), col("comparison"), col("threshold")) == PASSED
    return rules_df.join(metrics_df, "table_name").select(
        *rules_df.columns, "metric", passed.alias("passed")
    )


def publish_if_passed(df: DataFrame, results_df: DataFrame, target: FolderTable) -> int:
    """Overwrite `target` with `df` only if every rule in `results_df` passed. Return the target's final row count."""
    try:
        require_passed(results_df)
    except QualityGateError as error:
        log.warning("%s is not published: %s", target, error)
        return target.count()
    return target.replace(df)


def quality_gated_publish(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    config: str = PUBLISH_FLOWS,
) -> DataFrame:
    """Measure table completeness, record each rule's result, and publish the flows whose rules all passed."""
    flows = read_flows(config)
    warehouse = Warehouse(spark, warehouse_dir)
    table_names = [
        name
        for flow in flows
        for name in (flow.publishes, *(rule.table_name for rule in flow.rules))
    ]
    tables = read_tables(spark, source_dir, table_names)

    history_table = warehouse.table("gate_verdicts")
    run_id = uuid.uuid4().hex
    history_table.append(
        evaluate_flow_rules(spark, flows, tables).withColumn(
            "tested_at", current_timestamp()
        ),
        run_id,
    )
    results_df = history_table.read_load(run_id).drop("tested_at")

    published_counts = []
    for flow in flows:
        flow_results_df = results_df.where(col("flow") == flow.name)
        target = warehouse.table(f"published_{flow.name}")
        published_counts.append(
            {
                "flow": flow.name,
                "published_rows": publish_if_passed(
                    tables[flow.publishes], flow_results_df, target
                ),
            }
        )
    return results_df.join(
        create_literal_df(
            spark, published_counts, "flow string, published_rows bigint"
        ),
        "flow",
    )
