"""Quality gates: threshold rules evaluated before catalog jobs run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, struct, when

from loadwright.jobs.lineage.catalog import extract_lineage_edges, read_catalog
from loadwright.operators.gates import PASSED, evaluate_gate
from loadwright.operators.skew import lookup_join

TABLE_NAME_PARTS = ["connection_name", "database_name", "schema_name", "table_name"]


def evaluate_gate_rules(assets_df: DataFrame) -> DataFrame:
    """Return each job's rules, numbered by position, with the target table, its quality score and the outcome.

    A rule references its table by ID or, if it has none, by four-part name. The outcome is `unresolved` if
    no table matches and `ambiguous` if several do.
    """
    rules_df = (
        assets_df.where("is_job")
        .selectExpr("asset_id AS job_id", "posexplode(gate_rules) AS (position, rule)")
        .where("rule IS NOT NULL")
        .selectExpr("job_id", "position + 1 AS rule_no", "rule.*")
    )
    rule_columns = ["job_id", "rule_no", "comparison", "threshold"]
    target_struct = struct("asset_id", "quality_score")
    id_lookup_df = assets_df.select(
        "asset_id", lit(1).alias("named"), target_struct.alias("target")
    )
    name_lookup_df = (
        assets_df.dropna(subset=TABLE_NAME_PARTS)
        .groupBy(TABLE_NAME_PARTS)
        .agg(count("*").alias("named"), F.min(target_struct).alias("target"))
    )
    id_rules_df = rules_df.where("asset_id IS NOT NULL").join(
        id_lookup_df, "asset_id", "left"
    )
    rules_without_id_df = rules_df.where("asset_id IS NULL").select(
        *rule_columns, "table_ref.*"
    )
    name_rules_df = lookup_join(
        rules_without_id_df, name_lookup_df, TABLE_NAME_PARTS, "left"
    )
    resolved_df = id_rules_df.select(*rule_columns, "named", "target").union(
        name_rules_df.select(*rule_columns, "named", "target")
    )

    match_count = col("named")
    score = col("target.quality_score")
    outcome = (
        when(match_count.isNull(), "unresolved")
        .when(match_count > 1, "ambiguous")
        .otherwise(evaluate_gate(score, col("comparison"), col("threshold")))
    )
    return resolved_df.select(
        "job_id",
        "rule_no",
        when(match_count == 1, col("target.asset_id")).alias("target_id"),
        when((match_count == 1) & ~isnan(score), score).alias("metric"),
        outcome.alias("outcome"),
    )


def compute_run_decisions(assets_df: DataFrame) -> DataFrame:
    """Decide whether each job may run. Any rule that fails or cannot be evaluated blocks the job."""
    is_blocking = col("outcome") != PASSED
    rule_summary_df = (
        evaluate_gate_rules(assets_df)
        .groupBy("job_id")
        .agg(
            count("*").alias("rule_count"),
            count_if(is_blocking).alias("blocking_count"),
            F.min(when(is_blocking, col("rule_no"))).alias("first_blocking_rule"),
        )
    )
    return (
        assets_df.where("is_job")
        .selectExpr("asset_id AS job_id")
        .join(rule_summary_df, "job_id", "left")
        .fillna(0, ["rule_count", "blocking_count"])
        .withColumn("may_run", col("blocking_count") == 0)
    )


def compute_input_coverage(assets_df: DataFrame) -> DataFrame:
    """Count the jobs that read each input table, and how many gate it with a rule that can be evaluated."""
    job_inputs_df = (
        extract_lineage_edges(assets_df.where("asset_group = 'data'"))
        .toDF("target_id", "job_id")
        .join(assets_df.where("is_job").selectExpr("asset_id AS job_id"), "job_id")
    )
    gated_inputs_df = (
        evaluate_gate_rules(assets_df)
        .where(col("outcome").isin(PASSED, "failed"))
        .selectExpr("target_id", "job_id", "true AS is_tested")
        .distinct()
    )
    return (
        job_inputs_df.join(gated_inputs_df, ["target_id", "job_id"], "left")
        .groupBy(col("target_id").alias("asset_id"))
        .agg(count("*").alias("reading_jobs"), count("is_tested").alias("gated_jobs"))
        .join(assets_df.select("asset_id", "item_name"), "asset_id")
        .selectExpr(
            "asset_id",
            "item_name",
            "reading_jobs",
            "gated_jobs",
            "reading_jobs - gated_jobs AS ungated_jobs",
        )
    )


def quality_gate_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every job's threshold rules against the quality scores of the tables they reference."""
    return evaluate_gate_rules(read_catalog(spark, source_dir))


def gated_job_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide for every job whether its quality gates let it run."""
    return compute_run_decisions(read_catalog(spark, source_dir))


def gate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report quality gate coverage per table, showing which tables jobs read without a quality check."""
    return compute_input_coverage(read_catalog(spark, source_dir))
