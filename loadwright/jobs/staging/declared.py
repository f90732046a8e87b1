"""Load externally staged files into a table with a user-declared schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from loadwright.errors import LoadError, SpecError, get_error_message
from loadwright.operators.conform import DeclaredSchema
from loadwright.operators.csv_records import ValidatedRecords, validate_records
from loadwright.operators.totals import control_totals
from loadwright.scratch import snapshot
from loadwright.sources.csv_files import read_records
from loadwright.sources.jdbc import Database
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

POLICIES = ("abort", "continue")


def declared_table_load(
    spark: SparkSession,
    stage_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Sequence[str],
    table: str,
    columns: str,
    null_tokens: Sequence[str] = ("",),
    on_error: str = "abort",
    destination: Database | str | None = None,
    run_id: str | None = None,
    fail_on_abort: bool = True,
) -> DataFrame:
    """Append CSV files to a table, mapping fields to the declared columns by position, and return control totals.

    `columns` is a DDL string such as "id VARCHAR(36), day DATE". Invalid records are quarantined with their
    source file and rejection reasons. If there are any, `continue` loads the rest and `abort` loads nothing.
    """
    if on_error not in POLICIES:
        raise SpecError(f"the policy for errors must be one of: {', '.join(POLICIES)}")
    try:
        schema = DeclaredSchema(StructType.fromDDL(columns), tuple(null_tokens))
    except PySparkException as error:
        raise SpecError(
            f"the columns of {table} are invalid: {get_error_message(error)}"
        ) from error

    warehouse = Warehouse(spark, warehouse_dir)
    target = warehouse.target(table, destination)
    quarantine = warehouse.quarantine(table)
    with validate_records(
        read_records(spark, stage_dir, files), schema
    ).cached() as records:
        staged_counts_df = snapshot(_compute_staged_counts(records)).rows
        target.create_if_missing(schema.storage)
        rejected_count = quarantine.append(records.bad())
        if not rejected_count or on_error == "continue":
            log.info(
                "loaded %d records into %s",
                target.insert(records.good(), run_id),
                target,
            )
        elif fail_on_abort:
            raise LoadError(
                f"{rejected_count} bad records kept all files out of {target}; see {quarantine}"
            )
    return staged_counts_df.join(
        control_totals(target.read()).withColumnRenamed("row_count", "loaded_rows"),
        "column_name",
    )


def _compute_staged_counts(records: ValidatedRecords) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(~conversion.fits()).alias("bad_values"),
        )
        for name, conversion in records.declared.conversions(records.rows).items()
    ]
    counts_df = records.rows.agg(
        count("record_no").alias("staged_rows"), array(*column_stats).alias("columns")
    )
    return counts_df.select("staged_rows", inline("columns"))
