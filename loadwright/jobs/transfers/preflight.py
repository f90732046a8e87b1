"""Preflight checks that detect failing or lossy type conversions before a transfer runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StringType

from loadwright.functions.sql_text import identifier
from loadwright.jobs.transfers.loads import LAKEHOUSE_SPECS
from loadwright.operators.columns import rename_columns
from loadwright.operators.conform import DeclaredSchema
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.plans.specs import SpecFile
from loadwright.scratch import create_scratch_folder, temporary_scratch
from loadwright.sinks.stage import Stage
from loadwright.sources.csv_files import read_with_inferred_schema
from loadwright.sources.jdbc import Database
from loadwright.sources.tables import read_table


def count_conversion_losses(
    source_df: DataFrame, schema: DeclaredSchema, through_csv: bool
) -> DataFrame:
    """Count each declared column's non-null values, those that would fail a strict load, and those that would change.

    A value counts as changed if a round-trip cast does not restore it, as when cents or leading zeros are lost.
    """
    renamed_df = rename_columns(source_df, schema.names)
    column_stats = []
    for name, conversion in schema.conversions(renamed_df).items():
        value = col(identifier(name))
        is_convertible = conversion.fits()
        is_altered = (
            ~conversion.unchecked().try_cast(conversion.source).eqNullSafe(value)
        )
        if through_csv and isinstance(conversion.source, StringType):
            is_altered |= value == ""
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                lit(conversion.declared.simpleString()).alias("declared_type"),
                count(value).alias("value_count"),
                count_if(~is_convertible).alias("failing_values"),
                count_if(is_convertible & is_altered).alias("altered_values"),
            )
        )
    return renamed_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )


def transfer_preflight(
    spark: SparkSession,
    source: Database | str,
    *,
    config: str = LAKEHOUSE_SPECS,
    name: str = "order_payments_lakehouse",
) -> DataFrame:
    """Count per column the values that would abort a transfer or be silently altered by it. Writes nothing."""
    spec = SpecFile.read(config).spec(name)
    return count_conversion_losses(
        spec.extract(spark, source), spec.declared, spec.staged
    )


def csv_type_drift(
    spark: SparkSession, source_dir: str, *, table: str = "customer_addresses"
) -> DataFrame:
    """Report the types inferred from a table's CSV export and count the values that would fail to convert or change.

    Schema inference turns the postal code 00501 into 501. The report shows which columns need an explicit type.
    """
    source_df = read_table(spark, source_dir, table)
    with temporary_scratch():
        export = Stage(create_scratch_folder(spark, "export")).export(
            repartition_small_scan(source_df)
        )
        inferred_schema = read_with_inferred_schema(spark, export.folder.path).schema
    losses_df = count_conversion_losses(
        source_df, DeclaredSchema(inferred_schema), through_csv=True
    )
    return losses_df.withColumnRenamed("declared_type", "inferred_type")
