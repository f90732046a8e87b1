"""Load strategies: staged append, direct append and staged full refresh."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from loadwright.operators.columns import project_columns, rename_columns
from loadwright.operators.conform import (
    DeclaredSchema,
    conform_strictly,
    get_conforming_rows,
)
from loadwright.sinks.base import Target
from loadwright.sinks.stage import Stage
from loadwright.sources.csv_files import MALFORMED_RECORD_COLUMN, read_staged

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class LoadReport:
    """Read and write metrics for a load. The preview contains source data, so it is omitted from the logged repr."""

    rows_read: int
    rows_loaded: int
    rows_before: int | None = None
    rows_after: int | None = None
    non_null_counts: dict[str, int] = field(default_factory=dict)
    preview: list[dict[str, str | None]] = field(default_factory=list, repr=False)

    @property
    def rows_skipped(self) -> int:
        return self.rows_read - self.rows_loaded


def staged_append(
    source_df: DataFrame,
    schema: DeclaredSchema,
    stage: Stage,
    target: Target,
    load_id: str | None = None,
) -> LoadReport:
    """Stage `source_df` as gzipped CSV and append it by column position. Any invalid row aborts the load.

    The source is evaluated once: it is profiled during staging and previewed from the staged files. CSV
    cannot distinguish empty strings from nulls, so empty strings are loaded as null.
    """
    export = stage.export(_prepare_for_staging(source_df, schema))
    staged_df = read_staged(export.folder, schema.names, strict=True)
    preview = [row.asDict() for row in staged_df.take(PREVIEW_ROWS)]
    rows_before, rows_loaded, rows_after = _audited_insert(
        conform_strictly(staged_df, schema), schema, target, load_id
    )
    report = LoadReport(
        export.rows,
        rows_loaded,
        rows_before,
        rows_after,
        export.non_null_counts,
        preview,
    )
    log.info("loaded %s from %s: %s", target, export.folder, report)
    log.debug("preview of %s: %s", export.folder, preview)
    return report


def direct_append(
    source_df: DataFrame,
    schema: DeclaredSchema,
    target: Target,
    load_id: str | None = None,
) -> LoadReport:
    """Cast `source_df` to the declared types and append it by column position. Any invalid value aborts the load."""
    rows_before, rows_loaded, rows_after = _audited_insert(
        conform_strictly(source_df, schema), schema, target, load_id
    )
    report = LoadReport(rows_loaded, rows_loaded, rows_before, rows_after)
    log.info("loaded %s: %s", target, report)
    return report


def staged_refresh(
    source_df: DataFrame, schema: DeclaredSchema, stage: Stage, target: Target
) -> LoadReport:
    """Stage the declared columns of `source_df` and overwrite `target` with the rows that conform to `schema`."""
    export = stage.export(project_columns(source_df, schema.names))
    staged_df = read_staged(export.folder, schema.names, strict=False)
    well_formed_df = staged_df.where(col(MALFORMED_RECORD_COLUMN).isNull()).drop(
        MALFORMED_RECORD_COLUMN
    )
    rows_loaded = target.replace(get_conforming_rows(well_formed_df, schema))
    report = LoadReport(
        export.rows,
        rows_loaded,
        rows_after=rows_loaded,
        non_null_counts=export.non_null_counts,
    )
    log.info(
        "refreshed %s: %d rows read, %d loaded, %d skipped",
        target,
        export.rows,
        rows_loaded,
        report.rows_skipped,
    )
    return report


def _prepare_for_staging(source_df: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Apply the declared column names and cast non-string columns, so that no double is staged as `1.0E7`."""
    renamed_df = rename_columns(source_df, schema.names)
    casts = {
        name: conversion.or_fail()
        for name, conversion in schema.conversions(renamed_df).items()
        if conversion.source != StringType()
    }
    return renamed_df.withColumns(casts)


def _audited_insert(
    df: DataFrame, schema: DeclaredSchema, target: Target, load_id: str | None
) -> tuple[int, int, int]:
    """Insert into `target`, creating it if needed. Return the row counts as (before, loaded, after)."""
    target.create_if_missing(schema.storage)
    rows_before = target.count()
    rows_loaded = target.insert(
        rename_columns(df, target.schema().fieldNames()), load_id
    )
    rows_after = target.count()
    if rows_after != rows_before + rows_loaded:
        log.warning(
            "%s grew by %d rows instead of %d: a retry, or another writer",
            target,
            rows_after - rows_before,
            rows_loaded,
        )
    return rows_before, rows_loaded, rows_after
