"""Split a table into batches by ingestion time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal. `F.lit` would shift it by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def split_by_time(
    df: DataFrame,
    time_col: str,
    cutoffs: Sequence[datetime],
    since: datetime | None = None,
) -> list[DataFrame]:
    """Split the rows at or after `since` into one batch per cutoff (exclusive), plus a batch of the remaining rows."""
    remaining = (
        df if since is None else df.where(col(time_col) >= timestamp_ntz_literal(since))
    )
    batches = []
    for cutoff in sorted(
        cutoff for cutoff in cutoffs if since is None or cutoff > since
    ):
        batches.append(remaining.where(col(time_col) < timestamp_ntz_literal(cutoff)))
        remaining = remaining.where(
            col(time_col).isNull() | (col(time_col) >= timestamp_ntz_literal(cutoff))
        )
    return [*batches, remaining]
