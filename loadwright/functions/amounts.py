"""Exact, null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL_TYPE = "decimal(22,2)"


def coalesce_to_zero(column: Column | str, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Replace nulls in `column` with 0 and cast it to `data_type`."""
    return coalesce(column, lit(0)).cast(data_type)


def total(column: Column | str, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Sum the non-null values of `column`, returning 0 if there are none."""
    return coalesce_to_zero(F.sum(column), data_type)
