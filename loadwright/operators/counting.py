"""Collect counts as observed metrics during a write, avoiding an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from loadwright.functions.sql_text import identifier


class RowCounter:
    """Counts the rows of the DataFrame passed to `watch`, optionally only those matching `condition`."""

    def __init__(self, condition: Column | None = None) -> None:
        self._metric = F.count("*") if condition is None else count_if(condition)
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, self._metric.alias("count"))

    @property
    def count(self) -> int:
        """The row count, available once an action on the observed DataFrame has finished."""
        return self._observation.get["count"]


class ColumnCounter:
    """Counts total rows and non-null values per column for the DataFrame passed to `watch`."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        counts = [
            expr(f"count({name}) AS {name}") for name in map(identifier, df.columns)
        ]
        return df.observe(self._observation, F.count("*").alias("*"), *counts)

    @property
    def rows(self) -> int:
        return self._observation.get["*"]

    @property
    def non_null(self) -> dict[str, int]:
        return {
            name: count for name, count in self._observation.get.items() if name != "*"
        }
