"""Validate daily load volumes against thresholds learned from historical data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, date_add, expr, lit, weekday

from loadwright.jobs.retail.schema import raw_sales
from loadwright.operators.batches import timestamp_ntz_literal
from loadwright.sources.tables import create_literal_df
from loadwright.warehouse import Warehouse

HALF_LIFE_DAYS = 26 * 7
MIN_DAYS_FOR_TREND = 4 * 7
# Days above or below their weekday's median by this factor are spikes or outages and are excluded from the trend fit.
OUTLIER_FACTOR = 2
# Bounds are this many standard deviations from the expected volume, clamped to the fractions of it set below.
TOLERATED_DEVIATIONS = 4
MIN_MARGIN = 0.2
MAX_SHORTFALL = 0.5
MAX_EXCESS = 1.0

MODEL_COLUMNS = "weekday int, as_of date, level double, daily_growth double, shortfall double, excess double"


def count_daily_rows(df: DataFrame) -> DataFrame:
    """Count rows per `load_date` as `actual_rows`. Dates without rows are omitted."""
    return df.groupBy(col("inserted_at").cast("date").alias("load_date")).agg(
        count("*").alias("actual_rows")
    )


def train_volume_model(df: DataFrame, as_of: date) -> DataFrame:
    """Estimate each weekday's expected volume at `as_of`, daily growth and tolerances.

    Spark aggregates all history before `as_of` into daily counts, and the trend is fitted to those on the driver.
    """
    history = count_daily_rows(
        df.where(col("inserted_at") < timestamp_ntz_literal(as_of))
    )
    return create_literal_df(
        df.sparkSession,
        _fit_volume_trend(dict(history.collect()), as_of),
        MODEL_COLUMNS,
    )


def check_volumes(
    df: DataFrame, model: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Check daily row counts from `first_day` to `last_day`, including empty days, and for any later day with rows."""
    calendar = df.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(date_add(lit(first_day), col("id").cast("int")).alias("load_date"))
    daily_counts = count_daily_rows(
        df.where(col("inserted_at") >= timestamp_ntz_literal(first_day))
    ).join(calendar, "load_date", "full")
    # Broadcast the model, which has only seven rows.
    return (
        daily_counts.fillna(0)
        .join(broadcast(model), weekday("load_date") == col("weekday"))
        .withColumn(
            "expected_rows",
            expr("greatest(level + daily_growth * datediff(load_date, as_of), 0D)"),
        )
        .selectExpr(
            "load_date",
            "actual_rows",
            "expected_rows",
            "expected_rows * (1 - shortfall) AS lower_bound",
            "expected_rows * (1 + excess) AS upper_bound",
        )
        .withColumn("passed", expr("actual_rows BETWEEN lower_bound AND upper_bound"))
    )


def learned_volume_thresholds(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2025, 12, 31),
    train: bool = True,
) -> DataFrame:
    """Fit daily retail volume bounds on data before `first_day`, or load stored ones, and check the remaining days."""
    sales = raw_sales(spark, source_dir)
    bounds_table = Warehouse(spark, warehouse_dir).table("volume_bounds")
    if train:
        bounds_table.replace(train_volume_model(sales, first_day))
    return check_volumes(sales, bounds_table.read(), first_day, last_day)


def _fit_volume_trend(
    volumes: Mapping[date, int], as_of: date
) -> list[dict[str, object]]:
    """Model volume as the weekday's median times a linear trend fitted with outliers excluded.

    Recent days have higher weights. A day without rows counts as 0, unless its whole week is empty.
    """
    counts_by_offset = {
        (day - as_of).days: row_count for day, row_count in volumes.items()
    } or {-1: 0}
    weeks = np.unique(np.array(list(counts_by_offset)) // 7)
    offsets = (7 * weeks[:, None] + np.arange(7)).ravel()
    offsets = offsets[
        (offsets >= min(counts_by_offset)) & (offsets <= max(counts_by_offset))
    ]
    actual = np.array(
        [counts_by_offset.get(offset, 0) for offset in offsets], dtype=float
    )
    weekdays, weights = (as_of.weekday() + offsets) % 7, 1 / (
        1 + ((offsets[-1] - offsets) / HALF_LIFE_DAYS) ** 2
    )

    def weighted_median(selector: np.ndarray | slice) -> float:
        return np.quantile(
            actual[selector], 0.5, weights=weights[selector], method="inverted_cdf"
        )

    baseline = np.array(
        [
            weighted_median(weekdays == day if day in weekdays else slice(None))
            for day in range(7)
        ]
    )
    ratios = np.divide(
        actual,
        baseline[weekdays],
        out=np.zeros_like(actual),
        where=baseline[weekdays] > 0,
    )
    is_inlier = (ratios > 1 / OUTLIER_FACTOR) & (ratios < OUTLIER_FACTOR)
    offsets, ratios, weights = offsets[is_inlier], ratios[is_inlier], weights[is_inlier]
    slope, intercept, margin = 0.0, 1.0, MAX_EXCESS
    if len(offsets) >= MIN_DAYS_FOR_TREND:
        slope, intercept = np.polyfit(offsets, ratios, 1, w=np.sqrt(weights))
        variance = np.average(
            (ratios - (intercept + slope * offsets)) ** 2, weights=weights
        )
        margin = max(MIN_MARGIN, TOLERATED_DEVIATIONS * np.sqrt(variance))
    return [
        {
            "weekday": day,
            "as_of": as_of,
            "level": baseline[day] * intercept,
            "daily_growth": baseline[day] * slope,
            "shortfall": min(margin, MAX_SHORTFALL),
            "excess": min(margin, MAX_EXCESS),
        }
        for day in range(7)
    ]
