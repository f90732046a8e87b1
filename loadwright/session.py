"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ROWS_PER_TASK = "spark.loadwright.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000
MAX_CONCURRENT_ACTIONS = 4

# Defaults for sessions created by this library. They affect performance only, never results.
DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skip whole-stage codegen when a wide table's conversions produce a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse cached generated code across iterations of a graph traversal.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "loadwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit config take precedence over `DEFAULT_SPARK_CONF`."""
    conf = {"spark.python.sql.dataFrameDebugging.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task. Keys at or below it are never split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
