"""Paginated listings of the catalog's jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from loadwright.jobs.lineage.catalog import read_catalog
from loadwright.operators.ordering import OrderedGroups, get_sorted_page

PAGE_SIZE = 100


def paginate_jobs(assets: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each job a 0-based page and a 1-based position within it, ordered by name (nulls last) and ID."""
    jobs = assets.where("is_job").selectExpr(
        "asset_id AS job_id",
        "item_name",
        "connection_type",
        "item_name IS NULL AS nameless",
    )
    numbered = OrderedGroups.of(
        jobs, [], ["nameless", "item_name", "job_id"]
    ).with_running_total("place", lit(1))
    return numbered.rows.selectExpr(
        "job_id",
        "item_name",
        "connection_type",
        f"(place - 1) div {page_size} AS page_no",
        f"int((place - 1) % {page_size} + 1) AS page_position",
    )


def job_listing_page(
    spark: SparkSession, source_dir: str, *, page: int = 0, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Fetch one page of the catalog's jobs, ascending by name, without sorting or numbering the rest."""
    jobs = read_catalog(spark, source_dir).where("is_job")
    listing = jobs.selectExpr("asset_id AS job_id", "item_name", "connection_type")
    return get_sorted_page(
        listing, [asc_nulls_last("item_name"), "job_id"], page, page_size
    )


def job_listing_pages(
    spark: SparkSession, source_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split all catalog jobs into deterministic pages of `page_size` rows, ascending by name."""
    return paginate_jobs(read_catalog(spark, source_dir), page_size)
