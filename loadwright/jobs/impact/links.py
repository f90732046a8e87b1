"""Display names for assets and links to their pages in the quality service."""

from __future__ import annotations

from urllib.parse import urlsplit, urlunsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, replace, when

from loadwright.functions.text import default_if_blank
from loadwright.jobs.lineage.catalog import read_catalog

BASE_URL = "https://quality.example/home"
NO_LINK = "#"

# URL path template for each asset type; %s is the asset's redirect ID.
TRANSFORMATION_PAGE = "/observe/pipeline/transformation/%s/run"
TASK_PAGE = "/observe/pipeline/task/%s/run"
DATA_PAGE = "/observe/data/%s/measures"


def get_display_name() -> Column:
    return default_if_blank(col("item_name"), "Unknown").alias("display_name")


def build_asset_link(base_url: str | None) -> Column:
    """Replace the path of `base_url` with the asset's page. Use `#` if there is no page or the URL is invalid."""
    try:
        parsed_url = urlsplit((base_url or "").strip())
        is_valid = (
            parsed_url.scheme
            and parsed_url.hostname
            and parsed_url.port != 0
            and " " not in parsed_url.netloc
        )
    except ValueError:
        is_valid = False
    if not is_valid:
        return lit(NO_LINK).alias("link")

    is_pipeline = col("asset_group") == "pipeline"
    path_template = (
        when(is_pipeline & col("is_transform"), TRANSFORMATION_PAGE)
        .when(is_pipeline, TASK_PAGE)
        .when(col("asset_group") == "data", DATA_PAGE)
    )
    path = replace(path_template, lit("%s"), coalesce("redirect_id", lit("null")))
    origin = f"{parsed_url.scheme}://{parsed_url.netloc}"
    suffix = urlunsplit(("", "", "", parsed_url.query, parsed_url.fragment))
    return coalesce(concat(lit(origin), path, lit(suffix)), lit(NO_LINK)).alias("link")


def asset_links(
    spark: SparkSession, source_dir: str, *, base_url: str | None = BASE_URL
) -> DataFrame:
    """Return each catalog asset's display name and the link to its page in the quality service."""
    return read_catalog(spark, source_dir).select(
        "asset_id", get_display_name(), build_asset_link(base_url)
    )
