"""Read and inspect landed files in the shared staging area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, octet_length, struct

from loadwright.errors import MissingInputError
from loadwright.functions.text import extract_file_name
from loadwright.operators.csv_records import infer_column_types, split_files
from loadwright.sources.csv_files import list_files, read_records
from loadwright.sources.tables import read_table

LANDINGS_TABLE = "landed_files"
LANDINGS_COLUMNS = "file_id bigint, feed string, file_path string, landed_at timestamp_ntz, file_text string"
LANDING_ORDER = ("landed_at", "file_id")
COMPRESSED_SUFFIX = ".gz"


def filter_by_feed(landings_df: DataFrame, feed: str) -> DataFrame:
    return landings_df.where(col("feed") == feed).select(
        "file_id", "file_path", "landed_at", "file_text"
    )


def read_retail_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all landed files for the retail feed."""
    return filter_by_feed(read_table(spark, source_dir, LANDINGS_TABLE), "retail")


def read_retail_records(
    spark: SparkSession, source_dir: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read records from `files` (plain or gzipped) in `source_dir`, or from all landed retail files by default."""
    return (
        read_records(spark, source_dir, files)
        if files
        else split_files(read_retail_landings(spark, source_dir))
    )


def build_manifest(landings_df: DataFrame) -> DataFrame:
    """Return one row per path with its latest (currently staged) version and the number of times it has landed."""
    size_bytes = (
        coalesce(octet_length("file_text"), lit(0)).cast("bigint").alias("size_bytes")
    )
    return (
        landings_df.select(
            "file_path", struct(*LANDING_ORDER, "feed", size_bytes).alias("landing")
        )
        .groupBy("file_path")
        .agg(F.max("landing").alias("latest"), count("*").alias("landings"))
        .select(
            "file_path",
            extract_file_name(col("file_path")).alias("file_name"),
            "latest.file_id",
            "latest.feed",
            "latest.landed_at",
            "latest.size_bytes",
            "landings",
            col("file_path").endswith(COMPRESSED_SUFFIX).alias("is_gzipped"),
        )
    )


def find_compressed_file(files: DataFrame, name: str) -> str:
    """Return the path of the latest file ending in `name` plus `.gz`, or raise `MissingInputError` if none matches."""
    matches_df = files.where(col("file_path").endswith(name + COMPRESSED_SUFFIX))
    latest_row = (
        matches_df.orderBy(desc("landed_at"), "file_path").select("file_path").first()
    )
    if latest_row is None:
        raise MissingInputError(f"no staged file ends in {name}{COMPRESSED_SUFFIX}")
    return latest_row.file_path


def stage_manifest(
    spark: SparkSession,
    source_dir: str,
    *,
    name: str | None = None,
    is_stage: bool = False,
) -> DataFrame:
    """List the currently staged files with their sizes.

    If `name` is given, return only the matching compressed file, and fail if there is none.
    If `is_stage` is set, list the files in `source_dir` directly instead of reading the landed files table.
    """
    manifest_df = (
        list_files(spark, source_dir)
        if is_stage
        else build_manifest(read_table(spark, source_dir, LANDINGS_TABLE))
    )
    return (
        manifest_df
        if name is None
        else manifest_df.where(
            col("file_path") == find_compressed_file(manifest_df, name)
        )
    )


def csv_schema_inference(
    spark: SparkSession, source_dir: str, *, files: Sequence[str] = ()
) -> DataFrame:
    """Infer each staged retail file's column names and types to reveal schema drift."""
    return infer_column_types(
        read_retail_records(spark, source_dir, files).drop("file_path", "landed_at")
    )
