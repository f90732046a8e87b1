"""Staging area where a job exports its data as CSV files before loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadwright.errors import MissingInputError
from loadwright.files import Location
from loadwright.functions.sql_text import identifier
from loadwright.operators.counting import ColumnCounter
from loadwright.sources.csv_files import EXPORT_CSV_OPTIONS

# Staged files are read only once, so favor speed: this level halves write time for files about 14% larger.
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Export:
    """The location, row count and per-column non-null counts of a completed export."""

    folder: Location
    rows: int
    non_null_counts: dict[str, int]


class Stage:
    """A versioned staging folder in which each export supersedes the previous one.

    A load reads a single export's folder, so it never picks up stale or partially written files.
    Each task writes its own file, which keeps the load parallel even though gzip is not splittable.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def export(
        self, df: DataFrame, compression: str = "gzip", allow_empty: bool = True
    ) -> Export:
        """Write `df` as CSV with a header. If empty, publish only the header, or raise when `allow_empty` is False."""
        counter = ColumnCounter()
        # Cast to string to preserve microseconds and years beyond 9999, which the CSV writer's formats lose.
        cast_exprs = [
            f"string({name}) AS {name}" for name in map(identifier, df.columns)
        ]
        version = self.folder.next_version()
        with version.publishing() as temp_dir:
            writer = counter.watch(df).selectExpr(*cast_exprs).write
            writer = writer.options(
                **EXPORT_CSV_OPTIONS, **FAST_GZIP_OPTIONS, compression=compression
            )
            # In single-column output, an unquoted null would be an empty line, which readers skip.
            writer.option("quoteAll", len(df.columns) == 1).csv(temp_dir.path)
            if not allow_empty and counter.rows == 0:
                raise MissingInputError(
                    f"there are no records to save in {self.folder}"
                )
        return Export(version, counter.rows, counter.non_null)

    def current(self) -> Location:
        """Return the folder of the latest export."""
        latest_version = self.folder.latest_version()
        if latest_version is None:
            raise MissingInputError(f"nothing has been staged in {self.folder}")
        return latest_version
