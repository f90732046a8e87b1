"""Tests that compaction rewrites a table's files while preserving its rows and load history."""

import pytest

from loadwright.errors import SpecError
from loadwright.files import Location
from loadwright.jobs.transfers.compaction import table_compaction
from tests.support import SimulatedCrash, collect_sorted_rows, stopping


@pytest.fixture
def rows(spark):
    return spark.range(3_000, numPartitions=4).selectExpr(
        "nullif(id % 7, 0) AS id", "sha2(string(id), 256) AS text"
    )


@pytest.fixture
def compact(spark, warehouse):
    return lambda **options: table_compaction(
        spark, warehouse.root.path, table="events", **options
    ).first()


def test_compacts_to_target_file_size_and_preserves_rows_and_load_history(
    warehouse, rows, compact
):
    table = warehouse.table("events")
    for load_id in ("monday", "tuesday"):
        table.append(rows, load_id)
    with pytest.raises(SimulatedCrash), stopping(Location, "move_to"):
        compact()

    max_file_bytes = max(
        size for (size,) in collect_sorted_rows(table.files(), "size_bytes")
    )
    reports = [compact(file_bytes=2 * max_file_bytes + 1), compact(), compact()]
    assert [(r.files_before, r.files_after, len(r.superseded)) for r in reports] == [
        (8, 4, 1),
        (4, 1, 2),
        (1, 1, 2),
    ]
    assert all(report.rows_before == report.rows_after == 6_000 for report in reports)
    assert table.append(rows, "monday") == 3_000
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rows.union(rows))


def test_compaction_rejects_keyed_table(warehouse, rows, compact):
    warehouse.keyed_table("events", "id").upsert(rows, ["text"])
    with pytest.raises(SpecError, match="partitioned"):
        compact()
