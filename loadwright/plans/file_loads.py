"""Error-handling policies for CSV loads: skip invalid records or reject the entire file."""

from __future__ import annotations

import logging

from loadwright.operators.csv_records import ValidatedRecords
from loadwright.operators.skew import lookup_join
from loadwright.operators.versions import first_per_key
from loadwright.plans.loads import LoadReport
from loadwright.sinks.base import Target

log = logging.getLogger(__name__)


def load_skipping_errors(
    records: ValidatedRecords,
    file_key: str,
    target: Target,
    quarantine: Target,
    load_id: str | None = None,
) -> LoadReport:
    """Append valid records with their `file_key` to `target`, and invalid records to `quarantine`."""
    with records.cached():
        rows_loaded = target.append(records.good(file_key), load_id)
        rows_rejected = quarantine.append(records.bad(), load_id)
    log.info(
        "loaded %d records into %s and set %d aside in %s",
        rows_loaded,
        target,
        rows_rejected,
        quarantine,
    )
    return LoadReport(rows_loaded + rows_rejected, rows_loaded)


def load_valid_files(
    records: ValidatedRecords,
    file_key: str,
    target: Target,
    aborted_files: Target,
    load_id: str | None = None,
) -> None:
    """Append fully valid files to `target`, and each rejected file's first invalid record to `aborted_files`."""
    with records.cached():
        first_errors_df = first_per_key(records.bad(), [file_key], ["record_no"])
        valid_df = lookup_join(
            records.good(file_key),
            first_errors_df.select(file_key),
            [file_key],
            "left_anti",
        )
        rows_loaded = target.append(valid_df, load_id)
        aborted_count = aborted_files.append(first_errors_df, load_id)
    log.info(
        "loaded %d records into %s; %d aborted files are listed in %s",
        rows_loaded,
        target,
        aborted_count,
        aborted_files,
    )
