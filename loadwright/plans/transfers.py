"""Run transfer specs and write an audit row for each attempt."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.errors import LoadError, get_error_message
from loadwright.operators.ordering import top_n_per_group
from loadwright.plans.loads import LoadReport, direct_append, staged_append
from loadwright.plans.specs import SpecFile, TransferSpec
from loadwright.session import run_concurrently
from loadwright.sinks.base import Target
from loadwright.sinks.folder import FolderTable
from loadwright.sources.jdbc import Database
from loadwright.sources.tables import create_literal_df
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT_SCHEMA = """
    spec_name string, run_id string, status string, rows_read bigint, rows_before bigint,
    rows_loaded bigint, rows_after bigint, non_null_counts map<string, bigint>,
    preview array<map<string, string>>, error string, finished_at timestamp
"""
EMPTY_LOAD_REPORT = LoadReport(0, 0, 0, 0)
TRANSFER_EXCEPTIONS = (LoadError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class TransferRunner:
    """Loads each spec's extract from `source` into a table named after the spec.

    Tables are written to `warehouse` unless a `destination` is given: a database, or the name of a schema
    in the session's catalog.
    """

    specs: SpecFile
    source: str | Database
    warehouse: Warehouse
    destination: Database | str | None = None

    @property
    def audit(self) -> FolderTable:
        return self.warehouse.table("transfer_audit")

    def target(self, name: str) -> Target:
        return self.warehouse.target(name, self.destination)

    def run(self, name: str, run_id: str) -> LoadReport:
        """Run one spec. Loads are idempotent per `run_id`; a new `run_id` appends the entire source again."""
        try:
            report = self._load(self.specs.spec(name), run_id)
        except TRANSFER_EXCEPTIONS as error:
            log.error(
                "transfer %s failed in run %s: %s",
                name,
                run_id,
                get_error_message(error),
            )
            self._record(
                name, run_id, "failed", EMPTY_LOAD_REPORT, get_error_message(error)
            )
            raise
        self._record(name, run_id, "loaded", report)
        return report

    def run_all(self, names: Sequence[str], run_id: str) -> dict[str, str]:
        """Run specs concurrently and return errors by spec name. A failed spec does not stop the others."""
        self.audit.create_if_missing(
            create_literal_df(self.warehouse.spark, [], AUDIT_SCHEMA).schema
        )
        names = list(dict.fromkeys(names))
        errors = run_concurrently(
            self.warehouse.spark,
            [partial(self._attempt, name, run_id) for name in names],
        )
        return {name: error for name, error in zip(names, errors, strict=True) if error}

    def outcomes(self, run_id: str) -> DataFrame:
        """Return the audit row for each spec's last attempt in a run. A successful attempt is always final."""
        attempts_df = self.audit.read().where(col("run_id") == run_id)
        return top_n_per_group(
            attempts_df, ["spec_name"], [col("status") != "loaded"], 1, "rank"
        ).drop("rank")

    def _attempt(self, name: str, run_id: str) -> str | None:
        try:
            self.run(name, run_id)
        except TRANSFER_EXCEPTIONS as error:
            return get_error_message(error)
        return None

    def _load(self, spec: TransferSpec, run_id: str) -> LoadReport:
        target = self.target(spec.name)
        # Each attempt saves the target's row count first, in case it fails between the load and the audit write.
        attempts_dir = (
            self.warehouse.root / "attempts" / quote(f"{spec.name}/{run_id}", safe="")
        )
        if target.exists() and (rows_loaded := target.rows_of_load(run_id)) is not None:
            log.info(
                "run %s has already loaded %d rows into %s", run_id, rows_loaded, target
            )
            count_file = attempts_dir.latest_version()
            rows_before = (
                int(count_file.read_text())
                if count_file
                else target.count() - rows_loaded
            )
            return LoadReport(
                rows_loaded, rows_loaded, rows_before, rows_before + rows_loaded
            )
        source_df = spec.extract(self.warehouse.spark, self.source)
        attempts_dir.next_version().write_text(
            str(target.count() if target.exists() else 0)
        )
        if spec.staged:
            return staged_append(
                source_df,
                spec.declared,
                self.warehouse.stage(spec.name),
                target,
                run_id,
            )
        return direct_append(source_df, spec.declared, target, run_id)

    def _record(
        self,
        name: str,
        run_id: str,
        status: str,
        report: LoadReport,
        error: str | None = None,
    ) -> None:
        record = dict(
            asdict(report), spec_name=name, run_id=run_id, status=status, error=error
        )
        record["finished_at"] = datetime.now(UTC).isoformat()
        self.audit.append(
            create_literal_df(self.warehouse.spark, [record], AUDIT_SCHEMA),
            f"{name}/{run_id}/{status}",
        )
