"""Command-line interface: `python -m loadwright JOB [options]`. Options are generated from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from loadwright.errors import LoadError
from loadwright.jobs.registry import JOBS
from loadwright.operators import gates
from loadwright.scratch import temporary_scratch
from loadwright.session import build_session
from loadwright.sources.jdbc import DATABASE_PREFIX, Database

log = logging.getLogger("loadwright")

Job = Callable[..., DataFrame]

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job. Return exit code 1 on a `LoadError`, such as a failed quality gate or an invalid spec."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(**vars(build_parser(jobs).parse_args(argv)))
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadwright", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet, instead of showing its start",
        )
        subparser.add_argument(
            "--require-passed",
            action="store_true",
            help="fail unless every row has `passed` set",
        )
    return parser


def _run_job(
    job: Job, output: str | None, require_passed: bool, **options: object
) -> None:
    spark = build_session(f"loadwright {job.__name__}")
    with temporary_scratch():
        result_df = job(spark, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(MAX_DISPLAY_ROWS)
        if require_passed:
            gates.require_passed(result_df)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: object
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    if parameter.name == "warehouse_dir" and not required:
        warehouse_group = parser.add_mutually_exclusive_group(required=True)
        warehouse_group.add_argument(
            flag, help="the folder that holds the job's tables"
        )
        warehouse_group.add_argument(
            "--trial",
            dest=parameter.name,
            action="store_const",
            const=None,
            help="keep nothing",
        )
        return

    allowed_types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else (annotation,)
    )
    option_type = next(
        candidate for candidate in allowed_types if candidate is not NoneType
    )
    kwargs: dict[str, object]
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is Sequence:
        kwargs = {
            "nargs": "*",
            "type": _get_type_parser(typing.get_args(option_type)[0]),
        }
    elif typing.get_origin(option_type) is Mapping:
        kwargs = {"type": _counts, "metavar": "NAME=N,..."}
    elif option_type is Database:
        kwargs = {"type": _database_or_text if str in allowed_types else _database}
    else:
        kwargs = {"type": _get_type_parser(option_type)}
    help_text = (
        None
        if required or parameter.default in (None, ())
        else f"default: {_format_default(parameter.default)}"
    )
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=help_text, **kwargs
    )


def _get_type_parser(option_type: type) -> Callable[[str], object]:
    return option_type.fromisoformat if option_type in (date, datetime) else option_type


def _format_default(default: object) -> str:
    return " ".join(map(str, default)) if isinstance(default, tuple) else str(default)


def _counts(text: str) -> dict[str, int]:
    return {
        name: int(count)
        for name, count in (entry.split("=") for entry in text.split(","))
    }


def _database(text: str) -> Database:
    return Database.from_environment(text.removeprefix(DATABASE_PREFIX))


def _database_or_text(text: str) -> Database | str:
    """Resolve `env:NAME` to the database at NAME_URL, which keeps secrets off the command line."""
    return _database(text) if text.startswith(DATABASE_PREFIX) else text
