"""Command-line interface: ``python -m adloom JOB INPUT_DIR [options]``.

Each keyword-only parameter of a job is exposed as an option of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from adloom.plans import JOBS
from adloom.session import build_session, create_literal_df
from adloom.sources.catalog import Schema
from adloom.sources.loading import SCHEMA_PREFIX


def retired_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """List folders from earlier runs that schema:NAME no longer uses and that can be deleted."""
    schema = Schema(spark, input_dir.removeprefix(SCHEMA_PREFIX))
    return create_literal_df(
        spark, [(folder,) for folder in schema.retired()], "folder string"
    )


COMMANDS = JOBS | {"retired_folders": retired_folders}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run a job and print its result or write it to a new Parquet directory."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    spark = build_session(
        f"adloom {job_name}", options.pop("master"), dict(options.pop("conf"))
    )
    result = jobs[job_name](spark, **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(n_rows, truncate=200)


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input_dir", help="folder with a <table>.parquet per table, or schema:NAME"
    )
    common.add_argument(
        "--output", help="write the result to this new folder instead of printing"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )

    parser = argparse.ArgumentParser(
        "adloom", description="Campaign analytics and sharing jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(hints[name]),
            )


def _get_argparse_kwargs(hint: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type hint."""
    if get_origin(hint) is UnionType:
        (hint,) = set(get_args(hint)) - {NoneType}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(hint) is tuple:
        return {"nargs": "+", **_get_argparse_kwargs(get_args(hint)[0])}
    return {"type": _parse_timestamp if hint is datetime else hint}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
