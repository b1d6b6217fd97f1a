"""Command-line interface: ``kerbside JOB DATA_DIR [options]``. Options are generated from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence
from dataclasses import fields, is_dataclass
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from kerbside.plans.catalogue import Job, get_all_jobs
from kerbside.plans.dashboards import refresh_dashboards
from kerbside.session import build_session
from kerbside.sources.conversion import convert_json_to_avro
from kerbside.sources.files import load_ride_files
from kerbside.sources.importing import import_data_set
from kerbside.sources.topics import Topic, open_topic

# Commands that operate on standalone files rather than on a dataset.
FILE_TOOLS = (
    import_data_set,
    convert_json_to_avro,
    load_ride_files,
    refresh_dashboards,
)


def _get_plain_docstring(subject: object) -> str:
    return inspect.getdoc(subject).replace("``", "")


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_TYPE_PARSERS = {date: date.fromisoformat, datetime: _instant, Topic: open_topic}


def _get_argparse_kwargs(kind: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for a type annotation. Optional types parse an empty string as ``None``."""
    origin = get_origin(kind)
    type_args = get_args(kind)
    if origin is UnionType:
        (inner_type,) = set(type_args) - {NoneType}
        parse = _TYPE_PARSERS.get(inner_type, inner_type)

        def parse_optional(text: str) -> Any:
            return parse(text) if text else None

        return {"type": parse_optional}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    return (
        {"action": argparse.BooleanOptionalAction}
        if kind is bool
        else {"type": _TYPE_PARSERS.get(kind, kind)}
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **_get_argparse_kwargs(kind)
    )


def _configure_job_parser(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in _get_job_parameters(job):
        name = parameter.name
        kind = parameter.annotation
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name, **_get_argparse_kwargs(kind))
        elif is_dataclass(kind):
            group = parser.add_argument_group(kind.__name__, _get_plain_docstring(kind))
            for field in fields(kind):
                _add_option(group, field.name, field.type, getattr(default, field.name))
        else:
            _add_option(parser, name, kind, default)
    parser.add_argument(
        "--save", metavar="PATH", help="store the result as Parquet in a new folder"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows of the result to print",
    )
    parser.set_defaults(job=job)


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments, reconstructing dataclasses from their flattened options."""

    def get_value(name: str, kind: Any) -> Any:
        if is_dataclass(kind):
            return kind(
                **{field.name: getattr(args, field.name) for field in fields(kind)}
            )
        return getattr(args, name)

    return {
        parameter.name: get_value(parameter.name, parameter.annotation)
        for parameter in _get_job_parameters(args.job)
    }


def build_jobs_parser(
    jobs: Iterable[Job], program: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        doc = _get_plain_docstring(job)
        _configure_job_parser(
            subparsers.add_parser(
                job.__name__, help=doc.splitlines()[0], description=doc
            ),
            job,
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    return build_jobs_parser(
        (*get_all_jobs().values(), *FILE_TOOLS),
        "kerbside",
        "Analytics jobs for ride-hailing event logs.",
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = build_session()
    result_df = args.job(spark, **build_job_kwargs(args))
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=40)
