"""Command-line interface. Each job's options are generated from its function's keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from marketwake.catalog import discover_jobs
from marketwake.operators.quality import FailedSymbols, QualityError
from marketwake.session import build_session


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job from `offered`, which defaults to the warehouse jobs."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketwake").setLevel(logging.INFO)
    options = vars(build_parser(offered).parse_args(argv))
    job, master, output_path = (options.pop(name) for name in ("job", "master", "save"))
    try:
        result = job(build_session(master), **options)
    except (FailedSymbols, QualityError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketwake", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    now = datetime.now(UTC)
    time_defaults = {"today": now.date(), "run_time": now}
    parser.set_defaults(job=job)
    parser.add_argument(
        "input_dir",
        help="folder of the landed feeds; marts and price studies also take a built lake",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    for param in list(inspect.signature(job).parameters.values())[2:]:
        default = time_defaults.get(param.name, param.default)
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_get_argparse_kwargs(param.annotation),
        )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to `add_argument` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin in (Sequence, Iterable, tuple):
        return {
            **_get_argparse_kwargs(type_args[0]),
            "nargs": len(type_args) if origin is tuple else "*",
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            annotation, annotation
        )
    }


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
