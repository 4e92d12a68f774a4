"""Run any query by name: ``python -m shortlist <query> --data-dir DIR [--work-dir DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from shortlist.models.settings import Settings
from shortlist.queries import (
    applications,
    drift,
    evaluation,
    exports,
    features,
    quality,
    ranking,
    serving,
    streams,
    telemetry,
    vectors,
)
from shortlist.session import build_session

MODULES = (
    exports,
    applications,
    features,
    vectors,
    ranking,
    serving,
    evaluation,
    drift,
    telemetry,
    quality,
    streams,
)


def discover_queries(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty or default is None:
        subparser.add_argument(
            flag,
            required=default is not None,
            type=int if "int" in parameter.annotation else str,
        )
    elif isinstance(default, bool):
        subparser.add_argument(flag, action="store_true")
    elif isinstance(default, int | float | str):
        subparser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif isinstance(default, Settings):
        help_text = "JSON of the settings to change; default: %(default)s"
        subparser.add_argument(
            flag,
            type=lambda text: replace(default, **json.loads(text)),
            default=default,
            help=help_text,
        )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shortlist", description="Run a query on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries(modules).items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(query=query)
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shortlist").setLevel(logging.INFO)
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
