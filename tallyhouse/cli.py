"""Command-line interface: one subcommand per job or report, with an option for each of its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import presets
from tallyhouse.academic import jobs as academic_jobs
from tallyhouse.academic import queries as academic_queries
from tallyhouse.audit import conflicts, orphans, uploads
from tallyhouse.retail import jobs as retail_jobs
from tallyhouse.retail import queries as retail_queries
from tallyhouse.session import build_session
from tallyhouse.sources import jobs as source_jobs
from tallyhouse.streaming import retail as retail_streams
from tallyhouse.streaming import survey as survey_streams
from tallyhouse.survey import jobs as survey_jobs
from tallyhouse.survey import queries as survey_queries

_MODULES = (
    academic_jobs,
    academic_queries,
    retail_jobs,
    retail_queries,
    survey_jobs,
    survey_queries,
    retail_streams,
    survey_streams,
    source_jobs,
    uploads,
    conflicts,
    orphans,
    presets,
)


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function from ``discover_commands``, using its docstring as help."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Run a job or report, and show or save its result.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "data_dir",
            help="a folder of input tables, or the output folder of earlier jobs",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to a new folder"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="for --save",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag, required=parameter.name == "out_dir")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a command from ``modules``, then print the first rows of its result or save the full result."""
    options = vars(build_parser(modules).parse_args(argv))
    function, save_dir, file_format, num_rows = (
        options.pop(name) for name in ("function", "save", "format", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = function(build_session(f"tallyhouse {function.__name__}"), **options)
    if save_dir:
        result.write.format(file_format).option("header", True).save(save_dir)
    else:
        result.show(num_rows, truncate=False)
