"""Registry of built-in analyses and a CLI for running them."""

import argparse
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from peerfence.session import build_session
from peerfence.staging import save_table

TOPICS = (
    "files",
    "facts",
    "profiles",
    "similarity",
    "outliers",
    "tuning",
    "curation",
    "changes",
    "streams",
    "learning",
)


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the named analysis on a data folder and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m peerfence.queries", description=main.__doc__
    )
    subparsers = parser.add_subparsers(metavar="analysis", required=True)
    for name, analysis in discover_analyses().items():
        subparser = subparsers.add_parser(
            name, help=analysis.__doc__, description=analysis.__doc__
        )
        subparser.add_argument("folder", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(analysis=analysis)
    args = parser.parse_args(arguments)
    result = save_table(args.analysis(build_session(), args.folder), args.output)
    print(f"{result.count()} rows: {args.output}")
