"""Command-line interface for the outlier detection batch job."""

import argparse
import json
import logging
import time
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from peerfence.operators.methods import METHODS
from peerfence.plans.job import JobOptions, OptionError, run_job
from peerfence.session import build_session
from peerfence.settings import DBPEDIA_TERMS, EXAMPLE_TERMS, GraphTerms

_KNOWN_TERMS = {"example": EXAMPLE_TERMS, "dbpedia": DBPEDIA_TERMS}


def _load_graph_terms(argument: str) -> GraphTerms:
    """Load `GraphTerms` from a preset name or a JSON file of field values."""
    if argument in _KNOWN_TERMS:
        return _KNOWN_TERMS[argument]
    try:
        return GraphTerms(**json.loads(Path(argument).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peerfence",
        description="Report the numbers in an RDF graph that are out of line.",
    )
    required = parser.add_argument_group("required options")
    required.add_argument(
        "-i", "--input", help="N-Triples files, a folder or a glob pattern"
    )
    required.add_argument("-o", "--output", help="the folder for the results")
    required.add_argument(
        "-m", "--method", help=f"how cohorts are found: {', '.join(METHODS)}"
    )
    required.add_argument(
        "-t",
        "--threshold",
        type=float,
        help="the similarity to exceed (exact, usually 0.6) or the distance to stay below (0.45)",
    )
    required.add_argument(
        "-s", "--size-limit", type=int, help="test only groups larger than this"
    )
    required.add_argument(
        "-p", "--partitions", type=int, help="the least number of input parts"
    )
    parser.add_argument(
        "--terms",
        type=_load_graph_terms,
        default=EXAMPLE_TERMS,
        help=f"the graph's IRIs: {', '.join(_KNOWN_TERMS)} or a JSON file (default: example)",
    )
    parser.add_argument("--full-iris", action="store_true", help="do not shorten IRIs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the options, run the job and print the report path."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    terms = args.pop("terms")
    if args.pop("full_iris"):
        terms = replace(terms, full_iris=True)
    try:
        options = JobOptions(**args)
    except OptionError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("peerfence").setLevel(logging.INFO)
    spark = build_session()
    start_time = time.monotonic()
    n_outliers = run_job(spark, options, terms).count()
    print(
        f"{n_outliers} outliers in {time.monotonic() - start_time:.1f} s: {options.output}/report"
    )
