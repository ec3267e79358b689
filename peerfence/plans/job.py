"""The end-to-end job, from N-Triples files to an outlier report.

A run publishes these subdirectories of the output directory, followed by a `_SUCCESS` marker:

    report/            one text line per outlier
    outliers/          outliers with their cohorts and fences, as Parquet
    malformed_lines/   lines that are not valid N-Triples
    rejected_numbers/  literals declared as numeric that are not valid numbers

A completed run replaces the previous output, and a partial run is never marked as complete.
An interrupted job is therefore safe to rerun.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, fields
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.facts import (
    is_measurement_triple,
    rejected_numbers,
    is_numeric_fact,
)
from peerfence.operators.methods import SimilarityMethod, get_method
from peerfence.operators.profiles import is_token_triple
from peerfence.plans.detection import Detection, Evidence, SizedDetection, is_evidence
from peerfence.settings import DEFAULT_FENCES, EXAMPLE_TERMS, FenceRule, GraphTerms
from peerfence.sources.ntriples import malformed_lines, parse_files, extract_triples
from peerfence.sources.publishing import get_published_path, publishing
from peerfence.sources.reports import write_report
from peerfence.staging import run_concurrently, stage, staging_scope

_logger = logging.getLogger(__name__)


class OptionError(ValueError):
    """Raised when a job option is missing or invalid."""


@dataclass(frozen=True)
class JobOptions:
    """The six required job options, validated on construction.

    Attributes:
        input: N-Triples files, directories or glob patterns.
        output: Output directory.
        method: 'exact', 'hashing' or 'vocabulary'.
        threshold: Minimum similarity for 'exact', otherwise maximum distance. Both are exclusive.
        size_limit: Only groups with more facts than this are tested.
        partitions: Minimum number of input partitions. Does not affect the result.
    """

    input: str | None = None
    output: str | None = None
    method: str | None = None
    threshold: float | None = None
    size_limit: int | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        missing = [
            field.name
            for field in fields(self)
            if getattr(self, field.name) in (None, "")
        ]
        if missing:
            raise OptionError(f"missing option: {', '.join(missing)}")
        if self.partitions < 1:
            raise OptionError(f"partitions must be positive, got {self.partitions}")
        try:
            self.cohort_method()
            self.fence_rule()
        except ValueError as error:
            raise OptionError(str(error)) from error

    def cohort_method(self) -> SimilarityMethod:
        """Return the configured similarity method with its threshold."""
        return get_method(self.method, self.threshold)

    def fence_rule(self) -> FenceRule:
        """Return the default fence rule with the configured size limit."""
        return FenceRule(size_limit=self.size_limit)


@dataclass(frozen=True)
class ParsedDump:
    """The parsed input of a run, independent of the similarity method and fence rule."""

    evidence: Evidence
    malformed_lines: DataFrame
    rejected_numbers: DataFrame
    sized_profiles: DataFrame | None = None

    def detection(self, method: SimilarityMethod, rule: FenceRule) -> Detection:
        """Create the detection for one run, reusing the fact counts if the dump is shared."""
        if self.sized_profiles is None:
            return Detection(self.evidence, method, rule)
        return SizedDetection(self.evidence, self.sized_profiles, method, rule)


DumpReader = Callable[[SparkSession, str, GraphTerms, int], ParsedDump]


def _classify_line(terms: GraphTerms) -> Column:
    """Assign a parsed line to a section. A rejected number that is also a hypernym is 'both'."""
    return (
        F.when(is_numeric_fact(terms), "evidence")
        .when(
            is_token_triple(terms),
            F.when(is_measurement_triple(terms), "both").otherwise("evidence"),
        )
        .otherwise("set_aside")
    )


def read_dump(
    spark: SparkSession, source: str, terms: GraphTerms, partitions: int
) -> ParsedDump:
    """Parse the N-Triples files at `source`, with `partitions` as the minimum partition count."""
    parsed = parse_files(
        spark, source, is_evidence(terms), partitions, _classify_line(terms)
    )
    evidence = Evidence.of(
        extract_triples(parsed.filter("section != 'set_aside'")), terms
    )
    invalid = parsed.filter("section != 'evidence'").drop("section")
    return ParsedDump(
        evidence,
        malformed_lines(invalid),
        rejected_numbers(extract_triples(invalid), terms),
    )


def _read_shared_dump(
    spark: SparkSession, source: str, terms: GraphTerms, partitions: int
) -> ParsedDump:
    dump = read_dump(spark, source, terms, partitions)
    _, malformed, rejected = run_concurrently(
        spark,
        dump.evidence.share,
        lambda: stage(dump.malformed_lines),
        lambda: stage(dump.rejected_numbers),
    )
    return ParsedDump(
        dump.evidence, malformed, rejected, stage(dump.evidence.sized_profiles())
    )


@contextmanager
def shared_reader(spark: SparkSession) -> Iterator[DumpReader]:
    """Yield a `reader` that caches the parsed files and their evidence across runs.

    Runs may be concurrent. The input files must not change while the reader is in use. Cached data
    is released when the context exits.
    """
    cache: dict[str, ParsedDump] = {}
    lock = Lock()
    with staging_scope(spark):
        # Stage tables in this context so they outlive the first run that requests them.
        context = copy_context()

        def read(
            session: SparkSession, source: str, terms: GraphTerms, partitions: int
        ) -> ParsedDump:
            key = repr((source, terms))
            with lock:
                if key not in cache:
                    cache[key] = context.run(
                        _read_shared_dump, session, source, terms, partitions
                    )
                return cache[key]

        yield read


def _log_step(step: str) -> None:
    _logger.info("wrote %s", step)


def report_outliers(
    spark: SparkSession,
    source: str,
    output: str,
    method: SimilarityMethod,
    rule: FenceRule = DEFAULT_FENCES,
    terms: GraphTerms = EXAMPLE_TERMS,
    partitions: int = 1,
    after_step: Callable[[str], None] = _log_step,
    reader: DumpReader = read_dump,
) -> DataFrame:
    """Detect outliers in the N-Triples files at `source`, publish them to `output` and return them.

    `after_step` is called with each subdirectory name once its draft is written. Multiple runs
    over the same files can use one `shared_reader`.
    """
    with staging_scope(spark), publishing(spark, output) as draft:
        dump = reader(spark, source, terms, partitions)
        # Write the small outputs first to fail fast, before the expensive detection runs.
        run_concurrently(
            spark,
            lambda: draft.write("malformed_lines", dump.malformed_lines),
            lambda: draft.write("rejected_numbers", dump.rejected_numbers),
        )
        after_step("malformed_lines")
        after_step("rejected_numbers")
        outliers = draft.write("outliers", dump.detection(method, rule).outliers)
        after_step("outliers")
        write_report(outliers, draft)
        after_step("report")
    return spark.read.schema(outliers.schema).parquet(
        get_published_path(spark, output, "outliers")
    )


def run_job(
    spark: SparkSession,
    options: JobOptions,
    terms: GraphTerms = EXAMPLE_TERMS,
    after_step: Callable[[str], None] = _log_step,
    reader: DumpReader = read_dump,
) -> DataFrame:
    """Run the job configured by `options` and return its outliers."""
    return report_outliers(
        spark,
        options.input,
        options.output,
        options.cohort_method(),
        options.fence_rule(),
        terms,
        options.partitions,
        after_step,
        reader,
    )
