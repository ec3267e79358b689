"""Queries for method comparison, parameter tuning and coverage reporting."""

from pyspark.sql import DataFrame, SparkSession

from peerfence.operators.methods import METHODS, get_method
from peerfence.plans import coverage, tuning
from peerfence.queries.inputs import build_graph_detection, load_graph_evidence
from peerfence.sources.tables import read_triples


def minhash_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each MinHash method's recall of similar profile pairs by similarity level."""
    methods = {name: get_method(name) for name in ("hashing", "vocabulary")}
    return tuning.minhash_recall(load_graph_evidence(spark, folder).profiles, methods)


def method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the three cohort methods flag each fact."""
    methods = {name: get_method(name) for name in METHODS}
    return tuning.method_agreement(load_graph_evidence(spark, folder), methods)


def similarity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the similarity threshold affects cohorts, coverage and outliers."""
    return tuning.run_threshold_sweep(load_graph_evidence(spark, folder))


def fence_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the group size limit and fence multiplier affect the outlier count."""
    return tuning.run_fence_sweep(build_graph_detection(spark, folder))


def approx_pair_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of similar subject pairs at several thresholds."""
    return tuning.estimate_pair_volume(load_graph_evidence(spark, folder).profiles)


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining after each pipeline step, from input to outliers."""
    return coverage.filter_funnel(
        read_triples(spark, folder), build_graph_detection(spark, folder)
    )


def property_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each property's detection coverage and the outlier rate among its tested facts."""
    return coverage.compute_property_quality(build_graph_detection(spark, folder))
