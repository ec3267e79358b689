"""Detect numeric outliers in a knowledge graph by comparing each subject with its peers."""

from peerfence.operators.fences import iqr_outliers
from peerfence.operators.methods import Exact, Hashing, Vocabulary
from peerfence.plans.detection import Detection, Evidence, find_outliers
from peerfence.settings import DBPEDIA_TERMS, EXAMPLE_TERMS, FenceRule, GraphTerms
from peerfence.sources.ntriples import read_ntriples, write_ntriples
from peerfence.sources.reports import read_report

__all__ = [
    "DBPEDIA_TERMS",
    "EXAMPLE_TERMS",
    "Detection",
    "Evidence",
    "Exact",
    "FenceRule",
    "GraphTerms",
    "Hashing",
    "Vocabulary",
    "find_outliers",
    "iqr_outliers",
    "read_ntriples",
    "read_report",
    "write_ntriples",
]
