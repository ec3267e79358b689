"""Cohorts: groups of subjects with identical closed neighbourhoods.

Cohorts are disjoint, but they are not connected components. If A is similar to B and B to C, but A
is not similar to C, each belongs to a different cohort.
"""

from pyspark.sql import DataFrame

from peerfence.operators.joins import with_group_aggregates
from peerfence.operators.neighbourhoods import Neighbourhoods
from peerfence.staging import stage


def profile_cohorts(neighbourhoods: Neighbourhoods, keep_loners: bool) -> DataFrame:
    """Return `Neighbourhoods.totals` with each profile's `cohort_id` and `cohort_size`.

    The cohort id is the minimum subject in the cohort. Isolated subjects, which have no neighbours
    other than themselves, are dropped unless `keep_loners` is set.
    """
    totals = neighbourhoods.totals()
    if not keep_loners:
        totals = totals.filter("n_neighbours > 1")
    return with_group_aggregates(
        stage(totals),
        ["threshold", "fingerprint"],
        "min(profile_id) AS cohort_id",
        "sum(n_subjects) AS cohort_size",
    )
