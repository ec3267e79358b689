"""Core outlier detection: compare each numeric fact with those in its subject's cohort."""

import math
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.operators.cohorts import profile_cohorts
from peerfence.operators.facts import is_measurement_triple, numeric_facts
from peerfence.operators.fences import apply_fences, group_fences, filter_outliers
from peerfence.operators.joins import (
    lookup_join,
    salted_lookup_join,
    with_group_aggregates,
)
from peerfence.operators.methods import EXACT, SimilarityMethod, get_method
from peerfence.operators.neighbourhoods import Neighbourhoods, find_neighbourhoods
from peerfence.operators.profiles import (
    distinct_profiles,
    get_subjects_with_facts,
    is_token_triple,
    with_profile_key,
)
from peerfence.settings import DEFAULT_FENCES, EXAMPLE_TERMS, FenceRule, GraphTerms
from peerfence.staging import run_concurrently, stage, stage_measured, task_rows

GROUP_KEY = ["cohort_id", "property"]

# Salts are hash-partitioned, so several small buckets per task balance better than one per task.
_SALTS_PER_TASK = 10


def is_evidence(terms: GraphTerms = EXAMPLE_TERMS) -> Column:
    """Return a predicate matching the triples used in detection: measurements and tokens."""
    return is_measurement_triple(terms) | is_token_triple(terms)


class Evidence:
    """A graph's numeric facts and subject profiles, independent of the similarity method.

    Args:
        facts: Distinct `(subject, property, lexical, value)` rows. Extra columns are preserved.
        subjects: `(subject, tokens, n_numbers)` for subjects that have facts. Subjects without
            tokens may be omitted and `n_numbers` may be approximate, as both only determine which
            subjects are salted in joins.
    """

    def __init__(self, facts: DataFrame, subjects: DataFrame):
        self.facts = facts
        self._keyed_facts: DataFrame | None = None
        self._subjects = subjects.select("subject", "tokens", "n_numbers")

    @classmethod
    def of(cls, triples: DataFrame, terms: GraphTerms = EXAMPLE_TERMS) -> "Evidence":
        """Extract numeric facts, types and hypernyms from a triple table."""
        return cls(
            numeric_facts(triples, terms), get_subjects_with_facts(triples, terms)
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrames."""
        return self.facts.sparkSession

    @property
    def _facts_per_salt(self) -> int:
        return math.ceil(task_rows(self.spark) / _SALTS_PER_TASK)

    @cached_property
    def _staged(self) -> tuple[DataFrame, int]:
        subjects = with_profile_key(self._subjects).withColumn(
            "typed", F.size("tokens") > 0
        )
        typed_or_skewed = subjects.filter(
            f"typed OR n_numbers > {self._facts_per_salt}"
        )
        return stage_measured(typed_or_skewed, "coalesce(max(n_numbers), 0)")

    @property
    def eligible(self) -> DataFrame:
        """`(subject, tokens, profile_key)` for subjects that have both tokens and facts."""
        return self._staged[0].filter("typed").drop("n_numbers", "typed")

    @cached_property
    def profiles(self) -> DataFrame:
        """`(profile_key, tokens, profile_id, n_subjects)` for each distinct eligible profile."""
        return stage(distinct_profiles(self.eligible))

    def share(self) -> None:
        """Materialise the facts and profiles for reuse across analyses."""
        profile_keys = self.eligible.select("subject", "profile_key")
        keyed = self.join_by_subject(self.facts, profile_keys, "left")
        self._keyed_facts, _ = run_concurrently(
            self.spark, lambda: stage(keyed), lambda: self.profiles
        )
        self.facts = self._keyed_facts.select(*self.facts.columns)

    def sized_profiles(self) -> DataFrame:
        """Return the profiles with `most_facts`, their maximum fact count for a single property.

        Drops the `tokens` column. Call `share` first.
        """
        counts = self._keyed_facts.groupBy("profile_key", "property").count()
        max_counts = counts.groupBy("profile_key").agg(
            F.expr("max(count) AS most_facts")
        )
        return self.profiles.drop("tokens").join(max_counts, "profile_key")

    def facts_with(
        self, profile_lookup: DataFrame, column: str, staged: bool = False
    ) -> DataFrame:
        """Left-join `column` from `profile_lookup` onto all facts, with null where unmatched.

        After `share`, the facts already have a `profile_key`, so the join on subject is skipped.
        In that case `profile_lookup` is staged first, unless `staged` says it already is.
        """
        profile_lookup = profile_lookup.select("profile_key", column)
        if self._keyed_facts is not None:
            staged_lookup = profile_lookup if staged else stage(profile_lookup)
            joined = lookup_join(
                self._keyed_facts, staged_lookup, ["profile_key"], "left"
            )
        else:
            subjects = lookup_join(self.eligible, profile_lookup, ["profile_key"])
            joined = self.join_by_subject(
                self.facts, subjects.select("subject", column), "left"
            )
        return joined.select(*self.facts.columns, column)

    def join_by_subject(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join facts to a lookup table with one row per subject, salting skewed subjects."""
        subjects, max_facts = self._staged
        facts_per_salt = self._facts_per_salt
        if max_facts <= facts_per_salt:
            return lookup_join(facts, lookup, ["subject"], how)
        hot_subjects = subjects.filter(f"n_numbers > {facts_per_salt}").selectExpr(
            "subject", f"ceil(n_numbers / {facts_per_salt}) AS n_salts"
        )
        return salted_lookup_join(facts, lookup, "subject", hot_subjects, how)

    def with_profile_keys(self, facts: DataFrame) -> DataFrame:
        """Filter `facts` to eligible subjects and add each subject's `profile_key`."""
        return self.join_by_subject(
            facts, self.eligible.select("subject", "profile_key")
        )


class Detection:
    """Lazily computed cohorts, fences and outliers for one graph and similarity method."""

    def __init__(
        self,
        evidence: Evidence,
        method: SimilarityMethod = EXACT,
        rule: FenceRule = DEFAULT_FENCES,
    ):
        self.evidence = evidence
        self.method = method
        self.rule = rule

    @classmethod
    def of(
        cls,
        triples: DataFrame,
        method: SimilarityMethod = EXACT,
        rule: FenceRule = DEFAULT_FENCES,
        terms: GraphTerms = EXAMPLE_TERMS,
    ) -> "Detection":
        """Create a detection from a triple table."""
        return cls(Evidence.of(triples, terms), method, rule)

    @cached_property
    def neighbourhoods(self) -> Neighbourhoods:
        """The closed neighbourhood of each distinct profile."""
        return find_neighbourhoods(self.evidence.profiles, self.method)

    @cached_property
    def profile_cohorts(self) -> DataFrame:
        """The cohort of each distinct profile that has one."""
        return profile_cohorts(self.neighbourhoods, self.method.keeps_loners)

    @cached_property
    def cohorts(self) -> DataFrame:
        """Cohort assignments as `(subject, cohort_id, cohort_size, n_neighbours)`."""
        return lookup_join(
            self.evidence.eligible, self.profile_cohorts, ["profile_key"]
        ).select("subject", "cohort_id", "cohort_size", "n_neighbours")

    @cached_property
    def _placed(self) -> tuple[DataFrame, int]:
        return stage_measured(
            self.evidence.facts_with(self.profile_cohorts, "cohort_id")
        )

    @property
    def placed_facts(self) -> DataFrame:
        """All facts with their subject's `cohort_id`, or null if the subject has no cohort."""
        return self._placed[0]

    @property
    def n_facts(self) -> int:
        """The total fact count, which is an upper bound on the size of any group."""
        return self._placed[1]

    @cached_property
    def cohort_facts(self) -> DataFrame:
        """Facts assigned to a cohort. Each cohort and property pair forms a comparison group."""
        return self.placed_facts.filter("cohort_id IS NOT NULL")

    @cached_property
    def comparison_groups(self) -> DataFrame:
        """`cohort_facts` with the group size `n` and `tested`, true if `n` exceeds the limit."""
        with_sizes = with_group_aggregates(
            self.cohort_facts, GROUP_KEY, "count(*) AS n"
        )
        return with_sizes.selectExpr(
            *self.cohort_facts.columns, "n", f"n > {self.rule.size_limit} AS tested"
        )

    @cached_property
    def fences(self) -> DataFrame:
        """`(cohort_id, property, n, q1, q3, iqr, lower, upper)` for each tested group."""
        return stage(
            group_fences(self.cohort_facts, GROUP_KEY, self.rule, self.n_facts)
        )

    @cached_property
    def checked_facts(self) -> DataFrame:
        """All facts with their fences (null if untested) and `side` (null for non-outliers)."""
        return apply_fences(self.placed_facts, self.fences, GROUP_KEY)

    @cached_property
    def outliers(self) -> DataFrame:
        """Facts strictly outside their fences, with their group statistics and `side`."""
        return filter_outliers(self.cohort_facts, self.fences, GROUP_KEY).select(
            *self.cohort_facts.columns, "n", "q1", "q3", "iqr", "lower", "upper", "side"
        )


class SizedDetection(Detection):
    """A detection on shared evidence that uses `sized_profiles` to bound its group sizes.

    Produces the same results as `Detection`. Facts are only counted per group if a group could be
    too large for one task, and only scanned for outliers if a group could be large enough to test.
    """

    def __init__(
        self,
        evidence: Evidence,
        sized_profiles: DataFrame,
        method: SimilarityMethod,
        rule: FenceRule,
    ):
        super().__init__(evidence, method, rule)
        self._sized_profiles = sized_profiles

    @cached_property
    def neighbourhoods(self) -> Neighbourhoods:
        """Neighbourhoods with the sized profiles, so `most_facts` propagates to the cohorts."""
        neighbourhoods = find_neighbourhoods(self.evidence.profiles, self.method)
        return replace(neighbourhoods, profiles=self._sized_profiles)

    @cached_property
    def _bounded(self) -> tuple[DataFrame, int]:
        """Each profile's cohort, and an upper bound on the size of any group.

        For any property, a cohort's mean fact count per subject cannot exceed the highest mean
        among its profiles.
        """
        bound_expr = "ceil(cohort_size * (most_facts / n_subjects)) AS bound"
        cohorts = self.profile_cohorts.selectExpr(
            "profile_key", "cohort_id", bound_expr
        )
        return stage_measured(cohorts, "coalesce(max(bound), 0)")

    @property
    def _may_test(self) -> bool:
        return self._bounded[1] > self.rule.size_limit

    @cached_property
    def cohort_facts(self) -> DataFrame:
        """Facts assigned to a cohort. Unassigned facts are filtered out before staging."""
        all_facts = self.evidence.facts_with(self._bounded[0], "cohort_id", staged=True)
        facts = all_facts.filter("cohort_id IS NOT NULL")
        return stage(facts) if self._may_test else facts

    @cached_property
    def fences(self) -> DataFrame:
        """`(cohort_id, property, n, q1, q3, iqr, lower, upper)` for each tested group."""
        fences = group_fences(self.cohort_facts, GROUP_KEY, self.rule, self._bounded[1])
        return stage(fences) if self._may_test else fences.limit(0)


def find_outliers(
    triples: DataFrame,
    method: str | SimilarityMethod = "exact",
    rule: FenceRule = DEFAULT_FENCES,
    terms: GraphTerms = EXAMPLE_TERMS,
) -> DataFrame:
    """Return the numeric facts in `triples` that are outliers within their subject's cohort."""
    resolved_method = get_method(method) if isinstance(method, str) else method
    return Detection.of(triples, resolved_method, rule, terms).outliers
