"""Persisted cohorts and fences, fitted once and reused to check new numeric facts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peerfence.operators.fences import apply_fences
from peerfence.operators.joins import lookup_join
from peerfence.plans.detection import GROUP_KEY, Detection
from peerfence.sources.batched import BatchedTable, partition_by_hash
from peerfence.staging import save_table


def _open_cohort_table(spark: SparkSession, baseline_dir: str) -> BatchedTable:
    schema = "subject string, cohort_id string"
    return BatchedTable(
        spark,
        f"{baseline_dir}/cohorts",
        schema,
        partitioning=partition_by_hash("subject"),
    )


@dataclass(frozen=True)
class Baseline:
    """The persisted result of a detection run.

    Attributes:
        subjects: `(subject, cohort_id)`, hash-partitioned by subject.
        profiles: `(profile_key, cohort_id)`, used to assign cohorts to unseen subjects.
        fences: `(cohort_id, property, n, q1, q3, iqr, lower, upper)`.
    """

    subjects: BatchedTable
    profiles: DataFrame
    fences: DataFrame

    @classmethod
    def save(cls, detection: Detection, baseline_dir: str) -> "Baseline":
        """Write the baseline of a detection run to a new directory."""
        profiles = detection.profile_cohorts.select("profile_key", "cohort_id")
        baseline = cls(
            _open_cohort_table(profiles.sparkSession, baseline_dir),
            save_table(profiles, f"{baseline_dir}/profiles"),
            save_table(detection.fences, f"{baseline_dir}/fences"),
        )
        baseline.subjects.add(0, detection.cohorts.select("subject", "cohort_id"))
        return baseline

    @classmethod
    def load(cls, spark: SparkSession, baseline_dir: str) -> "Baseline":
        """Load a baseline written by `save`."""
        subjects = _open_cohort_table(spark, baseline_dir)
        if not subjects.has(0):
            raise FileNotFoundError(f"no complete baseline in {baseline_dir}")
        return cls(
            subjects,
            *(
                spark.read.parquet(f"{baseline_dir}/{name}")
                for name in ("profiles", "fences")
            ),
        )

    @property
    def cohorts(self) -> DataFrame:
        """The `(subject, cohort_id)` assignments of all subjects."""
        return self.subjects.read()

    def place(self, facts: DataFrame) -> DataFrame:
        """Add the `cohort_id` of each fact's subject, or null if the subject has no cohort.

        Reads are pruned to the partitions of these subjects. `facts` is scanned three times, so
        stage it first.
        """
        stored_cohorts = self.subjects.read(near=facts)
        matched_cohorts = stored_cohorts.join(
            facts.select("subject").distinct(), "subject", "left_semi"
        )
        return lookup_join(facts, matched_cohorts, ["subject"], "left")

    def check(self, facts: DataFrame) -> DataFrame:
        """Add each fact's cohort, fences and `side` without refitting the fences."""
        return apply_fences(self.place(facts), self.fences, GROUP_KEY)
