"""Incremental maintenance of a stored graph and its outliers from a change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.functions.names import term_name
from peerfence.operators.changes import (
    filter_by_subjects,
    apply_changes,
    is_valid_change,
    last_changes,
    numeric_inserts,
    filter_by_facts,
    subject_names,
    with_triple,
)
from peerfence.operators.facts import (
    FACT_COLUMNS,
    FACT_KEY,
    extract_fact_keys,
    with_value,
)
from peerfence.operators.fences import group_fences, filter_outliers
from peerfence.operators.joins import lookup_join
from peerfence.operators.methods import EXACT, SimilarityMethod
from peerfence.operators.ordering import with_preceding_aggregate
from peerfence.operators.profiles import is_token_triple, build_subject_profiles
from peerfence.plans.baseline import Baseline
from peerfence.plans.detection import GROUP_KEY, Detection, Evidence, is_evidence
from peerfence.settings import DEFAULT_FENCES, EXAMPLE_TERMS, FenceRule, GraphTerms
from peerfence.sources.batched import BatchedTable, KeyedTable, partition_by_hash
from peerfence.sources.tables import SCHEMAS, TRIPLE_COLUMNS, TRIPLE_SCHEMA
from peerfence.staging import run_concurrently, stage, stage_measured, staging_scope

_OUTLIER_COLUMNS = [*FACT_KEY, "cohort_id", "lower", "upper"]


def _replace_groups(
    table: KeyedTable, version: int, groups: DataFrame | None, new_df: DataFrame
) -> DataFrame:
    """Replace the stored `groups` (all groups if None) with `new_df` and return the diff."""
    return table.replace(version, table.read(version, groups), new_df)


class IncrementalGraph:
    """A stored graph that merges change batches, tolerating late and duplicate changes.

    The latest change to each triple is retained, including deletes as tombstones, so an older add
    that arrives late cannot restore a deleted triple. Each merge writes only its own batch.

    Args:
        spark: Spark session used for reads.
        folder: Storage directory for the graph.
        wanted: Filter condition selecting the triples to keep.
        terms: Subject naming rules. The graph is hash-partitioned by subject name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wanted: Column | None = None,
        terms: GraphTerms = EXAMPLE_TERMS,
    ):
        self._wanted = F.lit(True) if wanted is None else wanted
        self._terms = terms
        subject_partitioning = partition_by_hash(term_name("subject", terms))
        self._release = BatchedTable(
            spark, f"{folder}/release", TRIPLE_SCHEMA, partitioning=subject_partitioning
        )
        self._edits = BatchedTable(
            spark,
            f"{folder}/edits",
            f"{TRIPLE_SCHEMA}, changed_at timestamp, change_id long, op string",
            fold=last_changes,
            partitioning=subject_partitioning,
        )
        self.invalid_changes = BatchedTable(
            spark, f"{folder}/invalid_changes", SCHEMAS["triple_changes"]
        )

    def initialise(self, triples: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Store the base release that changes apply to, unless one already exists.

        Rows are sorted by `order` within partitions. Returns the stored triples, including
        duplicates.
        """
        self._release.initialise(
            triples.filter(self._wanted).select(*TRIPLE_COLUMNS), order=order
        )
        return self._release.read()

    def _read(self, table: BatchedTable, subjects: DataFrame | None) -> DataFrame:
        return (
            table.read()
            if subjects is None
            else filter_by_subjects(table.read(near=subjects), subjects, self._terms)
        )

    def release(self, subjects: DataFrame | None = None) -> DataFrame:
        """Return the distinct triples of the base release.

        Pass the output of `subject_names` as `subjects` to read only those subjects.
        """
        return self._read(self._release, subjects).distinct()

    def merge(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Apply a batch, quarantine its invalid rows, and return the affected triples."""
        self.invalid_changes.add(batch_id, changes.filter(~is_valid_change()))
        valid_changes = changes.filter(is_valid_change() & self._wanted)
        return self._edits.add(batch_id, last_changes(valid_changes))

    def triples(self, subjects: DataFrame | None = None) -> DataFrame:
        """Return the current triples, optionally filtered by `subjects` as in `release`.

        `last_change_id` identifies the change that added each triple, or is null if unchanged.
        """
        tables = self._release, self._edits
        n_rows = (
            sum(table.most_rows() for table in tables) if subjects is None else None
        )
        return apply_changes(*(self._read(table, subjects) for table in tables), n_rows)

    def still_stated(self, facts: DataFrame) -> DataFrame:
        """Return the keys of the `facts` that still exist in the graph. Expects distinct input."""
        release, edits = (
            filter_by_facts(table.unfolded(near=facts), facts, self._terms)
            for table in (self._release, self._edits)
        )
        return extract_fact_keys(
            apply_changes(release, last_changes(edits)), self._terms
        ).distinct()


class IncrementalOutliers:
    """An incrementally maintained outlier table that always matches a full recomputation.

    Each step is persisted and passes only its diff downstream. A batch looks up the facts it
    edits and rebuilds the profiles it may have changed. If any profile changed, all cohorts are
    recomputed from the distinct profiles, since a single type change can reassign unedited
    subjects. Fences are refitted only for groups in which a fact was edited, added or removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        method: SimilarityMethod = EXACT,
        rule: FenceRule = DEFAULT_FENCES,
        terms: GraphTerms = EXAMPLE_TERMS,
    ):
        self._spark = spark
        self._method = method
        self._rule = rule
        self._terms = terms
        self._graph = IncrementalGraph(
            spark, f"{folder}/graph", is_evidence(terms), terms
        )

        def make_subject_table(name: str, schema: str, key: list[str]) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/{name}", schema, key, ["subject"])

        def make_group_table(name: str, schema: str) -> KeyedTable:
            key = [*FACT_KEY, "cohort_id"]
            return KeyedTable(spark, f"{folder}/{name}", schema, key, GROUP_KEY)

        key_schema = "subject string, property string, lexical string"
        self._facts = make_subject_table(
            "facts", f"{key_schema}, value double", FACT_KEY
        )
        self._profiles = make_subject_table(
            "profiles", "subject string, tokens array<string>", ["subject"]
        )
        self._cohorts = make_subject_table(
            "cohorts", "subject string, cohort_id string", ["subject"]
        )
        self._groups = make_group_table(
            "groups", f"{key_schema}, value double, cohort_id string"
        )
        self._outliers = make_group_table(
            "outliers", f"{key_schema}, cohort_id string, lower double, upper double"
        )

    def initialise(self, triples: DataFrame) -> None:
        """Store the base release and its outliers, unless already initialised."""
        if self._outliers.has(0):
            return
        with staging_scope(self._spark):
            # Most reads need only numbers or only tokens, so sort by predicate for data skipping.
            release = self._graph.initialise(triples, order=["predicate"])
            detection = Detection.of(release, self._method, self._rule, self._terms)
            outliers = detection.outliers.select(*_OUTLIER_COLUMNS)
            profiles = detection.evidence.eligible.drop("profile_key")
            cohorts = detection.cohorts.select("subject", "cohort_id")
            n_facts = detection.n_facts
            n_subjects = profiles.count()
            run_concurrently(
                self._spark,
                lambda: self._facts.initialise(
                    detection.placed_facts.drop("cohort_id"), n_facts
                ),
                lambda: self._profiles.initialise(profiles, n_subjects),
                lambda: self._cohorts.initialise(cohorts, n_subjects),
                lambda: self._groups.initialise(detection.cohort_facts, n_facts),
            )
            self._outliers.upsert(0, outliers)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch and update the outliers. Batch IDs start at 0; replays are no-ops."""
        edits = self._graph.merge(batch_id, changes)
        version = batch_id + 1
        if self._outliers.has(version):
            return
        with staging_scope(self._spark):
            fact_edits = self._restate(version, edits)
            cohort_edits = self._regroup(
                version, self._unsettled(version, edits, fact_edits)
            )
            self._refit(version, self._move(version, fact_edits, cohort_edits))

    def _restate(self, version: int, edits: DataFrame) -> DataFrame:
        """Store and return the edited facts, marking those no longer in the graph as `removed`."""
        keys = stage(extract_fact_keys(edits, self._terms).distinct())
        existing_keys = self._graph.still_stated(keys).withColumn(
            "removed", F.lit(False)
        )
        fact_edits = keys.join(existing_keys, FACT_KEY, "left").fillna(
            {"removed": True}
        )
        return self._facts.edit(version, with_value(fact_edits))

    def _unsettled(
        self, version: int, edits: DataFrame, fact_edits: DataFrame
    ) -> DataFrame:
        """Return the edited subjects whose profiles need to be rebuilt.

        Skips subjects with a stored profile, no token edits and an edited fact that still exists.
        """
        with_token_edits = subject_names(
            edits.filter(is_token_triple(self._terms)), self._terms
        )
        skip_candidates = stage(
            fact_edits.filter("NOT removed")
            .select("subject")
            .subtract(with_token_edits)
        )
        unchanged = self._profiles.read(version, skip_candidates).select("subject")
        return stage(
            subject_names(edits, self._terms).join(unchanged, "subject", "left_anti")
        )

    def _regroup(self, version: int, subjects: DataFrame) -> DataFrame:
        """Rebuild and store the profiles of `subjects`, and return all resulting cohort edits."""
        profiles = build_subject_profiles(self._graph.triples(subjects), self._terms)
        fact_subjects = self._facts.read(groups=subjects).select("subject").distinct()
        profile_edits = _replace_groups(
            self._profiles, version, subjects, profiles.join(fact_subjects, "subject")
        )
        if profile_edits.isEmpty():
            return profile_edits.selectExpr(
                "removed", "subject", "string(NULL) AS cohort_id"
            )
        all_profiles = self._profiles.read().withColumn("n_numbers", F.lit(0))
        evidence = Evidence(self._facts.read(), all_profiles)
        cohorts = Detection(evidence, self._method).cohorts.select(
            "subject", "cohort_id"
        )
        return _replace_groups(self._cohorts, version, None, cohorts)

    def _move(
        self, version: int, fact_edits: DataFrame, cohort_edits: DataFrame
    ) -> DataFrame:
        """Regroup the edited facts and all facts of reassigned subjects; return the group edits."""
        reassigned_subjects = cohort_edits.select("subject")
        subjects = stage(
            fact_edits.select("subject").union(reassigned_subjects).distinct()
        )
        old_ids = self._cohorts.read(version, subjects).withColumnRenamed(
            "cohort_id", "old_id"
        )
        new_id_expr = (
            "CASE WHEN removed IS NULL THEN old_id WHEN NOT removed THEN cohort_id END"
        )
        cohort_ids = old_ids.join(cohort_edits, "subject", "full").selectExpr(
            *old_ids.columns, f"{new_id_expr} AS new_id"
        )
        reassigned_facts = self._facts.read(groups=reassigned_subjects)
        facts = fact_edits.selectExpr(
            *FACT_COLUMNS, "removed AS gone", "false AS carried"
        ).union(reassigned_facts.selectExpr(*FACT_COLUMNS, "false", "true"))
        stack_expr = "stack(2, IF(gone OR carried, old_id, NULL), true, IF(gone, NULL, new_id), false)"
        edits = (
            lookup_join(facts, stage(cohort_ids), ["subject"])
            # A reassigned subject's edited facts are already in `reassigned_facts`, unless removed.
            .filter("carried OR gone OR old_id = new_id")
            .selectExpr(*FACT_COLUMNS, f"{stack_expr} AS (cohort_id, removed)")
            .filter("cohort_id IS NOT NULL")
        )
        return self._groups.edit(version, edits)

    def _refit(self, version: int, edits: DataFrame) -> None:
        """Recompute the fences and update the outliers of the groups affected by `edits`."""
        changed_groups = stage(edits.select(*GROUP_KEY).distinct())
        facts, n_facts = stage_measured(self._groups.read(groups=changed_groups))
        fences = stage(group_fences(facts, GROUP_KEY, self._rule, n_facts))
        outliers = filter_outliers(facts, fences, GROUP_KEY).select(*_OUTLIER_COLUMNS)
        _replace_groups(self._outliers, version, changed_groups, outliers)

    def read(self) -> DataFrame:
        """Return the current outliers with their cohort and fences."""
        return self._outliers.read()

    def changes_since_release(self) -> DataFrame:
        """Label each base-release or current outlier as 'kept', 'new', 'cleared' or 'deleted'."""
        initial_outliers = self._outliers.read(before=1).selectExpr(
            *FACT_KEY, "true AS was_outlier"
        )
        # Every initial outlier was a fact, so it still exists unless an edit removed it.
        removed_keys = self._facts.removed_keys().selectExpr("*", "true AS is_gone")
        status_expr = """CASE WHEN was_outlier IS NULL THEN 'new' WHEN cohort_id IS NOT NULL THEN 'kept'
                         WHEN is_gone THEN 'deleted' ELSE 'cleared' END AS status"""
        return (
            initial_outliers.join(removed_keys, FACT_KEY, "left")
            .join(self.read(), FACT_KEY, "full")
            .selectExpr(*FACT_KEY, status_expr, "cohort_id", "lower", "upper")
        )


def outlier_lifetimes(
    changes: DataFrame, baseline: Baseline, terms: GraphTerms = EXAMPLE_TERMS
) -> DataFrame:
    """Match each add outside the baseline's fences to the next delete of its triple, if any."""
    edit_columns = ["triple", "changed_at", "change_id", "editor_id"]
    feed = with_triple(changes)
    checked = baseline.check(stage(numeric_inserts(feed, terms, keep=["triple"])))
    alerts = stage(
        checked.filter("side IS NOT NULL").selectExpr(
            *edit_columns, "false AS is_delete"
        )
    )
    deletes = feed.filter(is_valid_change() & F.expr("op = 'delete'"))
    deletes = deletes.selectExpr(*edit_columns, "true AS is_delete")
    deletes = lookup_join(
        deletes, alerts.select("triple").distinct(), ["triple"], "left_semi"
    )
    with_next_delete = with_preceding_aggregate(
        alerts.unionByName(deletes.distinct()),
        "removal",
        "min",
        "IF(is_delete, struct(changed_at, change_id, editor_id), NULL)",
        ["triple"],
        [F.desc("changed_at"), F.desc("change_id")],
    )
    return with_next_delete.filter("NOT is_delete").selectExpr(
        "change_id",
        "changed_at",
        "removal.change_id AS removal_id",
        "(unix_micros(removal.changed_at) - unix_micros(changed_at)) div 1000000 AS seconds_alive",
        "removal.editor_id = editor_id AS same_editor",
    )
