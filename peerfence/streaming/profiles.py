"""Update subject profiles from a stream of type and hypernym inserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.functions.sets import format_token_set
from peerfence.operators.changes import subject_names
from peerfence.operators.joins import union_all
from peerfence.operators.profiles import is_token_triple, extract_subject_tokens
from peerfence.plans.upkeep import IncrementalGraph
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.batched import KeyedTable
from peerfence.streaming.runner import StreamingJob


class IncrementalProfiles(StreamingJob):
    """Maintains the initial and current profile of every subject whose tokens were edited.

    The source triples are stored because a token remains as long as any triple produces it.
    Each batch rebuilds only the profiles of the affected subjects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terms: GraphTerms = EXAMPLE_TERMS
    ):
        super().__init__(spark, folder)
        self._terms = terms
        self._graph = IncrementalGraph(
            spark, f"{folder}/graph", is_token_triple(terms), terms
        )
        self._profiles = KeyedTable(
            spark,
            f"{folder}/profiles",
            "subject string, old_tokens array<string>, new_tokens array<string>",
            ["subject"],
        )

    def initialise(self, triples_df: DataFrame) -> None:
        """Store the types and hypernyms of the base release that changes are applied to."""
        self._graph.initialise(triples_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = subject_names(self._graph.merge(batch_id, batch_df), self._terms)
        old_tokens_df = extract_subject_tokens(
            self._graph.release(affected_df), self._terms
        )
        new_tokens_df = extract_subject_tokens(
            self._graph.triples(affected_df), self._terms
        )
        tokens_df = union_all(
            [
                affected_df.selectExpr("subject", "NULL AS old", "NULL AS new"),
                old_tokens_df.selectExpr("subject", "token AS old", "NULL AS new"),
                new_tokens_df.selectExpr("subject", "NULL AS old", "token AS new"),
            ]
        )
        profiles_df = tokens_df.groupBy("subject").agg(
            F.expr("sort_array(collect_set(old)) AS old_tokens"),
            F.expr("sort_array(collect_set(new)) AS new_tokens"),
        )
        self._profiles.upsert(batch_id, profiles_df)

    def result(self) -> DataFrame:
        """Return `(subject, old_tokens, new_tokens, changed)`, with token sets as strings."""
        return self._profiles.read().select(
            "subject",
            format_token_set("old_tokens").alias("old_tokens"),
            format_token_set("new_tokens").alias("new_tokens"),
            F.expr("old_tokens != new_tokens AS changed"),
        )
