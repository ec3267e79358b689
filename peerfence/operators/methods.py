"""Three similarity methods for deciding whether two profiles are neighbours.

Each method encodes a profile as a set of `items`, compared by Jaccard similarity, and a few match
keys (`marks`). Two profiles share a match key if their keys are equal at some position. For `Exact`
the only match key is the set of hypernyms, and sharing it is sufficient. For the other two the
match keys are MinHash values, and a pair must share one as well as pass the similarity threshold.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.functions.minhash import DEFAULT_SEED, minhash_signature
from peerfence.functions.sets import hypernym_key
from peerfence.operators import features
from peerfence.operators.set_joins import (
    JaccardThreshold,
    DistanceBelow,
    SimilarityAbove,
)
from peerfence.staging import stage


class SimilarityMethod(JaccardThreshold):
    """Base class for rules that decide whether two profiles are neighbours.

    Attributes:
        mark_suffices: True if a shared match key alone makes two profiles neighbours; False if it
            is required in addition to the similarity threshold.
        keeps_loners: Whether a subject with no neighbours forms a singleton cohort.
    """

    mark_suffices: ClassVar[bool]
    keeps_loners: ClassVar[bool]

    @property
    @abstractmethod
    def n_marks(self) -> int:
        """The number of match keys per profile."""

    @abstractmethod
    def encode(self, profiles: DataFrame) -> DataFrame:
        """Replace the `tokens` of distinct profiles with the `items` to compare."""

    @abstractmethod
    def marks(self) -> Column:
        """Return the array of match keys for the `items` column. Null keys never match."""

    def shares_mark(self) -> Column:
        """Check whether `marks1` and `marks2` are equal at any position."""
        conditions = (f"marks1[{i}] = marks2[{i}]" for i in range(self.n_marks))
        return F.expr(f"coalesce({' OR '.join(conditions)}, false)")


@dataclass(frozen=True)
class Exact(SimilarityAbove, SimilarityMethod):
    """Neighbours have a Jaccard similarity above `threshold`, or the same non-empty hypernyms."""

    threshold: float = 0.6
    hypernym_shortcut: bool = True

    mark_suffices = True
    keeps_loners = True
    n_marks = 1

    def encode(self, profiles: DataFrame) -> DataFrame:
        return profiles.withColumnRenamed("tokens", "items")

    def marks(self) -> Column:
        return F.array(F.when(F.lit(self.hypernym_shortcut), hypernym_key("items")))


@dataclass(frozen=True)
class MinHash(DistanceBelow, SimilarityMethod):
    """Neighbours match on a MinHash value and have a Jaccard distance below `threshold`."""

    threshold: float = 0.45
    num_hash_tables: int = 3
    seed: int = DEFAULT_SEED

    mark_suffices = False
    keeps_loners = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.num_hash_tables < 1:
            raise ValueError(
                f"num_hash_tables must be positive, got {self.num_hash_tables}"
            )

    @property
    def n_marks(self) -> int:
        return self.num_hash_tables

    def marks(self) -> Column:
        return minhash_signature("items", self.num_hash_tables, self.seed)


@dataclass(frozen=True)
class Hashing(MinHash):
    """MinHash over tokens hashed into `num_features` buckets. Requires no fitting pass."""

    num_features: int = features.DEFAULT_NUM_FEATURES

    def encode(self, profiles: DataFrame) -> DataFrame:
        hashed = features.with_hashed_features(profiles, self.num_features)
        return hashed.selectExpr(*profiles.drop("tokens").columns, "slots AS items")


@dataclass(frozen=True)
class Vocabulary(MinHash):
    """MinHash over the collision-free indices of a vocabulary fitted on the same profiles."""

    vocab_size: int = features.DEFAULT_VOCAB_SIZE
    min_df: int = 1

    def encode(self, profiles: DataFrame) -> DataFrame:
        vocabulary = stage(
            features.fit_vocabulary(profiles, self.vocab_size, self.min_df)
        )
        encoded = features.encode_with_vocabulary(profiles, vocabulary)
        return encoded.selectExpr(*profiles.drop("tokens").columns, "indices AS items")


METHODS = {"exact": Exact, "hashing": Hashing, "vocabulary": Vocabulary}
EXACT = Exact()


def get_method(name: str, threshold: float | None = None) -> SimilarityMethod:
    """Return the 'exact', 'hashing' or 'vocabulary' method, optionally overriding its threshold."""
    if name not in METHODS:
        raise ValueError(f"unknown method {name!r}; choose from {', '.join(METHODS)}")
    return METHODS[name]() if threshold is None else METHODS[name](threshold)
