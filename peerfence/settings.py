"""Configuration for graph vocabulary IRIs and IQR fence thresholds."""

from dataclasses import dataclass

# Classes too generic to be a useful signal of similarity between subjects.
SUPERTYPES = (
    "Activity",
    "Organisation",
    "Agent",
    "SportsLeague",
    "Person",
    "Athlete",
    "Event",
    "Place",
    "PopulatedPlace",
    "Region",
    "Species",
    "Eukaryote",
    "Location",
)


@dataclass(frozen=True)
class GraphTerms:
    """The IRIs a graph uses for numeric literals, types, hypernyms and identity links.

    Attributes:
        numeric_datatypes: Datatypes of the literals to extract as facts.
        excluded_predicates: Substrings of predicates to skip, as they hold IDs, not measurements.
        type_predicate: Predicate linking a subject to its class.
        type_namespaces: A class is included in profiles only if its IRI contains one of these.
        hypernym_predicate: Predicate linking a subject to its hypernym (broader term).
        same_as_predicate: Predicate linking two IRIs that identify the same entity.
        full_iris: Whether to identify terms by full IRI instead of local name.
    """

    numeric_datatypes: tuple[str, ...] = (
        "http://std.example/xsd#double",
        "http://std.example/xsd#integer",
        "http://std.example/xsd#nonNegativeInteger",
        "http://kg.example/datatype/squareKilometre",
    )
    excluded_predicates: tuple[str, ...] = ("wikiPageID", "wikiPageRevisionID")
    type_predicate: str = "http://std.example/rdf#type"
    type_namespaces: tuple[str, ...] = ("http://kg.example/ontology",)
    hypernym_predicate: str = "http://lex.example/hypernym"
    same_as_predicate: str = "http://std.example/owl#sameAs"
    full_iris: bool = False

    def __post_init__(self) -> None:
        for name in ("numeric_datatypes", "excluded_predicates", "type_namespaces"):
            if isinstance(getattr(self, name), str):
                raise TypeError(
                    f"{name} must be a sequence of texts, not a single text"
                )


EXAMPLE_TERMS = GraphTerms()

# The IRIs used by the public DBpedia dumps.
DBPEDIA_TERMS = GraphTerms(
    numeric_datatypes=(
        "http://www.w3.org/2001/XMLSchema#double",
        "http://www.w3.org/2001/XMLSchema#integer",
        "http://www.w3.org/2001/XMLSchema#nonNegativeInteger",
        "http://dbpedia.org/datatype/squareKilometre",
    ),
    type_predicate="http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
    type_namespaces=("http://dbpedia.org/ontology",),
    hypernym_predicate="http://purl.org/linguistics/gold/hypernym",
    same_as_predicate="http://www.w3.org/2002/07/owl#sameAs",
)


@dataclass(frozen=True)
class FenceRule:
    """Group size threshold and IQR multiplier for outlier detection.

    Attributes:
        size_limit: Only groups with more values than this are tested.
        k: IQR multiplier. The fences are Q1 - k * IQR and Q3 + k * IQR.
    """

    size_limit: int = 10
    k: float = 1.5

    def __post_init__(self) -> None:
        if self.size_limit < 0:
            raise ValueError(f"size_limit must not be negative, got {self.size_limit}")
        if not self.k >= 0:
            raise ValueError(f"k must not be negative, got {self.k}")


DEFAULT_FENCES = FenceRule()
