"""Tests for extracting numeric facts and subject profiles from triples."""

from peerfence.operators import facts, profiles
from peerfence.settings import EXAMPLE_TERMS, GraphTerms
from peerfence.sources.tables import SCHEMAS
from tests.helpers import (
    ONTOLOGY,
    RESOURCE,
    XSD,
    graph,
    hypernym,
    number,
    rows,
    make_subject_df,
    make_df,
    typed,
)

NUMBERS = {
    "42": 42,
    "-3.5": -3.5,
    "+7": 7,
    "007": 7,
    "1.0E3": 1e3,
    "5.": 5,
    ".5": 0.5,
    " 1\t\n": 1,
}
UNPARSABLE = ["abc1", "1,000", "1.2.3", ".", "12%", "1e999", "0x1p3"]
UNPARSABLE += ["\N{ARABIC-INDIC DIGIT ONE}", "\N{MINUS SIGN}5", "5\N{NO-BREAK SPACE}"]
NON_NUMERIC_LITERALS = [
    "12kg",
    "1d",
    "1f",
    "NaN",
    "INF",
    "Infinity",
    "-",
    "",
    "1e",
    "9" * 100_000 + "x",
]


def test_every_numeric_typed_literal_is_parsed_or_rejected(spark):
    triples_df = graph(
        spark,
        [number("s", "p", t) for t in [*NUMBERS, *UNPARSABLE, *NON_NUMERIC_LITERALS]],
    )
    assert dict(rows(facts.numeric_facts(triples_df), "lexical", "value")) == NUMBERS
    assert dict(rows(facts.rejected_numbers(triples_df), "object", "reason")) == {
        **dict.fromkeys(UNPARSABLE, "unparsable"),
        **dict.fromkeys(NON_NUMERIC_LITERALS, "not_numeric"),
    }
    assert facts.subject_properties(triples_df).count() == len(NUMBERS) + len(
        UNPARSABLE
    )


def test_facts_are_deduplicated_by_lexical_form_ignoring_datatype(spark):
    triples = [
        number("s", "p", "1"),
        number("s", "p", "1", "integer"),
        number("s", "p", "1.0"),
    ]
    triples += [number("s", "p", "2", "float"), number("s", "oldwikiPageIDs", "3")]
    assert rows(facts.numeric_facts(graph(spark, triples)), "lexical") == [
        ("1",),
        ("1.0",),
    ]


def test_subjects_use_local_names_unless_full_iris_is_enabled(spark):
    names = {
        "http://a/b/AC/DC": "DC",
        "http://a/x#y": "x#y",
        "http://a/": "",
        "urn:x": "urn:x",
    }
    triples_df = graph(spark, [(iri, *number("", "p", 1)[1:]) for iri in names])
    assert {row.subject for row in facts.numeric_facts(triples_df).collect()} == set(
        names.values()
    )
    full_iri_df = facts.numeric_facts(triples_df, GraphTerms(full_iris=True))
    assert {row.subject for row in full_iri_df.collect()} == set(names)


def test_supports_custom_graph_terms(spark):
    terms = GraphTerms(
        (XSD + "float",), (), "http://e/a", ("http://e/class",), "http://e/kind"
    )
    triples_df = graph(
        spark,
        [
            number("s", "wikiPageID", "1", "float"),
            number("s", "height", "2"),
            typed("s", "Ignored"),
            (RESOURCE + "s", "http://e/a", "http://e/class/Town", "iri", None, None),
            (RESOURCE + "s", "http://e/kind", "http://e/Place", "iri", None, None),
        ],
    )
    assert rows(facts.numeric_facts(triples_df, terms)) == [
        ("s", "wikiPageID", "1", 1.0)
    ]
    assert rows(profiles.eligible_profiles(triples_df, terms)) == [
        ("s", ["Placehypernym", "Town"], 1)
    ]


def test_units_are_converted_and_overflows_dropped(spark):
    units = [
        (XSD + "km", "m", 1000.0),
        (XSD + "kilo", "m", 1000.0),
        (XSD + "crown", None, None),
    ]
    triples = [
        number("s", "p", "2", unit) for unit in ("km", "kilo", "crown", "unknown")
    ]
    converted_df = facts.base_unit_facts(
        graph(spark, [*triples, number("s", "p", "1e308", "km")]),
        make_df(spark, SCHEMAS["unit_datatypes"], units),
    )
    assert rows(converted_df) == [("s", "p", "2", XSD + "kilo", 2000.0)]


def test_only_subjects_with_tokens_and_a_valid_number_are_eligible(spark):
    def make_type_triple(iri):
        return RESOURCE + "a", EXAMPLE_TERMS.type_predicate, iri, "iri", None, None

    triples = [typed("a", "Town"), typed("a", "Town"), hypernym("other/a", "Town")]
    triples += [
        make_type_triple("http://e/Thing"),
        make_type_triple(f"http://mirror.example/{ONTOLOGY}Copy"),
    ]
    triples += [number("a", "p", 1), number("c", "p", 1)]
    triples += [typed("b", "Town"), number("b", "p", "1,0")]
    eligible_df = profiles.eligible_profiles(graph(spark, triples))
    assert rows(eligible_df) == [("a", ["Copy", "Town", "Townhypernym"], 1)]


def test_pruning_removes_only_exact_supertype_matches(spark):
    token_sets = {
        "a": {"Agent", "Person", "Cyclist", "Personhypernym", "agent"},
        "b": {"Agent"},
    }
    pruned_df = profiles.prune_supertypes(make_subject_df(spark, token_sets))
    assert rows(pruned_df) == [("a", ["Cyclist", "Personhypernym", "agent"], 2)]
