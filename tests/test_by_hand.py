"""Check the reports on one small graph against hand-computed results.

| Cohort | Property  | Values                                  | Quartiles | Fences    |
| ------ | --------- | --------------------------------------- | --------- | --------- |
| Town_1 | elevation | -15, -2, 9 to 18, 30, 43, 1400          | 10, 18    | -2, 30    |
| Town_1 | area      | 5 thirteen times, 501                   | 5, 5      | 5, 5      |
| Town_1 | depth     | 1 nine times, 999                       | 1 below minimum size  |
| Peak_1 | area      | 5 eight times, 6, 6, 7                  | 5, 6      | 3.5, 7.5  |
| Solo   | flow      | 1 to 10, 19                             | 3, 9      | -6, 18    |

The subject `Loose` has numeric facts but no type.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from math import log

import pyarrow.parquet as pq
import pytest

from peerfence.plans.audits import hash_slot_collisions
from peerfence.plans.curation import review_sample
from peerfence.queries.catalogue import discover_analyses
from peerfence.sources.tables import SCHEMAS
from tests.helpers import (
    ONTOLOGY,
    RESOURCE,
    XSD,
    arrow_to_rows,
    make_arrow_table,
    assert_same_rows,
    hypernym,
    number,
    make_profile_df,
    rows,
    make_df,
    towns,
    typed,
)

GRAPH = [
    *towns([-15, -2, *range(9, 19), 30, 43, 1400]),
    *(number(f"Town_{n}", "area", 5) for n in range(1, 13)),
    number("Town_1", "area", 501),
    number("Town_2", "area", "5.0"),
    *(number(f"Town_{n}", "depth", 999 if n == 10 else 1) for n in range(1, 11)),
    *(
        typed(f"Peak_{n}", type_name)
        for n in range(1, 12)
        for type_name in ("Peak", "Place")
    ),
    hypernym("Peak_11", "Summit"),
    *(
        number(f"Peak_{n}", "area", v)
        for n, v in enumerate([5] * 8 + [6, 6, 7], start=1)
    ),
    typed("Solo", "Lake"),
    *(number("Solo", "flow", value) for value in [*range(1, 11), 19]),
    *(number("Loose", "elevation", value) for value in (50, 60, 70, 80)),
    number("Loose", "area", 800),
    number("other/Town_15", "elevation", 1400, "integer"),
    number("Town_15", "elevation", 1400, "string"),
    (
        f"{RESOURCE}Town_2",
        f"{ONTOLOGY}elevation",
        'very\n"high"',
        "literal",
        None,
        None,
    ),
    number("Town_2", "wikiPageID", 77),
    number("Town_13", "area", "12kg"),
]

REMOVED_TRIPLES = {
    number("Town_15", "elevation", 1400),
    number("other/Town_15", "elevation", 1400, "integer"),
    number("Town_3", "elevation", 9),
    number("Peak_11", "area", 7),
    typed("Town_14", "Town"),
    *(typed(f"Peak_{n}", "Peak") for n in range(1, 6)),
}
NEXT_RELEASE = [
    number("Alt", "elevation", -99),
    number("other/Alt", "elevation", -99, "integer"),
    number("Alt", "elevation", -99, "string"),
    typed("Alt", "Town"),
    number("Town_3", "elevation", "9.0"),
    number("Solo", "flow", 15),
    number("Solo", "flow", 18),
    number("Loose", "area", 0),
    *(triple for triple in GRAPH if triple not in REMOVED_TRIPLES),
]


def at(seconds):
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(seconds=seconds)


def edit(change_id, seconds, editor, op, town, value):
    return change_id, at(seconds), at(0), editor, op, *number(town, "elevation", value)


CHANGES = [
    edit(1, 0, None, "delete", "Town_5", 11),
    edit(2, 0, None, "add", "Town_5", 900),
    edit(3, 0, None, "delete", "Town_5", -500),
    edit(4, 0, 7, "delete", "Town_6", 800),
    edit(5, 0, 7, "add", "Town_6", 800),
    edit(6, 1, None, "add", "Town_6", 800),
    edit(7, 90.9, 8, "delete", "Town_6", 800),
    edit(8, 0, 7, "delete", "Town_5", 12),
    edit(9, 0, 7, "add", "Town_7", 30),
]
VERDICTS = [
    ("Town_15", "elevation", 1400, "right", 1),
    ("Town_15", "elevation", 1400, "wrong", 1),
    ("Town_15", "elevation", 1400, "right", 0),
    ("Town_15", "elevation", 1400, "unsure", 2),
    ("Town_14", "elevation", 43, "right", 0),
    ("Town_13", "elevation", 30, "wrong", 0),
    ("Town_13", "elevation", 31, "wrong", 0),
    ("Town_10", "depth", 999, "wrong", 0),
    ("Town_2", "area", 5, "right", 0),
    ("Town_3", "area", 5, None, 0),
    ("Solo", "flow", 19, "wrong", 0),
]
CLASS_LINKS = ["Town Place", "Town Place", "Place Thing", "Thing Place", "Lake Lake"]


def line(triple):
    subject, predicate, term, kind, datatype, _ = triple
    quoted = '"' + term.replace('"', '\\"').replace("\n", "\\n") + '"'
    term = (
        f"<{term}>"
        if kind == "iri"
        else quoted + (f"^^<{datatype}>" if datatype else "")
    )
    return f"<{subject}> <{predicate}> {term} ."


def expected_source_line(subject, prop, lexical, datatype="double"):
    triple = number(subject, prop, lexical, datatype)
    fact = subject.split("/")[-1], prop, lexical
    return NEXT_RELEASE.index(triple), "dump.nt", *fact, *triple[:2], triple[4]


LOW_TOWN = ("Town_1", "elevation", "-15")
HIGH_TOWN = ("Town_14", "elevation", "43")
FAR_TOWN = ("Town_15", "elevation", "1400")
WIDE_TOWN = ("Town_1", "area", "501")
FLOW_OUTLIER = ("Solo", "flow", "19")
DROPPED_TRIPLES = {
    number(*fact) for fact in (LOW_TOWN, HIGH_TOWN, FAR_TOWN, WIDE_TOWN, FLOW_OUTLIER)
}
DROPPED_TRIPLES.add(number("other/Town_15", "elevation", 1400, "integer"))

EXPECTED = {
    "top_outliers": [
        ("elevation", 1, "Town_15", "1400", "Town_1", 1370 / 8),
        ("elevation", 2, "Town_1", "-15", "Town_1", 13 / 8),
        ("elevation", 3, "Town_14", "43", "Town_1", 13 / 8),
        ("flow", 1, "Solo", "19", "Solo", 1 / 6),
    ],
    "suspect_subjects": [("Town_1", "Town_1", 2, 2, "area elevation")],
    "conflicting_values": [
        ("Town_1", "area", 2, 5.0, 501.0, 1, 5.0),
        ("Solo", "flow", 11, 1.0, 19.0, 10, None),
        ("Loose", "elevation", 4, 50.0, 80.0, None, None),
    ],
    "repair_suggestions": [
        (*LOW_TOWN, -15.0, "negate", 15.0),
        (*HIGH_TOWN, 43.0, "div_10", 4.3),
        (*FAR_TOWN, 1400.0, "div_100", 14.0),
        (*WIDE_TOWN, 501.0, None, None),
        (*FLOW_OUTLIER, 19.0, "div_10", 1.9),
    ],
    "missing_values": [
        (f"Town_{n}", "area", "Town_1", 15, 12, reason, 5.0)
        for n, reason in [(13, "unusable"), (14, "absent"), (15, "absent")]
    ],
    "review_sample": [
        (*LOW_TOWN, "low", 1, 1.0),
        *((*fact, "high", 2, 1.0) for fact in (HIGH_TOWN, FAR_TOWN)),
        *((*fact, "high", 1, 1.0) for fact in (WIDE_TOWN, FLOW_OUTLIER)),
    ],
    "outlier_source_lines": [
        expected_source_line("Alt", "elevation", "-99"),
        expected_source_line("other/Alt", "elevation", "-99", "integer"),
        expected_source_line(*LOW_TOWN),
        expected_source_line(*WIDE_TOWN),
    ],
    "cleaned_graph_export": [
        (line(triple),) for triple in GRAPH if triple not in DROPPED_TRIPLES
    ],
    "outlier_lifetimes": [
        (2, 0, None, None, None),
        (5, 0, 7, 90, False),
        (6, 10**6, 7, 89, None),
    ],
    "edit_rollback": [
        ("delete", *number("Town_5", "elevation", 900), 2),
        ("add", *number("Town_5", "elevation", 11), 2),
    ],
    "release_fact_diff": [
        ("Alt", "elevation", "added", 0, 1, 0),
        ("Town_15", "elevation", "removed", 1, 0, 0),
        ("Peak_11", "area", "removed", 1, 0, 0),
        ("Solo", "flow", "changed", 11, 13, 11),
        ("Loose", "area", "changed", 1, 2, 1),
    ],
    "release_outlier_diff": [
        (*LOW_TOWN, "outlier", "outlier"),
        (*WIDE_TOWN, "outlier", "outlier"),
        (*HIGH_TOWN, "outlier", "untested"),
        (*FAR_TOWN, "outlier", "absent"),
        (*FLOW_OUTLIER, "outlier", "inside"),
        ("Alt", "elevation", "-99", "absent", "outlier"),
    ],
    "release_cohort_moves": [
        ("Town_1", "Alt", 13, 15, 14, True),
        ("Peak_1", "Peak_1", 5, 11, 5, True),
        ("Peak_1", "Peak_10", 5, 11, 5, False),
        ("Solo", "Solo", 1, 1, 1, True),
    ],
    "release_fence_check": [
        ("Alt", "elevation", "-99", -99.0, "Town_1", "low"),
        ("Town_3", "elevation", "9.0", 9.0, "Town_1", "inside"),
        ("Solo", "flow", "15", 15.0, "Solo", "inside"),
        ("Solo", "flow", "18", 18.0, "Solo", "inside"),
        ("Loose", "area", "0", 0.0, None, "untested"),
    ],
    "review_accuracy": [
        ("elevation", 3, 2, 2, 1, 0.5, 0.5),
        ("depth", 1, 1, 0, 0, None, 0.0),
        ("area", 1, 0, 0, 0, None, None),
        ("flow", 1, 1, 1, 1, 1.0, 1.0),
    ],
    "learned_fence_multipliers": [
        ("elevation", 10, 3, 4 / 5, 2 / 4),
        ("flow", 15, 1, 1.0, 1.0),
    ],
    "cohort_summary": [
        ("Town_1", 15, 1, "Town", "area depth elevation", 39, 29, 4),
        ("Peak_1", 11, 2, "Peak Place", "area", 11, 11, 0),
        ("Solo", 1, 1, "Lake", "flow", 11, 11, 1),
    ],
    "cohort_versus_global": [
        (*LOW_TOWN, -15.0, "cohort_only", -47.5, 108.5),
        (*HIGH_TOWN, 43.0, "cohort_only", -47.5, 108.5),
        (*FAR_TOWN, 1400.0, "both", -47.5, 108.5),
        (*WIDE_TOWN, 501.0, "both", 5.0, 5.0),
        (*FLOW_OUTLIER, 19.0, "both", -6.0, 18.0),
        ("Peak_9", "area", "6", 6.0, "cleared_by_cohort", 5.0, 5.0),
        ("Peak_10", "area", "6", 6.0, "cleared_by_cohort", 5.0, 5.0),
        ("Peak_11", "area", "7", 7.0, "cleared_by_cohort", 5.0, 5.0),
        ("Loose", "area", "800", 800.0, "global_untested", 5.0, 5.0),
    ],
    "filter_funnel": [
        (1, "input", 110, 0),
        (2, "kind", 71, 39),
        (3, "datatype", 69, 2),
        (4, "predicate", 68, 1),
        (5, "number", 67, 1),
        (6, "distinct", 66, 1),
        (7, "profiled", 61, 5),
        (8, "tested", 51, 10),
        (9, "outlier", 5, 46),
    ],
    "property_quality_report": [
        ("elevation", 19, 4, 0, 15, 1, 2, 3 / 15),
        ("area", 26, 1, 0, 25, 0, 1, 1 / 25),
        ("depth", 10, 0, 10, 0, 0, 0, None),
        ("flow", 11, 0, 0, 11, 0, 1, 1 / 11),
    ],
    "fence_parameter_sweep": [
        *((5, k, 5, 61, 1, n_high) for k, n_high in [(15, 5), (20, 4), (30, 4)]),
        *((10, k, 4, 51, 1, n_high) for k, n_high in [(15, 4), (20, 3), (30, 3)]),
        *((limit, k, 0, 0, 0, 0) for limit in (30, 100) for k in (15, 20, 30)),
    ],
    "method_agreement": [
        *(
            (*fact, True, True, True, 3)
            for fact in (LOW_TOWN, HIGH_TOWN, FAR_TOWN, WIDE_TOWN)
        ),
        (*FLOW_OUTLIER, True, False, False, 1),
    ],
    "datatype_usage": [
        (f"{ONTOLOGY}elevation", f"{XSD}double", 19, 19, 19 / 22, True),
        (f"{ONTOLOGY}elevation", f"{XSD}integer", 1, 1, 1 / 22, True),
        (f"{ONTOLOGY}elevation", f"{XSD}string", 1, 1, 1 / 22, False),
        (f"{ONTOLOGY}elevation", "(none)", 1, 0, 1 / 22, False),
        (f"{ONTOLOGY}area", f"{XSD}double", 27, 26, 1.0, True),
        (f"{ONTOLOGY}depth", f"{XSD}double", 10, 10, 1.0, True),
        (f"{ONTOLOGY}flow", f"{XSD}double", 11, 11, 1.0, True),
        (f"{ONTOLOGY}wikiPageID", f"{XSD}double", 1, 1, 1.0, False),
    ],
    "local_name_collisions": [("subject", "Town_15", 2, f"{RESOURCE}Town_15", 4)],
    "hash_slot_collisions": [],
    "supertype_candidates": [],
    "inferred_types": [
        *(
            (f"Town_{n}", *ancestor)
            for n in range(1, 16)
            for ancestor in [("Place", 1), ("Thing", 2)]
        ),
        *((f"Peak_{n}", "Thing", 1) for n in range(1, 12)),
    ],
}


def write_tables(folder, **tables):
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        triples=GRAPH,
        dump_lines=[
            (n, "dump.nt", line(triple)) for n, triple in enumerate(NEXT_RELEASE)
        ],
        triple_changes=CHANGES + CHANGES[:2],
        fact_reviews=[
            (n, *number(*fact)[:3], verdict, at(seconds))
            for n, (*fact, verdict, seconds) in enumerate(VERDICTS)
        ],
        class_links=[
            *([ONTOLOGY + name for name in link.split()] for link in CLASS_LINKS),
            (f"{ONTOLOGY}Lake", "http://elsewhere.example/Water"),
        ],
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run all queries in a thread pool, since a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    yield {
        n: pool.submit(lambda n=n: discover_analyses()[n](spark, folder).toArrow())
        for n in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(name, results):
    assert_same_rows(arrow_to_rows(results[name].result()), EXPECTED[name])


def test_minhash_recall_reports_one_band_for_single_similar_pair(spark, folder):
    recall_df = discover_analyses()["minhash_recall"](spark, folder)
    assert_same_rows(
        rows(recall_df, "band", "n_true", "expected_recall"), [(6, 1, 26 / 27)]
    )


def test_supertype_must_cover_ninety_percent_of_strictly_rarer_type(spark, tmp_path):
    ids_by_type = {
        "Wide": range(1, 20),
        "Just": range(10),
        "Short": range(9),
        "Twin": range(1, 20),
    }
    triples = [
        typed(f"s{n}", type_name) for type_name, ids in ids_by_type.items() for n in ids
    ]
    result_df = discover_analyses()["supertype_candidates"](
        spark, write_tables(tmp_path, triples=triples)
    )
    frequent_type_rows = [(token, 19, 0.95, 1, False) for token in ("Twin", "Wide")]
    assert rows(result_df) == [("Just", 10, 0.5, 1, False), *frequent_type_rows]


def test_single_outlier_shifts_linear_fit_proportionally(spark, tmp_path):
    triples = towns([*(2**n for n in range(1, 14)), -4, 8])
    triples += [
        number(f"Town_{n}", "mass", 2 ** (20 if n == 7 else n)) for n in range(1, 16)
    ]
    triples.append(number("Town_15", "mass", 1))
    result_df = discover_analyses()["learned_relation_outliers"](
        spark, write_tables(tmp_path, triples=triples)
    )
    expected = ("Town_7", "elevation", "mass", "Town_1", 13, 2.0**8, 12 * log(2))
    assert_same_rows(rows(result_df), [expected])


def test_large_stratum_is_downsampled_to_ten_rows_and_reweighted(spark):
    records = [(f"s{n}", "p", "1", "high") for n in range(25)]
    outliers_df = make_df(
        spark, "subject string, property string, lexical string, side string", records
    )
    assert rows(review_sample(outliers_df), "n_stratum", "weight") == [(25, 2.5)] * 10


def test_hash_slot_collisions_lists_tokens_with_subject_counts(spark):
    profiles_df = make_profile_df(
        spark, {"a": {"Peak", "Place"}, "b": {"Place"}, "c": {"Place"}}
    )
    assert rows(hash_slot_collisions(profiles_df, 1)) == [
        ("Peak", 0, 2, 1),
        ("Place", 0, 2, 3),
    ]
