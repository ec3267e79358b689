"""Generate a small dataset of edge cases. All rows are synthetic, including the malformed ones."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from peerfence.sources.tables import SCHEMAS
from tests.helpers import (
    ONTOLOGY,
    RESOURCE,
    XSD,
    make_arrow_table,
    hypernym,
    number,
    same_as,
    typed,
)

_START_TIME = datetime(2024, 3, 4, tzinfo=timezone.utc)
_NON_ASCII_STRINGS = [
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{EVERGREEN TREE}",
]
_EDGE_CASE_NAMES = ["", "a,b", "A", "a", *_NON_ASCII_STRINGS, "x#y", "x/s1", "a b"]
_SUBJECTS = _EDGE_CASE_NAMES + [f"s{index}" for index in range(110)]
_TYPE_SETS = [
    ["Place", "Location", "Settlement", "Village"],
    ["Place", "Location", "Settlement", "Village", "Port"],
    ["Agent", "Person", "Athlete"],
    ["Place"],
]
_EXTRA_TYPES = [
    "Hill",
    "two words",
    "two",
    "words",
    "",
    "Mockhypernym",
    *_NON_ASCII_STRINGS[2:],
]
_EDGE_CASE_NUMBERS = ["-0", "0", "+7", "007", "5.", ".5", " 1.0E2 ", "\t50\n"]
_EDGE_CASE_NUMBERS += ["1e300", "-1e300", "1e-320"]
_INVALID_NUMBERS = [
    "",
    "12kg",
    "1d",
    "1,000",
    "12%",
    "NaN",
    "1e999",
    "-",
    ".",
    "5\N{NO-BREAK SPACE}",
]
_MALFORMED_LINES = [
    "<http://e/s> <http://e/p> <http://e/o>",
    '<http://e/s> <http://e/p> "\\uD800" .',
    '<http://e/s> <http://e/p> "\\q" .',
    "<http://e/a b> <http://e/p> <http://e/o> .",
]


def _generate_lexical_value(rng):
    draw = rng.random()
    if draw < 0.08:
        return rng.choice(_EDGE_CASE_NUMBERS)
    if draw < 0.12:
        return rng.choice(_INVALID_NUMBERS)
    value = round(rng.gauss(50, 8), rng.randrange(2))
    return str(value * rng.choice([-1, 10, 1000, 2, 3]) if draw < 0.24 else value)


def _generate_numeric_triple(rng, subject):
    prop = rng.choice(["height", "height", "area", "other/area", "", "wikiPageID"])
    datatype = rng.choice(["double", "double", "double", "integer", "float", "foot"])
    return number(subject, prop, _generate_lexical_value(rng), datatype)


def _generate_subject_triples(rng, subject):
    type_names = [name for name in rng.choice(_TYPE_SETS) if rng.random() < 0.95]
    type_names += [name for name in _EXTRA_TYPES if rng.random() < 0.03]
    triples = [typed(subject, name) for name in type_names]
    triples += [hypernym(subject, word) for word in "ABC" if rng.random() < 0.1]
    triples += [_generate_numeric_triple(rng, subject) for _ in range(rng.randrange(6))]
    width = rng.uniform(1, 99)
    depth = width * rng.choice([1000] + 20 * [2]) * rng.uniform(0.9, 1.1)
    return triples + [number(subject, "width", width), number(subject, "depth", depth)]


def _generate_triples(rng):
    triples = [
        triple for name in _SUBJECTS for triple in _generate_subject_triples(rng, name)
    ]
    triples += [number("s0", "height", _generate_lexical_value(rng)) for _ in range(60)]
    triples += [typed("s9", f"Many{index}") for index in range(14)]
    triples += [typed("s8", f"Many{index}") for index in range(13)]
    triples += [same_as(*rng.sample(_SUBJECTS, 2)) for _ in range(70)]
    triples += [same_as("self", "self"), number("untyped", "height", 9999)]
    triples += [
        ("_:b1", ONTOLOGY + "linksTo", "_:b2", "blank", None, None),
        ("_:b1", ONTOLOGY + "label", 'a "b" \\u0041 \t\r\n ', "literal", None, "en-GB"),
        ("_:b1", ONTOLOGY + "label", "", "literal", None, None),
    ]
    return triples + rng.sample(triples, 40)


def _format_ntriples_line(triple):
    def escape(text):
        return "".join(
            c if c.isascii() and c.isalnum() else f"\\U{ord(c):08X}" for c in text
        )

    def format_node(term):
        return term if term.startswith("_:") else f"<{escape(term)}>"

    subject, predicate, value, kind, datatype, lang = triple
    suffix = f"@{lang}" if lang else f"^^{format_node(datatype)}" if datatype else ""
    object_term = (
        f'"{escape(value)}"{suffix}' if kind == "literal" else format_node(value)
    )
    return f"{format_node(subject)}\t{format_node(predicate)} {object_term} . # note\r"


def _generate_dump_lines(rng, triples):
    next_snapshot = [triple for triple in triples if rng.random() < 0.95]
    for name in ("new1", "new2", "new3", "s5"):
        next_snapshot += _generate_subject_triples(rng, name)
    lines = [
        *map(_format_ntriples_line, next_snapshot),
        *_MALFORMED_LINES,
        "",
        "\r",
        " # comment",
    ]
    rng.shuffle(lines)
    file_names = ["a.nt", "A.nt", ""]
    return [(index, rng.choice(file_names), text) for index, text in enumerate(lines)]


def _generate_changes(rng, triples):
    changed_triples = rng.sample(triples, 50)
    changed_triples += [
        _generate_numeric_triple(rng, rng.choice(_SUBJECTS[:25])) for _ in range(110)
    ]
    changed_triples += [typed(rng.choice(_SUBJECTS), name) for name in _EXTRA_TYPES]
    changes = []
    for change_id in rng.sample(range(-20, 1000), 500):
        changed_at = _START_TIME + timedelta(minutes=30 * rng.randrange(50))
        published_at = changed_at + timedelta(days=rng.choice([0, 0, 0, 1, 5]))
        change = [change_id, changed_at, published_at, rng.choice([None, 1, 1, 2])]
        change += [rng.choice(["add", "add", "add", "delete", "delete", "ADD"])]
        change += rng.choice(changed_triples)
        if rng.random() < 0.05:
            change[rng.choice([1, 4, 5, 6, 7, 8])] = None
        changes.append(change)
    return changes + rng.sample(changes, 50)


def _generate_reviews(rng, triples):
    literals = [triple[:3] for triple in triples if triple[3] == "literal"]
    verdicts = ["right", "right", "wrong", "unsure", "Wrong", None]
    review_times = [_START_TIME, _START_TIME + timedelta(days=1)]
    return [
        (index, *rng.choice(literals), rng.choice(verdicts), review_times[index % 2])
        for index in range(500)
    ]


def _generate_table_records(rng):
    triples = _generate_triples(rng)
    iris = [None, RESOURCE + "unknown", *(RESOURCE + name for name in _SUBJECTS[:20])]
    hierarchy = [
        "Port Village",
        "Village Settlement",
        "Settlement Place",
        "Place Location",
    ]
    hierarchy += [
        "Location Place",
        "Hill Hill",
        "Hill Place",
        "Hill Feature",
        "Hill Place",
    ]
    values = [None, float("nan"), float("inf"), -0.0, 900.0, *map(float, range(20))]
    return {
        "triples": triples,
        "dump_lines": _generate_dump_lines(rng, triples),
        "triple_changes": _generate_changes(rng, triples),
        "fact_reviews": _generate_reviews(rng, triples),
        "candidate_pairs": [(index, *rng.choices(iris, k=2)) for index in range(100)],
        "class_links": [
            [ONTOLOGY + name for name in link.split()] for link in hierarchy
        ]
        + [(ONTOLOGY + "Place", "http://other.example/Thing")],
        "unit_datatypes": [
            (XSD + "double", None, 1.0),
            (XSD + "float", None, 1.0),
            (XSD + "foot", "metre", 0.3048),
            (XSD + "integer", None, None),
        ],
        "events": [
            (index // 2, rng.choice([None, 1]), rng.choice([None, "a", "A"]), value)
            for index, value in enumerate(rng.choices(values, k=150))
        ],
    }


def write_edge_case_tables(data_dir, seed=5):
    for name, records in _generate_table_records(random.Random(seed)).items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), f"{data_dir}/{name}.parquet"
        )
