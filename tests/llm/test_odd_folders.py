"""End-to-end tests for the queries on edge-case input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peerfence.llm import queries
from tests.helpers import make_arrow_table
from tests.llm.corpora import (
    make_edge_case_records,
    generate_prose,
    assert_same_multiset,
)

# Names that collide with output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = """
    score held_out predicted label quality toxic statistics value size count spans kept n_words
    item item_id digest record original shard slot copies target drawn_for node block a.b c`d
""".split()
RECORDS_BY_CASE = {
    "odd rows": make_edge_case_records(),
    "no words": [(1, None), (2, ""), (3, " \n")],
    "no rows": [],
}
QUERIES = [
    queries.quality_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.license_matches,
    queries.source_mix,
    queries.shard_assignments,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.toxicity_scores,
]


def write_input_tables(data_dir, records):
    doc_rows = [(*record, [None, "web", ""][i % 3]) for i, record in enumerate(records)]
    docs = make_arrow_table("doc_id long, text string, source string", doc_rows)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["own"] * len(docs), pa.string()))
    label_rows = [
        (doc_id, [0, 1, None][i % 3], i % 2) for i, (doc_id, _) in enumerate(records)
    ]
    benchmark_rows = [
        (1, None),
        (None, "one"),
        (2, ""),
        (3, generate_prose("repeated", 20)),
    ][: len(records)]
    tables = {
        "documents": docs,
        "labels": make_arrow_table("doc_id long, quality int, toxic int", label_rows),
        "benchmark": make_arrow_table("item_id long, text string", benchmark_rows),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")


@pytest.mark.parametrize("case", RECORDS_BY_CASE)
@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_document_with_finite_values(
    spark, tmp_path, query, case
):
    records = RECORDS_BY_CASE[case]
    write_input_tables(tmp_path, records)
    actual = query(spark, str(tmp_path)).toArrow()
    expected = set(records) if query is queries.license_matches else records
    assert_same_multiset(
        zip(actual["doc_id"].to_pylist()), [record[:1] for record in expected]
    )
    assert len(set(actual.column_names)) == len(actual.columns)
    values = {str(value) for column in actual.columns for value in column.to_pylist()}
    assert not values & {"own", "nan", "inf", "-inf"}
