"""Check every query that has a SQL definition against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from peerfence.queries import sql
from peerfence.queries.catalogue import discover_analyses
from tests.helpers import assert_same_table, run_sql


@pytest.fixture(scope="module")
def folders(sample_folder, awkward_folder):
    return {"sample": sample_folder, "awkward": awkward_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries in a thread pool, since a single query leaves most cores idle."""

    def run_query(name, data):
        return discover_analyses()[name](spark, folders[data]).toArrow()

    tests = request.session.items
    selected = [test.callspec.params for test in tests if test.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_sql_definition(name, data, folders, results):
    assert_same_table(
        results[name, data].result(), run_sql(folders[data], sql.load_query_sql(name))
    )
