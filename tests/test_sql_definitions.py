"""Test that every query with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundflow.plans.registry import (
    has_sql_definition,
    get_named_queries,
    load_sql_definition,
)
from tests.support import assert_matches_sql

SQL_DEFINED_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(spark, request, sample_dir, awkward_dir):
    """Futures for the selected comparisons, run concurrently because small jobs leave most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name, folder):
        assert_matches_sql(
            SQL_DEFINED_QUERIES[name](spark, str(data_dirs[folder])),
            data_dirs[folder],
            load_sql_definition(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()
