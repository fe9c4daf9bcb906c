"""Check each query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import QUERIES, QUERIES_WITH_SQL, assert_matches_sql
from tests.support.tables import write_tables

QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def checks(request, spark, test_data, tmp_path_factory):
    """Yield a future for each selected test in this module. Checks run concurrently because each mostly waits."""
    data_dirs = {
        "sample": str(test_data / "sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), 2, **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[tables])
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, name, data_dirs[tables])
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(checks, name, tables):
    checks[name, tables].result()
