"""Run every catalog query against sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodmill.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    rows_by_table = generate_edge_case_rows() if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark.newSession(), folder)
        return result_df.dtypes, result_df.collect()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql_if_defined(results, folder, name):
    dtypes, rows = results[name].result()
    if reference_sql := get_reference_sql(name):
        assert_matches_sql(dtypes, rows, folder, reference_sql)
