"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dealmill.queries import all_queries, sql
from dealmill.session import settings
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_reference_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir) -> dict[str, str]:
    return {"sample": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, tables: str):
        session = spark.newSession()
        with settings(session, LARGE_SCALE_CONF if tables == "odd" else {}):
            return QUERIES[name](session, folders[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(sql.load_sql_definitions())))
def test_query_matches_reference_sql(request, results, folders, name, tables):
    expected = run_reference_sql(folders[tables], name)
    assert expected.num_rows > 0
    assert_same_rows(results[request.node.name].result(), expected)
