"""Check every built-in query against its reference SQL or expectations on three datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pairloom.queries.catalogue import discover_queries, get_reference_sql
from tests import expectations
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql, collect_rows

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, tight, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(dataset: str, name: str):
        return QUERIES[name](
            tight if dataset == "awkward" else spark, folders[dataset]
        ).toArrow()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query(results, folders, tables, name):
    result = results[tables, name].result()
    sql = get_reference_sql(QUERIES[name])
    if sql:
        assert_matches_sql(result, sql, folders[tables])
    else:
        getattr(expectations, name)(collect_rows(result), folders[tables])
