"""Compare each query's result with its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries import all_queries, load_expected_sql
from tests.support import (
    MANY_PARTITIONS_CONF,
    assert_matches_sql,
    data_dir,
    get_executed_plan,
)

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if load_expected_sql(name) is not None
}


def compare(spark, folder: str, name: str) -> None:
    result = QUERIES[name](spark, folder)
    assert not any(
        node in get_executed_plan(result)
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
    assert assert_matches_sql(result, name, folder) > 0


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since each uses only one core on small tables."""
    many_partitions_session = spark.newSession()
    for key, value in MANY_PARTITIONS_CONF.items():
        many_partitions_session.conf.set(key, value)
    inputs = {
        "typical": (spark, data_dir("sf0.001")),
        "awkward": (many_partitions_session, awkward_dir),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, *inputs[case["tables"]], case["name"]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
