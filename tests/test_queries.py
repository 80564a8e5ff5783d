"""Test every catalog query against its DuckDB reference SQL on realistic, edge-case and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from staylens.queries.catalog import discover_queries
from tests.comparing import assert_matches_sql, recording_plans

QUERIES = discover_queries()
SPARK_FIXTURE_BY_FOLDER = {
    "sample_folder": "spark",
    "odd_folder": "unusual_spark",
    "empty_folder": "spark",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(
    build: Callable, spark: SparkSession, folder: str, name: str, is_empty: bool
) -> None:
    query = QUERIES[name]
    result_df, plans = build(lambda: query.run(spark, folder))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
    row_count = (
        assert_matches_sql(result_df, query.sql, folder)
        if query.sql
        else len(result_df.collect())
    )
    assert (row_count == 0) == is_empty


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since each is a series of small jobs that would leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    with recording_plans() as build, ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                check,
                build,
                request.getfixturevalue(SPARK_FIXTURE_BY_FOLDER[case["tables"]]),
                request.getfixturevalue(case["tables"]),
                case["name"],
                case["tables"] == "empty_folder",
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SPARK_FIXTURE_BY_FOLDER)
def test_query(checks, tables, name):
    checks[tables, name].result()
