"""Test that every catalog query returns the expected row count on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aerostrata.catalog import get_all_queries

QUERIES = get_all_queries()

# Queries that return a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "summary_statistics": 9,
    "indicator_correlation_matrix": 36,
    "lagged_weather_correlations": 50,
    "overall_findings": 1,
}


@pytest.fixture(scope="module")
def folders(sample, awkward, empty) -> dict[str, str]:
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(dataset: str, name: str):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, tables, name):
    assert results[tables, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
