"""Test that every job with a SQL definition returns exactly the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stayspark.catalog import get_all_jobs
from stayspark.definitions import has_sql_definition
from stayspark.reports.calendar import date_dimension
from tests.comparison import assert_matches_definition, sample_data_dir

JOBS_WITH_DEFINITIONS = {
    name: job for name, job in get_all_jobs().items() if has_sql_definition(name)
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def comparisons(request, spark, odd_data) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, as small jobs spend most of their time waiting."""
    data_dir = odd_data if request.param == "odd" else sample_data_dir(request.param)

    def compare(name: str) -> None:
        assert_matches_definition(
            JOBS_WITH_DEFINITIONS[name](spark, data_dir), name, data_dir
        )

    selected = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    names = [
        params["name"]
        for params in selected
        if params.get("comparisons") == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_date_dimension_matches_sql_definition(spark, odd_data):
    assert_matches_definition(date_dimension(spark), "date_dimension", odd_data)
