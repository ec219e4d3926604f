"""Test each plan against its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from feedmill.plans.catalog import all_plans, plan_sql, plans_with_sql, run_plan
from tests.comparison import assert_matches_sql
from tests.helpers import LARGE_INPUT_SETTINGS


@pytest.fixture(scope="module")
def runs(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected plans by (name, folder). Uses threads as planning is serial."""

    def run_in_new_session(
        name: str, data_dir: str, settings: dict[str, str]
    ) -> DataFrame:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return run_plan(session, name, data_dir).checkpoint()

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if request.fixturename in test.fixturenames:
            name, folder = test.callspec.params["name"], test.callspec.params["folder"]
            settings = LARGE_INPUT_SETTINGS if folder == "awkward_dir" else {}
            data_dir = request.getfixturevalue(folder)
            futures[name, folder] = pool.submit(
                run_in_new_session, name, data_dir, settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", plans_with_sql())
def test_plan_matches_reference_sql(request, runs, name, folder):
    result_df = runs[name, folder].result()
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        result_df, plan_sql(name), data_dir, may_be_empty=folder != "awkward_dir"
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(set(all_plans()) - set(plans_with_sql())))
def test_plan_without_sql_returns_no_rows_for_empty_input(runs, name, folder):
    assert runs[name, folder].result().collect() == []


def test_unknown_plan_raises_value_error(spark):
    with pytest.raises(ValueError, match="no plan 'nothing'"):
        run_plan(spark, "nothing", "anywhere")
