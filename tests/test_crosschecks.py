"""Check each plan's output schema and, where reference SQL exists, compare its rows with DuckDB's results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.crosscheck import load_crosscheck_sql
from kerbside.plans.registry import PLANS
from tests.compare import assert_matches_sql, connect

SQL_BY_PLAN = load_crosscheck_sql()
COLUMNS_BY_PLAN = dict(
    line.split(": ")
    for line in Path(__file__).with_name("plan_columns.txt").read_text().splitlines()
)

_get_connection = cache(connect)


def _columns(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def _assert_plan_matches_sql(spark: SparkSession, plan: str, data_dir: str) -> None:
    result_df = PLANS[plan](spark.newSession(), data_dir)
    assert _columns(result_df) == COLUMNS_BY_PLAN[plan]
    assert_matches_sql(result_df, _get_connection(data_dir).cursor(), SQL_BY_PLAN[plan])


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since Spark is mostly idle during jobs this small."""
    cases = [
        (item.callspec.params["plan"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (plan, data): pool.submit(
            _assert_plan_matches_sql, spark, plan, request.getfixturevalue(data)
        )
        for plan, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["city_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(comparisons, plan, data):
    comparisons[plan, data].result()


@pytest.mark.parametrize("plan", sorted(set(PLANS) - set(SQL_BY_PLAN)))
def test_plan_without_sql_matches_expected_schema(spark, empty_data, plan):
    assert _columns(PLANS[plan](spark, empty_data)) == COLUMNS_BY_PLAN[plan]


def test_reference_sql_and_expected_schemas_match_registered_plans():
    assert set(SQL_BY_PLAN) <= set(PLANS) == set(COLUMNS_BY_PLAN)
