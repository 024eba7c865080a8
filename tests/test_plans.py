"""Check that plans with reference SQL match DuckDB and that every plan handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from tradestream.plans import all_plans, duckdb_sql
from tradestream.session import temporary_settings

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if duckdb_sql(plan)]
# These plans return one row per parameter combination, regardless of the input.
FIXED_ROW_COUNTS = {"lateness_audit": 12, "anomaly_threshold_backtest": 12}
# Force large-scale query plans on tiny tables by disabling auto-broadcast and splitting partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def run_plans_concurrently(request, spark, data_dir, conf):
    """Run the selected tests' plans concurrently, since one small job leaves most cores idle."""

    def run_plan(name):
        session = spark.newSession()
        with temporary_settings(session, conf):
            return PLANS[name](session, data_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    plan_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_plan, name) for name in plan_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_plans_concurrently(request, spark, sample_dir, {})


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return run_plans_concurrently(request, spark, awkward_dir, LARGE_SCALE_CONF)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_plans_concurrently(request, spark, empty_dir, {})


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_duckdb_on_sample_data(on_sample, sample_dir, name):
    assert_tables_equal(
        on_sample[name].result(), run_sql(duckdb_sql(PLANS[name]), sample_dir)
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_duckdb_on_edge_case_data(on_awkward, awkward_dir, name):
    assert_tables_equal(
        on_awkward[name].result(), run_sql(duckdb_sql(PLANS[name]), awkward_dir)
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(on_empty, name):
    assert on_empty[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
