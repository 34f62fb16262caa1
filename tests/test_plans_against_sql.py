"""Test that every plan with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from faretide.plans import revenue, riders, supply, surge
from faretide.plans.catalog import PLANS, expected_sql
from tests import awkward_data
from tests.support import assert_matches_sql, physical_plan, recorded_writes

EXPECTED_SQL = expected_sql()
# The analyses depend on thresholds and consecutive runs, so they are also tested on realistic data.
ANALYSES = [
    name
    for name in EXPECTED_SQL
    if any(hasattr(module, name) for module in (surge, revenue, riders, supply))
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_plan_is_scalable_and_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    with recorded_writes() as written_dfs:
        result_df = PLANS[name](spark, awkward_dir)
    physical_plans = "".join(map(physical_plan, [*written_dfs, result_df]))
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plans
    ] == []
    assert_matches_sql(result_df, EXPECTED_SQL[name], awkward_dir)


# Without a materialized fact table, a plan runs only the cleaning stages its columns need. These plans cover each stage.
@pytest.mark.parametrize(
    "name", ["surge_by_city", "rider_wait_time", "cancel_reasons", "driver_zone_moves"]
)
def test_plan_matches_sql_when_reading_from_staging(spark, tmp_path, name):
    awkward_data.write_tables(tmp_path)
    assert_matches_sql(
        PLANS[name](spark, str(tmp_path)), EXPECTED_SQL[name], str(tmp_path)
    )


@pytest.mark.parametrize("name", ["clean_rides", *ANALYSES])
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), EXPECTED_SQL[name], sample_dir)
