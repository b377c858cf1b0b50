"""Test that each job with a reference SQL query matches its columns, types and rows."""

import pytest

from dockledger.plans import statements
from dockledger.plans.catalogue import discover_jobs
from tests.support import assert_rows_equal, executed_plans, run_reference_query

JOBS_WITH_SQL = [name for name in discover_jobs() if name in statements.names()]


@pytest.mark.usefixtures("slice_small_groups")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_query(spark, awkward_dir, name):
    with executed_plans(spark) as plans:
        result = discover_jobs()[name](spark, awkward_dir).drop("message").toArrow()
    expected = run_reference_query(awkward_dir, name)

    assert expected.num_rows > 0
    assert_rows_equal(result, expected)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert plans and not any(slow_operator in plan for plan in plans)


@pytest.mark.usefixtures("slice_small_groups")
@pytest.mark.parametrize(
    "name",
    [
        "land_snapshots",
        "replay_differences",
        "station_health",
        "quality_report",
        "repeated_snapshots",
        "outage_recovery_times",
        "nearest_alternative_station",
        "station_weather_sensitivity",
    ],
)
def test_job_matches_reference_query_with_salted_joins(
    spark, awkward_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(
        discover_jobs()[name](spark, awkward_dir),
        run_reference_query(awkward_dir, name),
    )
