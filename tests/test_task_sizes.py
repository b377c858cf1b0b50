"""Test that task counts scale with input size, even when the session has few shuffle partitions."""

import uuid
from pathlib import Path

import pytest

from dockledger import session
from dockledger.plans import statements
from dockledger.plans.catalogue import discover_jobs
from tests.support import assert_rows_equal, run_reference_query

FULL_FACT_SCAN_JOBS = [
    "inventory_anomalies",
    "export_attention_top",
    "stream_current_health",
    "stream_constraint_alerts",
    "stream_hourly_health",
    "station_hour_profile",
    "stream_status_with_weather",
    "export_run_summaries",
    "publish_named_run",
    "quality_gate",
    "quality_report",
]


def _get_latest_stage_id(spark) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1, numPartitions=1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds)


@pytest.mark.parametrize("name", FULL_FACT_SCAN_JOBS)
def test_task_count_scales_with_fact_table_size(
    spark, small_dir, settings, monkeypatch, name
):
    has_reference_query = name in statements.names()
    expected = (
        run_reference_query(small_dir, name)
        if has_reference_query
        else discover_jobs()[name](spark, small_dir).toArrow()
    )
    fact_bytes = Path(small_dir, "fact_station_status.parquet").stat().st_size
    monkeypatch.setattr(session, "TASK_BYTES", fact_bytes // 6, raising=False)
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
            "spark.sql.files.maxPartitionBytes": "128m",
        }
    )
    start_stage_id = _get_latest_stage_id(spark)

    result = discover_jobs()[name](spark, small_dir).drop("message").toArrow()

    tracker = spark.sparkContext.statusTracker()
    stages = map(
        tracker.getStageInfo, range(start_stage_id, _get_latest_stage_id(spark))
    )
    assert max(stage.numTasks for stage in stages if stage) >= 6
    assert session.get_shuffle_partitions(spark) >= 12
    assert_rows_equal(result, expected)
