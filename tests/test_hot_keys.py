"""Tests that skewed keys are distributed across tasks without changing results."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dockledger.operators.joins import (
    join_back,
    build_key_range_filter,
    join_lookup,
    filter_history_by_runs,
)
from dockledger.operators.ordered import (
    OrderedGroups,
    lead_struct,
    last_non_null,
    row_number,
    lag_struct,
    running_count,
)
from dockledger.plans import health, quality
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.store import Store
from dockledger.streaming.health import STATION_REPORTS
from dockledger.zones.raw import RawZone
from tests.made_up import (
    make_timestamp,
    make_capture,
    make_documents,
    make_fact,
    station,
)
from tests.support import (
    assert_rows_equal,
    executed_plans,
    get_physical_plan,
    count_scanned_rows,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.usefixtures("slice_small_groups")
def test_sliced_windows_match_unsliced_windows(spark):
    rng = random.Random(3)
    keys = rng.choices(
        ["hot", None, "", *"abcdef"], [12, 6, 1, 1, 1, 1, 1, 1, 1], k=900
    )
    df = spark.createDataFrame(
        [
            (k, rng.randrange(3), n, n if rng.random() < 0.01 else None)
            for n, k in enumerate(keys)
        ],
        "key string, time int, tie int, rare int",
    )

    def apply_windows(groups):
        return (
            groups.annotate(
                before=lag_struct("rare"),
                place=row_number(),
                last=last_non_null(F.col("rare")),
            )
            .where((F.col("time") != 1) & (F.col("place") % 3 > 0))
            .annotate(
                after=lead_struct("tie", "rare"), seen=running_count(F.col("rare") > 0)
            )
            .rows()
        )

    groups = OrderedGroups.of(df, ["key"], ["time", "tie"])

    slice_counts = groups.sliced.groupBy("key", "slice_number").count().collect()
    assert {row.key for row in slice_counts} == {"hot", None}
    assert max(row["count"] for row in slice_counts) < 900 / 8
    assert_rows_equal(
        apply_windows(groups),
        apply_windows(OrderedGroups(["key"], ["time", "tie"], df)),
    )


def test_uniform_or_empty_input_is_not_sliced(spark):
    for row_count in (0, 200_000):
        df = spark.range(row_count).withColumn("key", F.col("id") % 50)
        assert OrderedGroups.of(df, ["key"], ["id"]).sliced is None


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, settings):
    df = spark.range(120_000).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, lookup_df, "key", spread_by="id")
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    joined_df = join_lookup(df, lookup_df, "key", "left", spread_by="id")

    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("value"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 30_000
    expected_totals = (
        df.join(lookup_df, "key", "left").agg(F.count("*"), F.sum("value")).first()
    )
    assert tuple(map(sum, zip(*partition_stats)))[1:] == tuple(expected_totals)


def test_aqe_splits_skewed_join_to_aggregate(spark, settings):
    settings(SKEW_JOIN_CONF)
    df = spark.range(30_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.rand(1).alias("x"),
    )

    joined_df = join_back(df, df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_mart_jobs_do_not_force_dimension_broadcast(spark, small_dir, settings):
    settings(SKEW_JOIN_CONF)
    for job in (health.station_health, health.attention_top, health.constraint_history):
        assert "Broadcast" not in get_physical_plan(job(spark, small_dir))


def test_filters_and_limits_are_pushed_down(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    data = DataFolder(spark, small_dir)

    assert "EqualTo(run_id,007)" in get_physical_plan(
        health.single_run_health(spark, small_dir, "007")
    )
    assert "LessThanOrEqual(run_id," in get_physical_plan(
        filter_history_by_runs(data.facts, data.audit)
    )
    assert "25, Partial" in get_physical_plan(health.attention_top(spark, small_dir))
    constraints_plan = get_physical_plan(
        health.persistent_constraints(spark, small_dir)
    )
    assert (
        "TakeOrderedAndProject" in constraints_plan
        and "snapshot_at" not in constraints_plan
    )


@pytest.mark.parametrize(
    "job", [health.station_health, health.attention_queue, quality.export_attention_top]
)
def test_facts_are_joined_once_even_without_broadcast(spark, small_dir, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    with executed_plans(spark) as plans:
        job(spark, small_dir).collect()

    assert sum("dim_station" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "job",
    [
        health.single_run_health,
        health.attention_top,
        health.attention_queue,
        health.health_share,
        quality.quality_report,
        quality.quality_gate,
        quality.export_run_summaries,
        quality.export_attention_top,
    ],
)
def test_single_run_report_pushes_down_run_id_filter(spark, tables, settings, job):
    facts = [make_fact(run_id, "a", bikes=0) for run_id in ("007", "7")]
    data = tables(dim_station=[station("a")], fact_station_status=facts)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    with executed_plans(spark) as plans:
        rows = job(spark, data.folder, run_id="007").collect()

    assert {row.run_id for row in rows} == {"007"}
    plan_nodes = [node for plan in plans for node in plan.split("\n\n")]
    scans = [node for node in plan_nodes if "fact_station_status.parquet" in node]
    assert scans and all("EqualTo(run_id,007)" in scan for scan in scans)


def test_outlier_run_ids_do_not_cause_full_history_scan(spark, work_dir):
    history_df = spark.range(0, 40_000, 1, 40).selectExpr(
        "format_string('2026%08d', id) AS run_id"
    )
    history_df.write.parquet(work_dir)
    outliers_df = spark.createDataFrame(
        [("../x",), ("scheduled-default",)], "run_id string"
    )
    batch_df = history_df.where("run_id >= '202600039500'").union(outliers_df)

    filtered_df = spark.read.parquet(work_dir).where(
        build_key_range_filter(batch_df, "run_id")
    )

    assert (filtered_df.count(), count_scanned_rows(filtered_df)) == (500, 1000)
    assert history_df.where(
        build_key_range_filter(outliers_df.limit(0), "run_id")
    ).isEmpty()


@pytest.mark.parametrize("count", [32, 33, 110, 1000])
def test_key_range_filter_covers_every_key(spark, count):
    batch_df = spark.range(count).selectExpr(
        "concat(id % 7, '-', md5(string(id))) AS run_id"
    )

    assert batch_df.where(build_key_range_filter(batch_df, "run_id")).count() == count


def test_epoch_zero_timestamps_do_not_cause_full_history_scan(spark, work_dir):
    table = STATION_REPORTS.retired
    store = Store(spark, work_dir)
    for hour in range(10):
        seconds = f"if(id = 0, 0, 1780000000 + 3600 * {hour} + id)"
        batch_df = spark.range(0, 1001, 1, 1).selectExpr(
            "id AS station_id", f"timestamp_seconds({seconds}) AS last_reported_at"
        )
        store.draft().append(table, batch_df).publish()

    filtered_df = store.snapshot().read(
        table, keys=build_key_range_filter(batch_df, "last_reported_at")
    )

    assert count_scanned_rows(filtered_df) == 1000 + 10


def test_landing_does_not_read_previously_stored_bodies(spark, tables, work_dir):
    captures = tables(
        feed_captures=[make_capture(1, "r", make_timestamp(), make_documents([], []))]
    ).captures
    zone = RawZone(spark, work_dir)
    zone.land(captures)

    with executed_plans(spark) as plans:
        outcomes = zone.land(captures).collect()

    assert {row.outcome for row in outcomes} == {"identical"}
    assert not any(re.search("ReadSchema.*body", plan) for plan in plans)
