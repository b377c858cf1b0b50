"""Tests for warehouse creation, loading, thresholds, the SQL catalog and running totals."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockledger import Thresholds
from dockledger.functions.health import ThresholdOverrides
from dockledger.operators.history import station_totals
from dockledger.operators.hot_keys import SMALL_GROUP_CONFIG_KEY
from dockledger.operators.mart import classify_health
from dockledger.plans import commands, drills, loading
from dockledger.sources.tables import DIM_STATION
from dockledger.zones.reading import open_data
from dockledger.zones.totals import RunningTotals
from dockledger.zones.warehouse import Warehouse
from dockledger.zones.warehouse_tables import (
    AUDIT,
    FACTS,
    REJECTIONS,
    STATIONS,
    WEATHER,
)
from tests.made_up import (
    make_timestamp,
    audit,
    make_fact,
    make_staged_run,
    station,
    union_tables,
    weather,
)
from tests.support import (
    assert_rows_equal,
    executed_plans,
    run_reference_query,
    collect_rows,
    read_table_rows,
    values,
)

HISTORY = {
    "dim_station": [station("a"), station("b")],
    "fact_station_status": [
        make_fact("old", "a"),
        make_fact("old", "b"),
        make_fact("other", "b", bikes=5),
    ],
    "fact_weather": [weather("old")],
    "loaded_runs": [audit("old", rows=2)],
}
RUN_WITH_FEWER_STATIONS = make_staged_run(
    "old", make_timestamp(1), [station("a", station_name="Renamed")], bikes=1
)


def _read_warehouse_tables(warehouse):
    snapshot = warehouse.snapshot()
    return [
        collect_rows(DIM_STATION.conform(snapshot.read(STATIONS))),
        *(
            collect_rows(snapshot.read(table).drop("loaded_at"))
            for table in (FACTS, WEATHER, AUDIT, REJECTIONS)
        ),
    ]


def test_load_is_idempotent(spark, tables, work_dir):
    invalid_run = make_staged_run(
        "other", make_timestamp(2), [station("c")], is_renting="maybe"
    )
    data = tables(**union_tables(HISTORY, RUN_WITH_FEWER_STATIONS, invalid_run))
    warehouse = Warehouse(spark, work_dir).create(data)
    warehouse.load(data.staged)
    first_load_tables = _read_warehouse_tables(warehouse)

    warehouse.create(data).load(data.staged)

    for actual, expected in zip(_read_warehouse_tables(warehouse), first_load_tables):
        assert_rows_equal(actual, expected)
    facts_df = warehouse.store.read(FACTS)
    assert values(facts_df, "run_id", "station_id", "bikes_available") == [
        ("old", "a", 1),
        ("other", "b", 5),
    ]
    assert values(
        warehouse.store.read(REJECTIONS), "run_id", "rule_name", "column_name"
    ) == [("other", "unreadable", "is_renting")]

    warehouse.load(
        tables(
            **make_staged_run(
                "other", make_timestamp(-1), [station("a", capacity=None)]
            )
        ).staged
    )

    assert warehouse.store.read(REJECTIONS).isEmpty()
    station_rows = values(
        warehouse.store.read(STATIONS), "station_id", "capacity", "last_seen_at"
    )
    assert station_rows == [
        ("a", None, make_timestamp(-1)),
        ("b", 20, make_timestamp()),
    ]


@pytest.mark.parametrize(
    "bikes, docks", [(-1, 3), (3, -1), (None, 3), (3, 2.5), (True, 3)]
)
def test_invalid_thresholds_are_rejected(bikes, docks):
    with pytest.raises(ValueError):
        Thresholds(bikes, docks)


def test_new_thresholds_reclassify_history_without_rewriting_facts(
    spark, tables, work_dir
):
    warehouse = Warehouse(spark, work_dir).create(tables(**HISTORY))
    folders_before = warehouse.snapshot().folders(FACTS)
    assert warehouse.thresholds() == Thresholds(3, 3)

    warehouse.set_thresholds(Thresholds(5, 0))

    assert warehouse.create().thresholds() == Thresholds(5, 0)
    assert warehouse.snapshot().folders(FACTS) == folders_before
    constrained_df = warehouse.station_health().where("health_status != 'healthy'")
    assert values(constrained_df, "run_id", "health_status") == [("other", "low_bikes")]


def test_initialize_reports_column_and_row_counts_per_object(spark, awkward_dir):
    summary_df = loading.initialize_warehouse(spark, awkward_dir)

    def count_rows(table_name):
        return len(read_table_rows(awkward_dir, table_name))

    assert values(summary_df, *summary_df.columns) == [
        ("audit", "loaded_runs", 6, count_rows("loaded_runs")),
        ("core", "dim_station", 9, count_rows("dim_station")),
        ("core", "fact_station_status", 12, count_rows("fact_station_status")),
        ("core", "fact_weather", 7, count_rows("fact_weather")),
        ("core", "health_config", 3, 1),
        (
            "marts",
            "station_health",
            19,
            run_reference_query(awkward_dir, "station_health").num_rows,
        ),
    ]


def test_sql_catalog_reflects_each_commit_immediately(spark, tables, work_dir):
    data = tables(**union_tables(HISTORY, RUN_WITH_FEWER_STATIONS))
    Warehouse(spark, work_dir).create().serve_sql("sql_test_")
    warehouse = Warehouse(spark, work_dir)

    for apply_change, expected_fact_count in (
        (lambda: warehouse.create(data), 3),
        (lambda: warehouse.load(data.staged), 2),
        (lambda: warehouse.set_thresholds(ThresholdOverrides(low_bikes=5)), 2),
        (warehouse.compact, 2),
        (warehouse.store.remove_superseded, 2),
        (lambda: warehouse.load(data.staged), 2),
    ):
        apply_change()
        mart_df = spark.table("sql_test_marts.station_health")
        assert_rows_equal(mart_df, warehouse.station_health().toArrow())
        assert (
            spark.table("sql_test_core.fact_station_status").count()
            == expected_fact_count
        )
    assert tuple(spark.table("sql_test_core.health_config").first()) == (1, 5, 3)
    with pytest.raises(ValueError, match="belongs to something else"):
        Warehouse(spark, f"{work_dir}-other").create().serve_sql("sql_test_")


@pytest.mark.usefixtures("slice_small_groups")
def test_sql_mart_spreads_skewed_station_across_partitions(
    spark, tables, work_dir, settings
):
    station_ids = ["hub" if i % 3 == 0 else f"s{i}" for i in range(1200)]
    data = tables(
        dim_station=[station(station_id) for station_id in set(station_ids)],
        fact_station_status=[
            make_fact(f"r{i}", station_id) for i, station_id in enumerate(station_ids)
        ],
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    Warehouse(spark, work_dir).create(data).serve_sql("hot_test_")

    mart_df = spark.table("hot_test_marts.station_health").withColumn(
        "task", F.spark_partition_id()
    )

    row_partitions = values(mart_df, "station_id", "task")
    assert (
        len(row_partitions) == 1200
        and len(
            {
                partition_id
                for station_id, partition_id in row_partitions
                if station_id == "hub"
            }
        )
        >= 4
    )


def test_superseded_row_filter_spreads_skewed_run_across_partitions(
    spark, tables, work_dir, settings
):
    original_facts = [
        make_fact("hot" if i % 3 == 0 else f"r{i}", f"s{i}") for i in range(1200)
    ]
    replayed_facts = [make_fact("hot", f"s{i}", bikes=1) for i in range(300)] + [
        make_fact("r1", "a", bikes=1)
    ]
    warehouse = Warehouse(spark, f"{work_dir}/warehouse").create(
        tables(fact_station_status=original_facts)
    )
    warehouse.store.draft().upsert(
        FACTS, tables(fact_station_status=replayed_facts).facts
    ).publish()
    settings(
        {
            SMALL_GROUP_CONFIG_KEY: "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    warehouse.serve_sql("replay_test_")
    expected = [
        row for row in original_facts if row["run_id"] not in ("hot", "r1")
    ] + replayed_facts

    for facts_df in (
        warehouse.store.read(FACTS),
        spark.table("replay_test_core.fact_station_status"),
    ):
        row_partitions = values(
            facts_df.withColumn("task", F.spark_partition_id()), "run_id", "task"
        )
        assert (
            len(
                {
                    partition_id
                    for run_id, partition_id in row_partitions
                    if run_id == "hot"
                }
            )
            >= 4
        )
        assert_rows_equal(facts_df, expected)

    with executed_plans(spark) as plans:
        assert values(open_data(spark, work_dir, "r1").facts, "station_id") == [("a",)]
    scans = [
        node for plan in plans for node in plan.split("\n\n") if "ReadSchema" in node
    ]
    assert scans and all("EqualTo(run_id,r1)" in scan for scan in scans)


def test_compaction_merges_files_and_preserves_data(spark, tables):
    later_runs = [
        make_staged_run(
            f"new{n}", make_timestamp(2 + n), [station("c", capacity=n)], bikes=n
        )
        for n in (1, 2)
    ]
    data = tables(**union_tables(HISTORY, RUN_WITH_FEWER_STATIONS, *later_runs))

    report = collect_rows(drills.compact_warehouse(spark, data.folder))

    assert {
        (row["table_name"], row["row_count"], row["control_total"]) for row in report
    } == {
        ("dim_station", 3, 42),
        ("fact_station_status", 4, 9),
        ("fact_weather", 3, 3),
        ("loaded_runs", 3, 3),
    }
    fact_counts_by_phase = {
        row["phase"]: row["stored_rows"]
        for row in report
        if row["table_name"] == FACTS.name
    }
    assert fact_counts_by_phase == {"loaded": 6, "compacted": 4, "replayed": 5}
    for row in report:
        is_compact = (row["data_files"], row["stored_rows"]) == (1, row["row_count"])
        assert is_compact == (row["phase"] == "compacted")


def test_compaction_preserves_files_from_earlier_runs(spark, tables, work_dir):
    data = tables(**union_tables(HISTORY, RUN_WITH_FEWER_STATIONS))
    loading.load_staged_runs(spark, data.folder, work_dir)
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    paths_before = set(Path(work_dir).rglob("*"))
    audit_before = warehouse.store.read(AUDIT).toArrow()

    unused_folders = values(commands.compact(spark, work_dir), "unused_folder")
    warehouse.store.remove_superseded()

    assert paths_before < set(Path(work_dir).rglob("*"))
    assert (warehouse.store.part_path(FACTS, 2),) in unused_folders
    assert_rows_equal(warehouse.store.read(AUDIT), audit_before)


def test_station_history_updates_incrementally(spark, tables, work_dir):
    def update_history(run_id, hour, station_name):
        data = tables(
            **make_staged_run(
                run_id, make_timestamp(hour), [station("a", station_name=station_name)]
            )
        )
        versions_df = loading.station_attribute_history(spark, data.folder, work_dir)
        return values(
            versions_df, "version_number", "station_name", "valid_to", "sightings"
        )

    update_history("first", 0, "Old")

    assert update_history("last", 9, "New") == [
        (1, "Old", make_timestamp(9), 1),
        (2, "New", None, 1),
    ]
    assert update_history("late", 4, "New") == [
        (1, "Old", make_timestamp(4), 1),
        (2, "New", None, 2),
    ]
    assert update_history("late", 4, "Old") == [
        (1, "Old", make_timestamp(9), 2),
        (2, "New", None, 1),
    ]


def test_running_totals_match_full_recomputation(spark, tables, work_dir):
    data = tables(**union_tables(HISTORY, RUN_WITH_FEWER_STATIONS))
    warehouse = Warehouse(spark, f"{work_dir}/warehouse").create(data)
    totals = RunningTotals(spark, f"{work_dir}/totals")
    totals.refresh(warehouse)

    for apply_change in (
        lambda: warehouse.load(data.staged),
        lambda: warehouse.load(data.staged),
        warehouse.compact,
        lambda: warehouse.set_thresholds(Thresholds(9, 9)),
    ):
        apply_change()
        totals.refresh(warehouse)
        totals.refresh(warehouse)
        expected_df = station_totals(
            classify_health(warehouse.store.read(FACTS), warehouse.thresholds())
        )
        assert_rows_equal(totals.read(), expected_df)
