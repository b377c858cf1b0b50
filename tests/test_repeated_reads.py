"""Tests that jobs avoid redundant reads and writes of large tables.

All stations, runs and documents are synthetic test data, including the malformed ones.
"""

import pytest

from dockledger.functions.health import ThresholdOverrides
from dockledger.operators import feeds
from dockledger.plans import loading
from dockledger.session import materialize
from dockledger.sources.store import Transaction, Store
from dockledger.streaming import health
from dockledger.zones.raw import RawZone
from dockledger.zones.warehouse import Warehouse
from tests import made_up
from tests.made_up import (
    make_timestamp,
    make_capture,
    make_documents,
    make_fact,
    listing,
    make_status_record,
    station,
)
from tests.support import executed_plans, get_physical_plan, values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_parquet_scans(plans: list[str], *substrings: str) -> list[str]:
    """Return the Parquet scan nodes that mention all of the given paths or column names."""
    nodes = (node.strip() for plan in plans for node in plan.split("\n\n"))
    scans = (node for node in nodes if ") Scan parquet" in node.partition("\n")[0])
    return [
        node for node in scans if all(substring in node for substring in substrings)
    ]


def test_initialization_counts_hot_runs_and_hot_stations_once(
    spark, tables, work_dir, settings
):
    keys = [
        ("r", "a"),
        ("r", "a"),
        ("", "a"),
        (None, "a"),
        ("r", None),
        ("r", "orphan"),
    ]
    data = tables(
        dim_station=[station("a")],
        fact_station_status=[make_fact(*key) for key in keys],
    )
    settings(NO_BROADCAST_CONF)

    with executed_plans(spark) as plans:
        objects_df = loading.initialize_warehouse(
            spark, data.folder, work_dir, "counted_once_"
        )

    row_counts = dict(values(objects_df, "object_name", "row_count"))
    assert (row_counts["fact_station_status"], row_counts["station_health"]) == (6, 4)
    # The other two scans find the unaudited runs and copy the data.
    assert len(find_parquet_scans(plans, "bikes_available")) == 1
    assert (
        len([plan for plan in plans if "Expand" in plan and find_parquet_scans([plan])])
        == 2
    )


def test_threshold_change_after_replay_does_not_scan_runs(
    spark, tables, work_dir, settings
):
    staged = made_up.make_staged_run("r", make_timestamp(), [station("a")], bikes=5)
    data = tables(fact_station_status=[make_fact("r", "a")], **staged)
    warehouse = Warehouse(spark, work_dir).create(data)
    warehouse.load(data.staged)
    warehouse.serve_sql("restated_")
    settings(NO_BROADCAST_CONF)

    with executed_plans(spark) as plans:
        warehouse.set_thresholds(ThresholdOverrides(low_bikes=5))

    assert values(spark.table("restated_marts.station_health"), "health_status") == [
        ("low_bikes",)
    ]
    assert find_parquet_scans(plans) and not find_parquet_scans(plans, "run_id")


def test_adopted_history_is_queryable_when_compaction_fails(
    spark, tables, work_dir, monkeypatch
):
    data = tables(dim_station=[station("a")], fact_station_status=[make_fact("r", "a")])

    def fail_compaction(warehouse):
        raise InterruptedError

    monkeypatch.setattr(Warehouse, "compact", fail_compaction)
    with pytest.raises(InterruptedError):
        loading.initialize_warehouse(spark, data.folder, work_dir, "uncopied_")

    assert values(spark.table("uncopied_marts.station_health"), "run_id") == [("r",)]


def test_new_reports_are_not_materialized(spark, tables, work_dir, monkeypatch):
    job = health.DistinctReports(Store(spark, work_dir))
    materialized_counts = []

    def counting_materialize(df):
        materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(health, "materialize", counting_materialize)
    for batch_id, hours in enumerate([range(3), range(2, 20)]):
        facts = [
            make_fact(f"{batch_id}-{hour}", "a", make_timestamp(hour)) for hour in hours
        ]
        job.handle(job.transform(tables(fact_station_status=facts).facts), batch_id)

    assert materialized_counts == [1, 1]
    assert values(job.read(), "sightings") == [(1,)] * 19 + [(2,)]


def test_edge_case_reports_merge_exactly_once_after_partial_write(
    spark, tables, work_dir
):
    job = health.DistinctReports(Store(spark, work_dir))
    initial_facts = [
        make_fact("r2", "a"),
        make_fact("r2", None),
        make_fact("r2", "b", last_reported_at=None),
    ]
    late_facts = [
        make_fact("r1", "a"),
        make_fact("r1", "a"),
        make_fact("r3", None),
        make_fact("r3", ""),
    ]

    def process_batch(facts, batch_id):
        job.handle(job.transform(tables(fact_station_status=facts).facts), batch_id)

    def read_reports():
        return values(job.read(), "station_id", "first_run_id", "sightings")

    def fail_publish(transaction):
        raise InterruptedError

    process_batch(initial_facts, 0)
    process_batch([], 1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "publish", fail_publish)
        process_batch(late_facts, 2)
    assert read_reports() == [(None, "r2", 1), ("a", "r2", 1)]

    process_batch(late_facts, 2)
    job.store.remove_superseded()

    assert read_reports() == [(None, "r2", 2), ("", "r3", 1), ("a", "r1", 3)]


def test_landing_joins_captures_once_and_skips_lookup_in_empty_zone(
    spark, tables, work_dir
):
    original = make_capture(1, "r", make_timestamp(1), make_documents([], []))
    conflicting = make_capture(
        2, "r", make_timestamp(2), make_documents([], [], weather="{}")
    )
    without_run_id = make_capture(
        3, None, make_timestamp(3), make_documents([], [], weather=None)
    )
    data = tables(feed_captures=[original, original, conflicting, without_run_id])

    with executed_plans(spark) as plans:
        outcomes_df = RawZone(spark, work_dir).land(data.captures)

    weather_outcomes = values(
        outcomes_df.where("source_name = 'weather'"), "capture_id", "outcome"
    )
    assert weather_outcomes == [(1, "new"), (2, "conflict"), (3, "missing")]
    assert "Join" not in get_physical_plan(outcomes_df)
    assert not any("approx_count_distinct" in plan for plan in plans)


def test_staging_validation_prunes_partitions_of_valid_records(spark, tables):
    listings = [listing("a"), listing(None)]
    valid_records = [make_status_record("a"), make_status_record("a"), None]
    documents_by_run = {
        "good": make_documents(listings, valid_records),
        "late_fault": make_documents(
            listings, [*valid_records, make_status_record("b", "many")]
        ),
        "no_records": make_documents([], []),
        "no_weather": make_documents(listings, valid_records, weather=None),
        "unreadable": make_documents(listings, valid_records, station_status=""),
    }
    runs = (
        made_up.make_landed_run(run_id, make_timestamp(), files)
        for run_id, files in documents_by_run.items()
    )
    unknown_source_files = [
        {"run_id": "other_feed", "source_name": "alerts"},
        {"run_id": "no_source"},
    ]
    data = tables(**made_up.union_tables(*runs, {"raw_files": unknown_source_files}))

    with executed_plans(spark) as plans:
        outcomes_df, staged = feeds.stage_runs(data.raw_files, data.manifests)

    assert dict(values(outcomes_df, "run_id", "outcome")) == {
        "good": "staged",
        "late_fault": "bad_value",
        "no_records": "staged",
        "no_weather": "incomplete",
        "other_feed": "incomplete",
        "unreadable": "bad_document",
    }
    assert values(staged.status, "station_id") == [(None,), ("a",), ("a",)]
    (validation_scan,) = find_parquet_scans(plans, "has_bad_value")
    assert "PartitionFilters" in validation_scan


def test_staging_empty_input_returns_no_rows(spark, tables):
    data = tables()

    outcomes_df, staged = feeds.stage_runs(data.raw_files, data.manifests)

    assert outcomes_df.isEmpty() and staged.status.isEmpty()
