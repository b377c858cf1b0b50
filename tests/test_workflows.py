"""End-to-end tests, from captures or landed files through to the warehouse and its reports."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dockledger import Thresholds
from dockledger.plans import drills, health, landing, live, loading, staging
from dockledger.sources.exports import Export
from dockledger.sources.store import Transaction, Store
from dockledger.zones import reports, samples
from dockledger.zones.warehouse_tables import AUDIT, FACTS
from dockledger.zones.workspace import SKIPPED_RUNS, Workspace
from tests import by_hand
from tests.made_up import (
    make_timestamp,
    make_capture,
    make_documents,
    make_landed_run,
    listing,
    make_status_record,
    union_tables,
)
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    collect_rows,
    read_table_rows,
    values,
)


def _stage_in_load_order(capture_times, files_by_run):
    sorted_run_ids = sorted(
        capture_times, key=lambda run_id: (capture_times[run_id], run_id)
    )
    return {
        run_id: by_hand.stage(files_by_run.get(run_id, {})) for run_id in sorted_run_ids
    }


def _get_loadable_stations(run):
    is_loadable = run.outcome == "staged" and run.is_loadable
    return {row["station_id"]: row for row in run.stations} if is_loadable else {}


def _read_inputs(data_dir):
    files_by_run = by_hand.group_files_by_run(read_table_rows(data_dir, "raw_files"))
    capture_times = {
        row["run_id"]: row["captured_at"]
        for row in read_table_rows(data_dir, "raw_manifests")
    }
    return (
        files_by_run,
        capture_times,
        {row["station_id"]: row for row in read_table_rows(data_dir, "dim_station")},
    )


def test_capture_outcomes_match_reference_implementation(spark, awkward_dir, work_dir):
    files_by_run, capture_times, stations = _read_inputs(awkward_dir)
    captured_runs = by_hand.land(
        read_table_rows(awkward_dir, "feed_captures"), files_by_run
    )
    runs = _stage_in_load_order(
        {
            run_id: capture_times.get(run_id, ts)
            for run_id, ts in captured_runs.items()
            if ts
        },
        files_by_run,
    )
    for run in runs.values():
        stations |= _get_loadable_stations(run)
    expected = [
        by_hand.outcome(run_id, runs.get(run_id), stations) for run_id in captured_runs
    ]

    assert_rows_equal(
        loading.snapshot_run_end_to_end(spark, awkward_dir, work_dir), expected
    )

    assert len({row["outcome"] for row in expected}) == 5
    published_reports = Workspace(spark, work_dir).reports
    exported_run_ids = sorted(
        (row["run_id"],) for row in expected if row["outcome"] == "exported"
    )
    assert (
        values(published_reports.read(reports.SUMMARIES), "run_id") == exported_run_ids
    )
    assert set(values(published_reports.read(reports.ATTENTION), "run_id")) <= set(
        exported_run_ids
    )
    loaded_run_count = sum(row["status_rows"] is not None for row in expected)
    assert published_reports.read(reports.CHECK_RESULTS).count() == 6 * loaded_run_count


def test_single_run_recovers_from_failure_at_every_stage(
    spark, tables, work_dir, monkeypatch
):
    documents = make_documents(
        [listing("a", name=' "A",\n'), listing("b", capacity=None), listing("c")],
        [
            make_status_record("a", bikes=5),
            make_status_record("b", is_renting=0),
            make_status_record("c", bikes=6),
        ],
    )
    data = tables(
        feed_captures=[
            make_capture(1, "007", make_timestamp(), documents),
            make_capture(2, "7", make_timestamp(), documents),
        ]
    )
    failed_zones = set()
    original_publish = Transaction.publish

    def fail_once_per_zone(transaction):
        zone = Path(transaction.base.store.folder.path).name
        if zone not in failed_zones and (
            transaction.base.version >= 2 or zone in ("staging", "reports")
        ):
            failed_zones.add(zone)
            transaction.write()
            raise InterruptedError
        return original_publish(transaction)

    def run_pipeline():
        job = loading.snapshot_run_end_to_end
        return job(spark, data.folder, work_dir, Thresholds(5, 0), run_id="007")

    monkeypatch.setattr(Transaction, "publish", fail_once_per_zone)
    for _ in ("raw", "staging", "warehouse", "reports"):
        with pytest.raises(InterruptedError):
            run_pipeline()
    run_pipeline()
    outcomes_df = run_pipeline()

    assert values(outcomes_df, *outcomes_df.columns) == [
        ("007", "exported", None, 3, 3, 1, 1, 0, 1)
    ]
    workspace = Workspace(spark, work_dir)
    assert (
        workspace.raw.files.count()
        == workspace.warehouse.store.read(FACTS).count()
        == 3
    )
    assert workspace.warehouse.store.read(AUDIT).count() == 1
    assert workspace.reports.read(reports.SUMMARIES).count() == 1

    assert values(health.attention_queue(spark, work_dir), "station_id") == [
        ("a",),
        ("b",),
    ]
    assert set(values(landing.verify_raw_checksums(spark, work_dir), "verdict")) == {
        ("ok",)
    }
    replay_diff_df = staging.replay_differences(spark, work_dir)
    assert values(replay_diff_df, "change_kind") == [("unchanged",)] * 3
    with pytest.raises(ValueError, match="work_dir"):
        loading.load_staged_runs(spark, work_dir)

    latest_version_dir = f"version={workspace.reports.last_version()}"
    (summary_path,) = Path(work_dir).glob(
        f"reports/run_summaries/{latest_version_dir}/*.json"
    )
    breakdown = {"healthy": 1, "low_bikes": 1, "offline": 1}
    expected = {"run_id": "007", "station_count": 3, "health_breakdown": breakdown}
    assert json.loads(summary_path.read_text()) == expected
    (attention_path,) = Path(work_dir).glob(
        f"reports/attention_top/{latest_version_dir}/*.csv"
    )
    with attention_path.open(newline="") as file:
        assert list(csv.reader(file)) == [
            reports.ATTENTION.columns,
            ["007", "1", "Stop b", "10", "10", "0", "offline", ""],
            ["007", "2", ' "A",\n', "5", "10", "0", "low_bikes", "0.25"],
        ]


def test_pipeline_ingests_json_files_without_source_tables(spark, tmp_path, work_dir):
    def process_run(run_id, documents, **options):
        (tmp_path / "files" / run_id).mkdir(parents=True)
        for source, body in documents.items():
            (tmp_path / "files" / run_id / f"{source}.json").write_text(body)
        job = loading.snapshot_run_end_to_end
        outcomes_df = job(
            spark, work_dir, work_dir, documents_dir=str(tmp_path / "files"), **options
        )
        return dict(values(outcomes_df, "run_id", "outcome"))

    assert process_run(
        "demo", make_documents([listing("a")], [make_status_record("a", 0)])
    ) == {"demo": "exported"}
    assert process_run("half", {"weather": "{}"}) == {
        "demo": "exported",
        "half": "not_landed",
    }
    assert values(health.attention_top(spark, work_dir), "run_id", "station_id") == [
        ("demo", "a")
    ]

    audit_before = Workspace(spark, work_dir).warehouse.store.read(AUDIT).toArrow()
    assert process_run("next", {"weather": "{}"}, new_only=True).keys() == {
        "half",
        "next",
    }
    rerun_df = loading.load_staged_runs(spark, work_dir, work_dir, new_only=True)
    assert values(rerun_df, "run_id", "load_action") == [("demo", "untouched")]
    assert_rows_equal(
        Workspace(spark, work_dir).warehouse.store.read(AUDIT), audit_before
    )


def test_pipeline_rerun_does_not_duplicate_rows_in_sql(spark, tables, work_dir):
    documents = make_documents(
        [listing("a"), listing("b")],
        [make_status_record("a", bikes=5), make_status_record("b")],
    )
    data = tables(feed_captures=[make_capture(1, "r", make_timestamp(), documents)])
    counts_query = """SELECT (SELECT count(*) FROM twice_core.fact_station_status),
                       (SELECT count(*) FROM twice_audit.loaded_runs),
                       count_if(health_status = 'low_bikes') FROM twice_marts.station_health"""

    for _ in range(2):
        loading.snapshot_run_end_to_end(
            spark, data.folder, work_dir, namespace_prefix="twice_"
        )
        assert tuple(spark.sql(counts_query).first()) == (2, 1, 0)
    loading.restate_thresholds(spark, data.folder, work_dir, Thresholds(5, 8))

    assert tuple(spark.sql(counts_query).first()) == (2, 1, 1)


def test_sql_drill_overrides_one_threshold_and_preserves_the_other(spark, tables):
    status_records = [
        make_status_record("a", bikes=5),
        make_status_record("b", num_docks_available=8),
        make_status_record("orphan"),
    ]
    data = tables(
        feed_captures=[
            make_capture(
                1,
                "r",
                make_timestamp(),
                make_documents([*map(listing, "ab")], status_records),
            )
        ]
    )

    result_df = drills.query_warehouse_after_runs(spark, data.folder)

    summary_columns = (
        "low_bike_threshold",
        "low_dock_threshold",
        "stored_facts",
        "audit_rows",
    )
    assert result_df.count() == 16
    assert set(
        values(result_df.where("phase = 'created'"), "facts", *summary_columns)
    ) == {(0, 3, 3, 0, 0)}
    assert values(
        result_df.where("facts > 0"),
        "phase",
        "health_status",
        "stations",
        *summary_columns,
    ) == [
        ("loaded", "healthy", 2, 3, 3, 3, 1),
        ("replayed", "healthy", 1, 3, 8, 3, 1),
        ("replayed", "low_docks", 1, 3, 8, 3, 1),
        ("restated", "low_bikes", 1, 5, 8, 3, 1),
        ("restated", "low_docks", 1, 5, 8, 3, 1),
    ]


def test_pipeline_runs_on_exported_sample(spark, tables, work_dir, tmp_path):
    data = tables(
        **union_tables(
            make_landed_run(
                "cured",
                make_timestamp(1),
                make_documents(
                    [listing("a")],
                    [make_status_record("a"), make_status_record("b", -1)],
                ),
            ),
            make_landed_run(
                "fraction",
                make_timestamp(2),
                make_documents([listing("a")], [make_status_record("a", bikes=20.0)]),
            ),
        )
    )

    for _ in range(2):
        outcomes_df = loading.offline_sample_run(spark, data.folder, work_dir)
        assert values(
            outcomes_df, "run_id", "outcome", "source_mode", "station_rows", "healthy"
        ) == [
            ("cured", "exported", "sample", 1, 1),
            ("fraction", "not_staged", None, None, None),
        ]
    workspace = Workspace(spark, work_dir)
    assert values(workspace.raw.manifests, "captured_at") == [
        (make_timestamp(1),),
        (make_timestamp(2),),
    ]
    assert workspace.warehouse.store.read(FACTS).count() == 1

    incomplete_sample = Export(spark, str(tmp_path / "damaged"))
    non_weather_df = workspace.sample.read(samples.DOCUMENTS).where(
        "source_name != 'weather'"
    )
    provenance_df = workspace.sample.read(samples.PROVENANCE)
    incomplete_sample.publish_together(
        {samples.DOCUMENTS: non_weather_df, samples.PROVENANCE: provenance_df}
    )
    outcomes_df = loading.snapshot_run_end_to_end(
        spark, str(tmp_path), sample_dir=incomplete_sample.path
    )
    assert values(outcomes_df, "outcome") == [("not_landed",)] * 2


def test_rebuilt_mart_contains_only_valid_runs(spark, awkward_dir, small_dir, work_dir):
    files_by_run, capture_times, _ = _read_inputs(awkward_dir)
    checksum_results = collect_rows(
        run_reference_query(awkward_dir, "verify_raw_checksums")
    )
    corrupt_run_ids = {
        row["run_id"] for row in checksum_results if row["verdict"] != "ok"
    }
    runs = _stage_in_load_order(
        {
            run_id: ts
            for run_id, ts in capture_times.items()
            if run_id not in corrupt_run_ids
        },
        files_by_run,
    )
    runs = {run_id: run for run_id, run in runs.items() if _get_loadable_stations(run)}
    stations = {
        station_id: row
        for run in runs.values()
        for station_id, row in _get_loadable_stations(run).items()
    }
    expected = []
    for run_id, run in runs.items():
        for fact in run.status:
            if station := stations.get(fact["station_id"]):
                capacity = max(station["capacity"] or 0, 0)
                derived_columns = {
                    "run_id": run_id,
                    "health_status": by_hand.health(fact),
                    "bike_fill_ratio": (
                        fact["bikes_available"] / capacity if capacity else None
                    ),
                }
                expected.append(run.weather | station | fact | derived_columns)
    loading.rebuild_warehouse_from_raw(spark, small_dir, work_dir)

    mart_df = loading.rebuild_warehouse_from_raw(spark, awkward_dir, work_dir)

    assert_rows_equal(
        mart_df,
        [{column: row[column] for column in mart_df.columns} for row in expected],
    )
    skipped_df = Store(spark, f"{work_dir}/rebuilt").read(SKIPPED_RUNS)
    skip_reasons = dict(values(skipped_df, "run_id", "reason"))
    assert (
        skip_reasons.keys()
        == (files_by_run.keys() | capture_times.keys()) - runs.keys()
    )
    assert set(skip_reasons.values()) >= {
        "no_manifest",
        "bad_document",
        "bad_value",
        "rejected",
    }


@pytest.mark.usefixtures("slice_small_groups")
def test_streamed_run_outcomes_match_sequential_processing(spark, awkward_dir):
    files_by_run, capture_times, stations = _read_inputs(awkward_dir)
    expected = []
    for run_id, run in _stage_in_load_order(capture_times, files_by_run).items():
        stations |= _get_loadable_stations(run)
        expected.append(by_hand.outcome(run_id, run, stations))
        del expected[-1]["status_rows"]

    assert_rows_equal(live.stream_landed_runs(spark, awkward_dir), expected)


def test_orphan_fact_still_fails_checks_after_restart_between_load_and_reports(
    spark, tables, work_dir, monkeypatch
):
    data = tables(
        **union_tables(
            make_landed_run(
                "early",
                make_timestamp(),
                make_documents([listing("a")], [make_status_record("b")]),
            ),
            make_landed_run(
                "late",
                make_timestamp(),
                make_documents([listing("b")], [make_status_record("b")]),
            ),
        )
    )

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(reports, "report_runs", simulate_failure)
        live.stream_landed_runs(spark, data.folder, work_dir)
    warehouse_store = Workspace(spark, work_dir).warehouse.store
    loaded_version = warehouse_store.last_version()

    outcomes_df = live.stream_landed_runs(spark, data.folder, work_dir)

    assert dict(values(outcomes_df, "run_id", "outcome")) == {
        "early": "failed_checks",
        "late": "exported",
    }
    assert warehouse_store.last_version() == loaded_version
    assert warehouse_store.read(FACTS).count() == 2
