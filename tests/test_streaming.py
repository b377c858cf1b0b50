"""Tests for streaming restarts, micro-batch replays and incremental input."""

import pytest
from pyspark.errors import StreamingQueryException

from dockledger.plans import landing, live
from dockledger.plans.catalogue import discover_jobs
from dockledger.session import get_shared_dir
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.files import Folder
from dockledger.sources.store import Store
from dockledger.sources.tables import FACT_STATUS, FACT_WEATHER
from dockledger.streaming import health
from dockledger.streaming.alerts import ConstraintAlerts
from dockledger.streaming.base import StreamingJob
from dockledger.streaming.ingest import CaptureLandingJob
from dockledger.streaming.intake import StreamInputFolder
from dockledger.zones.raw import RawZone
from tests.made_up import (
    make_timestamp,
    audit,
    make_capture,
    make_documents,
    make_fact,
    make_landed_run,
    listing,
    make_status_record,
    make_staged_run,
    station,
    union_tables,
    weather,
    write,
)
from tests.support import assert_rows_equal, run_reference_query, values

STREAMING_JOBS = [
    job for name, job in discover_jobs().items() if name.startswith("stream_")
]


def _make_hourly_runs(*hours):
    """Build one run per hour for each pipeline stage, with negative bike counts at hours 4 and 9."""
    table_sets = [{"dim_station": [station("a"), station("b")]}]
    for hour in hours:
        timestamp = make_timestamp(hour)
        bikes = -1 if hour in (4, 9) else 9 * (hour == 7)
        documents = make_documents([listing("a")], [make_status_record("a", bikes)])
        loaded = {
            "fact_station_status": [
                make_fact(
                    f"r{hour}",
                    "a",
                    timestamp,
                    bikes,
                    last_reported_at=make_timestamp(hour // 4),
                ),
                make_fact(f"r{hour}", "b", timestamp),
            ],
            "fact_weather": [weather(f"r{hour - 1}", timestamp)],
            "loaded_runs": [audit(f"r{hour}", timestamp)],
            "feed_captures": [make_capture(hour, f"c{hour % 7}", timestamp, documents)],
        }
        staged = make_staged_run(f"s{hour}", timestamp, [station("a", capacity=hour)])
        table_sets += [
            loaded,
            staged,
            make_landed_run(f"l{hour}", timestamp, documents),
        ]
    return union_tables(*table_sets)


def _get_batch_result(spark, job, data_dir):
    if job is live.stream_landed_runs:
        return job(spark, data_dir).toArrow()
    return run_reference_query(data_dir, job.__name__)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_resumes_after_failure_and_processes_new_input(
    spark, tmp_path, work_dir, monkeypatch, job
):
    data_dir = write(tmp_path, _make_hourly_runs(*range(6)))
    processed_batch_ids = []
    original_handle = StreamingJob.handle

    def fail_after_second_batch(self, batch, batch_id):
        original_handle(self, batch, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == [0, 1]:
            raise InterruptedError

    monkeypatch.setattr(StreamingJob, "handle", fail_after_second_batch)
    with pytest.raises(StreamingQueryException):
        job(spark, data_dir, work_dir)
    write(tmp_path, _make_hourly_runs(*range(6), 7, 8, 9))

    result = job(spark, data_dir, work_dir).toArrow()

    assert processed_batch_ids == [0, 1, 1, 2, 3, 4, 5]
    assert_rows_equal(result, _get_batch_result(spark, job, data_dir))


def test_corrected_replay_is_reloaded_and_revalidated(spark, tables, work_dir):
    def load_and_check(capacity, bikes):
        data = tables(
            **make_staged_run(
                "r", make_timestamp(), [station("a", capacity=capacity)], bikes=bikes
            )
        )
        loaded_df = live.stream_incremental_loads(spark, data.folder, work_dir)
        alerts_df = live.stream_quality_alerts(spark, work_dir, work_dir)
        return values(loaded_df, "capacity", "facts", "bikes_total"), values(
            alerts_df, "check_name"
        )

    assert load_and_check(30, -1) == ([(30, 1, -1)], [("nonnegative_inventory",)])
    assert load_and_check(20, 4) == ([(20, 1, 4)], [])


def test_reads_only_new_source_files(spark, tmp_path, work_dir):
    table_path = tmp_path / "fact_station_status.parquet"

    def append_and_count(hour):
        facts_df = spark.createDataFrame(
            [make_fact(f"r{hour}", "a", make_timestamp(hour))], FACT_STATUS.schema
        )
        facts_df.coalesce(1).write.mode("append").parquet(str(table_path))
        return live.stream_distinct_reports(spark, str(tmp_path), work_dir).count()

    data = DataFolder(spark, str(tmp_path))
    assert append_and_count(5) == 1
    _, bookmark = data.read_since(FACT_STATUS, None)

    assert append_and_count(2) == 2

    assert values(data.read_since(FACT_STATUS, bookmark)[0], "run_id") == [("r2",)]
    rerun_df = live.stream_distinct_reports(spark, str(tmp_path), work_dir)
    assert values(rerun_df, "sightings") == [(1,), (1,)]


def test_newly_landed_runs_are_exported_once_and_leave_no_temp_files(
    spark, tables, work_dir
):
    documents = make_documents([listing("a")], [make_status_record("a")])
    scratch_dir = Folder(spark, get_shared_dir(spark))
    for run_number in (1, 2):
        data = tables(
            feed_captures=[
                make_capture(
                    run_number, f"r{run_number}", make_timestamp(run_number), documents
                )
            ]
        )
        landing.checksum_manifest(spark, data.folder, work_dir)
        paths_before = set(scratch_dir.paths("*"))

        outcomes_df = live.stream_landed_runs(spark, work_dir, work_dir)

        assert set(scratch_dir.paths("*")) <= paths_before
    assert values(outcomes_df, "run_id", "outcome") == [
        ("r1", "exported"),
        ("r2", "exported"),
    ]

    live.stream_landed_runs(
        spark,
        tables(**make_landed_run("r3", make_timestamp(3), documents)).folder,
        work_dir,
    )

    summaries_df = spark.read.json(f"{work_dir}/reports/run_summaries")
    assert values(summaries_df, "run_id") == [("r1",), ("r2",), ("r3",)]


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (health.CurrentHealth, "stream_current_health"),
        (health.HourlyHealth, "stream_hourly_health"),
        (health.DistinctReports, "stream_distinct_reports"),
        (health.RunConditions, "stream_status_with_weather"),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_dir, work_dir, job_type, statement
):
    data = DataFolder(spark, awkward_dir)
    store = Store(spark, work_dir)
    job = (
        job_type(store)
        if job_type is health.DistinctReports
        else job_type(store, data.stations)
    )
    sources = (
        [FACT_STATUS, FACT_WEATHER]
        if job_type is health.RunConditions
        else [FACT_STATUS]
    )
    stream_inputs = [StreamInputFolder(job, table) for table in sources]

    for splits in zip(
        *(data.read(table).randomSplit([1.0] * 3, seed=1) for table in sources)
    ):
        for stream_input, split_df in zip(stream_inputs, splits):
            split_df.write.mode("append").parquet(f"{stream_input.folder.path}/arrived")
        job.start(
            *(stream_input.stream() for stream_input in stream_inputs)
        ).awaitTermination()

    assert_rows_equal(job.read(), run_reference_query(awkward_dir, statement))


def test_captures_are_deduplicated_across_batches(spark, tables, work_dir):
    original_capture = make_capture(1, "r", make_timestamp(1), make_documents([], []))
    changed_capture = make_capture(
        2, "r", make_timestamp(2), make_documents([], [], weather="{}")
    )
    zone = RawZone(spark, work_dir)

    for batch_id, rows in enumerate(
        ([original_capture, changed_capture], [changed_capture, original_capture])
    ):
        CaptureLandingJob(zone).handle(tables(feed_captures=rows).captures, batch_id)

    assert values(zone.files, "landed_by") == [(1,)] * 3
    assert values(zone.refusals, "capture_id", "source_name") == [(2, "weather")]


def test_constraint_state_persists_across_batches_and_alerts_once(
    spark, tables, work_dir
):
    stations_df = tables(dim_station=[station("a"), station("b")]).stations
    batches = (
        [make_fact("r0", "a", make_timestamp(0), bikes=0)],
        [make_fact("r1", "b", make_timestamp(1))],
        [
            make_fact("r2", "a", make_timestamp(2, -1e-6), docks=0),
            make_fact("r3", "a", make_timestamp(2), is_renting=False),
        ],
        [make_fact("r4", "a", make_timestamp(9), bikes=0)],
        [
            make_fact("r5", "a", make_timestamp(10)),
            make_fact("r6", "a", make_timestamp(11), bikes=0),
        ],
    )
    alerts_by_batch = []
    for batch_id, rows in enumerate(batches):
        job = ConstraintAlerts(Store(spark, work_dir), stations_df)
        job.handle(job.transform(tables(fact_station_status=rows).facts), batch_id)
        alerts_by_batch.append(
            values(job.read(), "raised_run_id", "constrained_since", "cleared_at")
        )

    open_alerts = [("r3", make_timestamp(0), None)]
    assert alerts_by_batch == [
        [],
        [],
        open_alerts,
        open_alerts,
        [("r3", make_timestamp(0), make_timestamp(10))],
    ]
