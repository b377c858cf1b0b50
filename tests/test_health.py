"""Boundary tests for the health rule and six quality checks, with manually calculated results."""

import json
from pathlib import Path

import pytest

from dockledger import Thresholds
from dockledger.operators import quality
from dockledger.operators.mart import enrich_with_stations
from dockledger.plans import drills, health
from dockledger.plans import quality as quality_jobs
from tests.made_up import make_timestamp, audit, make_fact, station
from tests.support import values

# (flag set to False, bikes, docks, capacity, expected health status, expected fill ratio)
CASES = [
    (None, 4, 4, 8, "healthy", 0.5),
    (None, 3, 9, 12, "low_bikes", 0.25),
    (None, 9, 3, 12, "low_docks", 0.75),
    (None, 0, 0, 10, "low_bikes", 0.0),
    ("is_installed", 9, 9, 18, "offline", 0.5),
    ("is_renting", 0, 0, 0, "offline", None),
    ("is_returning", 5, 5, None, "offline", None),
    (None, 12, 4, 8, "healthy", 1.5),
    (None, 23, 2, 40, "low_docks", 0.575),
]


@pytest.fixture
def cases_dir(tables):
    stations = []
    facts = [make_fact("0'07", "orphan", bikes=0), make_fact("7", "0")]
    for index, (flag, bikes, docks, capacity, *_) in enumerate(CASES):
        stations.append(station(str(index), capacity=capacity))
        facts.append(
            make_fact("0'07", str(index), bikes=bikes, docks=docks) | {flag: False}
        )
    return tables(dim_station=stations, fact_station_status=facts).folder


def test_mart_view_exposes_health_status_and_fill_ratio(spark, cases_dir):
    health.station_health(spark, cases_dir)

    mart = spark.sql(
        "SELECT * FROM station_health WHERE run_id = :run", args={"run": "0'07"}
    )

    actual = values(mart, "station_id", "health_status", "bike_fill_ratio")
    assert actual == [(str(index), *case[4:]) for index, case in enumerate(CASES)]


def test_queue_is_ordered_by_severity_and_rounds_ratio_as_binary_float(
    spark, cases_dir
):
    queue = health.attention_queue(spark, cases_dir)

    actual = values(queue, "queue_position", "station_id", "bike_fill_ratio")
    assert [row[1] for row in actual] == ["4", "5", "6", "1", "3", "2", "8"]
    assert actual[-1][2] == 0.57


def test_run_id_lookup_accepts_arbitrary_strings(spark, cases_dir):
    run_df = health.single_run_health(spark, cases_dir, "0'07", Thresholds(0, 2))

    counts = set(values(run_df, "health_status", "status_stations"))
    assert counts == {
        ("healthy", 4),
        ("low_bikes", 1),
        ("low_docks", 1),
        ("offline", 3),
    }
    for unknown_run_id in ("007", "' OR '1' = '1", None):
        assert health.single_run_health(spark, cases_dir, unknown_run_id).isEmpty()


def test_each_quality_check_detects_its_violation(tables):
    stations = [station(str(index)) for index in range(19)] + [
        station("corner", latitude=40.0, longitude=-75.0),
        station("far", latitude=41.500001),
    ]
    facts = [
        make_fact("clean", "corner", ebikes_available=-1),
        *[make_fact("thrice", "0")] * 3,
        *(make_fact("one-orphan", str(index)) for index in range(20)),
        make_fact("negative", "0", bikes=-1, docks_disabled=-1),
        make_fact("far", "far"),
    ]
    data = tables(
        dim_station=stations, fact_station_status=facts, loaded_runs=[audit("empty")]
    )
    flagged_df = quality.flag_fact_violations(
        enrich_with_stations(data.facts, data.stations, keep_orphans=True)
    )

    gate_df = quality.evaluate_quality_gate(
        quality.compute_run_metrics(flagged_df, data.audit)
    )

    assert values(
        gate_df, "run_id", *(check.name for check in quality.CHECKS), "failed_checks"
    ) == [
        ("clean", 1, 0, 0, 0, 0, 1, None),
        ("empty", 0, 0, 0, 0, 0, 0, "status_rows_present,station_metadata_coverage"),
        ("far", 1, 0, 0, 0, 1, 1, "valid_station_coordinates"),
        ("negative", 1, 0, 0, 1, 0, 1, "nonnegative_inventory"),
        ("one-orphan", 20, 0, 1, 0, 0, 0.95, "no_orphan_station_status"),
        ("thrice", 3, 2, 0, 0, 0, 1, "no_duplicate_station_status"),
    ]


def test_quality_gate_raises_single_error_listing_all_failures(spark, cases_dir):
    assert values(
        quality_jobs.quality_gate(spark, cases_dir, run_id="7"), "passed"
    ) == [(True,)]

    with pytest.raises(quality.QualityError) as exc_info:
        quality_jobs.quality_gate(spark, cases_dir, run_id="0'07")
    assert str(exc_info.value) == (
        "run 0'07 is blocked: no_orphan_station_status observed 1.0 (expected = 0 orphans);"
        " station_metadata_coverage observed 0.9 (expected >= 95%)"
    )
    with pytest.raises(quality.QualityError, match="status_rows_present"):
        quality_jobs.quality_gate(spark, cases_dir, run_id="never loaded")


def test_exports_are_overwritten_in_full_and_metrics_by_load_date(
    spark, tables, work_dir
):
    def publish(*runs):
        data = tables(
            dim_station=[station("a")],
            fact_station_status=[
                make_fact(run_id, "a", bikes=bikes) for run_id, _, bikes in runs
            ],
            loaded_runs=[
                audit(run_id, make_timestamp(24 * day)) for run_id, day, _ in runs
            ],
        )
        quality_jobs.export_run_summaries(spark, data.folder, work_dir)
        quality_jobs.export_attention_top(spark, data.folder, work_dir)
        return quality_jobs.quality_metrics_daily(spark, data.folder, work_dir)

    publish(("first", 0, 9), ("second", 1, 1))
    metrics = publish(("second", 1, -1), ("third", 1, 0))

    inventory_metrics = metrics.where("check_name = 'nonnegative_inventory'")
    assert values(
        inventory_metrics, "load_date", "run_count", "last_failed_run_id"
    ) == [
        (make_timestamp(0).date(), 1, None),
        (make_timestamp(24).date(), 2, "second"),
    ]
    exports_dir = Path(work_dir) / "exports"
    summaries = "".join(
        file.read_text() for file in exports_dir.glob("run_summaries/**/*.json")
    )
    expected = {
        "run_id": "third",
        "station_count": 1,
        "health_breakdown": {"low_bikes": 1},
    }
    assert json.loads(summaries) == expected
    attention_df = spark.read.csv(
        str(exports_dir / "attention_top"), header=True, recursiveFileLookup=True
    )
    assert values(attention_df, "run_id") == [("third",)]


def test_publish_replaces_previous_run_only_on_success(spark, tables):
    facts = [
        *(
            make_fact("large", station_id, bikes=bikes)
            for station_id, bikes in zip("abc", (0, 1, 9))
        ),
        *(make_fact("calm", station_id) for station_id in "ab"),
        make_fact("small", "a"),
        make_fact("broken", "orphan"),
    ]
    data = tables(dim_station=[*map(station, "abc")], fact_station_status=facts)

    result_df = drills.publish_named_run(spark, data.folder)

    columns = (
        "requested_run_id",
        "succeeded",
        "published_run_id",
        "low_bikes",
        "queue_position",
    )
    assert values(result_df, "call_number", *columns, "station_name") == [
        (1, "large", True, "large", 2, 1, "Stop a"),
        (1, "large", True, "large", 2, 2, "Stop b"),
        (2, "calm", True, "calm", 0, 0, None),
        (3, "broken", False, "calm", 0, 0, None),
    ]
    failed_only_df = drills.publish_named_run(
        spark, tables(fact_station_status=facts[-1:]).folder
    )
    assert values(failed_only_df, "call_number", *columns) == [
        (3, "broken", False, None, None, 0)
    ]
