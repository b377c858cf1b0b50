"""Tests for reading, staging and sampling landed documents. Corrupt documents are synthetic."""

import csv
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pytest

from dockledger.plans import landing, staging
from dockledger.sources.formats import CSV
from dockledger.zones import raw, samples
from dockledger.zones import staging as staging_zone
from dockledger.zones.workspace import Workspace
from tests import by_hand
from tests.made_up import (
    FEEDS,
    make_timestamp,
    make_documents,
    make_landed_run,
    listing,
    make_status_record,
    union_tables,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows, values


def _read_raw_tables(data_dir):
    files = by_hand.group_files_by_run(read_table_rows(data_dir, "raw_files"))
    return files, {
        row["run_id"]: row for row in read_table_rows(data_dir, "raw_manifests")
    }


def test_staging_matches_reference_implementation(spark, awkward_dir, work_dir):
    files, manifests = _read_raw_tables(awkward_dir)
    runs = {run_id: by_hand.StagingResult("incomplete") for run_id in files}
    runs |= {run_id: by_hand.stage(files.get(run_id, {})) for run_id in manifests}
    staged_runs = {
        run_id: run for run_id, run in runs.items() if run.outcome == "staged"
    }

    report = staging.stage_raw_runs(spark, awkward_dir, work_dir)

    row_counts = {
        run_id: (len(run.stations), len(run.status), 1)
        for run_id, run in staged_runs.items()
    }
    expected = [
        (r, run.outcome, *row_counts.get(r, [None] * 3)) for r, run in runs.items()
    ]
    assert_rows_equal(report, [dict(zip(report.columns, row)) for row in expected])
    assert len({run.outcome for run in runs.values()}) == 4

    staged = Workspace(spark, work_dir).staging.staged()
    expected_stations = [
        {"run_id": r} | row for r, run in staged_runs.items() for row in run.stations
    ]
    assert_rows_equal(staged.stations.drop("captured_at"), expected_stations)


def test_restaging_overwrites_only_affected_runs(spark, tables, work_dir):
    two_station_docs = make_documents(
        [listing("a"), listing("b")], [make_status_record("a")]
    )
    first_batch = union_tables(
        *(
            make_landed_run(run_id, make_timestamp(), two_station_docs)
            for run_id in ("kept", "shrunk", "spoilt")
        )
    )
    second_batch = union_tables(
        make_landed_run("shrunk", make_timestamp(), make_documents([listing("a")], [])),
        make_landed_run(
            "spoilt", make_timestamp(), two_station_docs | {"weather": "[]"}
        ),
    )
    staging.stage_raw_runs(spark, tables(**first_batch).folder, work_dir)

    report = staging.stage_raw_runs(spark, tables(**second_batch).folder, work_dir)

    assert values(report, *report.columns) == [
        ("kept", "staged", 2, 1, 1),
        ("shrunk", "staged", 1, 0, 1),
        ("spoilt", "bad_document", None, None, None),
    ]
    assert Workspace(spark, work_dir).staging.staged().stations.count() == 3


def test_json_edge_cases_are_parsed_exactly(spark, tables):
    status_json = """{"last_updated": "soon", "last_updated": 253402300799.999999, "data": {"stations": [
        {"station_id": 1, "station_id": "last", "Num_Bikes_Available": 9, "last_reported": 1.7e9},
        {"station_id": -12345678901234567890123, "num_bikes_available": 1E1, "is_renting": "TrUe",
         "last_reported": -62135596800.000001},
        {"station_id": " ", "num_bikes_available": -0, "last_reported": "0.0000016"}]}}"""
    data = tables(
        **make_landed_run("r", make_timestamp(), {"station_status": status_json})
    )

    flat_df = staging.flatten_status(spark, data.folder)

    assert values(
        flat_df, "station_id", "bikes_available", "is_renting", "last_reported_at"
    ) == [
        (" ", 0, None, datetime(1970, 1, 1, 0, 0, 0, 2, tzinfo=UTC)),
        ("-12345678901234567890123", None, True, None),
        ("last", None, None, datetime.fromtimestamp(1.7e9, UTC)),
    ]
    assert set(values(flat_df, "snapshot_at")) == {(datetime.max.replace(tzinfo=UTC),)}
    drift = landing.feed_schema_drift(spark, data.folder).where(
        "field_name = 'station_id'"
    )
    assert values(drift, "json_type", "record_count") == [("number", 1), ("string", 2)]


def test_directory_scan_quarantines_invalid_documents(
    spark, tables, tmp_path, work_dir
):
    bodies = {
        ("007", "station_status"): '{\n "data": {\n  "stations": [1, 2]\n }\n}\n',
        ("007", "weather"): "",
        ("a+b c%20é", "weather"): '{"wind": NaN}',
        ("a+b c%20é", "station_status"): '{"stations": [],}',
        ("007", "manifest"): "{}",
    }
    for (run_id, source), body in bodies.items():
        (tmp_path / "files" / run_id).mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / run_id / f"{source}.json").write_text(body)

    scanned_df = landing.scan_raw_documents(
        spark, tables().folder, work_dir, str(tmp_path / "files")
    )

    assert values(scanned_df, *scanned_df.columns) == [
        ("007", "station_status", "object", 2),
        ("007", "weather", "empty", None),
        ("a+b c%20é", "station_status", "malformed", None),
        ("a+b c%20é", "weather", "malformed", None),
    ]
    quarantined = collect_rows(
        Workspace(spark, work_dir).store("quarantine").read(raw.QUARANTINE)
    )
    assert sorted(row["reason"] for row in quarantined) == [
        "empty",
        "malformed",
        "malformed",
    ]
    assert all(
        row["body"] == bodies[row["run_id"], row["source_name"]] for row in quarantined
    )


def test_refresh_sample_keeps_full_records_and_overwrites_previous_sample(
    spark, awkward_dir, work_dir
):
    files, manifests = _read_raw_tables(awkward_dir)
    expected_docs, expected_summary = {}, []
    for run_id in manifests:
        parsed = [
            by_hand.parse_document(files.get(run_id, {}).get(feed, ""))
            for feed in FEEDS
        ]
        if None not in parsed:
            station_records = by_hand.extract_records(parsed[0])[:200]
            ids = [by_hand.get_station_id(record) for record in station_records]
            valid_ids = set(ids) - {None}
            status_records = [
                r
                for r in by_hand.extract_records(parsed[1])
                if by_hand.get_station_id(r) in valid_ids
            ]
            for document, records in zip(parsed, (station_records, status_records)):
                document["data"] = {"stations": records}
            expected_docs |= {
                (run_id, feed): document for feed, document in zip(FEEDS, parsed)
            }
            expected_summary.append(
                (
                    run_id,
                    len(station_records),
                    len(status_records),
                    ids[-1] if ids else None,
                )
            )
    provenance = landing.sample_provenance(
        spark, awkward_dir, work_dir, station_limit=0
    )

    summary_df = landing.refresh_sample(spark, awkward_dir, work_dir)

    assert values(summary_df, *summary_df.columns) == sorted(expected_summary)
    sample = Workspace(spark, work_dir).sample
    stored = values(sample.read(samples.DOCUMENTS), "run_id", "source_name", "body")
    assert len(stored) == len(expected_docs)
    assert {
        (run, feed): by_hand.parse_document(body) for run, feed, body in stored
    } == expected_docs
    assert all(
        body == files[run][feed] for run, feed, body in stored if feed == "weather"
    )
    counts = values(
        sample.read(samples.PROVENANCE), "run_id", "station_count", "status_count"
    )
    assert counts == sorted(row[:3] for row in expected_summary)
    assert values(provenance.where("run_id = 'extra'"), "url", "station_count") == [
        (f"https://feeds.example/{feed}", 0) for feed in FEEDS
    ]


def test_sample_preserves_json_values_verbatim(spark, tables, work_dir):
    record = '{"station_id": 7.0, "n": [20.0, 1e400, -0, 0.%s], "s": "\\u00e9 ]},"}' % (
        "12" * 20
    )
    feed = f'{{"x": [], "stations": [ {record} ,\n 2]}}'
    text = f' {{"v" : 1.50, "data": 1, "d\\u0061ta": {feed}, "z": 1E2}}'
    data = tables(
        **make_landed_run(
            "r", make_timestamp(), make_documents([], [], station_information=text)
        )
    )

    summary_df = landing.refresh_sample(spark, data.folder, work_dir, station_limit=1)

    assert values(summary_df, "station_count", "last_station_id") == [(1, None)]
    stored = Workspace(spark, work_dir).sample.read(samples.DOCUMENTS)
    expected = f'{{"v":1.50,"data":{{"stations":[{record}]}},"z":1E2}}'
    assert (
        dict(values(stored, "source_name", "body"))["station_information"] == expected
    )


def test_negative_station_limit_is_rejected(spark, small_dir):
    with pytest.raises(ValueError, match="station_limit"):
        landing.refresh_sample(spark, small_dir, station_limit=-1)


def test_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, awkward_dir, work_dir
):
    stations = staging.staging_csv_round_trip(spark, awkward_dir, work_dir)

    store = Workspace(spark, work_dir).store("handover")
    reloaded_tables = {
        "staged_stations": stations,
        "staged_status": store.read(staging_zone.STATUS),
        "staged_weather": store.read(staging_zone.WEATHER),
    }
    for name, df in reloaded_tables.items():
        source_rows = read_table_rows(awkward_dir, name)
        assert_rows_equal(
            df, [{k: None if v == "" else v for k, v in r.items()} for r in source_rows]
        )
        with next(Path(work_dir).glob(f"handover/{name}/*/*.csv")).open(
            encoding="utf-8"
        ) as file:
            assert next(csv.reader(file)) == df.columns


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = " \t\r\n\",\\#\x00\ufeff\u2028aé'"
    strings = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product(characters, repeat=size)
    ]
    folder = str(tmp_path / "rows")
    rows = list(zip(strings, reversed(strings)))

    CSV.write(spark.createDataFrame(rows, "a string, b string").coalesce(1), folder)

    assert values(
        CSV.reader(spark, "a string, b string").load(folder), "a", "b"
    ) == sorted(rows)


@pytest.mark.parametrize("content", ["a,b\nx,many\n", "a,b\nx,1,2\n", "b,a\n1,2\n"])
def test_malformed_csv_raises_on_read(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="rows.csv"):
        CSV.reader(spark, "a string, b int").load(str(tmp_path)).collect()
