"""Tests for the CLI and the fallback shared directory used by jobs."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from dockledger import Thresholds
from dockledger.cli import main
from dockledger.session import get_shared_dir
from dockledger.zones.workspace import Workspace
from tests.made_up import (
    make_timestamp,
    make_capture,
    make_documents,
    make_fact,
    listing,
    make_status_record,
    station,
)


@pytest.fixture
def data_dir(tables):
    facts = [make_fact("good", "a", bikes=5), make_fact("bad", "orphan")]
    return tables(dim_station=[station("a")], fact_station_status=facts).folder


def test_job_reads_settings_from_flags(data_dir, work_dir):
    flags = ["--low-bikes", "5", "--output", work_dir, "--format", "json"]

    assert main(["attention_top", data_dir, *flags]) == 0

    output = json.loads(
        "".join(file.read_text() for file in Path(work_dir).glob("*.json"))
    )
    assert (output["run_id"], output["health_status"]) == ("good", "low_bikes")


def test_exit_code_distinguishes_failed_run_from_invalid_flags(data_dir, capsys):
    assert main(["quality_gate", data_dir, "--run-id", "good"]) == 0
    assert main(["quality_gate", data_dir, "--run-id", "bad"]) == 1
    assert "no_orphan_station_status" in capsys.readouterr().err
    with pytest.raises(SystemExit) as exc_info:
        main(["health_share", data_dir, "--low-docks", "-1"])
    assert exc_info.value.code == 2


def test_overriding_one_threshold_preserves_the_other_and_failed_run_exits_1(
    spark, tables, work_dir, capsys
):
    valid_docs, invalid_docs = (
        make_documents([listing("a")], [make_status_record("a", bikes)])
        for bikes in (9, -1)
    )
    data = tables(
        feed_captures=[
            make_capture(1, "good", make_timestamp(), valid_docs),
            make_capture(2, "bad", make_timestamp(), invalid_docs),
        ]
    )
    command = [
        "snapshot_run_end_to_end",
        data.folder,
        "--work-dir",
        work_dir,
        "--run-id",
    ]

    assert main([*command, "good", "--low-bikes", "5", "--low-docks", "8"]) == 0
    assert main([*command, "bad", "--low-bikes", "6"]) == 1

    assert "nonnegative_inventory" in capsys.readouterr().err
    assert Workspace(spark, work_dir).warehouse.thresholds() == Thresholds(6, 8)
    assert main([*command, "unknown"]) == 1
    assert (
        spark.read.json(f"{work_dir}/exports/latest_run/run_summaries").first().run_id
        == "good"
    )


def test_failed_publish_preserves_previous_reports(data_dir, work_dir):
    command = ["publish_run", data_dir, "--work-dir", work_dir, "--run-id"]

    assert [main([*command, run_id]) for run_id in ("good", "bad", "' OR 1 --")] == [
        0,
        1,
        1,
    ]

    files = Path(work_dir).glob("exports/latest_run/run_summaries/*.json")
    assert json.loads("".join(file.read_text() for file in files))["run_id"] == "good"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
