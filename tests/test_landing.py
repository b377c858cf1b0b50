"""Tests for landing synthetic captures across multiple calls."""

import json
from pathlib import Path

from dockledger.plans import landing
from dockledger.zones.workspace import Workspace
from tests.made_up import FEEDS, make_timestamp, make_capture, make_documents, listing
from tests.support import values


def test_landing_is_idempotent_and_rejects_unsafe_run_ids(spark, tables, work_dir):
    bodies = make_documents([], [])
    data = tables(
        feed_captures=[
            make_capture(1, "", make_timestamp(0, -0.5), bodies),
            make_capture(2, "../up", make_timestamp(), bodies),
        ]
    )

    first_outcomes, replay_outcomes = (
        set(
            values(
                landing.land_snapshots(spark, data.folder, work_dir),
                "run_id",
                "outcome",
            )
        )
        for _ in range(2)
    )

    assert first_outcomes == {("20260503T235959Z", "new"), ("../up", "invalid_run_id")}
    assert replay_outcomes == {
        ("20260503T235959Z", "identical"),
        ("../up", "invalid_run_id"),
    }
    zone = Workspace(spark, work_dir).raw
    assert values(zone.files, "run_id") == [("20260503T235959Z",)] * 3
    assert values(zone.refusals, "capture_id") == [(2,)] * 3


def test_manifests_are_json_objects_and_unchanged_on_replay(spark, tables, work_dir):
    bodies = make_documents([listing("é")], [])
    attempts = (
        [make_capture(1, "r", make_timestamp(1), bodies | {"weather": None})],
        [make_capture(2, "r", make_timestamp(2, 0.000001), bodies)],
        [
            make_capture(3, "r", make_timestamp(0), bodies),
            make_capture(4, "r", make_timestamp(3), bodies | {"weather": "other"}),
        ],
    )
    manifests = [
        values(
            landing.checksum_manifest(
                spark, tables(feed_captures=captures).folder, work_dir
            ),
            "captured_at",
        )
        for captures in attempts
    ]

    assert manifests == [[], *[[(make_timestamp(2, 0.000001),)] * 3] * 2]
    zone = Workspace(spark, work_dir).raw
    assert values(zone.files, "source_name", "body", "landed_by") == [
        (feed, bodies[feed], landed_by) for feed, landed_by in zip(FEEDS, (1, 1, 2))
    ]
    assert values(zone.refusals, "capture_id", "reason") == [
        (1, "missing"),
        (4, "conflict"),
    ]
    manifest_json = "".join(
        file.read_text() for file in Path(work_dir).glob("raw/raw_manifests/*/*.json")
    )
    assert [
        source["source_name"] for source in json.loads(manifest_json)["sources"]
    ] == list(FEEDS)
