"""Tests for cross-station and spatial reports against hand-computed expected results."""

import pytest

from dockledger.plans import health, landing, quality, rebalancing, reliability
from tests.made_up import make_timestamp, make_fact, make_landed_run, station
from tests.support import values


def _make_hourly_history(**bikes_by_station):
    """Build one fact per station per hour from the given bike counts."""
    return [
        make_fact(f"r{hour}", station_id, make_timestamp(hour), bikes)
        for station_id, bike_counts in bikes_by_station.items()
        for hour, bikes in enumerate(bike_counts)
    ]


@pytest.fixture
def town_dir(tables):
    stations = [
        station("a", 10, station_name="Twin"),
        station("b", 20, station_name="Twin", station_type=None, capacity=0),
        station("c", 30, region_id=None, capacity=10),
        station("d", 40, station_name="twin", region_id=None, latitude=41.6),
    ]
    facts = _make_hourly_history(
        a=[0, 10, 10], b=[1], c=[0, 0, 5], d=[2, 2], orphan=[0, 0, 0]
    )
    return tables(dim_station=stations, fact_station_status=facts).folder


def test_persistent_constraints_group_by_name_and_require_three_facts(spark, town_dir):
    constraints_df = health.persistent_constraints(spark, town_dir)

    assert values(constraints_df, *constraints_df.columns) == [
        (1, "Stop c", 3, 0.667, 1.7, 10.0),
        (2, "Twin", 4, 0.5, 5.3, 10.0),
    ]


def test_health_share_excludes_orphans_and_ranks_by_count(spark, town_dir):
    shares_df = health.health_share(spark, town_dir)

    assert values(shares_df, *shares_df.columns) == [
        ("r0", "low_bikes", 4, 100.0, 1),
        ("r1", "healthy", 1, 33.3, 2),
        ("r1", "low_bikes", 2, 66.7, 1),
        ("r2", "healthy", 2, 100.0, 1),
    ]


def test_rollup_distinguishes_null_region_or_type_from_totals(spark, town_dir):
    rollup_df = health.region_health_rollup(spark, town_dir)

    assert values(
        rollup_df, "rollup_level", "region_id", "station_type", "stations", "low_bikes"
    ) == [
        ("network", None, None, 4, 6),
        ("region", None, None, 2, 4),
        ("region", "1", None, 2, 2),
        ("region_type", None, "classic", 2, 4),
        ("region_type", "1", None, 1, 1),
        ("region_type", "1", "classic", 1, 1),
    ]
    network_total = rollup_df.where("rollup_level = 'network'").first()
    assert network_total.avg_fill_ratio == pytest.approx((1 + 0.5 + 0.2) / 8)


def test_grid_cell_weights_stations_equally(spark, town_dir):
    (cell,) = health.health_map_grid(spark, town_dir).collect()

    assert cell[1:] == (
        8180,
        -14700,
        3,
        30,
        pytest.approx((1 / 3 + 1 + 2 / 3) / 3),
        "b",
        1.0,
    )


def test_nearest_alternative_is_in_service_and_within_300_metres(spark, tables):
    offsets_m = {"empty": 0, "off": 10, "edge": 300, "also": -300, "lonely": 601}
    overrides = {
        "empty": {"bikes": 3},
        "off": {"is_renting": False},
        "lonely": {"docks": 3},
    }
    data = tables(
        dim_station=[
            station(station_id, north) for station_id, north in offsets_m.items()
        ],
        fact_station_status=[
            make_fact("r", station_id, **overrides.get(station_id, {}))
            for station_id in offsets_m
        ],
    )

    alternatives_df = rebalancing.nearest_alternative_station(spark, data.folder)

    assert values(alternatives_df, *alternatives_df.columns[1:]) == [
        ("empty", "low_bikes", "also", 300, 10),
        ("lonely", "low_docks", None, None, None),
    ]


def test_clusters_connect_within_200_metres_and_require_25_percent_shortage_rate(
    spark, tables
):
    offsets_m = {"c": 0, "b": 200, "d": 400, "rare": 500, "thin": 500, "a": 601}
    histories_at_threshold = dict.fromkeys("abcd", [0, 9, 9, 9])
    data = tables(
        dim_station=[
            station(station_id, north) for station_id, north in offsets_m.items()
        ],
        fact_station_status=_make_hourly_history(
            **histories_at_threshold, rare=[0, 9, 9, 9, 9], thin=[0, 0]
        ),
    )

    clusters_df = rebalancing.shortage_clusters(spark, data.folder)

    expected = [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]
    assert values(clusters_df, "station_id", "cluster_id", "cluster_size") == expected


def test_sites_match_same_name_within_50_metres_and_any_name_within_5(spark, tables):
    stations = [
        station("a", 0, station_name="Elm  St"),
        station("b", 50, station_name=" elm\tST", first_seen_at=make_timestamp(-1)),
        station("c", 55),
        station("d", 61),
        station("e", 101, station_name="Elm St"),
    ]

    sites_df = rebalancing.station_identity_groups(
        spark, tables(dim_station=stations).folder
    )

    assert [
        site_id for _, site_id in values(sites_df, "station_id", "site_id")
    ] == list("bbbde")


def test_capacity_check_uses_modal_total_and_breaks_ties_by_largest(spark, tables):
    data = tables(
        dim_station=[station("tie"), station("few"), station("none", capacity=None)],
        fact_station_status=_make_hourly_history(
            tie=[10, 11], few=[9, 9, 10], none=[10]
        ),
    )

    mismatches_df = quality.capacity_mismatches(spark, data.folder)

    assert values(
        mismatches_df, "station_id", "under_capacity", "usual_total", "verdict"
    ) == [
        ("few", 2, 19, "overstated"),
        ("none", None, 20, "undeclared"),
        ("tie", 0, 21, "understated"),
    ]


def test_only_fully_identical_snapshots_count_as_duplicates(spark, tables):
    runs = {"y": "ab", "x": "ba", "part": "a", "more": "abc"}
    facts = [
        make_fact(run_id, station_id, last_reported_at=None)
        for run_id in runs
        for station_id in runs[run_id]
    ]

    duplicates_df = quality.repeated_snapshots(
        spark, tables(fact_station_status=facts).folder
    )

    assert values(duplicates_df, *duplicates_df.columns) == [
        ("x", "x", 2, 2, make_timestamp()),
        ("y", "x", 2, 2, make_timestamp()),
    ]


def test_weekend_starts_at_midnight_utc(spark, tables):
    bikes_by_time = {
        make_timestamp(23): 1,
        make_timestamp(47): 2,
        make_timestamp(71): 7,
        make_timestamp(120, -1): 30,
        make_timestamp(120): 4,
    }
    facts = [
        make_fact(f"r{bikes}", "a", snapshot_at, bikes)
        for snapshot_at, bikes in bikes_by_time.items()
    ]
    data = tables(dim_station=[station("a")], fact_station_status=facts)

    profile_df = reliability.station_hour_profile(spark, data.folder)

    assert values(
        profile_df, "day_type", "hour_of_day", "median_bikes", "low_bikes_share"
    ) == [
        ("weekday", 23, 4.5, 0.5),
        ("weekend", 0, 4.0, 0.0),
    ]


def test_fact_is_listed_once_per_failed_quality_check(spark, tables):
    data = tables(
        dim_station=[station("7", latitude=41.5), station("far", longitude=-72.49)],
        fact_station_status=[
            make_fact("r", "7", ebikes_available=-1),
            make_fact("r", "007", bikes=-1, docks=-1),
            make_fact("r", "far"),
        ],
    )

    violations_df = quality.quality_offending_rows(spark, data.folder)

    assert values(violations_df, "station_id", "check_name") == [
        ("007", "no_orphan_station_status"),
        ("007", "nonnegative_inventory"),
        ("far", "valid_station_coordinates"),
    ]


def test_checksum_verification_classifies_each_integrity_failure(spark, tables):
    run = make_landed_run(
        "r", make_timestamp(), dict.fromkeys(("same", "cut", "changed", "lost"), "é1")
    )
    bodies = {"same": "é1", "cut": "é", "changed": "é2", "added": ""}
    files = [
        {"run_id": "r", "source_name": name, "body": body}
        for name, body in bodies.items()
    ]
    data = tables(raw_manifests=run["raw_manifests"], raw_files=files)

    assert values(
        landing.verify_raw_checksums(spark, data.folder), "source_name", "verdict"
    ) == [
        ("added", "unlisted"),
        ("changed", "digest_mismatch"),
        ("cut", "size_mismatch"),
        ("lost", "file_missing"),
        ("same", "ok"),
    ]
