"""Tests for shortest paths, clusters, pairs and tours against all-pairs brute-force references."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA
from dockledger.operators import components, mart, pairing, proximity, relays
from dockledger.operators.tours import Truck, plan_tours
from dockledger.plans import rebalancing
from tests import by_hand
from tests.made_up import (
    DEGREES_PER_METRE,
    START_TIME,
    make_timestamp,
    make_fact,
    station,
)
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    collect_rows,
    read_table_rows,
    values,
)

INVENTORY_LEVELS = [(0, 20), (2, 6), (20, 0), (6, 3), (10, 10), (2, 2)]


def _read_history(data_dir):
    return read_table_rows(data_dir, "fact_station_status"), read_table_rows(
        data_dir, "dim_station"
    )


def _make_station_network(seed, station_count, span_m):
    """Generate random stations, a third of them in two dense clusters, and facts for two runs."""
    rng = random.Random(seed)
    stations = []
    for index in range(station_count):
        spread_m = (0, 4, span_m, span_m, span_m, span_m)[index % 6]
        north, east = (
            rng.uniform(0, spread_m) + 150 * (index % 6 == 1) for _ in range(2)
        )
        station_id = f"{rng.randrange(10**6)}-{index}"
        stations.append(
            station(station_id, north, longitude=-73.5 + 1.3 * east * DEGREES_PER_METRE)
        )
    facts = [
        make_fact(
            run_id,
            row["station_id"],
            **dict(zip(("bikes", "docks"), rng.choice(INVENTORY_LEVELS))),
        )
        for run_id in ("one", "two")
        for row in stations
    ]
    return {"dim_station": stations, "fact_station_status": facts}


def test_pairs_and_relays_match_reference_on_edge_case_rows(spark, awkward_dir):
    history = _read_history(awkward_dir)

    assert_rows_equal(
        rebalancing.rebalancing_pairs(spark, awkward_dir), by_hand.pairs(*history)
    )
    assert_rows_equal(
        rebalancing.relay_distance_to_surplus(spark, awkward_dir),
        by_hand.relays(by_hand.get_current_network(*history)),
    )


def test_spatial_jobs_match_reference_on_dense_clusters(spark, tables):
    data_dir = tables(**_make_station_network(1, 300, 2500)).folder

    for job in (
        rebalancing.nearest_alternative_station,
        rebalancing.station_identity_groups,
    ):
        assert_rows_equal(
            job(spark, data_dir), run_reference_query(data_dir, job.__name__)
        )
    assert_rows_equal(
        rebalancing.relay_distance_to_surplus(spark, data_dir),
        by_hand.relays(by_hand.get_current_network(*_read_history(data_dir))),
    )


def test_pruning_candidates_in_dense_runs_preserves_pairs(tables):
    data = tables(**_make_station_network(2, 150, 1500))

    pairs_df = pairing.match_rebalancing_pairs(
        data.facts, data.stations, candidates_per_walk=60
    )

    assert_rows_equal(pairs_df, by_hand.pairs(*_read_history(data.folder)))


def test_equidistant_stations_are_paired_exactly_in_bounded_batches(
    tables, monkeypatch
):
    station_ids = [f"{index:04d}" for index in range(1200)]
    data = tables(
        dim_station=[
            station(station_id, 9 * int(station_id)) for station_id in station_ids
        ],
        fact_station_status=[
            make_fact("r", s, START_TIME, *INVENTORY_LEVELS[int(s) % 2 * 2])
            for s in station_ids
        ],
    )
    batch_sizes, original_walk = [], pairing._walk
    monkeypatch.setattr(
        pairing, "_walk", lambda df: batch_sizes.append(df.count()) or original_walk(df)
    )

    pairs_df = pairing.match_rebalancing_pairs(
        data.facts, data.stations, candidates_per_walk=700
    )

    pairs = values(pairs_df, "donor_station_id", "receiver_station_id")
    assert pairs == list(zip(station_ids[1::2], station_ids[::2]))
    assert max(batch_sizes) == 700


def test_pairing_dense_cluster_materializes_rows_per_station_not_per_pair(
    tables, monkeypatch
):
    data = tables(**_make_station_network(6, 900, 200))
    materialized = []
    original_materialize = pairing.materialize
    monkeypatch.setattr(
        pairing,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )

    pairs_df = pairing.match_rebalancing_pairs(
        data.facts, data.stations, candidates_per_walk=20_000
    )

    assert_rows_equal(pairs_df, by_hand.pairs(*_read_history(data.folder)))
    assert max(df.count() for df in materialized) <= data.facts.count()


@pytest.mark.usefixtures("slice_small_groups")
def test_hot_tile_is_distributed_across_partitions(tables, settings):
    stations_df = tables(**_make_station_network(7, 600, 20_000)).stations
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    def count_pairs_per_partition(hot_tiles):
        pairs_df = proximity.join_within_radius(
            stations_df, stations_df, 300, DEFAULT_AREA, crowds=hot_tiles
        )
        return [
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    pair_counts = count_pairs_per_partition(
        proximity.find_hot_tiles(stations_df, 300, DEFAULT_AREA)
    )

    assert max(pair_counts) < 0.35 * sum(pair_counts) and sum(pair_counts) == sum(
        count_pairs_per_partition(None)
    )


def test_connected_components_span_multiple_blocks_with_sparse_edges(tables):
    network = _make_station_network(3, 400, 2600)
    stations_df = tables(**network).stations
    expected = {row["station_id"]: row["station_id"] for row in network["dim_station"]}
    for left, right in itertools.combinations(network["dim_station"], 2):
        if by_hand.metres(left, right) <= 200:
            min_label, max_label = sorted(
                (expected[left["station_id"]], expected[right["station_id"]])
            )
            expected = {
                station_id: min_label if label == max_label else label
                for station_id, label in expected.items()
            }

    edges_df = proximity.build_connectivity_edges(stations_df, 200, DEFAULT_AREA)
    components_df = components.with_components(
        stations_df, edges_df, links_per_block=300
    )

    assert dict(values(components_df, "station_id", "component")) == expected
    assert edges_df.count() < 5 * len(expected)


def _compute_blocked_relay_distances(data, points_per_block):
    current_df = mart.enrich_with_stations(
        data.classified().where("run_id = 'two'"), data.stations
    )
    return relays.compute_relay_distances(current_df, points_per_block=points_per_block)


def test_relay_distances_converge_on_long_path(tables):
    station_ids = ["z", *(f"n{n}" for n in range(1, 2000)), "y"]
    data = tables(
        dim_station=[
            station(station_id, 10 * n) for n, station_id in enumerate(station_ids)
        ],
        fact_station_status=[
            make_fact("two", s, docks=10 * s.startswith("n")) for s in station_ids
        ],
    )

    distances_df = _compute_blocked_relay_distances(data, points_per_block=500)

    expected = [
        (s, *min((10 * n, "z"), (20_000 - 10 * n, "y")))
        for n, s in enumerate(station_ids)
    ]
    assert values(distances_df, *distances_df.columns) == sorted(expected)


def test_relays_cross_blocks_when_distance_updates_exceed_task_limit(tables):
    data = tables(**_make_station_network(5, 360, 1500))

    distances_df = _compute_blocked_relay_distances(data, points_per_block=30)

    assert_rows_equal(
        distances_df,
        by_hand.relays(by_hand.get_current_network(*_read_history(data.folder))),
    )


def _plan_and_validate_tours(spark, data_dir, truck):
    """Plan the tours, assert that each is feasible for the given truck, and return them."""
    facts, stations = _read_history(data_dir)
    network = by_hand.get_current_network(facts, stations)
    rows = collect_rows(
        rebalancing.rebalancing_truck_routes(spark, data_dir, truck=truck)
    )
    sorted_facts = sorted(facts, key=lambda row: (row["snapshot_at"], row["run_id"]))
    latest_health = {row["station_id"]: by_hand.health(row) for row in sorted_facts}
    known_ids = [row["station_id"] for row in stations]
    shortage_ids = [s for s in known_ids if latest_health.get(s, "").startswith("low")]
    assert sorted(row["station_id"] for row in rows) == sorted(shortage_ids)
    for row in rows:
        assert (row["action"] in ("stale", "misplaced")) == (
            row["station_id"] not in network
        )

    tours = {}
    for row in sorted(rows, key=lambda row: row["stop_number"] or 0):
        if row["action"] in ("collect", "deliver"):
            tours.setdefault(row["tour_id"], []).append(row)
    for stops in tours.values():
        assert [stop["stop_number"] for stop in stops] == list(range(1, len(stops) + 1))
        assert len(stops) <= truck.max_stops
        load = 0
        for previous_stop, stop in zip([stops[0], *stops], stops):
            state = network[stop["station_id"]]
            is_full = by_hand.health(state) == "low_docks"
            load_delta = stop["bikes_moved"] if is_full else -stop["bikes_moved"]
            load += load_delta
            assert stop["action"] == ("collect" if is_full else "deliver")
            assert 0 <= load == stop["load_after"] <= truck.capacity
            state_after = make_fact("", "", bikes=state["bikes_available"] - load_delta)
            state_after["docks_available"] = state["docks_available"] + load_delta
            assert stop["health_after"] == by_hand.health(state_after)
            assert stop["health_after"] in ("healthy", stop["health_status"])
            assert stop["leg_m"] == by_hand.metres(previous_stop, stop)
        assert load == 0
    return list(tours.values())


def test_tours_are_feasible_on_edge_case_rows(spark, awkward_dir):
    assert _plan_and_validate_tours(spark, awkward_dir, Truck(capacity=6, max_stops=4))


def test_tours_rebalance_most_stations_and_beat_baseline_distance(spark, tables):
    data_dir = tables(**_make_station_network(4, 1200, 3000)).folder
    network = by_hand.get_current_network(*_read_history(data_dir))
    inventories = [
        (row["bikes_available"], row["docks_available"]) for row in network.values()
    ]
    rebalanceable = [
        inventory for inventory in inventories if inventory in INVENTORY_LEVELS[:4]
    ]

    stops = [
        stop
        for tour in _plan_and_validate_tours(spark, data_dir, Truck())
        for stop in tour
    ]

    assert sum(stop["health_after"] == "healthy" for stop in stops) > 0.95 * len(
        rebalanceable
    )
    baseline_route = sorted(stops, key=lambda stop: stop["station_name"])
    baseline_distance_m = sum(
        by_hand.metres(a, b) for a, b in itertools.pairwise(baseline_route)
    )
    assert sum(stop["leg_m"] for stop in stops) < 0.15 * baseline_distance_m


def test_splitting_dense_district_across_crews_adds_little_distance(tables):
    rng = random.Random(8)
    offsets_m = [
        (200 + rng.uniform(0, 1500), rng.uniform(0, 1500)) for _ in range(1200)
    ]
    data = tables(
        dim_station=[
            station(str(n), north, longitude=-73.5 + 1.3 * east * DEGREES_PER_METRE)
            for n, (north, east) in enumerate(offsets_m)
        ],
        fact_station_status=[
            make_fact("r", str(n), START_TIME, *INVENTORY_LEVELS[n % 2 * 2])
            for n in range(1200)
        ],
    )
    current_df = mart.with_stations(data.facts, data.stations).withColumn(
        "is_stale", F.lit(False)
    )

    def compute_tour_metrics(stops_per_crew):
        tours_df = plan_tours(current_df, stops_per_crew=stops_per_crew)
        return tours_df.agg(
            F.count_if(F.col("health_after") == "healthy"), F.sum("leg_m")
        ).first()

    (rebalanced, distance_m), (unsplit_rebalanced, unsplit_distance_m) = map(
        compute_tour_metrics, (200, 1200)
    )

    assert rebalanced == unsplit_rebalanced and distance_m < 1.1 * unsplit_distance_m


def test_stations_excluded_from_routes_are_listed_with_reason(spark, tables):
    data = tables(
        dim_station=[
            *map(station, ("new", "day", "old")),
            station("far", latitude=0.0),
        ],
        fact_station_status=[
            make_fact("r2", "new", make_timestamp(24), 20, 0),
            make_fact("r1", "day", make_timestamp(0), 0, 20),
            make_fact("r0", "old", make_timestamp(0, -1), 0, 20),
            make_fact("r2", "far", make_timestamp(24), 0, 20),
        ],
    )

    routes_df = rebalancing.rebalancing_truck_routes(spark, data.folder)

    expected = {"new": "collect", "day": "deliver", "old": "stale", "far": "misplaced"}
    assert dict(values(routes_df, "station_id", "action")) == expected


def test_collinear_stations_in_one_district_are_visited_in_order(spark, tables):
    inventories = [(20, 0), (0, 20)] * 3
    data = tables(
        dim_station=[
            station(station_id, 500 + 100 * n) for n, station_id in enumerate("eafcdb")
        ],
        fact_station_status=[
            make_fact("r", s, START_TIME, *inventory)
            for s, inventory in zip("eafcdb", inventories)
        ],
    )

    (tour,) = _plan_and_validate_tours(spark, data.folder, Truck())

    assert "".join(stop["station_id"] for stop in tour) == "eafcdb"
    assert {stop["bikes_moved"] for stop in tour} == {10}


def test_depot_trips_respect_truck_limits_and_are_ordered_by_efficiency(
    spark, medium_dir
):
    depots = {
        d["depot_id"]: d
        for d in read_table_rows(medium_dir, "truck_depots")
        if d["trucks"]
    }

    rows = collect_rows(rebalancing.depot_truck_trips(spark, medium_dir))

    routes_without_depots_df = rebalancing.rebalancing_truck_routes(spark, medium_dir)
    assert values(rows, "station_id") == values(routes_without_depots_df, "station_id")
    trips, efficiency_by_depot = {}, {}
    for row in sorted(
        (row for row in rows if row["stop_number"]), key=lambda r: r["stop_number"]
    ):
        trips.setdefault(
            (row["depot_id"], row["trip_number"], row["truck_number"]), []
        ).append(row)
    for (depot_id, trip, truck), stops in sorted(trips.items()):
        depot = depots[depot_id]
        assert (trip - 1) * depot["trucks"] + truck - 1 == len(
            efficiency_by_depot.setdefault(depot_id, [])
        )
        assert len(stops) <= depot["max_stops"] and stops[-1]["load_after"] == 0
        for stop in stops:
            assert 0 <= stop["load_after"] <= depot["truck_capacity"]
            nearest_depot_m = min(
                by_hand.metres(stop, other) for other in depots.values()
            )
            assert by_hand.metres(stop, depot) == nearest_depot_m
        distance_m = sum(
            by_hand.metres(a, b) for a, b in itertools.pairwise([depot, *stops, depot])
        )
        assert {stop["trip_m"] for stop in stops} == {distance_m}
        efficiency_by_depot[depot_id].append(
            sum(s["health_after"] == "healthy" for s in stops) / (distance_m + 1)
        )
    assert all(
        scores == sorted(scores, reverse=True)
        for scores in efficiency_by_depot.values()
    )
    assert sum(map(len, trips.values())) > 0.7 * len(rows)
