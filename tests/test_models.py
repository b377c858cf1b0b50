"""Tests for model accuracy on holdout data and the error bounds of approximate aggregates."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from dockledger.plans import health, learning, quality
from dockledger.plans.statements import build_query
from dockledger.sources.tables import STATION_TRIPS
from tests.made_up import make_timestamp, make_fact, station, weather
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    collect_rows,
    run_sql,
    read_table_rows,
    values,
)


def _load_holdout_examples(data_dir, horizon_hours, columns):
    return run_sql(
        data_dir,
        f"""
        WITH readings AS ({build_query("hourly_readings")}), examples AS (
            SELECT a.station_id, a.clock_hour AT TIME ZONE 'UTC' AS hour_start, {columns}
            FROM readings AS a JOIN readings AS b
              ON b.station_id = a.station_id AND b.clock_hour = a.clock_hour + to_hours({horizon_hours})
            WHERE a.station_id IN (SELECT station_id FROM dim_station))
        SELECT * FROM examples
        QUALIFY dense_rank() OVER (ORDER BY hour_start)
            > 4 * count(DISTINCT hour_start) OVER () // 5
        """,
    )


def _mean_squared_error(errors):
    return float(np.mean(np.square(errors)))


def test_constraint_probabilities_beat_constant_and_persistence_baselines(
    spark, medium_dir
):
    scored = learning.predict_next_constraint(spark, medium_dir).toArrow()

    labels = """a.health_status != 'healthy' AS constrained_now,
                b.health_status != 'healthy' AS constrained_next"""
    assert_rows_equal(
        scored.drop_columns("probability"),
        _load_holdout_examples(medium_dir, 1, labels),
    )
    rows = scored.to_pandas()
    y_true = rows.constrained_next.astype(float)
    assert rows.probability.between(0, 1).all()
    mse = _mean_squared_error(rows.probability - y_true)
    assert mse < y_true.var() and mse < 0.85 * _mean_squared_error(
        rows.constrained_now - y_true
    )


def test_constraint_probabilities_do_not_leak_future_data(spark, tables, small_dir):
    scored = collect_rows(learning.predict_next_constraint(spark, small_dir))
    cutoff = min(row["hour_start"] for row in scored) + timedelta(hours=3)
    perturbed_facts = [
        (
            row | {"bikes_available": 0, "is_renting": False}
            if row["snapshot_at"] >= cutoff
            else row
        )
        for row in read_table_rows(small_dir, "fact_station_status")
    ]
    stations = read_table_rows(small_dir, "dim_station")
    data = tables(dim_station=stations, fact_station_status=perturbed_facts)

    rescored = collect_rows(learning.predict_next_constraint(spark, data.folder))

    def get_scores_before_cutoff(rows):
        earlier_rows = (row for row in rows if row["hour_start"] < cutoff)
        return {
            (row["station_id"], row["hour_start"]): row["probability"]
            for row in earlier_rows
        }

    assert get_scores_before_cutoff(rescored) == pytest.approx(
        get_scores_before_cutoff(scored), abs=1e-6
    )


def test_bike_forecasts_beat_persistence_baseline_without_leakage(
    spark, tables, awkward_dir
):
    scored = learning.forecast_bikes_available(spark, awkward_dir).toArrow()

    labels = "a.bikes_available AS bikes_now, b.bikes_available AS bikes_later"
    assert_rows_equal(
        scored.drop_columns("predicted_bikes"),
        _load_holdout_examples(awkward_dir, 3, labels),
    )
    rows = scored.to_pandas()
    assert rows.predicted_bikes.between(0, 200).all()
    mse = _mean_squared_error(rows.predicted_bikes - rows.bikes_later)
    assert mse < 0.85**2 * _mean_squared_error(rows.bikes_now - rows.bikes_later)

    cutoff = rows.hour_start.min().to_pydatetime() + timedelta(hours=1)
    perturbed_facts = [
        row | {"bikes_available": 99} if row["snapshot_at"] >= cutoff else row
        for row in read_table_rows(awkward_dir, "fact_station_status")
    ]
    stations = read_table_rows(awkward_dir, "dim_station")
    data = tables(dim_station=stations, fact_station_status=perturbed_facts)
    first_hour_forecasts = [
        [
            row | {"bikes_later": 0}
            for row in collect_rows(result)
            if row["hour_start"] < cutoff
        ]
        for result in (scored, learning.forecast_bikes_available(spark, data.folder))
    ]
    assert_rows_equal(*first_hour_forecasts)


@pytest.mark.parametrize("hours", [[0], [0, 1, 3], range(30)])
def test_models_handle_sparse_or_constant_history(spark, tables, hours):
    facts = [
        make_fact(f"r{hour}", "a", make_timestamp(hour), bikes=-2) for hour in hours
    ]
    data_dir = tables(dim_station=[station("a")], fact_station_status=facts).folder

    forecasts = values(
        learning.forecast_bikes_available(spark, data_dir), "predicted_bikes"
    )
    probabilities = values(
        learning.predict_next_constraint(spark, data_dir), "probability"
    )

    assert bool(forecasts) == bool(probabilities) == (len(hours) > 1)
    assert set(forecasts) <= {(0.0,)} and set(probabilities) <= {(1.0,)}


def test_usage_clusters_are_compact_with_exact_centroid_distances(spark, medium_dir):
    profiles = run_sql(
        medium_dir,
        f"""
        SELECT station_id, list(fill ORDER BY slot) AS profile
        FROM (SELECT station_id, hour(clock_hour) AS slot,
                     avg(least(greatest(fill_ratio, 0), 1)) AS fill
              FROM ({build_query("known_facts")}) WHERE capacity > 0 GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 ORDER BY station_id
        """,
    ).to_pydict()

    clusters = (
        learning.station_usage_clusters(spark, medium_dir)
        .orderBy("station_id")
        .toPandas()
    )

    points = np.array(profiles["profile"])
    labels = clusters.cluster_id.to_numpy()
    assert list(clusters.station_id) == profiles["station_id"] and set(labels) == {
        0,
        1,
        2,
        3,
    }
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(clusters.mean_fill, points.mean(axis=1))
    assert np.allclose(
        clusters.centre_distance, distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (clusters.centre_distance**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "levels", [[], [5, 5], [0, -3, 9, 9, 20, 40], [1, 1, 1, 1, 2, 3, 20]]
)
def test_cluster_count_matches_distinct_profile_count(spark, tables, levels):
    data = tables(
        dim_station=[station(str(n)) for n in range(len(levels))],
        fact_station_status=[
            make_fact(f"r{hour}", str(n), make_timestamp(hour), bikes)
            for n, bikes in enumerate(levels)
            for hour in range(24)
        ],
    )

    cluster_ids = values(
        learning.station_usage_clusters(spark, data.folder), "cluster_id"
    )

    distinct_count = len({min(max(bikes, 0), 20) for bikes in levels})
    assert len(cluster_ids) == len(levels) and set(cluster_ids) == {
        (n,) for n in range(distinct_count)
    }


def test_unmet_demand_estimates_trips_lost_to_outages(spark, tables):
    rng = random.Random(5)
    outage_rates = {"often": 0.4, "seldom": 0.15, "never": 0.0}
    inventory = dict.fromkeys(outage_rates, 5000)
    facts = []
    expected_losses = defaultdict(float)
    rain_by_hour = [rng.random() < 0.3 for _ in range(24 * 60)]
    for hour, is_raining in enumerate(rain_by_hour):
        is_morning = 1 <= hour % 24 <= 12
        for station_id, outage_rate in outage_rates.items():
            trips = rng.randint(0, 2 if is_raining else 8)
            is_offline = (
                random.Random(f"{station_id} {hour // 6}").random() < outage_rate
            )
            if is_offline:
                expected_losses[
                    station_id, "lost_rides" if is_morning else "lost_returns"
                ] += trips
            else:
                inventory[station_id] += -trips if is_morning else trips
            facts.append(
                make_fact(
                    f"r{hour}",
                    station_id,
                    make_timestamp(hour),
                    inventory[station_id],
                    is_renting=not is_offline,
                )
            )
    data = tables(
        dim_station=[station(station_id) for station_id in outage_rates],
        fact_station_status=facts,
        fact_weather=[
            weather(f"r{h}", precipitation_mm=3.0 * has_rain)
            for h, has_rain in enumerate(rain_by_hour)
        ],
    )

    ranked = collect_rows(
        learning.unmet_demand_estimate(spark, data.folder).orderBy("cost_rank")
    )

    assert [row["station_id"] for row in ranked] == list(outage_rates)
    for row in ranked:
        for metric in ("lost_rides", "lost_returns"):
            assert row[metric] == pytest.approx(
                expected_losses[row["station_id"], metric], rel=0.15
            )


def test_trip_counts_capture_demand_with_no_net_inventory_change(spark, tables):
    hours = range(24 * 30)
    is_empty = [hour % 100 in (50, 51, 52) for hour in hours]
    data = tables(
        dim_station=[station("a")],
        fact_station_status=[
            make_fact(f"r{h}", "a", make_timestamp(h), 0 if is_empty[h] else 5)
            for h in hours
        ],
    )
    rides = [
        -1 if h % 100 == 7 else 2 if h % 100 in (49, 50, 51, 52) else 6 for h in hours
    ]
    trip_counts = [
        ("a", make_timestamp(h), rides[h], None if h % 9 == 0 else 6)
        for h in (*hours, 3, 50)
    ]
    spark.createDataFrame(trip_counts, STATION_TRIPS.schema).write.parquet(
        data.path(STATION_TRIPS)
    )

    (row,) = collect_rows(learning.unmet_demand_estimate(spark, data.folder))

    assert (row["lost_rides"], row["lost_returns"]) == pytest.approx(
        (4 * rides.count(2), 0)
    )


def test_unmet_demand_handles_edge_case_rows(spark, awkward_dir):
    rows = (
        learning.unmet_demand_estimate(spark, awkward_dir)
        .orderBy("cost_rank")
        .toPandas()
    )

    assert (
        list(rows.cost_rank) == list(range(1, len(rows) + 1))
        and rows.station_id.is_unique
    )
    assert (
        rows.lost_trips.is_monotonic_decreasing
        and rows.lost_trips.between(0, 1e4).all()
    )
    unavailable_hours = rows.empty_hours + rows.full_hours + rows.offline_hours
    assert (rows.lost_trips[unavailable_hours == 0] == 0).all()


def _assert_quantiles(row, observations, column_template, percentiles, rank_error):
    observations = np.array(observations)
    estimates = [row[column_template.format(percentile)] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        assert estimate in observations
        assert (observations < estimate).mean() - rank_error <= percentile / 100
        assert (observations <= estimate).mean() + rank_error >= percentile / 100


def test_approximate_aggregates_stay_within_error_bounds(spark, awkward_dir):
    lags = defaultdict(list)
    ratios = defaultdict(list)
    constrained_ids = defaultdict(list)
    for row in collect_rows(run_reference_query(awkward_dir, "known_facts")):
        if row["lag_seconds"] is not None:
            lags[row["snapshot_date"], row["region_id"]].append(row["lag_seconds"])
        if row["in_service"] and row["fill_ratio"] is not None:
            ratios[row["station_id"]].append(row["fill_ratio"])
        if row["health_status"] != "healthy":
            constrained_ids[row["snapshot_date"], row["health_status"]].append(
                row["station_id"]
            )

    for row in collect_rows(quality.approx_report_lag_quantiles(spark, awkward_dir)):
        observations = lags.pop((row["snapshot_date"], row["region_id"]))
        assert row["lag_count"] == len(observations)
        _assert_quantiles(row, observations, "p{}_seconds", (50, 90, 99), 0.005)
    for row in collect_rows(health.approx_fill_ratio_bands(spark, awkward_dir)):
        observations = ratios.pop(row["station_id"])
        assert row["facts"] == len(observations)
        assert (row["min_ratio"], row["max_ratio"]) == (
            min(observations),
            max(observations),
        )
        _assert_quantiles(row, observations, "p{}_ratio", (10, 50, 90), 0.01)
    assert not lags and not ratios

    counts = collect_rows(health.approx_constrained_station_counts(spark, awkward_dir))
    assert len(counts) == len(constrained_ids)
    for row in counts:
        daily_ids = [
            constrained_ids[row["snapshot_date"] - timedelta(n), row["health_status"]]
            for n in range(7)
        ]
        assert (row["facts"], row["day_stations"]) == (
            len(daily_ids[0]),
            len(set(daily_ids[0])),
        )
        assert row["week_stations"] == pytest.approx(
            len(set().union(*daily_ids)), rel=0.05, abs=2
        )
