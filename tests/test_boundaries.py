"""Boundary tests for each rule, with manually calculated expected results."""

from datetime import date

from dockledger.plans import health, quality, reliability
from tests.made_up import make_timestamp, audit, make_fact, station, weather
from tests.support import values

ONE_MICROSECOND = 1e-6


def _write_station_timeline(tables, *facts, **extra_tables):
    """Write one station's facts from (timestamp, overrides) pairs and return the data folder.

    Overrides are applied to a healthy default fact.
    """
    rows = [
        make_fact(f"r{n:03d}", "a", ts, **overrides)
        for n, (ts, overrides) in enumerate(facts)
    ]
    return tables(
        dim_station=[station("a")], fact_station_status=rows, **extra_tables
    ).folder


EMPTY = {"bikes": 3}
FULL = {"docks": 3}
OFF = {"is_returning": False}
FINE = {"bikes": 4}


def test_episode_ends_when_gap_exceeds_two_hours(spark, tables):
    folder = _write_station_timeline(
        tables,
        (make_timestamp(0), EMPTY),
        (make_timestamp(2), EMPTY),
        (make_timestamp(4, ONE_MICROSECOND), EMPTY),
        (make_timestamp(6, ONE_MICROSECOND), FULL),
    )

    episodes = reliability.constraint_episodes(spark, folder)

    assert values(
        episodes, "episode_number", "started_at", "facts", "ended_by", "ended_at"
    ) == [
        (1, make_timestamp(0), 2, "gap", None),
        (
            2,
            make_timestamp(4, ONE_MICROSECOND),
            1,
            "low_docks",
            make_timestamp(6, ONE_MICROSECOND),
        ),
        (3, make_timestamp(6, ONE_MICROSECOND), 1, "open", None),
    ]


def test_health_duration_is_capped_at_two_hours_and_split_at_midnight(spark, tables):
    folder = _write_station_timeline(
        tables,
        (make_timestamp(23), FINE),
        (make_timestamp(23.5), EMPTY),
        (make_timestamp(47), FULL),
        (make_timestamp(47), OFF),
        (make_timestamp(48), FINE),
    )

    daily_df = reliability.station_daily_reliability(spark, folder)

    assert values(daily_df, *daily_df.columns[1:]) == [
        (date(2026, 5, 4), 1800.0, 1800.0, 0.0, 0.0, 3600.0, 0.5),
        (date(2026, 5, 5), 0.0, 5400.0, 0.0, 3600.0, 9000.0, 0.0),
    ]


def test_capture_gap_must_exceed_ninety_minutes(spark, tables):
    timestamps = (
        make_timestamp(0),
        make_timestamp(1.5),
        make_timestamp(1.5),
        make_timestamp(3, 0.5),
        make_timestamp(3, 0.5),
    )

    gaps = quality.capture_gaps(
        spark, _write_station_timeline(tables, *((ts, FINE) for ts in timestamps))
    )

    assert values(gaps, *gaps.columns[1:]) == [
        (make_timestamp(1.5), make_timestamp(3, 0.5), 5400.5, "r002", "r003")
    ]


def test_recovery_percentiles_use_nearest_rank_over_resolved_outages(spark, tables):
    outages = [
        row
        for n in range(1, 11)
        for row in ((make_timestamp(20 * n), OFF), (make_timestamp(20 * n + n), FINE))
    ]

    recovery_df = reliability.outage_recovery_times(
        spark, _write_station_timeline(tables, *outages, (make_timestamp(999), OFF))
    )

    assert values(recovery_df, *recovery_df.columns[1:]) == [
        (11, 1, 1, 5.5 * 3600, 5.0 * 3600, 9.0 * 3600)
    ]


def test_fleet_inventory_only_includes_readings_under_three_hours_old(spark, tables):
    folder = _write_station_timeline(
        tables,
        (make_timestamp(0), {"bikes": 1}),
        (make_timestamp(5, ONE_MICROSECOND), {"bikes": 2}),
    )

    hourly_df = reliability.hourly_fleet_inventory(spark, folder)

    expected = [(make_timestamp(hour), 1) for hour in (0, 1, 2)] + [
        (make_timestamp(hour), 2) for hour in (6, 7, 8)
    ]
    assert values(hourly_df, "as_of", "bikes") == expected


def test_demand_based_thresholds_require_at_least_ten_steps(spark, tables):
    def generate_inventory_drops(hour, days):
        for day in range(1, days + 1):
            yield make_timestamp(24 * day + hour), {"bikes": day + 5}
            yield make_timestamp(24 * day + hour + 1), {"bikes": 5}

    folder = _write_station_timeline(
        tables, *generate_inventory_drops(5, 9), *generate_inventory_drops(23, 10)
    )

    thresholds = reliability.demand_based_thresholds(spark, folder)

    assert values(thresholds, *thresholds.columns[1:]) == [
        (0, 9, 3, 3, 0),
        (3, 10, 9, 3, 4),
    ]


def test_weather_forward_fill_is_limited_to_three_hours_and_does_not_chain(
    spark, tables
):
    rows = [
        weather("a", make_timestamp(0), temperature_c=1.0),
        weather("b", make_timestamp(0), temperature_c=2.0),
        weather("c", make_timestamp(3), temperature_c=float("nan")),
        weather("d", make_timestamp(3.25), temperature_c=None, wind_speed_kmh=None),
        weather("e", make_timestamp(1), temperature_c=None, latitude=41.0),
    ]

    filled_df = quality.fill_weather_gaps(spark, tables(fact_weather=rows).folder)

    assert values(
        filled_df, "run_id", "temperature_c", "wind_speed_kmh", "filled_measures"
    )[2:] == [
        ("c", 2.0, 5.0, 1),
        ("d", None, 5.0, 1),
        ("e", None, 5.0, 0),
    ]


def test_change_of_ten_bikes_is_rebalancing_and_nine_is_rider_flow(spark, tables):
    bike_counts = [
        (make_timestamp(18), 0),
        (make_timestamp(20), 9),
        (make_timestamp(22), 19),
        (make_timestamp(24), 9),
        (make_timestamp(26, ONE_MICROSECOND), 0),
    ]
    folder = _write_station_timeline(
        tables, *((ts, {"bikes": bikes}) for ts, bikes in bike_counts)
    )

    flows = reliability.inferred_station_flows(spark, folder)

    assert values(flows, *flows.columns[1:]) == [
        (date(2026, 5, 4), 2, 9, 0, 1, 10, 0),
        (date(2026, 5, 5), 1, 0, 0, 1, 0, 10),
    ]


def test_transitions_span_midnight_but_not_missing_hours(spark, tables):
    folder = _write_station_timeline(
        tables,
        (make_timestamp(23), OFF),
        (make_timestamp(24, -ONE_MICROSECOND), EMPTY),
        (make_timestamp(24), FULL),
        (make_timestamp(26), FINE),
    )

    transitions = reliability.health_transitions(spark, folder)

    assert values(transitions, *transitions.columns) == [
        (23, "low_bikes", "low_docks", 1, 1.0)
    ]


def test_report_is_stale_after_more_than_one_hour(spark, tables):
    report_times = (
        make_timestamp(-1),
        make_timestamp(-1, -0.5),
        make_timestamp(0, ONE_MICROSECOND),
        None,
    )
    folder = _write_station_timeline(
        tables, *((make_timestamp(0), {"last_reported_at": ts}) for ts in report_times)
    )

    staleness_df = quality.stale_station_reports(spark, folder)

    assert values(staleness_df, *staleness_df.columns[1:]) == [
        (4, 1, 1, 1, 1, 3600.5, 1 / 3)
    ]


def test_load_is_late_after_more_than_one_hour(spark, tables):
    folder = _write_station_timeline(
        tables,
        *[(make_timestamp(0), FINE)] * 5,
        fact_weather=[weather("r000"), weather("r001")],
        loaded_runs=[
            audit("r000", make_timestamp(1)),
            audit("r001", make_timestamp(1, ONE_MICROSECOND)),
            audit("r002"),
            audit("r003", rows=2),
        ],
    )

    verdicts = values(quality.audit_reconciliation(spark, folder), "run_id", "verdict")

    expected = ["ok", "late", "weather_mismatch", "status_mismatch", "unaudited"]
    assert [verdict for _, verdict in verdicts] == expected


def test_rolling_window_is_seven_calendar_days_and_trend_requires_three_facts(
    spark, tables
):
    daily_facts = [
        (0, FINE),
        (1, FINE),
        (1, FINE),
        (7, FINE),
        (8, EMPTY),
        (14, EMPTY),
        (14, FINE),
    ]
    folder = _write_station_timeline(
        tables,
        *((make_timestamp(24 * day), overrides) for day, overrides in daily_facts),
    )

    trends = health.rolling_constraint_share(spark, folder)

    by_day = values(trends, "snapshot_date", "week_facts", "prior_facts", "trend")
    assert [row[1:] for row in by_day] == [
        (1, 0, "unknown"),
        (3, 0, "unknown"),
        (3, 1, "unknown"),
        (2, 3, "unknown"),
        (3, 3, "worse"),
    ]


def test_weather_band_lower_bounds_are_inclusive(spark, tables):
    columns = ("precipitation_mm", "temperature_c", "wind_speed_kmh")
    readings = [(0.0, 9.9, 19.9), (0.1, 10.0, 20.0), (2.5, 20.0, None)]
    rows = [
        weather(f"r{n:03d}", **dict(zip(columns, reading)))
        for n, reading in enumerate(readings)
    ]
    folder = _write_station_timeline(
        tables, *[(make_timestamp(), FINE)] * 3, fact_weather=rows
    )

    bands = health.weather_health_impact(spark, folder)

    assert values(bands, *bands.columns[:3]) == [
        ("dry", "cold", "calm"),
        ("heavy", "warm", "unknown"),
        ("light", "mild", "windy"),
    ]


def test_anomaly_requires_eight_facts_and_absolute_score_above_four(spark, tables):
    bike_counts_by_hour = {0: [10] * 6 + [18, 1], 1: [10] * 6 + [40]}
    facts = [
        (make_timestamp(24 * day + hour), {"bikes": bikes})
        for hour, daily_counts in bike_counts_by_hour.items()
        for day, bikes in enumerate(daily_counts)
    ]

    anomalies = reliability.inventory_anomalies(
        spark, _write_station_timeline(tables, *facts)
    )

    assert values(anomalies, "bikes_available", "median_bikes", "score") == [
        (1, 10.0, -4.5)
    ]


def test_current_streak_ignores_capture_gaps(spark, tables):
    disabled_counts = [(0, 9), (1, 0), (2, 3), (50, 1)]
    folder = _write_station_timeline(
        tables,
        *(
            (make_timestamp(h), {"bikes_disabled": n, "bikes": h})
            for h, n in disabled_counts
        ),
    )

    backlog = reliability.maintenance_backlog(spark, folder)

    assert values(backlog, *backlog.columns[3:]) == [
        (1, 3, make_timestamp(2), 48.0 * 3600)
    ]
    current_health = health.current_station_health(spark, folder)
    assert values(current_health, "health_status", "status_since") == [
        ("healthy", make_timestamp(50))
    ]
