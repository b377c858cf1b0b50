"""Edge-case rows for every table: ties, boundary and extreme values, hot keys and unusual text.

All data is synthetic, including the deliberately corrupted documents.
"""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

from tests import made_up
from tests.made_up import (
    FEEDS,
    Tables,
    make_timestamp,
    audit,
    make_capture,
    make_documents,
    make_fact,
    make_landed_run,
    listing,
    make_status_record,
    make_staged_fact,
    make_staged_run,
    station,
    union_tables,
    weather,
)
from tests.support import read_table_rows

INT32_MAX = 2**31 - 1
# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_IDS = ("", "0077", "7 ", "é", "\uff5e", "\U0001f6b2")
EDGE_CASE_NAMES = (
    '"a, b"',
    " padded\t",
    "two\r\nlines\rand\nmore",
    "back\\slash\\",
    "NULL",
    "#é\x00",
)
HOT_STATION_ID = "busy"

MALFORMED_DOCUMENTS = (
    "",
    " \t\r\n",
    "null",
    "12",
    '"text"',
    '[{"data": {}}]',
    '{"data": {"stat',
)
TRAILING_CONTENT_DOCUMENTS = (
    "{} x",
    "{}{}",
    "{}]",
    "{},{}",
    "{},1]",
    "{'a': 1}",
    "<p>down</p>",
)


def _make_stations() -> list[dict]:
    edge_case_stations = [
        station(i, station_name=name, region_id=None)
        for i, name in zip(EDGE_CASE_IDS, EDGE_CASE_NAMES)
    ]
    chained_stations = [
        station(f"chain-{n}", 200 * n, station_name="Chain") for n in range(1, 7)
    ]
    return [
        *edge_case_stations,
        *chained_stations,
        station(HOT_STATION_ID, 300, capacity=40, station_type=None),
        station(
            "twin-a", 2000, station_name="Mill  Lane", first_seen_at=make_timestamp(5)
        ),
        station("twin-b", 2050, station_name=" mill\tLANE\n", capacity=0),
        station("twin-c", 2055, station_name="Other", capacity=-4),
        station("twin-d", 2101, station_name="Mill Lane", capacity=None),
        station("accent-a", 3000, station_name="École"),
        station("accent-b", 3020, station_name="école"),
        station("nameless", 4000, station_name=""),
        station("nowhere", latitude=math.nan),
        station("corner", latitude=41.5, longitude=-72.5),
        station("idle", 9000),
    ]


def _make_history_tables(rng: random.Random) -> Tables:
    stations = _make_stations()
    reporting_ids = [row["station_id"] for row in stations[:-1]] + ["orphan"]
    facts, observations, audits = [], [], []

    def add_run(run_id: str, snapshot_at: datetime, station_ids: list[str]) -> None:
        for station_id in station_ids:
            facts.append(
                make_fact(
                    run_id,
                    station_id,
                    snapshot_at,
                    bikes=rng.choices((-1, 0, 3, 4, 5, 13, 23), (1, 9, 9, 9, 9, 9, 9))[
                        0
                    ],
                    docks=rng.choice((0, 2, 3, 4, 5, 12, 12)),
                    ebikes_available=rng.choice((-1, 0, 6)),
                    bikes_disabled=rng.choice((0, 1, 1, 1)),
                    is_installed=rng.random() > 0.1,
                    last_reported_at=rng.choice(
                        (None, snapshot_at, make_timestamp(), make_timestamp(400))
                    ),
                )
            )
        measurements = {
            "temperature_c": rng.choice(
                (None, math.nan, math.inf, 9.9, 10.0, 14.0, 20.0, 25.0)
            ),
            "precipitation_mm": rng.choice((None, -1.0, 0.0, 0.0, 2.4, 2.5)),
        }
        if rng.random() > 0.1:
            observations.append(weather(run_id, snapshot_at, **measurements))
        if rng.random() > 0.1:
            audits.append(audit(run_id, make_timestamp(300), len(station_ids)))

    seconds = 0.0
    for index in range(260):
        seconds += rng.choice((0, 1800, 3600, 3600, 3600, 5400, 7200, 10_800))
        jitter = rng.choice((0, 0, 0, 1e-6, -1e-6))
        sampled_ids = rng.sample(reporting_ids, rng.choice((3, len(reporting_ids) - 2)))
        add_run(
            f"odd-{rng.randrange(1000):03}-{index}",
            make_timestamp(0, seconds + jitter),
            sampled_ids,
        )
    for index in range(6000):
        add_run(
            f"busy-{index}",
            make_timestamp(0, 60 * rng.randrange(20_000)),
            [HOT_STATION_ID],
        )
    for index in range(1200):
        facts.append(
            make_fact(f"copy-{index}", HOT_STATION_ID, make_timestamp(24), bikes=0)
        )
    add_run("", datetime(1969, 12, 31, 23, 30, tzinfo=UTC), reporting_ids)
    add_run("it's", datetime(1970, 1, 1, 0, 30, tzinfo=UTC), reporting_ids)
    facts.append(make_fact("unaudited", "0077", make_timestamp(1)))
    extreme_counts = dict.fromkeys(
        ("bikes_disabled", "docks_disabled", "docks"), INT32_MAX
    )
    facts.append(
        make_fact("extreme", "chain-1", make_timestamp(335), bikes=0, **extreme_counts)
    )
    return {
        "dim_station": stations,
        "fact_station_status": facts,
        "fact_weather": [*observations, weather("only-weather")],
        "loaded_runs": [*audits, audit("no-facts")],
    }


def _make_staged_tables() -> Tables:
    renamed_stations = [
        station(i, station_name=name)
        for i, name in zip(EDGE_CASE_IDS[1:], EDGE_CASE_NAMES[::-1])
    ]
    runs = [
        make_staged_run("unaudited", make_timestamp(400), renamed_stations),
        make_staged_run(
            "only-weather",
            make_timestamp(400),
            [station("orphan", region_id="")],
            is_renting="fALSE",
        ),
        make_staged_run(
            "",
            make_timestamp(-5),
            [station("0077", capacity=None), station("late")],
            bikes=-2,
        ),
        make_staged_run(
            "it's", make_timestamp(401), [station("0077"), station("0077"), station("")]
        ),
        make_staged_run(
            "copy-1", make_timestamp(24), [station(HOT_STATION_ID)], bikes=0
        ),
        make_staged_run(
            "copy-2",
            make_timestamp(24),
            [station(HOT_STATION_ID)],
            last_reported_at="",
            docks=1,
        ),
        make_staged_run(
            "copy-3",
            make_timestamp(24),
            [station(HOT_STATION_ID)],
            snapshot_at="2026-05-04T20:00:00.0-04:00",
        ),
        make_staged_run(
            "header-early",
            make_timestamp(1),
            [station("late", 5, captured_at=make_timestamp(900))],
        ),
        make_staged_run(
            "header-late",
            make_timestamp(900),
            [station("late", 7, captured_at=make_timestamp(-9))],
        ),
        make_staged_run("no-rows", make_timestamp(402), []),
        make_staged_run("no-place", make_timestamp(402), [station("x", latitude=None)]),
        make_staged_run(
            "no-name", make_timestamp(402), [station("y", station_name="")]
        ),
        make_staged_run("no-header", make_timestamp(402), [station("z")])
        | {"staged_runs": []},
    ]
    observation_times = ("2026-02-30T10:00", "2026-05-04 10:00", "2026-03-08T02:30:15")
    for index, observed_at in enumerate(observation_times):
        run = make_staged_run(f"weather-{index}", make_timestamp(403), [station("w")])
        runs.append(
            run
            | {"staged_weather": [weather(f"weather-{index}", observed_at=observed_at)]}
        )
    for index in range(150):
        changing_station = station("moving", capacity=index // 7 % 3 or None)
        runs.append(
            make_staged_run(
                f"moving-{index}", make_timestamp(410 + index // 2), [changing_station]
            )
        )
    timestamps = (
        "2026-05-04T10:00:00",
        "2026-05-04T10:00Z",
        "2026-05-04T24:00:00Z",
        "2026-05-04T23:59:60Z",
        "2026-02-29T10:00:00Z",
        "2026-05-04T10:00:00.1234567Z",
        "2026-05-04T10:00:00Z\n",
        "0001-01-01T00:00:00.5-05:30",
    )
    flags = ("yes", " 1", "t", "2", "", None, "TRUE", "1\n")
    status_rows = [
        make_staged_fact(
            "it's", "0077", snapshot_at=timestamp, is_renting=flag, bikes=None
        )
        for timestamp, flag in zip(timestamps, flags)
    ]
    return union_tables(*runs, {"staged_status": status_rows})


def make_edge_case_documents() -> list[dict[str, str | None]]:
    """Return sets of three feed documents, each set covering an edge case."""
    base_records = ([listing("a")], [make_status_record("a")])
    bulk_listings = [listing(n, extra={"nested": [1.5, None, "é"]}) for n in range(203)]
    listing_overrides = [
        *(
            {"capacity": v}
            for v in (20.0, 2e1, "20", "2e1", 2**31, -(2**31), True, "", [], "n/a")
        ),
        *(
            {"station_id": v}
            for v in (7, 9_999_999_999_999_999_999, 1.5, True, None, {})
        ),
        *({"lat": v} for v in ("4.09e1", 41, "NaN", "", 50.0, False)),
        *({"name": v} for v in ("true", 12, *EDGE_CASE_NAMES[:3])),
    ]
    status_overrides = [
        *({"is_renting": v} for v in (False, "FALSE", "0", 2, 1.0, "yes", None)),
        *(
            {"last_reported": v}
            for v in ("12.0000004", -0.5, 1e9, 1e18, 253_402_300_799.5, None)
        ),
        *({"num_bikes_available": v} for v in (-1, "-1", 0, 3.5)),
    ]
    return [
        *(make_documents(*base_records, weather=text) for text in MALFORMED_DOCUMENTS),
        *(
            make_documents(*base_records, station_status=text)
            for text in TRAILING_CONTENT_DOCUMENTS
        ),
        *(
            make_documents([listing("a") | override], base_records[1])
            for override in listing_overrides
        ),
        *(
            make_documents(base_records[0], [make_status_record("a") | override])
            for override in status_overrides
        ),
        *(
            make_documents(*base_records, station_status=text)
            for text in (
                "{}",
                '{"data": 5}',
                '{"data": {"stations": {}}}',
                '{"last_updated": "x"}',
            )
        ),
        *(
            make_documents(*base_records, weather=text)
            for text in (
                None,
                " {} ",
                '{"current": []}',
                '{"current": {"time": "noon"}}',
            )
        ),
        make_documents(
            *base_records, weather='{"current": {"time": "2026-05-04T25:00"}}'
        ),
        make_documents(
            [None, 5, "a", [], {}, listing("a")],
            [make_status_record(""), [], make_status_record("a")],
        ),
        make_documents(
            [listing(7), listing(7)],
            [make_status_record("7"), make_status_record("007"), make_status_record(7)],
        ),
        make_documents(
            bulk_listings,
            [make_status_record(str(n), bikes=n % 9) for n in reversed(range(203))],
        ),
        make_documents(
            [listing("a")],
            [make_status_record("a"), make_status_record("soon", bikes=1)],
        ),
        make_documents(
            [listing("soon", capacity=40)], [make_status_record("soon", bikes=2)]
        ),
        make_documents(
            [listing("a")],
            [make_status_record("a"), make_status_record("soon", bikes=3)],
        ),
        make_documents([listing("soon", lat=0)], [make_status_record("0077")]),
    ]


def _make_raw_tables() -> Tables:
    runs = [
        make_landed_run(f"doc-{n:02}", make_timestamp(500 + n // 2), docs)
        for n, docs in enumerate(make_edge_case_documents())
    ]
    valid_docs = make_documents([listing("a")], [make_status_record("a")])
    runs.append(make_landed_run("", make_timestamp(499), valid_docs))
    runs.append(make_landed_run("../escape", make_timestamp(499), valid_docs))
    runs.append(
        make_landed_run("extra", make_timestamp(499), valid_docs | {"notes": "{}"})
    )
    runs.append(
        make_landed_run("notes-only", make_timestamp(499), {"notes": "x"})
        | {"raw_manifests": []}
    )
    partial_run = make_landed_run(
        "half", make_timestamp(499), valid_docs | {"station_status": None}
    )
    runs.append(partial_run | {"raw_manifests": []})
    runs.append(make_landed_run("bare", make_timestamp(499), {}))

    tampered_run = make_landed_run("tampered", make_timestamp(499), valid_docs)
    first, second, third = tampered_run["raw_manifests"][0]["sources"]
    tampered_run["raw_manifests"][0]["sources"] = [
        None,
        first | {"sha256": first["sha256"].upper()},
        first | {"size_bytes": 0},
        second | {"sha256": None},
        third | {"source_name": None},
        third | {"source_name": "gone", "size_bytes": None},
    ]
    return union_tables(*runs, tampered_run)


def _make_capture_tables(rng: random.Random) -> Tables:
    valid_docs = make_documents([listing("a")], [make_status_record("a")])
    rows = [
        make_capture(n, f"new-{n:02}", make_timestamp(600 + n), docs)
        for n, docs in enumerate(make_edge_case_documents())
    ]
    run_ids = (
        "half",
        "extra",
        "../escape",
        "trail\n",
        ".hidden",
        "é",
        "",
        None,
        *"abcdefgh",
    )
    for capture_id in range(100, 260):
        bodies = {
            feed: rng.choice((None, "", "é", valid_docs[feed], valid_docs[feed]))
            for feed in FEEDS
        }
        run_id = rng.choice(run_ids)
        captured_at = make_timestamp(430 + 90 * rng.randrange(4), 0.9)
        rows.append(make_capture(capture_id, run_id, captured_at, bodies))
    return {"feed_captures": rows + rng.sample(rows, 30)}


def write(base_dir: str, output_dir: Path) -> str:
    """Write the tables from ``base_dir`` to ``output_dir`` with edge-case rows appended."""
    rng = random.Random(11)
    base_tables = {name: read_table_rows(base_dir, name) for name in made_up.SCHEMAS}
    edge_case_tables = (
        _make_history_tables(rng),
        _make_staged_tables(),
        _make_raw_tables(),
        _make_capture_tables(rng),
    )
    return made_up.write(output_dir, union_tables(base_tables, *edge_case_tables))
