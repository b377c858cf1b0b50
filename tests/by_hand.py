"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL.

They process one capture, run or pair at a time and share no code with the library.
"""

import json
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.made_up import FEEDS

COUNT_COLUMNS = (
    "bikes_available",
    "bikes_disabled",
    "docks_available",
    "docks_disabled",
)
FLAG_COLUMNS = ("is_installed", "is_renting", "is_returning")
HEALTH_STATUSES = ("healthy", "low_bikes", "low_docks", "offline")


def parse_document(body: str) -> dict | None:
    """Parse a JSON document, returning None if it is malformed or not an object."""
    try:
        value = json.loads(body, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _child(value, *path: str):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def extract_records(document: dict) -> list:
    records = _child(document, "data", "stations")
    return records if isinstance(records, list) else []


def _parse_string(value):
    return str(value) if type(value) in (str, int) and value != "" else None


def get_station_id(record) -> str | None:
    return _parse_string(_child(record, "station_id"))


def _parse_int(value):
    integer_match = re.fullmatch(r"-?[0-9]+", _parse_string(value) or "")
    return int(value) if integer_match and -(2**31) <= int(value) < 2**31 else None


def _parse_float(value):
    number_match = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", str(value))
    return float(value) if number_match else None


def _parse_epoch_timestamp(value):
    if (
        _parse_float(value) is None
        or not -62_135_596_800 <= Decimal(value) < 253_402_300_800
    ):
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        microseconds=round(Decimal(value) * 10**6)
    )


def _parse_boolean(value):
    return {"1": True, "true": True, "0": False, "false": False}.get(str(value).lower())


def _parse_local_timestamp(value):
    format_match = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?", str(value))
    try:
        return datetime.fromisoformat(value) if format_match else None
    except ValueError:
        return None


@dataclass
class StagingResult:
    """A run's staging outcome and its flattened rows."""

    outcome: str = "staged"
    stations: list[dict] = field(default_factory=list)
    status: list[dict] = field(default_factory=list)
    weather: dict = field(default_factory=dict)

    def take(self, parser, source, *path: str):
        value = _child(source, *path)
        if value not in (None, "") and parser(value) is None:
            self.outcome = "bad_value"
        return parser(value)

    @property
    def is_loadable(self) -> bool:
        required = [
            self.weather[name] for name in ("observed_at", "latitude", "longitude")
        ]
        for row in self.stations:
            required += [
                row[n] for n in ("station_id", "station_name", "latitude", "longitude")
            ]
        for row in self.status:
            required += [
                value for name, value in row.items() if name != "last_reported_at"
            ]
        return None not in required and all(
            0 < len(rows) == len({row["station_id"] for row in rows})
            for rows in (self.stations, self.status)
        )


def stage(bodies: dict[str, str]) -> StagingResult:
    """Parse and flatten the raw files of a run that has a manifest."""
    if any(feed not in bodies for feed in FEEDS):
        return StagingResult("incomplete")
    information, status, weather = parsed = [
        parse_document(bodies[feed]) for feed in FEEDS
    ]
    if None in parsed:
        return StagingResult("bad_document")
    run = StagingResult()
    run.stations = [
        {
            **{
                n: run.take(_parse_string, record, n)
                for n in ("station_id", "region_id", "station_type")
            },
            "station_name": run.take(_parse_string, record, "name"),
            "latitude": run.take(_parse_float, record, "lat"),
            "longitude": run.take(_parse_float, record, "lon"),
            "capacity": run.take(_parse_int, record, "capacity"),
        }
        for record in extract_records(information)
    ]
    run.status = [
        {
            "snapshot_at": run.take(_parse_epoch_timestamp, status, "last_updated"),
            "station_id": run.take(_parse_string, record, "station_id"),
            "last_reported_at": run.take(
                _parse_epoch_timestamp, record, "last_reported"
            ),
            **{
                n: run.take(_parse_int, record, f"num_{n}")
                for n in (*COUNT_COLUMNS, "ebikes_available")
            },
            **{name: run.take(_parse_boolean, record, name) for name in FLAG_COLUMNS},
        }
        for record in extract_records(status)
    ]
    run.weather = {
        "observed_at": run.take(_parse_local_timestamp, weather, "current", "time"),
        **{
            name: run.take(_parse_float, weather, name)
            for name in ("latitude", "longitude")
        },
        "temperature_c": run.take(_parse_float, weather, "current", "temperature_2m"),
        "precipitation_mm": run.take(_parse_float, weather, "current", "precipitation"),
        "wind_speed_kmh": run.take(_parse_float, weather, "current", "wind_speed_10m"),
    }
    return run


def group_files_by_run(files: list[dict]) -> dict[str, dict[str, str]]:
    files_by_run = {}
    for file in files:
        files_by_run.setdefault(file["run_id"], {})[file["source_name"]] = file["body"]
    return files_by_run


def land(
    captures: list[dict], files_by_run: dict[str, dict[str, str]]
) -> dict[str, datetime | None]:
    """Update ``files_by_run`` in place; return each run's first complete capture time, or None."""
    completed_at = {}
    for capture in sorted(
        captures, key=lambda row: (row["captured_at"], row["capture_id"])
    ):
        run_id = capture["run_id"] or f"{capture['captured_at']:%Y%m%dT%H%M%SZ}"
        completed_at.setdefault(run_id, None)
        if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
            run_files = files_by_run.setdefault(run_id, {})
            bodies = ((feed, capture[feed]) for feed in FEEDS)
            if all(
                text is not None and run_files.setdefault(feed, text) == text
                for feed, text in bodies
            ):
                completed_at[run_id] = completed_at[run_id] or capture["captured_at"]
    return completed_at


def health(fact: dict) -> str:
    if not all(fact[flag] for flag in FLAG_COLUMNS):
        return "offline"
    if fact["bikes_available"] <= 3:
        return "low_bikes"
    return "low_docks" if fact["docks_available"] <= 3 else "healthy"


def in_area(station: dict) -> bool:
    return 40 <= station["latitude"] <= 41.5 and -75 <= station["longitude"] <= -72.5


def outcome(run_id: str, run: StagingResult | None, stations: dict[str, dict]) -> dict:
    """Return a run's pipeline outcome, validating it against the given station dimension."""
    count_columns = ("status_rows", "station_count", *HEALTH_STATUSES)
    row = {"run_id": run_id, "failed_checks": None, **dict.fromkeys(count_columns)}
    if run is None or run.outcome != "staged":
        return row | {"outcome": "not_staged" if run else "not_landed"}
    if not run.is_loadable:
        return row | {"outcome": "rejected"}
    row["status_rows"] = len(run.status)
    matched_stations = [
        stations[fact["station_id"]]
        for fact in run.status
        if fact["station_id"] in stations
    ]
    checks = {
        "no_orphan_station_status": len(matched_stations) == len(run.status),
        "nonnegative_inventory": all(
            fact[column] >= 0 for fact in run.status for column in COUNT_COLUMNS
        ),
        "valid_station_coordinates": all(map(in_area, matched_stations)),
        "station_metadata_coverage": len(matched_stations) / len(run.status) >= 0.95,
    }
    if failed_checks := ",".join(name for name, passed in checks.items() if not passed):
        return row | {"outcome": "failed_checks", "failed_checks": failed_checks}
    health_counts = Counter(map(health, run.status))
    summary = {status: health_counts[status] for status in HEALTH_STATUSES}
    return (
        row | summary | {"outcome": "exported", "station_count": len(matched_stations)}
    )


def metres(origin: dict, destination: dict) -> int:
    latitudes = [math.radians(point["latitude"]) for point in (origin, destination)]
    delta_lon = math.radians(destination["longitude"] - origin["longitude"])
    lon_term = (
        math.cos(latitudes[0]) * math.cos(latitudes[1]) * math.sin(delta_lon / 2) ** 2
    )
    lat_term = math.sin((latitudes[1] - latitudes[0]) / 2) ** 2
    return round(12_742_000 * math.asin(math.sqrt(lat_term + lon_term)))


def pairs(facts: list[dict], stations: list[dict]) -> list[dict]:
    """Greedily match donors to receivers, nearest first, using a station at most once per run."""
    stations_by_id = {row["station_id"]: row for row in stations if in_area(row)}
    rows_by_run = {}
    for row in facts:
        if row["station_id"] in stations_by_id and health(row) != "offline":
            rows_by_run.setdefault(row["run_id"], []).append(
                row | stations_by_id[row["station_id"]]
            )
    candidates = sorted(
        (
            run_id,
            metres(donor, receiver),
            donor["station_id"],
            receiver["station_id"],
            min(bikes, docks) - 4,
        )
        for run_id, rows in rows_by_run.items()
        for donor in rows
        if donor["docks_available"] <= 3 and (bikes := donor["bikes_available"]) > 4
        for receiver in rows
        if receiver["bikes_available"] <= 3
        and (docks := receiver["docks_available"]) > 4
    )
    columns = (
        "run_id",
        "distance_m",
        "donor_station_id",
        "receiver_station_id",
        "bikes_to_move",
    )
    matched_keys, moves = set(), []
    for candidate in candidates:
        pair_keys = {(candidate[0], station_id) for station_id in candidate[2:4]}
        if candidate[1] <= 500 and not pair_keys & matched_keys:
            matched_keys |= pair_keys
            moves.append(dict(zip(columns, candidate)))
    return moves


def get_current_network(facts: list[dict], stations: list[dict]) -> dict[str, dict]:
    """Return in-area stations with their latest fact, if within a day of the newest snapshot."""
    sorted_facts = sorted(facts, key=lambda row: (row["snapshot_at"], row["run_id"]))
    cutoff = sorted_facts[-1]["snapshot_at"] - timedelta(days=1)
    latest_facts = {
        row["station_id"]: row for row in sorted_facts if row["snapshot_at"] >= cutoff
    }
    current_stations = (
        row for row in stations if in_area(row) and row["station_id"] in latest_facts
    )
    return {
        row["station_id"]: row | latest_facts[row["station_id"]]
        for row in current_stations
    }


def relays(network: dict[str, dict]) -> list[dict]:
    """Compute shortest-path distances to a full station by relaxing all edges until convergence."""
    edges = [
        (src, dst, metres(network[src], network[dst]))
        for src in network
        for dst in network
    ]
    full_ids = {
        station_id for station_id, row in network.items() if health(row) == "low_docks"
    }
    nearest, previous = {station_id: (0, station_id) for station_id in full_ids}, None
    while nearest != previous:
        previous = dict(nearest)
        for src, dst, distance in edges:
            if distance <= 200 and src in nearest:
                nearest[dst] = min(
                    (nearest[src][0] + distance, nearest[src][1]),
                    nearest.get(dst, (math.inf, "")),
                )
    nearest |= {station_id: (0, station_id) for station_id in full_ids}
    columns = ("station_id", "relay_m", "full_station_id")
    return [
        dict(zip(columns, (station_id, *nearest.get(station_id, (None, None)))))
        for station_id in network
    ]
