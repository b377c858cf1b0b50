"""Factories for small test inputs. All stations, URLs and documents are synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEEDS = ("station_information", "station_status", "weather")
START_TIME = datetime(2026, 5, 4, tzinfo=UTC)
DEGREES_PER_METRE = 1 / 111_194.926_644_558_73


def _build_column_types(**columns_by_type: str) -> dict[str, pa.DataType]:
    timestamp_types = {
        "instant": pa.timestamp("us", "UTC"),
        "wall_clock": pa.timestamp("us"),
    }
    return {
        name: timestamp_types.get(type_alias) or pa.type_for_alias(type_alias)
        for type_alias, names in columns_by_type.items()
        for name in names.split()
    }


_RUN_COLUMNS = _build_column_types(string="run_id source_mode", instant="captured_at")
_STATION_COLUMNS = _build_column_types(
    string="station_id station_name region_id station_type",
    double="latitude longitude",
    int32="capacity",
)
_STATUS_COLUMNS = _build_column_types(
    string="run_id station_id",
    int32="bikes_available ebikes_available bikes_disabled docks_available docks_disabled",
)
_TIMES = "snapshot_at last_reported_at"
_FLAGS = "is_installed is_renting is_returning"
_WEATHER_COLUMNS = _build_column_types(
    string="run_id",
    double="latitude longitude temperature_c precipitation_mm wind_speed_kmh",
)
_SOURCE_COLUMNS = _build_column_types(
    string="source_name file_name url sha256", int64="size_bytes"
)
SCHEMAS = {
    "feed_captures": _RUN_COLUMNS
    | _build_column_types(
        int64="capture_id", string="information_url status_url weather_url"
    )
    | _build_column_types(string=" ".join(FEEDS)),
    "raw_files": _build_column_types(string="run_id source_name body"),
    "raw_manifests": _RUN_COLUMNS | {"sources": pa.list_(pa.struct(_SOURCE_COLUMNS))},
    "staged_runs": _RUN_COLUMNS,
    "staged_stations": _STATION_COLUMNS
    | _build_column_types(string="run_id", instant="captured_at"),
    "staged_status": _STATUS_COLUMNS | _build_column_types(string=f"{_TIMES} {_FLAGS}"),
    "staged_weather": _WEATHER_COLUMNS | _build_column_types(string="observed_at"),
    "dim_station": _STATION_COLUMNS
    | _build_column_types(instant="first_seen_at last_seen_at"),
    "fact_station_status": _STATUS_COLUMNS
    | _build_column_types(instant=_TIMES, bool=_FLAGS),
    "fact_weather": _WEATHER_COLUMNS | _build_column_types(wall_clock="observed_at"),
    "loaded_runs": _build_column_types(
        string="run_id source_mode",
        instant="loaded_at",
        int32="station_rows status_rows weather_rows",
    ),
}

Tables = dict[str, list[dict]]


def write(data_dir: Path, tables: Tables) -> str:
    """Write every table to a directory as Parquet. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name, columns in SCHEMAS.items():
        rows = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(rows, data_dir / f"{name}.parquet")
    return str(data_dir)


def union_tables(*datasets: Tables) -> Tables:
    """Concatenate the rows of each table across datasets."""
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in SCHEMAS
    }


def make_timestamp(hours: float = 0, seconds: float = 0) -> datetime:
    return START_TIME + timedelta(hours=hours, seconds=seconds)


def station(station_id: str, north_m: float = 0, **changes) -> dict:
    return {
        "station_id": station_id,
        "station_name": f"Stop {station_id}",
        "latitude": 40.9 + north_m * DEGREES_PER_METRE,
        "longitude": -73.5,
        "capacity": 20,
        "region_id": "1",
        "station_type": "classic",
        "first_seen_at": make_timestamp(),
        "last_seen_at": make_timestamp(),
    } | changes


def make_fact(
    run_id: str, station_id: str, timestamp=START_TIME, bikes=10, docks=10, **changes
) -> dict:
    return {
        "run_id": run_id,
        "snapshot_at": timestamp,
        "station_id": station_id,
        "last_reported_at": timestamp,
        "bikes_available": bikes,
        "ebikes_available": 0,
        "bikes_disabled": 0,
        "docks_available": docks,
        "docks_disabled": 0,
        "is_installed": True,
        "is_renting": True,
        "is_returning": True,
    } | changes


def weather(run_id: str, timestamp=START_TIME, **changes) -> dict:
    return {
        "run_id": run_id,
        "observed_at": timestamp.replace(tzinfo=None),
        "latitude": 40.9,
        "longitude": -73.5,
        "temperature_c": 15.0,
        "precipitation_mm": 0.0,
        "wind_speed_kmh": 5.0,
    } | changes


def audit(run_id: str, timestamp=START_TIME, rows: int = 1) -> dict:
    counts = {"station_rows": rows, "status_rows": rows, "weather_rows": 1}
    return {"run_id": run_id, "loaded_at": timestamp, "source_mode": "live", **counts}


def make_staged_fact(
    run_id: str, station_id: str, timestamp=START_TIME, **changes
) -> dict:
    string_fields = dict.fromkeys(
        _TIMES.split(), timestamp.isoformat()
    ) | dict.fromkeys(_FLAGS.split(), "1")
    return make_fact(run_id, station_id, **(string_fields | changes))


def make_staged_run(
    run_id: str, timestamp: datetime, stations: list[dict], **status_overrides
) -> Tables:
    """Build a staged run with one status row per station, applying the overrides to each."""
    return {
        "staged_runs": [
            {"run_id": run_id, "captured_at": timestamp, "source_mode": "sample"}
        ],
        "staged_stations": [
            {"run_id": run_id, "captured_at": timestamp} | row for row in stations
        ],
        "staged_status": [
            make_staged_fact(run_id, s["station_id"], timestamp, **status_overrides)
            for s in stations
        ],
        "staged_weather": [weather(run_id, observed_at=f"{timestamp:%Y-%m-%dT%H:%M}")],
    }


def listing(station_id, **changes) -> dict:
    defaults = {"lat": 40.9, "lon": -73.5, "capacity": 20}
    return {
        "station_id": station_id,
        "name": f"Stop {station_id}",
        **defaults,
    } | changes


def make_status_record(station_id, bikes=10, **changes) -> dict:
    counts = {
        f"num_{name}": 0
        for name in _STATUS_COLUMNS
        if name not in ("run_id", "station_id")
    }
    availability = {"num_bikes_available": bikes, "num_docks_available": 10}
    flags = dict.fromkeys(_FLAGS.split(), 1)
    return (
        {"station_id": station_id, "last_reported": 1.5}
        | counts
        | availability
        | flags
        | changes
    )


def make_documents(
    station_records: list, status_records: list, **overrides: str | None
) -> dict[str, str | None]:
    """Build a run's three JSON feed payloads, keyed by source name."""
    current_weather = {
        "time": "2026-03-08T02:30",
        "temperature_2m": 4.5,
        "precipitation": 0.0,
    }
    bodies = (
        {"last_updated": 1, "data": {"stations": station_records, "notices": []}},
        {
            "last_updated": 1_780_000_000.25,
            "ttl": "60",
            "data": {"stations": status_records},
        },
        {"latitude": 40.9, "longitude": "-73.5", "current": current_weather},
    )
    return {
        f: json.dumps(b, ensure_ascii=False) for f, b in zip(FEEDS, bodies)
    } | overrides


def make_landed_run(
    run_id: str, timestamp: datetime, bodies: dict[str, str | None]
) -> Tables:
    """Build a run's raw file rows and a matching manifest."""
    non_null_bodies = {
        source: body for source, body in bodies.items() if body is not None
    }
    sources = [
        {
            "source_name": source,
            "file_name": f"{source}.json",
            "url": f"https://feeds.example/{source}",
            "size_bytes": len(body.encode()),
            "sha256": hashlib.sha256(body.encode()).hexdigest(),
        }
        for source, body in non_null_bodies.items()
    ]
    return {
        "raw_files": [
            {"run_id": run_id, "source_name": s, "body": b}
            for s, b in non_null_bodies.items()
        ],
        "raw_manifests": [
            {
                "run_id": run_id,
                "captured_at": timestamp,
                "source_mode": "live",
                "sources": sources,
            }
        ],
    }


def make_capture(
    capture_id: int, run_id: str | None, timestamp: datetime, bodies: dict
) -> dict:
    urls = {
        f"{feed}_url": f"https://feeds.example/{capture_id}/{feed}"
        for feed in ("information", "status", "weather")
    }
    metadata = {"capture_id": capture_id, "run_id": run_id, "captured_at": timestamp}
    return metadata | {"source_mode": "live"} | urls | bodies
