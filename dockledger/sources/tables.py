"""Table definitions for a run as it is fetched, landed, staged and loaded.

A *run* is one capture of three JSON feeds for one service area. Its id is the key by which rows
are traced, replaced and reported at every stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.clock import utc_date
from dockledger.sources.formats import PARQUET, FileFormat

INFORMATION_FEED = "station_information"
STATUS_FEED = "station_status"
WEATHER_FEED = "weather"
FEEDS = (INFORMATION_FEED, STATUS_FEED, WEATHER_FEED)
URL_COLUMNS = {
    INFORMATION_FEED: "information_url",
    STATUS_FEED: "status_url",
    WEATHER_FEED: "weather_url",
}

COUNT_COLUMNS = (
    "bikes_available",
    "ebikes_available",
    "bikes_disabled",
    "docks_available",
    "docks_disabled",
)
FLAG_COLUMNS = ("is_installed", "is_renting", "is_returning")
COORDINATE_COLUMNS = ("latitude", "longitude")
WEATHER_MEASURES = ("temperature_c", "precipitation_mm", "wind_speed_kmh")
STATION_ATTRIBUTES = {
    "station_name": "string",
    "latitude": "double",
    "longitude": "double",
    "capacity": "int",
    "region_id": "string",
    "station_type": "string",
}

# A snapshot can be reloaded under another run id, so run_id breaks timestamp ties.
FACT_ORDER = ("snapshot_at", "run_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, ordered schema and storage options.

    ``retired`` is set for tables whose rows are replaced by key. It is the tombstone table of keys
    whose earlier rows are superseded; see ``dockledger.sources.store``. If a key can have many
    rows, ``spread_by`` names a column that varies among them, used to salt the tombstone join.

    Files are sorted by the ``looked_up_by`` column, so that min/max statistics let lookups skip
    most pages. If it is a timestamp, the files are also partitioned by year: a few outliers would
    otherwise widen the range of every file.
    """

    name: str
    types: dict[str, str]
    file_format: FileFormat = PARQUET
    retired: Table | None = None
    looked_up_by: str | None = None
    spread_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Conform ``df`` to the schema and write it to ``path``, which must not exist yet."""
        df = self.conform(df)
        sort_key = self.looked_up_by
        partition_cols = []
        if sort_key and self.types[sort_key] == "timestamp":
            df = df.withColumn("year", F.year(utc_date(sort_key)))
            partition_cols = ["year"]
        if sort_key:
            df = df.sortWithinPartitions(*partition_cols, sort_key)
        self.file_format.write(df, path, *partition_cols)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        nulls = ", ".join(
            f"CAST(NULL AS {data_type})" for data_type in self.types.values()
        )
        return spark.sql(f"SELECT * FROM VALUES ({nulls}) WHERE false").toDF(
            *self.columns
        )


FEED_CAPTURES = Table(
    "feed_captures",
    {
        "capture_id": "bigint",
        "run_id": "string",
        "captured_at": "timestamp",
        "source_mode": "string",
        **dict.fromkeys(URL_COLUMNS.values(), "string"),
        **dict.fromkeys(FEEDS, "string"),
    },
)

RAW_FILES = Table(
    "raw_files", {"run_id": "string", "source_name": "string", "body": "string"}
)
RAW_MANIFESTS = Table(
    "raw_manifests",
    {
        "run_id": "string",
        "captured_at": "timestamp",
        "source_mode": "string",
        "sources": (
            "array<struct<source_name: string, file_name: string, url: string,"
            " size_bytes: bigint, sha256: string>>"
        ),
    },
)

DIM_STATION = Table(
    "dim_station",
    {
        "station_id": "string",
        **STATION_ATTRIBUTES,
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
    },
)
FACT_STATUS = Table(
    "fact_station_status",
    {
        "run_id": "string",
        "snapshot_at": "timestamp",
        "station_id": "string",
        "last_reported_at": "timestamp",
        **dict.fromkeys(COUNT_COLUMNS, "int"),
        **dict.fromkeys(FLAG_COLUMNS, "boolean"),
    },
    spread_by="station_id",
)
FACT_WEATHER = Table(
    "fact_weather",
    {
        "run_id": "string",
        "observed_at": "timestamp_ntz",
        **dict.fromkeys(COORDINATE_COLUMNS + WEATHER_MEASURES, "double"),
    },
)
LOADED_RUNS = Table(
    "loaded_runs",
    {
        "run_id": "string",
        "loaded_at": "timestamp",
        "source_mode": "string",
        "station_rows": "int",
        "status_rows": "int",
        "weather_rows": "int",
    },
)
HEALTH_CONFIG = Table(
    "health_config",
    {"config_id": "int", "low_bike_threshold": "int", "low_dock_threshold": "int"},
)

STAGED_RUNS = Table(
    "staged_runs",
    {"run_id": "string", "captured_at": "timestamp", "source_mode": "string"},
)
STAGED_STATIONS = Table(
    "staged_stations",
    {
        "run_id": "string",
        "captured_at": "timestamp",
        "station_id": "string",
        **STATION_ATTRIBUTES,
    },
    spread_by="station_id",
)
# Timestamps and flags remain strings until a load has validated them.
STAGED_STATUS = Table(
    "staged_status",
    FACT_STATUS.types
    | dict.fromkeys(("snapshot_at", "last_reported_at", *FLAG_COLUMNS), "string"),
    spread_by="station_id",
)
STAGED_WEATHER = Table("staged_weather", FACT_WEATHER.types | {"observed_at": "string"})

# Operator-supplied tables, independent of feeds and runs.
STATION_TRIPS = Table(
    "station_trips",
    {
        "station_id": "string",
        "hour_start": "timestamp",
        "rides_served": "int",
        "returns_served": "int",
    },
)
TRUCK_DEPOTS = Table(
    "truck_depots",
    {
        "depot_id": "bigint",
        "depot_name": "string",
        **dict.fromkeys(COORDINATE_COLUMNS, "double"),
        **dict.fromkeys(("trucks", "truck_capacity", "max_stops"), "int"),
    },
)


@dataclass(frozen=True)
class StagedRuns:
    """Runs staged for loading: one header row per run, plus the three flattened feed tables."""

    runs: DataFrame
    stations: DataFrame
    status: DataFrame
    weather: DataFrame
