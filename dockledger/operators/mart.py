"""Transformations that build the station health mart.

Health status is computed at read time and never persisted, so changes to thresholds or station
attributes restate all history without rewriting any facts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    fill_ratio,
    health_status_sql,
    health_status,
)
from dockledger.operators.joins import join_lookup, join_lookup_with_partial_broadcast
from dockledger.sources.tables import (
    HEALTH_CONFIG,
    WEATHER_MEASURES,
    STATION_ATTRIBUTES,
)

THRESHOLD_COLUMNS = ("low_bike_threshold", "low_dock_threshold")
# Mart columns read directly from tables, in output order. Health status and fill ratio follow.
STORED_COLUMNS = (
    "run_id",
    "snapshot_at",
    "station_id",
    "station_name",
    "latitude",
    "longitude",
    "capacity",
    "bikes_available",
    "ebikes_available",
    "docks_available",
    "bikes_disabled",
    "docks_disabled",
    "is_renting",
    "is_returning",
    *WEATHER_MEASURES,
)


def create_config_df(spark: SparkSession, thresholds: Thresholds) -> DataFrame:
    """Create the single-row configuration DataFrame."""
    values = (1, thresholds.low_bikes, thresholds.low_docks)
    return (
        spark.range(1, numPartitions=1)
        .select(*map(F.lit, values))
        .toDF(*HEALTH_CONFIG.columns)
    )


def classify_health(
    facts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add a ``health_status`` column to the facts."""
    return facts.withColumn("health_status", health_status(thresholds))


def with_thresholds(facts: DataFrame, config: DataFrame) -> DataFrame:
    """Add both thresholds as scalar subqueries, which fail if ``config`` has multiple rows."""
    return facts.withColumns(
        {name: config.select(name).scalar() for name in THRESHOLD_COLUMNS}
    )


def with_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Join current station attributes, dropping orphan rows. Assumes few rows per station."""
    return join_lookup(
        df, stations.select("station_id", *STATION_ATTRIBUTES), "station_id"
    )


def enrich_with_stations(
    facts: DataFrame,
    stations: DataFrame,
    keep_orphans: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add current station attributes and an ``is_known`` flag, which is false for orphan facts."""
    attributes = stations.selectExpr(
        "station_id", *STATION_ATTRIBUTES, "true AS is_known"
    )
    join_type = "left" if keep_orphans else "inner"
    enriched = join_lookup(facts, attributes, "station_id", join_type, "run_id", origin)
    return enriched.withColumn("is_known", F.isnotnull("is_known"))


def with_weather(df: DataFrame, weather: DataFrame, is_scan: bool = False) -> DataFrame:
    """Left join weather measures on ``run_id``. Weather is never matched by timestamp.

    Set ``is_scan`` if ``df`` is cheap to re-read, which avoids a shuffle for large runs.
    """
    salt_column = "station_id" if "station_id" in df.columns else None
    measures = weather.select("run_id", *WEATHER_MEASURES)
    if is_scan:
        return join_lookup_with_partial_broadcast(df, measures, "run_id", salt_column)
    return join_lookup(df, measures, "run_id", "left", salt_column)


def station_health(
    facts: DataFrame, stations: DataFrame, weather: DataFrame, config: DataFrame
) -> DataFrame:
    """Return facts for known stations, with attributes, weather, health status and fill ratio."""
    # Join stations last to avoid shuffling their names and coordinates with every fact.
    joined = enrich_with_stations(
        with_weather(facts, weather, is_scan=True), stations, origin=facts
    )
    return with_thresholds(joined, config).select(
        *STORED_COLUMNS,
        F.expr(health_status_sql(*THRESHOLD_COLUMNS)).alias("health_status"),
        fill_ratio().alias("bike_fill_ratio"),
    )
