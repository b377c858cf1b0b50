"""Find shortage clusters and shared sites as connected components of nearby stations.

Stations outside the service area have implausible coordinates and are given no neighbours.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.operators.components import with_components
from dockledger.operators.history import MIN_FACTS
from dockledger.operators.joins import join_back
from dockledger.operators.mart import with_stations
from dockledger.operators.proximity import build_connectivity_edges
from dockledger.session import materialize
from dockledger.sources.tables import COORDINATE_COLUMNS

NEIGHBOUR_RADIUS_M = 200
SAME_NAME_RADIUS_M = 50
SAME_LOCATION_RADIUS_M = 5
MIN_PERSISTENT_SHARE = 0.25


def find_shortage_clusters(
    station_totals: DataFrame,
    stations: DataFrame,
    area: ServiceArea = DEFAULT_AREA,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    min_share: float = MIN_PERSISTENT_SHARE,
) -> DataFrame:
    """Group persistently constrained stations into connected components by proximity."""
    constrained_stations = materialize(
        with_stations(station_totals, stations.where(area.contains()))
        .withColumn("constrained_share", F.col("constrained") / F.col("facts"))
        .where(
            (F.col("facts") >= MIN_FACTS) & (F.col("constrained_share") >= min_share)
        )
        .select("station_id", "constrained_share", *COORDINATE_COLUMNS)
    )
    members = with_components(
        constrained_stations,
        build_connectivity_edges(constrained_stations, radius_m, area),
    )
    cluster_sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return join_back(
        members, cluster_sizes, ["component"], spread_by="station_id"
    ).select(
        "station_id",
        "constrained_share",
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, then collapse and trim whitespace. Other characters are kept."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def resolve_station_sites(
    stations: DataFrame, area: ServiceArea = DEFAULT_AREA
) -> DataFrame:
    """Map each station to a physical site, which takes its earliest-seen station's ID and name.

    Stations share a site if their coordinates are nearly identical, or if they are nearby and
    have the same normalized name.
    """
    in_area_stations = stations.where(area.contains()).withColumn(
        "name", normalize_name("station_name")
    )
    edges = build_connectivity_edges(
        in_area_stations, SAME_LOCATION_RADIUS_M, area
    ).unionByName(
        build_connectivity_edges(
            in_area_stations, SAME_NAME_RADIUS_M, area, same=["name"]
        )
    )
    members = with_components(stations, edges)
    sites = members.groupBy("component").agg(
        F.min(F.struct("first_seen_at", "station_id", "station_name")).alias("eldest"),
        F.count("*").alias("site_stations"),
    )
    return join_back(members, sites, ["component"], spread_by="station_id").select(
        "station_id",
        F.col("eldest.station_id").alias("site_id"),
        F.col("eldest.station_name").alias("site_name"),
        "site_stations",
    )
