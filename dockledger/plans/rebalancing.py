"""Geospatial jobs: alternative stations for riders, shortage clusters and truck rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.clock import DAY_SECONDS
from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import Thresholds
from dockledger.operators import (
    alternatives,
    dispatch,
    history,
    neighbourhoods,
    pairing,
    relays,
    timelines,
    tours,
)
from dockledger.operators.mart import classify_health, with_stations
from dockledger.sources.tables import TRUCK_DEPOTS
from dockledger.zones.reading import open_data


def nearest_alternative_station(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Find the nearest alternative for riders at a station with no bikes or no docks.

    Returns one row per affected fact with the nearest in-service station in the same run that has
    the needed bikes or docks, or nulls if there is none within 300 m.
    """
    data = open_data(spark, data_dir)
    thresholds = thresholds or data.thresholds
    return alternatives.find_nearest_alternatives(
        data.facts, data.stations, thresholds, area
    )


def shortage_clusters(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Find geographic clusters of frequently constrained stations.

    Stations constrained in at least 25% of their facts are grouped into connected components with
    edges of up to 200 m. Returns each station with its cluster's minimum station id and size.
    """
    data = open_data(spark, data_dir)
    totals = history.station_totals(data.classified(thresholds))
    return neighbourhoods.find_shortage_clusters(totals, data.stations, area)


def relay_distance_to_surplus(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Compute each station's current shortest-path distance to surplus bikes.

    Returns the nearest full station reachable in hops of up to 200 m and the distance to it, or
    nulls if none is reachable. Stations with no data for over a day are excluded.
    """
    data = open_data(spark, data_dir)
    latest_facts = with_stations(timelines.get_fresh_facts(data.facts), data.stations)
    return relays.compute_relay_distances(
        classify_health(latest_facts, thresholds or data.thresholds), area
    )


def station_identity_groups(
    spark: SparkSession, data_dir: str, area: ServiceArea = DEFAULT_AREA
) -> DataFrame:
    """Group station ids that refer to the same physical site.

    Stations share a site if they are within 5 m, or within 50 m and have the same name. History can
    be merged safely by site, but not by name alone.
    """
    return neighbourhoods.resolve_station_sites(
        open_data(spark, data_dir).stations, area
    )


def rebalancing_pairs(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Propose bike transfers between nearby full and empty stations in each run.

    Stations up to 500 m apart are matched greedily, closest first and each at most once. A transfer
    never leaves the source low on bikes or the destination low on docks.
    """
    data = open_data(spark, data_dir)
    return pairing.match_rebalancing_pairs(
        data.facts, data.stations, thresholds or data.thresholds, area
    )


def rebalancing_truck_routes(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
    truck: tours.Truck = tours.DEFAULT_TRUCK,
    max_age_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Plan truck routes from currently full stations to empty ones.

    Returns one row per full or empty station: either a numbered tour stop with the bikes to collect
    or deliver, the resulting truck load and the metres driven to it, or ``unserved`` if no tour can
    serve it. Trucks skip stations that are ``misplaced`` (outside the service area) or ``stale``
    (their latest fact lags the newest overall by more than ``max_age_seconds``).
    """
    data = open_data(spark, data_dir)
    latest_facts = with_stations(
        timelines.get_last_known_facts(data.facts, max_age_seconds), data.stations
    )
    return tours.plan_tours(latest_facts, thresholds or data.thresholds, area, truck)


def depot_truck_trips(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
    max_age_seconds: int = DAY_SECONDS,
    reach_m: int = dispatch.DEPOT_RADIUS_M,
) -> DataFrame:
    """Assign trips to each depot's trucks, highest-value trips first.

    Like ``rebalancing_truck_routes``, but for the fleets in ``truck_depots``. A station is served
    from the nearest depot within ``reach_m``. Trips with ``trip_number`` 1 can depart immediately.
    """
    data = open_data(spark, data_dir)
    latest_facts = with_stations(
        timelines.get_last_known_facts(data.facts, max_age_seconds), data.stations
    )
    depots = data.read(TRUCK_DEPOTS)
    return dispatch.dispatch_trucks(
        latest_facts, depots, thresholds or data.thresholds, area, reach_m
    )
