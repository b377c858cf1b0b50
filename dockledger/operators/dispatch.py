"""Plan round-trip tours for each depot's available truck fleet.

Each station is assigned to its nearest depot with trucks, and tours are planned for that depot's
truck type. A depot usually has more tours than trucks, so tours are ranked by priority and
assigned round-robin as successive trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea, distance_m, grid_cell
from dockledger.functions.health import DEFAULT_THRESHOLDS, HEALTHY, Thresholds
from dockledger.operators import tours
from dockledger.operators.joins import join_lookup
from dockledger.operators.ordered import OrderedGroups, row_number
from dockledger.operators.proximity import find_hot_tiles, join_within_radius
from dockledger.session import materialize
from dockledger.sources.tables import COORDINATE_COLUMNS

DEPOT_RADIUS_M = 20_000


def _with_nearest_depot(
    stops: DataFrame, depots: DataFrame, radius_m: int, area: ServiceArea
) -> DataFrame:
    """Add each stop's nearest depot. Equidistant depots, e.g. co-located ones, split stops by district."""
    district_hash = F.xxhash64(
        *grid_cell(tours.DISTRICT_SIZE_M, area.longest_degree_m).values()
    )
    locations = stops.where(area.contains()).select(
        "station_id", *COORDINATE_COLUMNS, district_hash.alias("lot")
    )
    tie_breaker = F.xxhash64("there.depot_id", "here.lot")
    nearest_depots = (
        join_within_radius(
            locations,
            depots,
            radius_m,
            area,
            crowds=find_hot_tiles(locations, radius_m, area),
        )
        .groupBy("here.station_id")
        .agg(F.min_by("there", F.struct("distance_m", tie_breaker)).alias("depot"))
        .select("station_id", *(f"depot.{column}" for column in tours.FLEET_COLUMNS))
    )
    return stops.join(nearest_depots, "station_id", "left")


def _assign_trips(routed_stops: DataFrame, depots: DataFrame) -> DataFrame:
    """Assign each tour a truck and trip number, prioritizing by stations made healthy per metre."""
    location = F.struct(*COORDINATE_COLUMNS)
    tour_stats = (
        routed_stops.where("tour_id IS NOT NULL")
        .groupBy("depot_id", "tour_id")
        .agg(
            F.min_by(location, "stop_number").alias("first"),
            F.max_by(location, "stop_number").alias("last"),
            F.sum("leg_m").alias("between_m"),
            F.count_if(F.col("health_after") == HEALTHY).alias("cured"),
        )
    )
    depot_lookup = depots.select("depot_id", "trucks", location.alias("home"))
    trip_m = (
        distance_m("home", "first") + F.col("between_m") + distance_m("last", "home")
    )
    scored_tours = (
        join_lookup(tour_stats, depot_lookup, "depot_id", spread_by="tour_id")
        .withColumn("trip_m", trip_m)
        .withColumn("best_first", -F.col("cured") / (F.col("trip_m") + 1))
    )
    ordered_tours = OrderedGroups.of(
        materialize(scored_tours), ["depot_id"], ["best_first", "tour_id"]
    )
    return (
        ordered_tours.annotate(place=row_number())
        .rows()
        .selectExpr(
            "tour_id",
            "int((place - 1) % trucks + 1) AS truck_number",
            "int((place - 1) DIV trucks + 1) AS trip_number",
            "trip_m",
        )
    )


def dispatch_trucks(
    current_status: DataFrame,
    depots: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    area: ServiceArea = DEFAULT_AREA,
    radius_m: int = DEPOT_RADIUS_M,
) -> DataFrame:
    """Return rows as in ``tours.plan_tours``, plus the depot, truck and trip serving each station.

    ``trip_m`` is the round-trip distance from the depot. A station with no depot within ``radius_m``
    is ``unserved``. All stations are unserved if no depot has a truck that can make two stops.
    """
    usable_depots = depots.where("trucks > 0 AND truck_capacity > 0 AND max_stops > 1")
    stops = materialize(tours.get_required_stops(current_status, thresholds))
    assigned_stops = _with_nearest_depot(stops, usable_depots, radius_m, area)
    routed_stops = materialize(tours.route_stops(assigned_stops, area))
    trip_columns = ["depot_id", "truck_number", "trip_number", "trip_m"]
    schedule = join_lookup(
        routed_stops,
        _assign_trips(routed_stops, usable_depots),
        "tour_id",
        "left",
        spread_by="station_id",
    )
    return schedule.select(
        *trip_columns, *routed_stops.drop("depot_id", "tour_id").columns
    )
