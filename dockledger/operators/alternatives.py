"""Find the nearest alternative for riders when a station is low on bikes or docks.

Shortages are joined to candidate stations on run and grid cell, which gives a few dozen candidates
per shortage at typical station spacing. Dense cells are detected from the station dimension. In
those cells, candidates are deduplicated by location and searched with an expanding radius.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    LOW_BIKES,
    LOW_DOCKS,
    Thresholds,
    in_service,
)
from dockledger.operators.hot_keys import detect_hot_groups
from dockledger.operators.joins import fits_broadcast, join_lookup, union_by_name
from dockledger.operators.ordered import with_rank
from dockledger.operators.proximity import (
    find_dense_cells,
    find_hot_tiles,
    split_by_cell_proximity,
    join_within_radius,
)
from dockledger.session import materialize, temporary_setting
from dockledger.sources.tables import COORDINATE_COLUMNS

WALK_RADIUS_M = 300
DENSE_CELL_STATIONS = 64

_INNER_SEARCH_RADII_M = (1, 8, 50)
# Distance and station rank are packed into one number, since min() over a number uses hash
# aggregation whereas min() over a struct requires a sort.
_RANKS = 2**40
# Lets a join on run and tile reuse an existing partitioning by run without another shuffle.
_CO_PARTITION_CONFIG = ("spark.sql.requireAllClusterKeysForCoPartition", "false")


def _join_nearest_candidate(
    shortages: DataFrame,
    candidates: DataFrame,
    radius_m: int,
    area: ServiceArea,
    dense_shortages: DataFrame | None,
) -> DataFrame:
    """Add each shortage's ``best`` candidate within the radius, if any, and its availability.

    ``dense_shortages`` is the subset of shortages in dense cells, or None if there are no such cells.
    """
    hot_tiles = dense_shortages and find_hot_tiles(dense_shortages, radius_m, area)
    available = F.expr("if(here.lacks_bikes, there.bikes, there.docks)")
    sort_key = F.when(
        available.isNotNull(), F.col("distance_m") * _RANKS + F.col("there.rank")
    )
    return (
        join_within_radius(
            shortages, candidates, radius_m, area, ["run_id"], "left", hot_tiles
        )
        .select(
            "run_id", "here.*", sort_key.alias("choice"), available.alias("available")
        )
        .groupBy(*shortages.columns)
        .agg(
            F.min("choice").alias("best"),
            F.min_by("available", "choice").alias("available"),
        )
    )


def _deduplicate_by_location(candidates: DataFrame) -> DataFrame:
    """Per run and location, keep the first candidate by rank with bikes and the first with docks."""
    candidate = F.struct("rank", "bikes", "docks")
    top_candidates = [
        F.min(F.when(F.col(column).isNotNull(), candidate))
        for column in ("bikes", "docks")
    ]
    return (
        candidates.groupBy("run_id", *COORDINATE_COLUMNS)
        .agg(
            F.array_distinct(F.array_compact(F.array(*top_candidates))).alias("firsts")
        )
        .select("run_id", *COORDINATE_COLUMNS, F.inline("firsts"))
    )


def find_nearest_alternatives(
    facts: DataFrame,
    stations: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    area: ServiceArea = DEFAULT_AREA,
    radius_m: int = WALK_RADIUS_M,
) -> DataFrame:
    """For each fact low on bikes or docks, find the nearest station that has them in the same run."""
    locations = stations.where(area.contains()).select(
        "station_id", *COORDINATE_COLUMNS
    )
    ranked_stations = materialize(with_rank(locations, ["station_id"], "rank"))
    bikes = F.col("bikes_available")
    docks = F.col("docks_available")
    availability = join_lookup(
        facts.where(in_service()), ranked_stations, "station_id", spread_by="run_id"
    ).select(
        "run_id",
        "station_id",
        *COORDINATE_COLUMNS,
        "rank",
        F.when(bikes > thresholds.low_bikes, bikes).alias("bikes"),
        F.when(docks > thresholds.low_docks, docks).alias("docks"),
    )
    if not fits_broadcast(ranked_stations):
        availability = materialize(availability)
    candidates = availability.drop("station_id")
    shortages = availability.where(F.isnull("bikes") | F.isnull("docks")).select(
        "run_id",
        "station_id",
        *COORDINATE_COLUMNS,
        F.isnull("bikes").alias("lacks_bikes"),
    )

    dense_matches = []
    dense_cells = materialize(
        find_dense_cells(locations, radius_m, area, DENSE_CELL_STATIONS)
    )
    if not dense_cells.isEmpty():
        # Include candidates from adjacent cells so the dense-cell searches miss none within the radius.
        dense_shortages, shortages = split_by_cell_proximity(
            shortages, dense_cells, radius_m, area, reach=0
        )
        dense_candidates, candidates = split_by_cell_proximity(
            candidates, dense_cells, radius_m, area, reach=1
        )
        dense_candidates = materialize(_deduplicate_by_location(dense_candidates))
        for inner_radius_m in _INNER_SEARCH_RADII_M:
            search_radius_m = min(inner_radius_m, radius_m)
            nearest = materialize(
                _join_nearest_candidate(
                    dense_shortages,
                    dense_candidates,
                    search_radius_m,
                    area,
                    dense_shortages,
                )
            )
            dense_matches.append(nearest.where(F.col("best").isNotNull()))
            dense_shortages = nearest.where(F.col("best").isNull()).drop(
                "best", "available"
            )
        dense_matches.append(
            _join_nearest_candidate(
                dense_shortages, dense_candidates, radius_m, area, dense_shortages
            )
        )
        candidates = candidates.unionByName(dense_candidates)

    if not detect_hot_groups(facts, ["run_id"]):
        # Partitioning by run shuffles each row once, instead of per tile and again for the aggregation.
        shortages = shortages.repartition("run_id")
        candidates = candidates.repartition("run_id")
    matches = union_by_name(
        *dense_matches,
        _join_nearest_candidate(shortages, candidates, radius_m, area, None),
    )
    with temporary_setting(facts.sparkSession, *_CO_PARTITION_CONFIG):
        matches = materialize(matches.drop(*COORDINATE_COLUMNS))
    matches = matches.withColumn("best_rank", F.col("best") % _RANKS)
    alternatives = ranked_stations.select(
        F.col("rank").alias("best_rank"),
        F.col("station_id").alias("alternative_station_id"),
    )
    fact_key = F.struct("run_id", "station_id")
    return join_lookup(
        matches, alternatives, "best_rank", "left", spread_by=fact_key
    ).select(
        "run_id",
        "station_id",
        F.when(F.col("lacks_bikes"), LOW_BIKES)
        .otherwise(LOW_DOCKS)
        .alias("health_status"),
        "alternative_station_id",
        F.expr(f"int(best div {_RANKS})").alias("distance_m"),
        F.col("available").alias("alternative_available"),
    )
