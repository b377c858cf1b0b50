"""Truck tours that collect bikes from full stations and deliver them to empty ones.

Spark computes each station's demand and partitions the stops geographically into districts, then
into crew zones of bounded size. Each zone is routed within a task using a nearest-neighbor
heuristic and improved by local search. Unserved stops are retried in a wider district, and a final
pass allows partial rebalancing with whatever bikes and docks remain.
"""

import math
import sys
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.geo import (
    DEFAULT_AREA,
    ServiceArea,
    hilbert_index,
    distance_m,
    grid_cell,
)
from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    HEALTHY,
    LOW_BIKES,
    LOW_DOCKS,
    Thresholds,
    has_status,
)
from dockledger.operators.joins import join_back, union_by_name
from dockledger.operators.mart import classify_health
from dockledger.operators.ordered import OrderedGroups, row_number
from dockledger.operators.proximity import CELL_COLUMNS
from dockledger.session import materialize, cap_task_count
from dockledger.sources.tables import COORDINATE_COLUMNS

# Pickle the routing helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTRICT_SIZE_M = 2000
WIDE_DISTRICT_SIZE_M = 8000
STOPS_PER_CREW = 200
_STOPS_PER_TASK = 100

# Each pass routes the remaining stops: (district size, whether a visit must restore health).
_ROUTING_PASSES = (
    (DISTRICT_SIZE_M, True),
    (WIDE_DISTRICT_SIZE_M, True),
    (WIDE_DISTRICT_SIZE_M, False),
)

# Columns that identify the depot serving a stop and the limits of its trucks.
FLEET_COLUMNS = ("depot_id", "truck_capacity", "max_stops")
_DISTRICT_KEYS = ("depot_id", *CELL_COLUMNS)

Range = tuple[int, int]
Tour = list[int]


@dataclass(frozen=True)
class Truck:
    """Capacity and stop limits for one tour. A truck starts and ends empty."""

    capacity: int = 20
    max_stops: int = 12

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_stops < 2:
            raise ValueError(
                f"a tour needs room for a bike and time for two stops: {self}"
            )


DEFAULT_TRUCK = Truck()


class _District:
    """One district's routing problem: a distance matrix and load change bounds by stop index."""

    def __init__(self, stops: pd.DataFrame, truck: Truck) -> None:
        y = stops.latitude.to_numpy()
        x = stops.longitude.to_numpy() * math.cos(math.radians(y[0]))
        self.apart = np.hypot(y[:, None] - y, x[:, None] - x).tolist()
        self.changes = list(
            zip(stops.least_change.tolist(), stops.most_change.tolist())
        )
        self.truck = truck

    def length(self, tour: Tour) -> float:
        return round(sum(self.apart[src][dst] for src, dst in pairwise(tour)), 9)

    def load_ranges(self, tour: Tour, load: Range = (0, 0)) -> list[Range] | None:
        """Return the (min, max) truck load after each stop, or None if any stop is infeasible."""
        ranges = []
        for min_change, max_change in (self.changes[stop] for stop in tour):
            load = max(load[0] + min_change, 0), min(
                load[1] + max_change, self.truck.capacity
            )
            if load[0] > load[1]:
                return None
            ranges.append(load)
        return ranges

    def can_drive(self, tour: Tour) -> bool:
        ranges = self.load_ranges(tour)
        return bool(ranges) and ranges[-1][0] == 0 and len(tour) <= self.truck.max_stops

    def loads(self, tour: Tour) -> list[int]:
        """Compute the load after each stop backward from an empty truck, maximizing bikes moved."""
        loads = [0]
        for stop, (low, high) in zip(tour[::-1], self.load_ranges(tour)[-2::-1]):
            min_change, max_change = self.changes[stop]
            loads.append(
                max(low, loads[-1] - max_change)
                if max_change > 0
                else min(high, loads[-1] - min_change)
            )
        return loads[::-1]

    def nearest_first(self, start: int, unrouted: set[int]) -> Tour:
        """Greedily add the nearest feasible stop, then trim until the truck can finish empty."""
        tour = [start]
        while len(tour) < self.truck.max_stops and (ranges := self.load_ranges(tour)):
            by_distance = sorted(
                unrouted - set(tour), key=self.apart[tour[-1]].__getitem__
            )
            feasible = (
                stop for stop in by_distance if self.load_ranges([stop], ranges[-1])
            )
            if (nearest := next(feasible, None)) is None:
                break
            tour.append(nearest)
        while tour and not self.can_drive(tour):
            tour.pop()
        return tour

    def shortened(self, tour: Tour) -> Tour:
        """Run a local search, reversing or rotating segments until no move shortens the tour."""
        length = self.length(tour)
        previous_length = math.inf
        while length < previous_length:
            previous_length = length
            for start, end in combinations(range(len(tour) + 1), 2):
                for segment in _get_segment_reorderings(tour[start:end]):
                    candidate = tour[:start] + segment + tour[end:]
                    if self.length(candidate) < length and self.can_drive(candidate):
                        tour, length = candidate, self.length(candidate)
        return tour

    def tours(self) -> list[Tour]:
        """Build tours from the outermost stops first, then add the rest by cheapest insertion."""
        unrouted = set(range(len(self.changes)))
        tours = []
        for start in sorted(unrouted, key=lambda stop: -sum(self.apart[stop])):
            if start in unrouted and (tour := self.nearest_first(start, unrouted)):
                tours.append(tour)
                unrouted -= set(tour)
        for stop in sorted(unrouted):
            insertions = [
                (
                    self.length(extended_tour) - self.length(tour),
                    tour_index,
                    extended_tour,
                )
                for tour_index, tour in enumerate(tours)
                for position in range(len(tour) + 1)
                if self.can_drive(
                    extended_tour := [*tour[:position], stop, *tour[position:]]
                )
            ]
            if insertions:
                _, tour_index, extended_tour = min(insertions)
                tours[tour_index] = extended_tour
        return [self.shortened(tour) for tour in tours]


def _get_segment_reorderings(segment: Tour) -> list[Tour]:
    return [
        segment[::-1],
        *(
            segment[shift:] + segment[:shift]
            for shift in (1, 2, -2, -1)[: len(segment) - 1]
        ),
    ]


def _route_district(stops: pd.DataFrame) -> pd.DataFrame:
    stops = stops.sort_values("station_id")
    truck = Truck(int(stops.truck_capacity.iloc[0]), int(stops.max_stops.iloc[0]))
    district = _District(stops, truck)
    station_ids = stops.station_id.tolist()
    rows = [
        (station_ids[stop], station_ids[tour[0]], stop_number, load)
        for tour in district.tours()
        for stop_number, (stop, load) in enumerate(
            zip(tour, district.loads(tour)), start=1
        )
    ]
    return pd.DataFrame(
        rows, columns=["station_id", "tour_id", "stop_number", "load_after"]
    )


def get_required_stops(current_facts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return stations low on bikes or docks, with bounds on the truck's load change at each.

    A change is positive when bikes are collected and negative when they are delivered. The smallest
    transfer makes the station healthy, and the largest leaves it half full.
    """
    bikes = F.col("bikes_available").cast("bigint")
    docks = F.col("docks_available").cast("bigint")
    min_change = thresholds.low_docks + 1 - docks
    max_change = bikes - (thresholds.low_bikes + 1)
    half_full_change = F.greatest(
        min_change, F.least(F.floor((bikes - docks) / 2), max_change)
    )
    is_full = has_status(LOW_DOCKS)
    return (
        classify_health(current_facts, thresholds)
        .where(F.col("health_status").isin(LOW_BIKES, LOW_DOCKS))
        .select(
            "station_id",
            "station_name",
            *COORDINATE_COLUMNS,
            "health_status",
            "bikes_available",
            "docks_available",
            "is_stale",
            (min_change <= max_change).alias("is_curable"),
            F.when(is_full, min_change)
            .otherwise(half_full_change)
            .alias("least_change"),
            F.when(is_full, half_full_change)
            .otherwise(max_change)
            .alias("most_change"),
        )
    )


def _relax_load_bounds(stops: DataFrame) -> DataFrame:
    """Relax the load change bounds so that moving one bike in the required direction is enough."""
    return stops.withColumns(
        {
            "least_change": F.least("least_change", F.lit(1)),
            "most_change": F.greatest("most_change", F.lit(-1)),
        }
    )


def _assign_crews(
    stops: DataFrame, cell_size_m: int, area: ServiceArea, stops_per_crew: int
) -> DataFrame:
    """Assign each stop to a district and to a ``crew`` covering a compact zone within it.

    A district's full and empty stations are each sorted along a Hilbert curve and split into equal
    buckets, so every crew gets a proportional share of pickups and deliveries.
    """
    group_keys = [*_DISTRICT_KEYS, "health_status"]
    indexed_stops = materialize(
        stops.withColumns(grid_cell(cell_size_m, area.longest_degree_m)).withColumn(
            "way", hilbert_index(cell_size_m, area.longest_degree_m)
        )
    )
    district_total = F.sum("count").over(Window.partitionBy(*_DISTRICT_KEYS))
    counts = (
        indexed_stops.groupBy(*group_keys)
        .count()
        .withColumn("crews", F.ceil(district_total / stops_per_crew))
    )
    ranked = OrderedGroups.of(
        indexed_stops, group_keys, ["way", "station_id"]
    ).annotate(place=row_number())
    with_counts = join_back(
        ranked.rows(), materialize(counts), group_keys, spread_by="station_id"
    )
    return with_counts.withColumn("crew", F.expr("(place - 1) * crews DIV count"))


def _route_by_crew(
    stops: DataFrame, cell_size_m: int, area: ServiceArea, stops_per_crew: int
) -> DataFrame:
    # Routing is CPU-heavy relative to its input size, so derive the partition count from the stops.
    num_partitions = cap_task_count(stops.sparkSession, stops.count() / _STOPS_PER_TASK)
    schema = "station_id string, tour_id string, stop_number int, load_after int"
    return (
        _assign_crews(stops, cell_size_m, area, stops_per_crew)
        .repartition(num_partitions, *_DISTRICT_KEYS, "crew")
        .groupBy(*_DISTRICT_KEYS, "crew")
        .applyInPandas(_route_district, schema)
    )


def route_stops(
    stops: DataFrame,
    area: ServiceArea = DEFAULT_AREA,
    stops_per_crew: int = STOPS_PER_CREW,
) -> DataFrame:
    """Route stops from ``get_required_stops`` that also have the ``FLEET_COLUMNS``.

    Returns the same columns as ``plan_tours``, plus ``depot_id``.
    """
    stops = materialize(stops)
    has_depot = F.col("depot_id").isNotNull()
    is_routable = F.col("is_curable") & ~F.col("is_stale") & area.contains() & has_depot
    unrouted = stops.where(is_routable)
    pass_results = []
    for cell_size_m, must_restore_health in _ROUTING_PASSES:
        candidates = unrouted if must_restore_health else _relax_load_bounds(unrouted)
        pass_results.append(
            materialize(_route_by_crew(candidates, cell_size_m, area, stops_per_crew))
        )
        unrouted = unrouted.join(pass_results[-1], "station_id", "left_anti")

    tour_window = Window.partitionBy("tour_id").orderBy("stop_number")
    load_change = F.col("load_after") - F.lag("load_after", default=0).over(tour_window)
    served = (
        stops.join(union_by_name(*pass_results), "station_id")
        .withColumn("place", F.struct(*COORDINATE_COLUMNS))
        .withColumn("came_from", F.coalesce(F.lag("place").over(tour_window), "place"))
        .withColumns(
            {
                "action": F.when(load_change > 0, "collect").otherwise("deliver"),
                "bikes_moved": F.abs(load_change),
                "leg_m": distance_m("came_from", "place"),
            }
        )
    )
    skip_reason = F.when(F.col("is_stale"), "stale").when(~area.contains(), "misplaced")
    unserved = unrouted.unionByName(stops.where(~is_routable)).withColumns(
        {"action": skip_reason.otherwise("unserved"), "bikes_moved": F.lit(0)}
    )
    is_rebalanced = F.col("bikes_moved") >= F.least(
        F.abs("least_change"), F.abs("most_change")
    )
    health_after = F.when(F.col("is_curable") & is_rebalanced, HEALTHY).otherwise(
        F.col("health_status")
    )
    return union_by_name(served, unserved).select(
        "depot_id",
        "tour_id",
        "stop_number",
        "station_id",
        "station_name",
        *COORDINATE_COLUMNS,
        "health_status",
        "bikes_available",
        "docks_available",
        "action",
        "bikes_moved",
        "load_after",
        "leg_m",
        health_after.alias("health_after"),
    )


def plan_tours(
    current_facts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    area: ServiceArea = DEFAULT_AREA,
    truck: Truck = DEFAULT_TRUCK,
    stops_per_crew: int = STOPS_PER_CREW,
) -> DataFrame:
    """Return one row per full or empty station, with its tour stop or the reason it was skipped.

    ``current_facts`` has one fact per station, with station attributes and the ``is_stale`` flag. A
    tour's ID is that of its first station. A visit makes the station healthy unless there are too
    few spare bikes or docks; ``health_after`` holds the resulting status. Skipped stations have the
    action ``stale``, ``misplaced`` (outside the service area) or otherwise ``unserved``.
    """
    fleet_literals = dict(
        zip(FLEET_COLUMNS, map(F.lit, (0, truck.capacity, truck.max_stops)))
    )
    stops = get_required_stops(current_facts, thresholds).withColumns(fleet_literals)
    return route_stops(stops, area, stops_per_crew).drop("depot_id")
