"""Shortest paths from each station to a full station, using short station-to-station hops.

Propagating distances one hop per Spark job would take as many jobs as the longest path has hops,
and a full edge list would grow quadratically in dense clusters. Instead, points are
range-partitioned by location into blocks of bounded size. Each task runs multi-source Dijkstra
within its block, computing edge weights on the fly, and only points whose distance improved are
sent as messages to neighbouring blocks. Iteration continues until no messages remain, so paths of
any length are exact.
"""

import heapq
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, EARTH_RADIUS_M, ServiceArea
from dockledger.functions.health import LOW_DOCKS, has_status
from dockledger.operators.joins import join_back, union_by_name
from dockledger.operators.proximity import (
    CELL_COLUMNS,
    explode_adjacent_cells,
    grid_cell_columns,
    assign_spatial_blocks,
    locality,
)
from dockledger.session import materialize, cap_task_count
from dockledger.sources.tables import COORDINATE_COLUMNS

MAX_HOP_M = 200
POINTS_PER_BLOCK = 20_000

# Each pass stores only the points whose distance improved. Compact after this many deltas.
_PASSES_PER_MERGE = 16


def _relax_block_distances(
    block_inputs: DataFrame, max_hop_m: int, num_parts: int
) -> DataFrame:
    """Return the points in each block whose path is shortened by the block's incoming messages."""

    def dijkstra(pdf: pd.DataFrame) -> pd.DataFrame:
        # Encode (distance, source) as one integer so that the lowest source id breaks ties.
        source_codes, source_ids = pd.factorize(pdf.source, sort=True)
        metres = pdf.metres.fillna(0).to_numpy(np.int64)
        initial_costs = np.where(
            source_codes < 0,
            np.iinfo(np.int64).max,
            metres * len(source_ids) + source_codes,
        )
        costs = initial_costs.copy()
        is_message = pdf.is_offer.to_numpy()
        lat = np.radians(pdf.latitude.to_numpy())
        lon = np.radians(pdf.longitude.to_numpy())
        cells, neighbours_by_cell = list(zip(pdf.cell_row, pdf.cell_col)), defaultdict(
            list
        )
        for point in np.flatnonzero(~is_message).tolist():
            for cell in product(*(range(axis - 1, axis + 2) for axis in cells[point])):
                neighbours_by_cell[cell].append(point)
        neighbours_by_cell = {
            cell: np.array(points) for cell, points in neighbours_by_cell.items()
        }

        queue = sorted(
            zip(costs[is_message].tolist(), np.flatnonzero(is_message).tolist())
        )
        while queue:
            cost, point = heapq.heappop(queue)
            if cost > costs[point]:
                continue
            neighbours = neighbours_by_cell[cells[point]]
            neighbours = neighbours[costs[neighbours] > cost]
            lat_term = np.sin((lat[neighbours] - lat[point]) / 2) ** 2
            lon_term = np.sin((lon[neighbours] - lon[point]) / 2) ** 2
            haversine = (
                lat_term + np.cos(lat[neighbours]) * np.cos(lat[point]) * lon_term
            )
            hop_distances = (
                2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine)) + 0.5
            ).astype(np.int64)
            new_costs = cost + hop_distances * len(source_ids)
            is_shorter = (hop_distances <= max_hop_m) & (new_costs < costs[neighbours])
            costs[neighbours[is_shorter]] = new_costs[is_shorter]
            for entry in zip(
                new_costs[is_shorter].tolist(), neighbours[is_shorter].tolist()
            ):
                heapq.heappush(queue, entry)

        metres, source_codes = np.divmod(costs[costs < initial_costs], len(source_ids))
        return pdf[costs < initial_costs].assign(
            metres=metres, source=source_ids[source_codes]
        )

    partitioned = block_inputs.repartition(
        cap_task_count(block_inputs.sparkSession, 2 * num_parts), "block", "part"
    )
    return partitioned.groupBy("block", "part").applyInPandas(
        dijkstra, block_inputs.schema
    )


def _select_shortest_paths(points: DataFrame) -> DataFrame:
    path = F.when(F.col("source").isNotNull(), F.struct("metres", "source"))
    shortest = points.groupBy(*COORDINATE_COLUMNS, *CELL_COLUMNS, "block").agg(
        F.min(path).alias("way")
    )
    return shortest.select(*COORDINATE_COLUMNS, *CELL_COLUMNS, "block", "way.*")


def _compute_shortest_paths(
    points: DataFrame, max_hop_m: int, points_per_block: int
) -> DataFrame:
    """Propagate ``metres`` and ``source`` from the source points to all reachable points."""
    points, num_blocks = assign_spatial_blocks(
        points, points_per_block, tie_breakers=COORDINATE_COLUMNS
    )
    routing_table = materialize(
        explode_adjacent_cells(
            points.selectExpr(*CELL_COLUMNS, "block AS to_block")
        ).distinct()
    )
    frontier = points.where("source IS NOT NULL")
    message_filter = F.lit(True)
    path_dfs = [points]
    while True:
        messages = join_back(
            frontier,
            routing_table,
            CELL_COLUMNS,
            spread_by=F.struct(*COORDINATE_COLUMNS),
        ).where(message_filter)
        messages = messages.drop("block").withColumnRenamed("to_block", "block")
        # In a dense cluster a block can get too many messages for one task, so split it into parts.
        block_parts = messages.groupBy("block").agg(
            F.ceil(F.count("*") / points_per_block).alias("parts")
        )
        block_parts = materialize(block_parts)
        (num_parts,) = block_parts.agg(F.sum("parts")).first()
        if num_parts is None:
            break
        target_points = _select_shortest_paths(
            union_by_name(*path_dfs).join(block_parts, "block", "left_semi")
        )
        block_inputs = union_by_name(
            target_points.join(block_parts, "block").selectExpr(
                "*", "false AS is_offer", "explode(sequence(0, parts - 1)) AS part"
            ),
            messages.join(block_parts, "block").selectExpr(
                "*",
                "true AS is_offer",
                "pmod(xxhash64(latitude, longitude), parts) AS part",
            ),
        )
        frontier = materialize(
            _select_shortest_paths(
                _relax_block_distances(block_inputs, max_hop_m, num_parts)
            )
        )
        path_dfs.append(frontier)
        if num_blocks == 1:
            break
        if len(path_dfs) > _PASSES_PER_MERGE:
            path_dfs = [materialize(_select_shortest_paths(union_by_name(*path_dfs)))]
        message_filter = F.col("to_block") != F.col("block")
    return _select_shortest_paths(union_by_name(*path_dfs))


def compute_relay_distances(
    current_facts: DataFrame,
    area: ServiceArea = DEFAULT_AREA,
    max_hop_m: int = MAX_HOP_M,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return each station's shortest-path distance to a full station, and that station's id.

    ``current_facts`` must have one classified fact per station, with its coordinates.
    """
    own_id_if_full = F.when(has_status(LOW_DOCKS), F.col("station_id")).alias("own_id")
    stations_in_area = current_facts.where(area.contains()).select(
        "station_id", *COORDINATE_COLUMNS, own_id_if_full
    )
    stations_in_area = materialize(stations_in_area)
    points = (
        stations_in_area.groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("own_id").alias("source"))
        .withColumn("metres", F.when(F.col("source").isNotNull(), 0).cast("bigint"))
        .withColumns(
            {
                **grid_cell_columns(max_hop_m, area),
                "locality": locality(F.struct(*COORDINATE_COLUMNS)),
            }
        )
    )
    paths = _compute_shortest_paths(points, max_hop_m, points_per_block)
    return join_back(
        stations_in_area, paths, COORDINATE_COLUMNS, spread_by="station_id"
    ).selectExpr(
        "station_id", "metres AS relay_m", "coalesce(own_id, source) AS full_station_id"
    )
