"""Finding stations that are near each other, by joining on the cells of a grid.

Inputs have a ``latitude`` and a ``longitude`` within the service area. Distances are great-circle
and rounded to whole metres before they are compared with a radius.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import ServiceArea, distance_m, grid_cell
from dockledger.operators.hot_keys import HotGroups, detect_hot_groups
from dockledger.operators.joins import SALT_COLUMN, join_back, salt_hot_keys
from dockledger.session import materialize
from dockledger.sources.tables import COORDINATE_COLUMNS

CELL_COLUMNS = ("cell_row", "cell_col")
_TILE_EXPRS = [f"shiftright({axis}, 1)" for axis in CELL_COLUMNS]


def _explode_cell_offsets(
    rows: DataFrame, steps: Iterable[tuple[int, int]]
) -> DataFrame:
    """Each row once per step, moved that many cells north and east."""
    moved = ", ".join(
        f"(cell_row + {north}, cell_col + {east})" for north, east in steps
    )
    others = [column for column in rows.columns if column not in CELL_COLUMNS]
    return rows.selectExpr(*others, f"inline(array({moved})) AS (cell_row, cell_col)")


def _get_cell_offsets(reach: int) -> Iterable[tuple[int, int]]:
    return product(range(-reach, reach + 1), repeat=2)


def grid_cell_columns(radius_m: int, area: ServiceArea) -> dict[str, Column]:
    """A row's ``CELL`` columns, in a grid where all within the radius is in an adjacent cell."""
    return grid_cell(radius_m + 1, area.shortest_degree_m)


def explode_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Each row in its own cell and in the eight around it."""
    return _explode_cell_offsets(cells, _get_cell_offsets(1))


def find_hot_tiles(
    places: DataFrame, radius_m: int, area: ServiceArea
) -> HotGroups | None:
    """The squares of ``pairs_within`` that hold too many of these places for one task."""
    return detect_hot_groups(
        places.withColumns(grid_cell_columns(radius_m, area)), _TILE_EXPRS
    )


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_m: int,
    area: ServiceArea,
    same: Sequence[str] = (),
    how: str = "inner",
    crowds: HotGroups | None = None,
) -> DataFrame:
    """Structs ``here`` and ``there`` of the rows within the radius that agree in ``same``.

    The join is on squares of two by two cells, each cell as wide as the radius. Four squares cover
    a row's own cell and the adjacent ones, and only rows in those cells have their distance
    measured. A ``left`` join also gives a row without ``there`` for each square with no match.
    Squares that ``crowded_squares`` found are spread over many tasks.
    """

    def located(rows: DataFrame, name: str) -> DataFrame:
        own = F.struct(
            *(column for column in rows.columns if column not in same)
        ).alias(name)
        return rows.withColumns(grid_cell_columns(radius_m, area)).select(
            *same, *CELL_COLUMNS, own
        )

    corners = product((-1, 1), repeat=2)
    probes = _explode_cell_offsets(
        located(left, "here").withColumn("own", F.struct(*CELL_COLUMNS)), corners
    )
    targets = located(right, "there")
    equal = list(same)
    if crowds:
        probes, targets = salt_hot_keys(probes, targets, crowds, spread_by="here")
        equal.append(SALT_COLUMN)
    targets = targets.withColumnsRenamed(
        {key: f"there_{key}" for key in (*equal, *CELL_COLUMNS)}
    )
    matches = [
        *(f"{key} = there_{key}" for key in equal),
        *(
            f"shiftright({axis}, 1) = shiftright(there_{axis}, 1)"
            for axis in CELL_COLUMNS
        ),
        *(f"abs(own.{axis} - there_{axis}) <= 1" for axis in CELL_COLUMNS),
    ]
    apart = distance_m("here", "there")
    pairs = probes.join(
        targets, F.expr(" AND ".join(matches)) & (apart <= radius_m), how
    )
    return pairs.select(*same, "here", "there", apart.alias("distance_m"))


def find_dense_cells(
    stations: DataFrame, radius_m: int, area: ServiceArea, most: int
) -> DataFrame:
    """The cells, as wide as the radius, that hold more than so many stations."""
    counts = (
        stations.withColumns(grid_cell_columns(radius_m, area))
        .groupBy(*CELL_COLUMNS)
        .count()
    )
    return counts.where(F.col("count") > most).select(*CELL_COLUMNS)


def split_by_cell_proximity(
    rows: DataFrame, cells: DataFrame, radius_m: int, area: ServiceArea, reach: int
) -> tuple[DataFrame, DataFrame]:
    """The rows that lie at most ``reach`` cells from one of ``crowded_cells``, and the others."""
    located = rows.withColumns(grid_cell_columns(radius_m, area))
    around = _explode_cell_offsets(cells, _get_cell_offsets(reach))
    near, far = (
        located.join(around, list(CELL_COLUMNS), how)
        for how in ("left_semi", "left_anti")
    )
    return near.select(*rows.columns), far.select(*rows.columns)


def locality(place: Column) -> Column:
    """A sort key under which nearby places mostly stay together: west to east, in bands."""
    bands_per_degree = 10
    return F.floor(place.latitude * bands_per_degree) * 360 + place.longitude


def assign_spatial_blocks(
    rows: DataFrame, rows_per_block: int, tie_breakers: Sequence[str]
) -> tuple[DataFrame, int]:
    """Cut rows into blocks of about equal size by ``locality``: add ``block``, and count those."""
    rows = materialize(rows)
    blocks = max(math.ceil(rows.count() / rows_per_block), 1)
    if blocks == 1:
        return rows.withColumn("block", F.lit(0)), blocks
    ranged = rows.repartitionByRange(blocks, "locality", *tie_breakers)
    return materialize(ranged.withColumn("block", F.spark_partition_id())), blocks


def build_connectivity_edges(
    stations: DataFrame, radius_m: int, area: ServiceArea, same: Sequence[str] = ()
) -> DataFrame:
    """A few links per station that connect exactly what all links within the radius would.

    Cells are so small that their stations are all within the radius of each other (Gunawan 2013,
    "A faster algorithm for DBSCAN"). A station is linked to the first station of its own cell,
    and of each cell nearby in which it reaches any. That search skips cells whose bounding box
    is out of reach and stops at the first hit, so a crowd does not yield all of its pairs.
    """
    side_m = (radius_m + 0.25) / math.sqrt(2)
    narrowest_m = side_m * area.shortest_degree_m / area.longest_degree_m
    reach = math.ceil((radius_m + 1) / narrowest_m)
    onward = [step for step in _get_cell_offsets(reach) if step > (0, 0)]
    keys = [*same, *CELL_COLUMNS]

    members = stations.withColumns(grid_cell(side_m, area.longest_degree_m)).select(
        *keys,
        F.col("station_id").alias("node"),
        F.struct(*COORDINATE_COLUMNS).alias("here"),
    )
    here = F.col("here")
    cells = members.groupBy(*keys).agg(
        F.min("node").alias("neighbour"),
        *(F.min(here[axis]).alias(f"least_{axis}") for axis in COORDINATE_COLUMNS),
        *(F.max(here[axis]).alias(f"most_{axis}") for axis in COORDINATE_COLUMNS),
    )
    nearest_in_box = F.struct(
        *(
            F.greatest(f"least_{a}", F.least(here[a], f"most_{a}")).alias(a)
            for a in COORDINATE_COLUMNS
        )
    )
    probes = (
        join_back(
            _explode_cell_offsets(members, [(0, 0), *onward]),
            cells,
            keys,
            spread_by="node",
        )
        .withColumn("box", nearest_in_box)
        .where(
            (F.col("node") != F.col("neighbour"))
            & (distance_m("here", "box") <= radius_m + 1)
        )
    )
    targets = members.select(*keys, here.alias("there")).distinct()
    if crowds := detect_hot_groups(members, keys):
        probes, targets = salt_hot_keys(probes, targets, crowds, spread_by="node")
        keys.append(SALT_COLUMN)
    targets = targets.withColumnsRenamed({key: f"target_{key}" for key in keys})
    in_reach = [
        *(F.col(key) == F.col(f"target_{key}") for key in keys),
        distance_m("here", "there") <= radius_m,
    ]
    return probes.join(targets, in_reach, "left_semi").select(
        "node", "neighbour", locality(here).alias("locality")
    )
