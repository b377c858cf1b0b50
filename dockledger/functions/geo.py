"""Great-circle distances, service area bounds and spatial grid indexing."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


@dataclass(frozen=True)
class ServiceArea:
    """Inclusive bounding box, in degrees, of plausible station coordinates."""

    south: float = 40.0
    north: float = 41.5
    west: float = -75.0
    east: float = -72.5

    def __post_init__(self) -> None:
        if not (
            -85 <= self.south <= self.north <= 85
            and -180 <= self.west <= self.east <= 180
        ):
            raise ValueError(f"bounds must be in order and clear of the poles: {self}")

    def contains(self) -> Column:
        """Return whether a row's ``latitude`` and ``longitude`` are inside the bounding box."""
        latitude_in_range = F.col("latitude").between(self.south, self.north)
        return latitude_in_range & F.col("longitude").between(self.west, self.east)

    @property
    def shortest_degree_m(self) -> float:
        """Metres per degree of longitude at the area's edge nearest a pole."""
        return _metres_per_longitude_degree(max(abs(self.south), abs(self.north)))

    @property
    def longest_degree_m(self) -> float:
        """Metres per degree of longitude at the area's latitude nearest the equator."""
        return _metres_per_longitude_degree(min(max(self.south, 0.0), self.north))


DEFAULT_AREA = ServiceArea()


def _metres_per_longitude_degree(latitude: float) -> float:
    return METRES_PER_DEGREE * math.cos(math.radians(latitude))


def grid_cell(cell_size_m: float, longitude_degree_m: float) -> dict[str, Column]:
    """Return ``cell_row`` and ``cell_col`` for a row's coordinates, to pass to ``withColumns``."""
    return {
        "cell_row": F.floor(F.col("latitude") * (METRES_PER_DEGREE / cell_size_m)),
        "cell_col": F.floor(F.col("longitude") * (longitude_degree_m / cell_size_m)),
    }


def distance_m(origin: str, destination: str) -> Column:
    """Return the haversine distance in whole metres between two coordinate struct columns."""
    haversine = f"""
        pow(sin(radians({destination}.latitude - {origin}.latitude) / 2), 2)
        + cos(radians({origin}.latitude)) * cos(radians({destination}.latitude))
          * pow(sin(radians({destination}.longitude - {origin}.longitude) / 2), 2)"""
    return F.expr(f"int(floor({2 * EARTH_RADIUS_M} * asin(sqrt({haversine})) + 0.5))")


def hilbert_index(
    cell_size_m: float, longitude_degree_m: float, levels: int = 10
) -> Column:
    """Return the Hilbert curve index of a row's coordinates within its ``grid_cell``.

    The curve preserves locality: any contiguous index range covers a compact region of the cell.
    """
    grid_y = f"latitude * {METRES_PER_DEGREE / cell_size_m}D"
    grid_x = f"longitude * {longitude_degree_m / cell_size_m}D"
    # At each level, select the point's quadrant and transform it to the curve's base orientation.
    return F.expr(f"""
        aggregate(
            sequence(1, {levels}),
            (pmod({grid_x}, 1) AS x, pmod({grid_y}, 1) AS y, 0 AS way),
            (p, level) -> CASE
                WHEN p.x < 0.5 AND p.y < 0.5 THEN (2 * p.y AS x, 2 * p.x AS y, 4 * p.way AS way)
                WHEN p.x < 0.5 THEN (2 * p.x AS x, 2 * p.y - 1 AS y, 4 * p.way + 1 AS way)
                WHEN p.y >= 0.5 THEN (2 * p.x - 1 AS x, 2 * p.y - 1 AS y, 4 * p.way + 2 AS way)
                ELSE (1 - 2 * p.y AS x, 2 - 2 * p.x AS y, 4 * p.way + 3 AS way)
            END
        ).way""")
