"""Find near-duplicate 64-bit fingerprints with a range join on their popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

A grid over all 32 axes would have too many neighbouring cells to search, so the axes are
partitioned into groups. Points within distance ``d`` differ in at most ``d`` groups, and therefore
share a cell in the unit grid over the remaining groups. Self-joining each cell, with one grid per
combination of excluded groups, gives an exact range join. Candidate pairs are then verified by
Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.llm.batches import group_starts, sizes_to_offsets, ranges
from dockledger.llm.components import compute_spanning_edges
from dockledger.operators.joins import join_lookup
from dockledger.session import materialize

NUM_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555

# Number of axis groups per grid. Higher values give sparser cells but more grids.
GROUPS_PER_GRID = 4

# Skewed cells are split into parts of about this many points, and each task joins two parts.
POINTS_PER_PART = 2048
_SAMPLES_PER_PART = 32


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def grid_masks(max_distance: int) -> list[int]:
    """Return one bitmask per grid that selects a point's coordinates on that grid's axes."""
    num_groups = max_distance + GROUPS_PER_GRID
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(i, NUM_AXES, num_groups))
        for i in range(num_groups)
    ]
    return [
        _to_signed_int64(sum(masks))
        for masks in combinations(group_masks, GROUPS_PER_GRID)
    ]


def embed_fingerprint(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point by replacing each two-bit segment with its popcount."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def to_unary_points(fingerprints: np.ndarray) -> np.ndarray:
    """Encode segment popcounts in unary so that Hamming distance equals Manhattan distance."""
    low = fingerprints & _LOW_BITS_MASK
    high = (fingerprints >> 1) & _LOW_BITS_MASK
    return (low | high) | (low & high) << 1


def _assign_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    masks = F.array(*(F.lit(mask).cast("long") for mask in grid_masks(max_distance)))
    grid_points = fingerprints.select(
        "fingerprint", embed_fingerprint(F.col("fingerprint")).alias("point")
    ).withColumn("grid", F.explode(masks))
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    return grid_points.select(cell.alias("cell"), "fingerprint")


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, points_per_part: int
) -> DataFrame:
    """Assign fingerprints to tiles. A ``tile`` is a whole cell or two parts of a skewed cell.

    Skew is estimated from a sample, which affects only how the work is distributed.
    """
    is_sampled = F.pmod(F.xxhash64("fingerprint"), points_per_part) < _SAMPLES_PER_PART
    skewed_cells = (
        _assign_cells(fingerprints.where(is_sampled), max_distance)
        .groupBy("cell")
        .agg(
            F.ceil(F.count("*") / min(_SAMPLES_PER_PART, points_per_part)).alias(
                "parts"
            )
        )
        .where("parts > 2")
    )
    cells = _assign_cells(fingerprints, max_distance)
    skewed_cells = materialize(skewed_cells)
    cells = join_lookup(cells, skewed_cells, "cell", "left", spread_by="fingerprint")

    # Pairing each part with every other also covers pairs within it. Unsplit cells have no partner.
    part = F.pmod(F.xxhash64("cell", "fingerprint"), F.col("parts"))
    partners = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part)
    tile = F.xxhash64("cell", F.least(part, "partner"), F.greatest(part, "partner"))
    paired = cells.withColumn("partner", F.explode_outer(partners))
    return paired.select(tile.alias("tile"), "fingerprint")


def _find_edges_in_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find near-duplicate edges within each tile by comparing rows at increasing lags.

    Tiles are sorted by descending size, so the rows left to compare are always a contiguous slice.
    Edges are reduced to a spanning forest whenever new edges exceed four times the row count.
    """
    starts = group_starts(batch["tile"].to_numpy())
    sizes = np.diff(starts, append=batch.num_rows)
    order = np.argsort(-sizes)
    batch = batch.take(ranges(starts[order], sizes[order]))
    offsets = sizes_to_offsets(sizes[order])
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    points = to_unary_points(bits)
    edges = [np.empty((2, 0), np.int64)]
    num_new_edges = 0
    for lag in range(1, sizes.max(initial=0)):
        active = points[: offsets[np.count_nonzero(sizes > lag)]]
        in_range = np.flatnonzero(
            np.bitwise_count(active[:-lag] ^ active[lag:]) <= max_distance
        )
        in_range = in_range[tiles[in_range] == tiles[in_range + lag]]
        matches = in_range[
            np.bitwise_count(bits[in_range] ^ bits[in_range + lag]) <= max_distance
        ]
        edges.append(fingerprints[np.stack([matches, matches + lag])])
        num_new_edges += len(matches)
        if num_new_edges > 4 * len(tiles):
            edges = [np.stack(compute_spanning_edges(*np.hstack(edges)))]
            num_new_edges = 0
    return pa.record_batch(
        list(compute_spanning_edges(*np.hstack(edges))), ["left", "right"]
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each tile in a partition sorted by tile.

    The last tile of each batch is carried over because it may continue in the next batch.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _find_edges_in_tiles(rows[:last_tile_start], max_distance)
        carryover = [rows[last_tile_start:]]
    for rows in carryover:
        yield _find_edges_in_tiles(rows, max_distance)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, points_per_part: int = POINTS_PER_PART
) -> DataFrame:
    """Return (``left``, ``right``) edges spanning the near-duplicate graph's connected components.

    Input ``fingerprint`` values must be unique. Two fingerprints are near-duplicates if their
    Hamming distance is at most ``max_distance``.
    """
    if not 0 <= max_distance <= NUM_AXES - GROUPS_PER_GRID:
        raise ValueError(
            f"the distance must be from 0 to {NUM_AXES - GROUPS_PER_GRID} bits"
        )
    return (
        _assign_tiles(fingerprints, max_distance, points_per_part)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_join_tiles, max_distance=max_distance), "left long, right long"
        )
    )
