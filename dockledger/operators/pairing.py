"""Greedy matching of full stations to nearby empty ones in each run, shortest distance first.

The result is equivalent to one greedy scan of a run's sorted candidate pairs. Spark sorts the
candidates and each task streams through its runs, with a fixed limit on candidates per scan. Runs
over the limit are first pruned, at increasing radii, by distributed passes that match the pairs
the scan is guaranteed to select. These passes materialize one row per station, not per pair.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import DEFAULT_THRESHOLDS, Thresholds, in_service
from dockledger.operators.hot_keys import HotGroups
from dockledger.operators.joins import join_back, filter_by_runs, union_by_name
from dockledger.operators.mart import enrich_with_stations
from dockledger.operators.ordered import OrderedGroups, row_number, running_sum
from dockledger.operators.proximity import find_hot_tiles, join_within_radius
from dockledger.session import materialize
from dockledger.sources.tables import COORDINATE_COLUMNS

PAIR_RADIUS_M = 500
CANDIDATES_PER_BATCH = 250_000

# Most stations in dense areas match within these radii, before the far more numerous distant
# pairs are generated.
_INITIAL_RADII_M = (10, 70)
_QUEUE_KEYS = ("run_id", "is_donor", *COORDINATE_COLUMNS)


def _get_donors_and_receivers(
    facts: DataFrame, stations: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return donors and receivers, with the bikes each can give or take without a shortage."""
    spare_bikes = F.col("bikes_available").cast("bigint") - (thresholds.low_bikes + 1)
    spare_docks = F.col("docks_available").cast("bigint") - (thresholds.low_docks + 1)
    is_donor = (spare_docks < 0) & (spare_bikes > 0)
    is_receiver = (spare_bikes < 0) & (spare_docks > 0)
    return enrich_with_stations(
        facts.where(in_service() & (is_donor | is_receiver)), stations
    ).select(
        "run_id",
        "station_id",
        *COORDINATE_COLUMNS,
        is_donor.alias("is_donor"),
        F.greatest(spare_bikes, spare_docks).cast("int").alias("spare"),
    )


def _find_candidate_pairs(
    eligible_stations: DataFrame,
    radius_m: int,
    area: ServiceArea,
    crowds: HotGroups | None = None,
) -> DataFrame:
    """Join donors (``here``) to receivers (``there``) in the same run within ``radius_m``."""
    donors = eligible_stations.where("is_donor")
    receivers = eligible_stations.where(~F.col("is_donor"))
    return join_within_radius(
        donors, receivers, radius_m, area, same=["run_id"], crowds=crowds
    )


def _pairs_to_moves(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "run_id",
        F.col("here.station_id").alias("donor_station_id"),
        F.col("there.station_id").alias("receiver_station_id"),
        "distance_m",
        F.least("here.spare", "there.spare").alias("bikes_to_move"),
    )


def _walk(moves: DataFrame) -> DataFrame:
    """Scan each run's sorted candidates and greedily select pairs of unmatched stations."""

    def match_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_run_id, matched_ids = None, set()
        for batch in batches:
            is_selected = []
            for run_id, donor, receiver in zip(
                *(column.to_pylist() for column in batch.columns[:3])
            ):
                if run_id != current_run_id:
                    current_run_id, matched_ids = run_id, set()
                is_selected.append(
                    donor not in matched_ids and receiver not in matched_ids
                )
                if is_selected[-1]:
                    matched_ids.update((donor, receiver))
            yield batch.filter(pa.array(is_selected, pa.bool_()))

    return (
        moves.repartition("run_id")
        .sortWithinPartitions(
            "run_id", "distance_m", "donor_station_id", "receiver_station_id"
        )
        .mapInArrow(match_greedily, moves.schema)
    )


def _build_queues(eligible_stations: DataFrame) -> DataFrame:
    """Group each run's co-located donors, or receivers, into queues matched in station ID order."""
    return eligible_stations.groupBy(*_QUEUE_KEYS).agg(
        F.min("station_id").alias("head"), F.count("*").alias("size")
    )


def _find_nearest_partners(queue_pairs: DataFrame) -> DataFrame:
    """For each queue, return its nearest partner's head, tie count and total candidate count."""
    both_directions = F.expr(
        "array((here AS own, there AS other), (there AS own, here AS other))"
    )
    return (
        queue_pairs.select("run_id", "distance_m", F.inline(both_directions))
        .groupBy("run_id", "own", "distance_m")
        .agg(
            F.min("other.head").alias("choice"),
            F.count("*").alias("ties"),
            F.expr("sum(own.size * other.size) AS candidates"),
        )
        .groupBy("run_id", "own")
        .agg(
            F.min(F.struct("distance_m", "choice", "ties")).alias("first"),
            F.sum("candidates").alias("candidates"),
        )
        .select("run_id", "own.*", "first.*", "candidates")
    )


def _match_mutual_nearest(
    eligible_stations: DataFrame, choices: DataFrame
) -> DataFrame:
    """Match mutual nearest neighbours, which the greedy scan is guaranteed to select.

    If two queues are each other's nearest partner, their heads are matched. If neither has another
    partner at the same distance, their remaining members are also matched by position.
    """
    reversed_choices = choices.selectExpr(
        "run_id", "choice AS head", "head AS choice", "ties AS other_ties"
    )
    mutual_nearest = choices.join(
        reversed_choices, ["run_id", "head", "choice"]
    ).selectExpr(
        *_QUEUE_KEYS,
        "least(head, choice) AS couple",
        "distance_m",
        "ties * other_ties = 1 AS is_sole",
    )
    members = (
        OrderedGroups.of(eligible_stations, _QUEUE_KEYS, ["station_id"])
        .annotate(turn=row_number())
        .rows()
    )
    member = F.struct("station_id", "spare")
    is_donor = F.col("is_donor")
    return _pairs_to_moves(
        join_back(
            materialize(members), mutual_nearest, _QUEUE_KEYS, spread_by="station_id"
        )
        .where(F.col("is_sole") | (F.col("turn") == 1))
        .groupBy("run_id", "couple", "distance_m", "turn")
        .agg(
            F.max(F.when(is_donor, member)).alias("here"),
            F.max(F.when(~is_donor, member)).alias("there"),
        )
        .where("here IS NOT NULL AND there IS NOT NULL")
    )


def _limit_candidates(moves: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` candidates per run, using counts to avoid sorting the rest."""
    group_keys = ["run_id", "distance_m", "donor_station_id"]
    counts = materialize(moves.groupBy(*group_keys).count())
    group_limits = materialize(
        OrderedGroups.of(counts, group_keys[:1], group_keys[1:])
        .annotate(so_far=running_sum(F.col("count")))
        .rows()
        .select(*group_keys, (limit - F.col("so_far") + F.col("count")).alias("room"))
        .where("room > 0")
    )
    top_candidates = materialize(join_back(moves, group_limits, group_keys))
    ranked = OrderedGroups.of(
        top_candidates, group_keys, ["receiver_station_id"]
    ).annotate(place=row_number())
    return ranked.rows().where("place <= room").select(moves.columns)


def _filter_unpaired(eligible_stations: DataFrame, moves: DataFrame) -> DataFrame:
    matched_id = F.explode(F.array("donor_station_id", "receiver_station_id")).alias(
        "station_id"
    )
    return eligible_stations.join(
        moves.select("run_id", matched_id), ["run_id", "station_id"], "left_anti"
    )


def _match_within_radius(
    eligible_stations: DataFrame,
    radius_m: int,
    area: ServiceArea,
    candidates_per_walk: int,
) -> DataFrame:
    """Return all moves within ``radius_m``, for runs with any number of candidates.

    When ties make each pair depend on the previous one, mutual-nearest matching prunes very few
    candidates. The next pass then falls back to a greedy scan of the first ``candidates_per_walk``.
    """
    moves, count_before_pruning = [], None
    hot_tiles = find_hot_tiles(eligible_stations, radius_m, area)
    while True:
        nearest_partners = materialize(
            _find_nearest_partners(
                _find_candidate_pairs(
                    _build_queues(eligible_stations), radius_m, area, hot_tiles
                )
            )
        )
        candidate_counts = (
            nearest_partners.where("is_donor")
            .groupBy("run_id")
            .agg(F.sum("candidates").alias("size"))
        )
        large_runs = materialize(
            candidate_counts.where(F.col("size") > candidates_per_walk)
        )
        small_run_stations = eligible_stations.join(large_runs, "run_id", "left_anti")
        moves.append(
            _walk(
                _pairs_to_moves(
                    _find_candidate_pairs(small_run_stations, radius_m, area, hot_tiles)
                )
            )
        )
        (remaining_count,) = large_runs.agg(F.sum("size")).first()
        if remaining_count is None:
            return materialize(union_by_name(*moves))

        eligible_stations = filter_by_runs(eligible_stations, large_runs)
        if (
            count_before_pruning is not None
            and count_before_pruning - remaining_count < candidates_per_walk
        ):
            candidates = _pairs_to_moves(
                _find_candidate_pairs(eligible_stations, radius_m, area, hot_tiles)
            )
            matches = _walk(_limit_candidates(candidates, candidates_per_walk))
            count_before_pruning = None
        else:
            matches = _match_mutual_nearest(eligible_stations, nearest_partners)
            count_before_pruning = remaining_count
        moves.append(materialize(matches))
        eligible_stations = materialize(_filter_unpaired(eligible_stations, moves[-1]))


def match_rebalancing_pairs(
    facts: DataFrame,
    stations: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    area: ServiceArea = DEFAULT_AREA,
    radius_m: int = PAIR_RADIUS_M,
    candidates_per_walk: int = CANDIDATES_PER_BATCH,
) -> DataFrame:
    """Return one move per donor-receiver pair. Each station is matched at most once per run."""
    eligible_stations = materialize(
        _get_donors_and_receivers(facts, stations.where(area.contains()), thresholds)
    )
    large_runs = (
        eligible_stations.groupBy("run_id")
        .agg(F.expr("count_if(is_donor) * count_if(NOT is_donor) AS most_candidates"))
        .where(F.col("most_candidates") > candidates_per_walk)
    )
    moves = []
    if not large_runs.isEmpty():
        unmatched = filter_by_runs(
            eligible_stations, large_runs, spread_by="station_id"
        )
        for search_radius_m in (
            *(radius for radius in _INITIAL_RADII_M if radius < radius_m),
            radius_m,
        ):
            unmatched = materialize(unmatched)
            moves.append(
                _match_within_radius(
                    unmatched, search_radius_m, area, candidates_per_walk
                )
            )
            unmatched = _filter_unpaired(unmatched, moves[-1])
        eligible_stations = eligible_stations.join(large_runs, "run_id", "left_anti")
    return union_by_name(
        _walk(
            _pairs_to_moves(_find_candidate_pairs(eligible_stations, radius_m, area))
        ),
        *moves,
    )
