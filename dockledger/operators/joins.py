"""Skew-aware joins.

A table is broadcast only if it fits a limit derived from the session's broadcast threshold.
Otherwise, hot keys are detected by row count and salted. Spark's adaptive skew join handling is
only a fallback: it measures bytes, and a hot key's rows compress too well to be detected.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import groupby, takewhile
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from dockledger.functions.clock import epoch_hour, instant_text
from dockledger.operators.hot_keys import HotGroups, detect_hot_groups
from dockledger.session import estimate_size_bytes, materialize, get_shuffle_partitions

SaltSource = Column | str | None

SALT_COLUMN = "salt"

MAX_KEY_RANGES = 32
_PREFIX_LENGTHS = [0, 1, 2, 4, 6, 8, 10, 13, 16, 20, 64]

# The broadcast threshold applies to compressed files; allow this expansion factor in memory.
_UNPACKING = 4
_HASHED_BYTES_PER_PARTITION = 2 << 20


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_in_memory_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size as 8 bytes per field plus variable-length data."""
    var_length_cols = (
        table[name] for name, dtype in table.dtypes if dtype == "string" or "<" in dtype
    )
    lengths = (
        F.coalesce(F.octet_length(col.cast("string")), F.lit(0))
        for col in var_length_cols
    )
    return (
        table.agg(F.sum(sum(lengths, F.lit(8 * (len(table.columns) + 1))))).first()[0]
        or 0
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is small enough by ``spark.sql.autoBroadcastJoinThreshold``.

    Near that limit the rows are measured, since some files unpack to thrice their size and others
    to twenty times.
    """
    threshold = _get_broadcast_threshold(table)
    estimated_bytes = estimate_size_bytes(table)
    if threshold / _UNPACKING < estimated_bytes <= threshold * _UNPACKING:
        return _estimate_in_memory_bytes(table) <= threshold * _UNPACKING
    return estimated_bytes <= threshold


def fits_hash_join(df: DataFrame, table: DataFrame) -> bool:
    """Return whether the table is small enough for a shuffle hash join, which avoids a sort."""
    max_bytes = _HASHED_BYTES_PER_PARTITION * get_shuffle_partitions(table.sparkSession)
    return estimate_size_bytes(table) <= min(max_bytes, estimate_size_bytes(df))


def salt_hot_keys(
    df: DataFrame, table: DataFrame, hot_groups: HotGroups, spread_by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, replicating the table's hot-key rows for every salt."""
    num_salts = F.expr(hot_groups.salts)
    return (
        df.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(spread_by), num_salts)),
        table.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def prepare_skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: SaltSource,
    origin: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, with hints or salting applied to avoid skew."""
    if fits_broadcast(table):
        return df, F.broadcast(table), list(keys)
    if fits_hash_join(df, table):
        table = table.hint("shuffle_hash")
    elif estimate_size_bytes(table) <= _get_broadcast_threshold(table):
        # Force a sort-merge join: Spark only considers file size and would still broadcast.
        table = table.hint("merge")
    if spread_by is not None and (hot_groups := detect_hot_groups(origin or df, keys)):
        return *salt_hot_keys(df, table, hot_groups, spread_by), [*keys, SALT_COLUMN]
    return df, table, list(keys)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: SaltSource = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key.

    ``spread_by`` is the column to salt on and should vary within a key. Omit it to skip hot key
    detection when there is no skew, such as after an aggregation. If ``df`` is expensive to
    compute, pass its upstream DataFrame as ``origin`` to count keys there instead.
    """
    df, table, join_keys = prepare_skew_join(df, table, [key], spread_by, origin)
    return df.join(table, join_keys, how).drop(SALT_COLUMN)


def _get_most_frequent_keys(df: DataFrame, key: str, num_fields: int) -> DataFrame:
    """Return the most frequent keys that fit half the broadcast limit at ``num_fields`` per row."""
    key_counts = df.groupBy(key).count().where(F.col("count") > 1)
    bucketed_keys = materialize(
        key_counts.select(key, F.floor(4 * F.log2("count")).alias("grade"))
    )
    bucket_sizes = bucketed_keys.groupBy("grade").agg(
        F.sum(F.octet_length(key) + 8 * (num_fields + 1))
    )
    remaining_bytes = _get_broadcast_threshold(df) * _UNPACKING / 2
    selected_buckets = []
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - (size or 0)) >= 0:
            selected_buckets.append(bucket)
    return bucketed_keys.where(F.col("grade").isin(selected_buckets)).select(key)


def join_lookup_with_partial_broadcast(
    df: DataFrame, table: DataFrame, key: str, spread_by: SaltSource
) -> DataFrame:
    """Run a left ``join_lookup`` without shuffling the rows of the most frequent keys.

    If the table is too large to broadcast whole, its rows for those keys are broadcast and only
    the remaining keys are shuffled. ``df`` is read several times, so it should be a plain scan.
    """
    if _get_broadcast_threshold(table) <= 0 or fits_broadcast(table):
        return join_lookup(df, table, key, "left", spread_by)
    hot_lookup = materialize(
        join_lookup(
            _get_most_frequent_keys(df, key, len(table.columns)), table, key, "left"
        )
    )
    remaining_df = df.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    hot_joined_df = df.join(F.broadcast(hot_lookup), key)
    return hot_joined_df.unionByName(
        join_lookup(remaining_df, table, key, "left", spread_by)
    )


def join_back(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: SaltSource = None,
    is_small: bool = False,
) -> DataFrame:
    """Join a per-key aggregate back to ``df``, like ``join_lookup`` but with null-safe keys.

    This replaces a window over the key, which would put a hot key into one task. Null-safe
    equality also hashes differently from the grouping, so the summary gets its own shuffle,
    which Spark needs to split a skewed partition. Set ``is_small`` if the summary is small
    regardless of input size, to broadcast it without a size check.
    """
    if is_small:
        summary = F.broadcast(summary)
    else:
        df, summary, keys = prepare_skew_join(df, summary, keys, spread_by)
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined_df = df.join(summary.withColumnsRenamed(key_aliases), join_condition, how)
    return joined_df.drop(SALT_COLUMN, *key_aliases.values())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def full_join_on_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Full outer join in one shuffle. Inputs must be unique by key and share no other column."""
    combined_df = union_by_name(*dfs)
    agg_exprs = (
        F.expr(f"first({column}, true) AS {column}")
        for column in combined_df.drop(key).columns
    )
    return combined_df.groupBy(key).agg(*agg_exprs)


def filter_by_runs(
    df: DataFrame,
    runs: DataFrame,
    spread_by: SaltSource = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose ``run_id`` is in ``runs``."""
    return join_lookup(
        df, runs.select("run_id"), "run_id", "left_semi", spread_by, origin
    )


def filter_known_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep rows whose station is in the dimension, preserving column order.

    Assumes few rows per station, as the join is not salted.
    """
    matched_df = join_lookup(
        df, stations.select("station_id"), "station_id", "left_semi"
    )
    return matched_df.select(*df.columns)


def _get_shared_prefix_lengths(df: DataFrame, column: str) -> list[int]:
    """Return prefix lengths with low estimated cardinality. Grouping by others shuffles every id."""
    prefixes = (F.left(column, F.lit(length)) for length in _PREFIX_LENGTHS)
    counts = df.agg(
        *(F.approx_count_distinct(prefix, rsd=0.15) for prefix in prefixes)
    ).first()
    return [
        n for n, count in zip(_PREFIX_LENGTHS, counts) if count <= 4 * MAX_KEY_RANGES
    ]


def build_key_range_filter(recent_df: DataFrame, column: str) -> Column:
    """Build a predicate of a few narrow ranges covering the ids or timestamps in ``recent_df``.

    The predicate is pushed down to the scan, where statistics skip whole files and pages. Values
    are grouped by the longest prefix that yields at most ``MAX_KEY_RANGES`` ranges. An outlier,
    such as a 1970 timestamp, therefore gets its own range instead of widening another.
    """
    non_null_df = recent_df.where(F.col(column).isNotNull())
    prefix_length = F.col("length")
    key_text = F.col("least")
    bounds = [F.min("least"), F.max("most")]
    if isinstance(recent_df.schema[column].dataType, TimestampType):
        hourly_bounds = F.min(column).alias("least"), F.max(column).alias("most")
        base_ranges = non_null_df.groupBy(epoch_hour(column)).agg(*hourly_bounds)
        key_text, *bounds = map(instant_text, (key_text, *bounds))
        prefix_lengths = _PREFIX_LENGTHS
    else:
        base_ranges = non_null_df.selectExpr(f"{column} AS least", f"{column} AS most")
        prefix_lengths = _get_shared_prefix_lengths(non_null_df, column)
    candidate_ranges = (
        base_ranges.withColumn("length", F.explode(F.lit(prefix_lengths)))
        .groupBy(prefix_length, F.left(key_text, prefix_length))
        .agg(*bounds)
        .orderBy(prefix_length)
        .take(len(_PREFIX_LENGTHS) * MAX_KEY_RANGES + 1)
    )
    ranges_by_length = [
        list(group) for _, group in groupby(candidate_ranges, attrgetter("length"))
    ]
    *_, ranges = [], *takewhile(
        lambda group: len(group) <= MAX_KEY_RANGES, ranges_by_length
    )
    predicates = (F.col(column).between(lower, upper) for *_, lower, upper in ranges)
    return reduce(or_, predicates, F.lit(False))


def filter_history_by_runs(
    history: DataFrame,
    runs: DataFrame,
    spread_by: SaltSource = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Like ``filter_by_runs``, with range pruning to find a few runs in a large history table.

    ``prepare`` adds columns before the join, so a later grouping by run can reuse its shuffle.
    """
    pruned_df = history.where(build_key_range_filter(runs, "run_id"))
    return filter_by_runs(
        prepare(pruned_df) if prepare else pruned_df, runs, spread_by, origin=pruned_df
    )
