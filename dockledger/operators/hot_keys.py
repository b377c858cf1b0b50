"""Detect hot keys and mitigate the data skew they cause."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.session import get_shuffle_partitions

# Groups up to this many rows are never hot, however small the rest of the input is.
SMALL_GROUP_CONFIG_KEY = "spark.dockledger.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 20_000

# Salt buckets are hashed to tasks, so keep them smaller than a partition to balance the load.
_SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotGroups:
    """A SQL predicate matching hot groups (``rule``) and their salt bucket count (``pieces``)."""

    rule: str
    pieces: int

    @property
    def holds(self) -> Column:
        """Whether a row belongs to a hot group."""
        return F.expr(self.rule)

    @property
    def salts(self) -> str:
        """SQL for the number of salt buckets for a row's join key."""
        return f"if({self.rule}, {self.pieces}L, 1L)"


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Eagerly count rows per group and find groups larger than an average shuffle partition.

    The result affects only the query plan, never the output. Prefer running this on a base table,
    where only the key columns are scanned, and reusing the result for derived DataFrames.
    """
    conf = df.sparkSession.conf
    num_partitions = get_shuffle_partitions(df.sparkSession)
    small_group_rows = int(
        conf.get(SMALL_GROUP_CONFIG_KEY, str(DEFAULT_SMALL_GROUP_ROWS))
    )

    # Fewer than num_partitions groups can be hot, so the top num_partitions + 1 rows include all of
    # them and the grand total. Keys with colliding hashes are merely treated as hot together.
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    group_counts = df.selectExpr(f"{key_hash_sql} AS group").rollup("group").count()
    top_counts = dict(group_counts.orderBy(F.desc("count")).take(num_partitions + 1))
    threshold = max(top_counts.pop(None, 0) / num_partitions, small_group_rows)
    hot_counts = {key: size for key, size in top_counts.items() if size > threshold}
    num_salts = math.ceil(_SPLITS_PER_PARTITION * sum(hot_counts.values()) / threshold)
    return (
        HotGroups(
            f"{key_hash_sql} IN ({', '.join(f'{key}L' for key in hot_counts)})",
            num_salts,
        )
        if hot_counts
        else None
    )


def aggregate_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate within each key and return the result partitioned by that key.

    ``aggregate`` must preserve the columns and be safe to reapply to its own output, because hot
    keys are pre-aggregated before repartitioning. Other keys would gain little from that, so they
    are shuffled just once, for both the aggregation and any downstream windows over the key.
    """
    if hot_groups := detect_hot_groups(df, [key]):
        df = df.where(~hot_groups.holds).unionByName(
            aggregate(df.where(hot_groups.holds))
        )
    return aggregate(df.repartition(key))
