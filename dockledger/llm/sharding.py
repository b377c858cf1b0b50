"""Stratified sharding that preserves the corpus's source mixture by proportional interleaving.

Rows are ranked within each source in a seeded random order. Dividing the rank by the source's row
count spreads each source evenly over [0, 1), so any contiguous range of rows sorted by that
fraction has the same mixture as the corpus. Shards are equal-sized ranges. Only built-in Spark
expressions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.session import materialize

# Buckets are hash-partitioned across tasks, so use several per task to reduce skew.
_BUCKETS_PER_TASK = 16


def _hash_to_unit_interval(*columns: Column) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucket_id(df: DataFrame) -> Column:
    """Bucket ``fraction`` into equal-width ranges, which are balanced because it is uniform."""
    return F.floor(
        F.col("fraction") * (_get_shuffle_partitions(df) * _BUCKETS_PER_TASK)
    ).alias("bucket")


def _compute_bucket_offsets(df: DataFrame, *group_keys: str) -> DataFrame:
    """Return each bucket's row ``count``, offset in its group (``before``) and group ``total``."""
    window = Window.partitionBy(*group_keys)
    offset = F.sum("count").over(window.orderBy("bucket")) - F.col("count")
    counts = df.groupBy(*group_keys, _bucket_id(df)).count()
    return materialize(
        counts.withColumns({"before": offset, "total": F.sum("count").over(window)})
    )


def _with_rank(df: DataFrame, offsets: DataFrame, *group_keys: str) -> DataFrame:
    """Add a zero-based ``rank`` by ``fraction`` per group, without sorting a group in one task."""
    bucket_keys = [*group_keys, "bucket"]
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("fraction", "content")
    )
    return (
        df.select("*", _bucket_id(df))
        .withColumn("place", row_number)
        .join(offsets, bucket_keys)
        .withColumn("rank", F.col("before") + F.col("place") - 1)
    )


def assign_shards(
    docs: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. The order
    depends on the seed, ids and sources, not on input partitioning. Null is treated as its own
    source. Rows with a null or duplicate ``doc_id`` each get a slot, ordered by content hash. Text
    and other columns pass through unchanged, but an existing ``shard`` or ``slot`` is replaced.

    The input is scanned twice, once to count and once to rank, and its rows are shuffled twice.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    content_hash = F.xxhash64(F.col("row").cast("string"))
    sort_key = _hash_to_unit_interval(F.lit(seed), F.coalesce("doc_id", content_hash))
    keyed = (
        docs.drop("shard", "slot")
        .select(
            F.struct("*").alias("row"), F.struct(source_col).alias("stratum"), "doc_id"
        )
        .withColumns({"content": content_hash, "fraction": sort_key})
    )
    source_offsets = _compute_bucket_offsets(keyed, "stratum")

    # Use a per-source phase; otherwise rows from many tiny sources would land in the middle shard.
    phase = _hash_to_unit_interval(F.lit(seed), F.col("stratum"))
    fraction = ((F.col("rank") + phase) / F.col("total")).alias("fraction")
    interleaved = _with_rank(keyed, source_offsets, "stratum").select(
        "row", "content", fraction
    )
    # The fractions can be derived from the counts alone, which avoids another scan of the input.
    ranks = source_offsets.repartition(_get_shuffle_partitions(docs)).withColumn(
        "rank", F.expr("explode(sequence(before, before + count - 1))")
    )
    return (
        _with_rank(interleaved, _compute_bucket_offsets(ranks.select(fraction)))
        .withColumn("shard", F.expr(f"CAST(rank * {num_shards} DIV total AS INT)"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * total + {num_shards - 1}) DIV {num_shards}"),
        )
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new ``shard=N`` partition per shard, sorted by slot across files in name order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
