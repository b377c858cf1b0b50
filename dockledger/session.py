"""Spark session configuration and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SQL_SETTINGS = {
    # Split joins skewed by a hot station or run across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A feed with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Facts are about 20x larger in memory than on disk, so Spark's default partitions are too large.
TASK_BYTES = 16 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_TASKS_PER_PARTITION = 8
# A task falls back to sorting by partition at this many open writers. A boolean needs only two.
_MAX_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "3")

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for the library's jobs. If ``master`` is omitted, spark-submit sets it."""
    builder = (
        SparkSession.builder.appName("dockledger")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing each expression's Python call site makes plan construction several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single load or micro-batch generates more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the operators to an existing session.

    The session time zone is unchanged because all dates and hours are derived explicitly in UTC.
    """
    for name, value in SQL_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the actions that run inside this context."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which all executors reach.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dockledger-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the given working directory, or a unique path under the shared directory."""
    return chosen or f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory so it survives executor loss.

    Unlike a checkpoint, the table has size statistics, so Spark can decide whether to broadcast it.
    It is deleted when the enclosing ``temporary_scratch`` exits, or else at application exit.
    ``split_by`` names a non-null boolean column to partition by, which enables partition pruning.
    """
    spark = rows.sparkSession
    name = f"rows-{uuid.uuid4().hex}"
    shared_dir = Folder(spark, get_shared_dir(spark))
    if split_by is None:
        rows.write.parquet(f"{shared_dir.path}/{name}")
    else:
        with temporary_setting(spark, *_MAX_WRITERS_SETTING):
            rows.write.parquet(f"{shared_dir.path}/{name}", partitionBy=split_by)
    if (scratch_names := _scratch_tables.get()) is None:
        shared_dir.remove_at_exit(name)
    else:
        scratch_names.append(name)
    return spark.read.schema(rows.schema).parquet(f"{shared_dir.path}/{name}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint large data that is only read in full. Cheaper to write than ``materialize``."""
    if _scratch_tables.get() is not None:
        return materialize(rows)
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside this context on exit.

    Intended for work that repeats indefinitely, such as streaming micro-batches. DataFrames
    created inside the context must not be used after it exits.
    """
    scratch_names = []
    token = _scratch_tables.set(scratch_names)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for name in scratch_names:
            Folder(spark, get_shared_dir(spark)).remove(name)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def tune_partitions_for_scan(df: DataFrame) -> DataFrame:
    """Tune the session so that a large scan uses more partitions instead of larger ones.

    Caps the target size of input splits and coalesced shuffle partitions at ``TASK_BYTES``, and
    starts shuffles with two partitions per split. Settings that give smaller partitions are kept.
    """
    spark = df.sparkSession
    num_splits = math.ceil(estimate_size_bytes(df) / TASK_BYTES)
    if num_splits <= 1:
        return df
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in TASK_SIZE_SETTINGS:
        configured_size = spark.conf.get(name, None)
        if configured_size is None or parse_bytes(configured_size) > TASK_BYTES:
            spark.conf.set(name, TASK_BYTES)
    if 2 * num_splits > get_shuffle_partitions(spark):
        spark.conf.set(PARTITIONS_SETTING, 2 * num_splits)
    return df


def cap_task_count(spark: SparkSession, wanted: float) -> int:
    """Clamp the requested task count between 1 and a multiple of the shuffle partition count."""
    max_tasks = _TASKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(1, min(math.ceil(wanted), max_tasks))


def repartition_small_scan(df: DataFrame, *spread_by: str) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work, but only if it has few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *spread_by)
    )
