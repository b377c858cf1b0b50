"""Spark session helpers for operators: input tables, tokenizer files and broadcast variables."""

import json
import os
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dockledger.operators.joins import estimate_size_bytes
from dockledger.session import configure

# Minimum input split size: Spark creates at most one scan task per split of this size.
_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table ``<directory>/<name>.parquet`` without enforcing a schema."""
    return configure(spark).read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to use every core."""
    docs = read_table(spark, directory, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if estimate_size_bytes(docs) < parallelism * _SPLIT_BYTES
        else docs
    )


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from a plan literal, avoiding ``createDataFrame``'s Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in this context, instead of on garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
