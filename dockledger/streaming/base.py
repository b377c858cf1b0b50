"""Base class for streaming jobs that commit each micro-batch atomically and idempotently."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockledger.session import temporary_scratch
from dockledger.sources.store import Transaction, Snapshot, Store


class StreamingJob(ABC):
    """A streaming query that incrementally updates the tables of one store.

    Spark replays a micro-batch if the query stopped before checkpointing it. The batch id is
    therefore committed with the batch's rows, and an already committed id is skipped. The
    checkpoint is saved in the store's folder under the job's ``name`` and must stay with the store.
    """

    name: str
    output_mode = "append"

    def __init__(self, store: Store) -> None:
        self.store = store

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams before ``apply``. By default, pass a single stream through."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Add one micro-batch's changes to the transaction."""

    def is_published(self, batch_id: int, snapshot: Snapshot) -> bool:
        """Return whether this job has already committed the batch as of ``snapshot``."""
        return batch_id <= snapshot.marks.get(self.name, -1)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, unless it is already committed."""
        snapshot = self.store.snapshot()
        if self.is_published(batch_id, snapshot):
            # Upstream aggregations commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        txn = Transaction(snapshot).mark(self.name, batch_id)
        with temporary_scratch(self.store.spark):
            self.apply(batch_df, txn)
            txn.publish()

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint. ``trigger`` is passed to ``writeStream.trigger``.

        By default the query processes all available data and then stops.
        """
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.store.folder.path}/_progress/{self.name}"
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.handle)
            .start()
        )
