"""Feed a streaming job the rows added to its source tables since it last ran.

Source files are unordered and may be rewritten, so they are not streamed directly. New rows are
split by time into batches, which are moved into the job's input folder one at a time. The job
stops after each batch and resumes from its checkpoint, as it does under a scheduler.

    <inbox>/intakes/<7>/_mark.json       source offset at the seventh incremental read
    <inbox>/intakes/<7>/delivery=0/      pending batch, not yet visible to the stream
    <inbox>/arrived/<7>-0/               released batch, visible to the stream
"""

import json
import uuid
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.operators.joins import build_key_range_filter
from dockledger.sources import tables
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.files import Folder
from dockledger.sources.tables import Table
from dockledger.streaming.base import StreamingJob

DEFAULT_NUM_BATCHES = 3

# The arrival time column and deduplication key of each table. Staged runs have no key: a run's
# header is sent again, unchanged, when its rows have been corrected.
_ARRIVAL_COLUMNS = {
    tables.FEED_CAPTURES: ("captured_at", ["captured_at", "capture_id"]),
    tables.RAW_MANIFESTS: ("captured_at", ["run_id"]),
    tables.STAGED_RUNS: ("captured_at", []),
    tables.FACT_STATUS: ("snapshot_at", ["run_id", "station_id"]),
    tables.FACT_WEATHER: ("observed_at", ["run_id"]),
    tables.LOADED_RUNS: ("loaded_at", ["run_id", "loaded_at"]),
}


def _assign_batch_number(df: DataFrame, time_col: str, num_batches: int) -> Column:
    """Return each row's batch number, using time quantiles to get batches of similar size."""
    epoch_seconds = F.unix_seconds(F.col(time_col).cast("timestamp"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.approx_percentile(epoch_seconds, quantiles, accuracy=100)).first()[0]
        or []
    )
    return sum(
        ((epoch_seconds > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )


class StreamInputFolder:
    """A folder of Parquet files that serves as a job's streaming source for one table."""

    def __init__(self, job: StreamingJob, table: Table) -> None:
        self.spark = job.store.spark
        self.table = table
        self.folder = Folder(
            self.spark, f"{job.store.folder.path}/inbox/{job.name}/{table.name}"
        )
        self.folder.make_folder("arrived")

    def stream(self) -> DataFrame:
        """Read the released batches as a stream, using the table's declared schema."""
        reader = self.spark.readStream.schema(self.table.schema)
        return reader.parquet(f"{self.folder.path}/arrived", recursiveFileLookup=True)

    def _arrived(self) -> DataFrame:
        reader = self.spark.read.schema(self.table.schema)
        return reader.parquet(f"{self.folder.path}/arrived", recursiveFileLookup=True)

    @property
    def last_intake(self) -> str | None:
        """The folder name of the latest incremental read, if any."""
        return self.folder.last_match("intakes/*")

    def take_in(self, source: DataFolder, num_batches: int) -> None:
        """Stage new source rows as pending batches. All earlier batches must have been released.

        Only files added since the last read are scanned, unless older ones have changed.
        """
        last_intake = self.last_intake
        last_offset = (
            json.loads(self.folder.read_text(f"intakes/{last_intake}/_mark.json"))
            if last_intake
            else None
        )
        new_rows, offset = source.read_since(self.table, last_offset)
        if offset == last_offset:
            return
        time_col, key_cols = _ARRIVAL_COLUMNS[self.table]
        if key_cols and self.folder.last_match("arrived/*"):
            new_rows = new_rows.join(
                self._arrived().where(build_key_range_filter(new_rows, key_cols[0])),
                key_cols,
                "left_anti",
            )

        temp_dir = f"holding-{uuid.uuid4().hex}"
        batched_rows = new_rows.withColumn(
            "delivery", _assign_batch_number(new_rows, time_col, num_batches)
        )
        batched_rows.write.partitionBy("delivery").parquet(
            f"{self.folder.path}/{temp_dir}"
        )
        self.folder.create_text(f"{temp_dir}/_mark.json", json.dumps(offset))
        self.folder.make_folder("intakes")
        self.folder.rename(temp_dir, f"intakes/{int(last_intake or 0) + 1:012d}")

    def held(self) -> list[str]:
        """Return the pending batch numbers in ascending order."""
        paths = self.folder.paths(f"intakes/{self.last_intake}/delivery=*")
        return sorted((path.rpartition("=")[2] for path in paths), key=int)

    def release(self, batch_number: str) -> None:
        """Move a pending batch into the folder that the stream reads."""
        intake = self.last_intake
        self.folder.rename(
            f"intakes/{intake}/delivery={batch_number}",
            f"arrived/{intake}-{batch_number}",
        )


def process_new_rows(
    job: StreamingJob,
    source: DataFolder,
    *source_tables: Table,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run a job on its unprocessed rows, in time order and with one stream per table.

    Call this whenever the source may have new data, and after an interruption. Rows whose key was
    already processed, such as the facts of a replayed run, are skipped.
    """
    input_folders = [StreamInputFolder(job, table) for table in source_tables]

    def run_job() -> None:
        job.start(*(folder.stream() for folder in input_folders)).awaitTermination()

    def process_pending_batches() -> None:
        for batch_numbers in zip_longest(*(folder.held() for folder in input_folders)):
            for folder, batch_number in zip(input_folders, batch_numbers):
                if batch_number is not None:
                    folder.release(batch_number)
            run_job()

    if any(folder.last_intake for folder in input_folders):
        run_job()
        process_pending_batches()
    for folder in input_folders:
        folder.take_in(source, num_batches)
    process_pending_batches()
