"""Export directories that expose only the latest published data to other tools at a stable path.

    <folder>/                        the latest export
    <folder>.versions/<time>/        archived exports, to be cleaned up by a retention job

Files are written to a temporary directory and then renamed into place. Nothing is deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.files import Folder
from dockledger.sources.tables import Table


class Export:
    """A directory replaced on each publish, holding a single table or a subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = Folder(spark, folder).path
        parent, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent)

    def exists(self) -> bool:
        """Return whether an export has been published."""
        return self._parent.exists(self._name)

    @contextmanager
    def _replacement(self) -> Iterator[str]:
        version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        archive_dir = f"{self._name}.versions/{version_id}"
        yield f"{self._parent.path}/{archive_dir}-next"
        if self.exists():
            self._parent.rename(self._name, archive_dir)
        self._parent.rename(f"{archive_dir}-next", self._name)

    def publish(self, table: Table, df: DataFrame) -> None:
        """Replace the export with ``df``. A failed write leaves the existing export unchanged."""
        with self._replacement() as temp_dir:
            table.write(df, temp_dir)

    def publish_together(self, tables: dict[Table, DataFrame]) -> None:
        """Like ``publish``, but write multiple tables, each to a subdirectory named after it."""
        with self._replacement() as temp_dir:
            for table, df in tables.items():
                table.write(df, f"{temp_dir}/{table.name}")

    def read(self, table: Table) -> DataFrame:
        """Read the table's published rows, if any. The result is valid until the next publish."""
        for name in (f"{self._name}/{table.name}", self._name):
            if self._parent.exists(name):
                reader = table.file_format.reader(self.spark, table.schema)
                return reader.load(f"{self._parent.path}/{name}")
        return table.empty(self.spark)
