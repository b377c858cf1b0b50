"""Hadoop file system operations that the DataFrame API does not provide."""

from pyspark.sql import DataFrame, SparkSession


def data_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .drop("content")
    )


class Folder:
    """A directory on any Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        base_path = self._hadoop_path(str(path))
        self._file_system = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(base_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._child(name))

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._child(pattern)) or []

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, in sort order."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def make_folder(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        renamed = not self.exists(new_name) and self._file_system.rename(
            self._child(name), self._child(new_name)
        )
        if not renamed:
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a directory. Use only on those the caller created in this run."""
        self._file_system.delete(self._child(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like ``remove``, but defer deletion until the application exits."""
        self._file_system.deleteOnExit(self._child(name))
