"""File formats with read and write options for lossless round trips."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read and write options."""

    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: str) -> DataFrameReader:
        """Return a reader with an explicit schema. Types are never inferred."""
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def write(self, df: DataFrame, output_dir: str, *partition_by: str) -> None:
        """Write ``df`` to ``output_dir``, which must not already exist."""
        writer = df.write.format(self.name).options(**self.write_options)
        writer.save(output_dir, partitionBy=list(partition_by) or None)


_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Escape quotes by doubling them and preserve whitespace. An explicit line separator stops the
# reader from auto-detecting it and normalizing line breaks inside station names.
_CSV_DIALECT = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json", _TIMESTAMP_OPTIONS, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
)
# Multiline CSV is not splittable (one task reads each file), so cap the records per file.
CSV = FileFormat(
    "csv",
    {**_CSV_DIALECT, "maxRecordsPerFile": "1000000"},
    {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"},
)
