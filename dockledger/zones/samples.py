"""Sample dataset storage: three compact documents per run, plus provenance metadata."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators import sampling
from dockledger.session import materialize, temporary_setting
from dockledger.sources.document_folder import files_to_captures
from dockledger.sources.exports import Export
from dockledger.sources.formats import JSON_LINES
from dockledger.sources.tables import RAW_FILES, Table

# Keep batches small: rows are whole documents, and a Python worker holds several copies of a batch.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")

DOCUMENTS = replace(RAW_FILES, name="sample_documents", file_format=JSON_LINES)
PROVENANCE = Table(
    "sample_provenance",
    {
        "run_id": "string",
        "captured_at": "timestamp",
        "sampled_at": "timestamp",
        "description": "string",
        "station_count": "bigint",
        "status_count": "bigint",
        "sources": "map<string, string>",
    },
    JSON_LINES,
)


def refresh(
    sample: Export, files: DataFrame, manifests: DataFrame, station_limit: int
) -> None:
    """Replace the sample's documents and provenance in a single publish."""
    documents = sampling.sample_documents(
        sampling.sample_runs(files, manifests, station_limit)
    )
    with temporary_setting(sample.spark, *_ARROW_BATCH_SIZE_CONF):
        samples = materialize(documents)
    sample.publish_together(
        {
            DOCUMENTS: sampling.to_raw_files(samples),
            PROVENANCE: sampling.build_provenance(samples, manifests, station_limit),
        }
    )


def read_captures(sample: Export) -> DataFrame:
    """Read sampled runs as captures with their original timestamps. Missing documents are null."""
    if not sample.exists():
        raise FileNotFoundError(f"there is no sample in {sample.path}")
    runs = sample.read(PROVENANCE).select("run_id", "captured_at")
    files = runs.join(sample.read(DOCUMENTS), "run_id", "left")
    return materialize(
        files_to_captures(files, sample.path, captured_at=F.col("captured_at"))
    )
