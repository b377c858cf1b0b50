"""Smoke tests for every corpus job on minimal input data."""

import pytest

from dockledger.cli import main
from dockledger.llm import queries
from dockledger.llm.__main__ import JOBS
from tests.support import executed_plans

NATIVE_QUERIES = (
    queries.quality_rule_verdicts,
    queries.mixture_shards,
    queries.license_matches,
)
NON_ROW_PRESERVING_QUERIES = (queries.license_matches, queries.nearest_embeddings)


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    """Create a data directory with two all-null rows in each table."""
    data_dir = tmp_path_factory.mktemp("nulls")
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([{}, {}], schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_all_null_rows(spark, null_dir, job):
    with executed_plans(spark) as plans:
        rows = job(spark, null_dir).collect()

    assert len(rows) == (0 if job in NON_ROW_PRESERVING_QUERIES else 2)
    forbidden_operators = [
        "Cartesian",
        "NestedLoop",
        *(["Python", "Arrow", "RDD"] if job in NATIVE_QUERIES else []),
    ]
    assert not [
        operator
        for operator in forbidden_operators
        for plan in plans
        if operator in plan
    ]


def test_job_runs_from_cli(spark, small_dir, work_dir):
    flags = ["--shards", "3", "--output", work_dir]

    assert main(["shards", small_dir, *flags], {"shards": queries.mixture_shards}) == 0

    assert spark.read.parquet(work_dir).select("shard").distinct().count() == 3
