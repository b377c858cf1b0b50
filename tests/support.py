"""Helpers for comparing Spark results with reference SQL queries and plain Python rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dockledger.plans.statements import build_query


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            scan = f"read_parquet('{path}', can_have_nan = true)"
            connection.execute(f"CREATE TABLE {path.stem} AS FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's named SQL queries in DuckDB."""
    return run_sql(data_dir, build_query(query_name))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Collect a result as a list of dictionaries, with timezone-aware timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row[c] for c in columns) for row in collect_rows(result)), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact_values = [
        repr(v) if isinstance(v, dict) else v for v in row if not isinstance(v, float)
    ]
    rounded_floats = [f"{v + 0.0:.6e}" for v in row if isinstance(v, float)]
    return [(v is not None, type(v).__name__, v) for v in exact_values], rounded_floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def diff_results(actual, expected) -> str:
    """Describe the first mismatch, ignoring row order, or return an empty string if there is none.

    When both results are tables, their column names and types must also match.
    """
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        schemas = [
            [(f.name, str(f.type)) for f in table.schema]
            for table in (actual, expected)
        ]
        if schemas[0] != schemas[1]:
            return f"columns are {schemas[0]}, wanted {schemas[1]}"
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[c] for c in sorted(row)) for row in collect_rows(result)),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        if len(left) != len(right) or not all(map(_values_equal, left, right)):
            return f"{len(actual_rows)} rows with {left}, wanted {len(expected_rows)} with {right}"
    return (
        ""
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows, wanted {len(expected_rows)}"
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that two results contain the same rows, ignoring order."""
    diff = diff_results(actual, expected)
    assert not diff, diff


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. After ``collect``, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plans of actions run inside the block, including intermediate results."""
    plans = []
    explain = spark._jvm.PythonSQLUtils.explainString

    def with_plan_capture(action: Callable) -> Callable:
        def explain_and_run(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return action(target, *args, **kwargs)

        return explain_and_run

    actions = {
        DataFrameWriter: ("save", "parquet"),
        type(spark.range(0)): ("collect", "toArrow", "count", "isEmpty", "checkpoint"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by file scans after data skipping. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
