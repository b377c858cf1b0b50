"""Type conversion and validation of staged runs before they are loaded into the warehouse.

Parquet enforces neither keys nor required columns, so every load applies these rules first.
The rules are structural only: negative counts and unknown stations are left to the quality checks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.text_values import (
    is_conversion_failure,
    null_if_empty,
    to_flag,
    to_instant,
    to_wall_clock,
)
from dockledger.operators.joins import (
    build_key_range_filter,
    filter_by_runs,
    full_join_on_key,
)
from dockledger.session import materialize
from dockledger.sources import tables
from dockledger.sources.tables import StagedRuns, Table

WHOLE_ROW = "*"


@dataclass(frozen=True)
class ValidationRules:
    """Constraints for a staged table, and conversions of its string columns to warehouse types."""

    table: Table
    count_column: str
    required: Sequence[str]
    conversions: dict[str, Callable[[str], str]]
    key_in_run: str = "station_id"

    def given(self, column: str) -> str:
        """Return SQL for a column, treating empty strings as null except in ``run_id``."""
        empty_as_null = self.table.types[column] == "string" and column != "run_id"
        return null_if_empty(column) if empty_as_null else column

    def unreadable(self) -> dict[str, str]:
        """Map each converted column to a SQL predicate that is true when parsing fails."""
        return {
            name: is_conversion_failure(name, convert(name))
            for name, convert in self.conversions.items()
        }

    def typed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast the columns to warehouse types, replacing unparseable values with null."""
        columns = [
            f"{self.conversions.get(c, self.given)(c)} AS {c}"
            for c in self.table.columns
        ]
        return df.selectExpr(*columns, *extra_exprs)

    def violation(self, rule: str, column: str, count_expr: str) -> str:
        """Build the SQL struct for one entry in a run's violations array."""
        return f"""struct('{self.table.name}' AS table_name, '{rule}' AS rule_name,
                          '{column}' AS column_name, bigint({count_expr}) AS violations)"""

    def count_per_run(self, df: DataFrame) -> DataFrame:
        """Return each run's row count and per-rule violations array, named after the table."""
        key = self.given(self.key_in_run)
        count_exprs = {
            ("duplicate_key", WHOLE_ROW): f"count({key}) - count(DISTINCT {key})",
            **{
                ("required_null", c): f"count_if({self.given(c)} IS NULL)"
                for c in self.required
            },
            **{
                ("unreadable", c): f"count_if({predicate})"
                for c, predicate in self.unreadable().items()
            },
        }
        entries = ", ".join(
            self.violation(*rule, expr) for rule, expr in count_exprs.items()
        )
        return df.groupBy("run_id").agg(
            F.count("*").alias(self.count_column),
            F.expr(f"array({entries}) AS {self.table.name}"),
        )


STATION_RULES = ValidationRules(
    tables.STAGED_STATIONS,
    count_column="station_rows",
    required=("station_id", "station_name", *tables.COORDINATE_COLUMNS),
    conversions={},
)
STATUS_RULES = ValidationRules(
    tables.STAGED_STATUS,
    count_column="status_rows",
    required=("snapshot_at", "station_id", *tables.COUNT_COLUMNS, *tables.FLAG_COLUMNS),
    conversions={
        "snapshot_at": to_instant,
        "last_reported_at": to_instant,
        **dict.fromkeys(tables.FLAG_COLUMNS, to_flag),
    },
)
WEATHER_RULES = ValidationRules(
    tables.STAGED_WEATHER,
    count_column="weather_rows",
    required=("observed_at", *tables.COORDINATE_COLUMNS),
    conversions={"observed_at": to_wall_clock},
    key_in_run="run_id",
)


def conform_status(status: DataFrame) -> DataFrame:
    """Cast staged status rows to warehouse types and add a per-row ``unreadable_values`` count."""
    failure_count = " + ".join(
        f"int({predicate})" for predicate in STATUS_RULES.unreadable().values()
    )
    return STATUS_RULES.typed(status, f"{failure_count} AS unreadable_values")


def validate_staged_runs(staged: StagedRuns) -> DataFrame:
    """Return the run headers with per-table row counts, ``broken_rules`` and ``is_accepted``."""
    validations = (
        (STATION_RULES, staged.stations),
        (STATUS_RULES, staged.status),
        (WEATHER_RULES, staged.weather),
    )
    violation_arrays = ", ".join(
        f"coalesce({rules.table.name}, array({rules.violation('no_rows', WHOLE_ROW, '1')}))"
        for rules, _ in validations
    )
    return (
        full_join_on_key(
            "run_id",
            staged.runs,
            *(rules.count_per_run(df) for rules, df in validations),
        )
        .where("captured_at IS NOT NULL")
        .selectExpr(
            *tables.STAGED_RUNS.columns,
            *(rules.count_column for rules, _ in validations),
            f"filter(concat({violation_arrays}), rule -> rule.violations > 0) AS broken_rules",
        )
        .selectExpr("*", "array_size(broken_rules) = 0 AS is_accepted")
    )


def violations(validation_results: DataFrame) -> DataFrame:
    """Return one row per run and violated rule. Any violation rejects the entire run."""
    return validation_results.select("run_id", F.inline("broken_rules"))


def validate_and_conform(staged: StagedRuns) -> tuple[DataFrame, StagedRuns]:
    """Validate eagerly, returning all results and the accepted runs cast to warehouse types."""
    validation_results = materialize(validate_staged_runs(staged))
    accepted_runs = validation_results.where("is_accepted")
    return validation_results, StagedRuns(
        runs=accepted_runs,
        stations=STATION_RULES.typed(
            filter_by_runs(staged.stations, accepted_runs, spread_by="station_id")
        ),
        status=STATUS_RULES.typed(
            filter_by_runs(staged.status, accepted_runs, spread_by="station_id")
        ),
        weather=WEATHER_RULES.typed(filter_by_runs(staged.weather, accepted_runs)),
    )


def filter_staged_runs(staged: StagedRuns, runs: DataFrame) -> StagedRuns:
    """Select ``runs`` and prune the flat tables by ``run_id`` range. Extra rows may remain."""
    range_filter = build_key_range_filter(runs, "run_id")
    flat_tables = (staged.stations, staged.status, staged.weather)
    return StagedRuns(runs, *(df.where(range_filter) for df in flat_tables))
