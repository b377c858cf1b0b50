"""Sessionization (gaps and islands) of a station's consecutive rows with the same ``state``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import seconds_between
from dockledger.operators.joins import join_lookup
from dockledger.operators.ordered import (
    OrderedGroups,
    lead_struct,
    row_number,
    lag_struct,
    running_count,
)
from dockledger.session import materialize
from dockledger.sources.tables import FACT_ORDER


def sessionize_by_state(
    df: DataFrame,
    order: Sequence[str] = FACT_ORDER,
    wanted: Column | None = None,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Return one row per session of ``station_id`` and ``state``. ``order[0]`` is the timestamp.

    A gap of more than ``max_gap_seconds`` also ends a session. Only sessions whose state satisfies
    ``wanted`` are returned, with their ``number`` within the station, ``started_at``, ``last_at``
    and ``length`` in rows, and the ``next_state`` and ``next_at`` of the following row, if any.

    Sessions are never collected in full: only their first and last rows are kept and paired.
    """
    time_column = order[0]

    def is_session_break(adjacent_row: Column) -> Column:
        state_changed = adjacent_row.isNull() | ~adjacent_row.state.eqNullSafe(
            F.col("state")
        )
        if max_gap_seconds is None:
            return state_changed
        return state_changed | (
            F.abs(seconds_between(adjacent_row[time_column], time_column))
            > max_gap_seconds
        )

    is_boundary = F.col("opens") | F.col("closes")
    end_columns = (time_column, "position", "after")
    return (
        OrderedGroups.of(
            df.select("station_id", *order, "state"), ["station_id"], order
        )
        .annotate(
            before=lag_struct(time_column, "state"),
            after=lead_struct(time_column, "state"),
            position=row_number(),
        )
        .with_columns(
            opens=is_session_break(F.col("before")),
            closes=is_session_break(F.col("after")),
        )
        .where(is_boundary if wanted is None else is_boundary & wanted)
        .annotate(
            next_edge=lead_struct(*end_columns), number=running_count(F.col("opens"))
        )
        .rows()
        .where("opens")
        .withColumn(
            "last",
            F.coalesce(F.when(F.col("closes"), F.struct(*end_columns)), "next_edge"),
        )
        .select(
            "station_id",
            "number",
            "state",
            F.col(time_column).alias("started_at"),
            F.col("last")[time_column].alias("last_at"),
            (F.col("last.position") - F.col("position") + 1).alias("length"),
            F.col("last.after.state").alias("next_state"),
            F.col("last.after")[time_column].alias("next_at"),
        )
    )


def get_facts_since_last_change(facts: DataFrame) -> DataFrame:
    """Return each station's facts since its last state change. ``state`` must be low-cardinality.

    An aggregation finds the latest fact per state. The second latest of these marks the end of
    the previous session, which avoids sorting each station's history.
    """
    fact_order = F.struct(*FACT_ORDER)
    change_points = (
        facts.groupBy("station_id", "state")
        .agg(F.max(fact_order).alias("last"))
        .groupBy("station_id")
        .agg(
            F.get(F.sort_array(F.collect_list("last"), asc=False), 1).alias(
                "last_break"
            )
        )
    )
    return (
        join_lookup(facts, materialize(change_points), "station_id", spread_by="run_id")
        .where(F.col("last_break").isNull() | (fact_order > F.col("last_break")))
        .drop("last_break")
    )
