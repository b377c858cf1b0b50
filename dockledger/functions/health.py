"""Station health classification and related metrics."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

HEALTHY = "healthy"
LOW_BIKES = "low_bikes"
LOW_DOCKS = "low_docks"
OFFLINE = "offline"
STATUSES = (HEALTHY, LOW_BIKES, LOW_DOCKS, OFFLINE)
CONSTRAINTS = (LOW_BIKES, LOW_DOCKS, OFFLINE)

# The rules are SQL strings so that catalog views and DataFrames share one definition.
IN_SERVICE_SQL = "is_installed AND is_renting AND is_returning"
FILL_RATIO_SQL = "CASE WHEN capacity > 0 THEN bikes_available / capacity END"

_MAX_COUNT = 2**31 - 1


@dataclass(frozen=True)
class ThresholdOverrides:
    """Partial overrides for ``Thresholds``. Fields left as None keep their current value."""

    low_bikes: int | None = None
    low_docks: int | None = None


@dataclass(frozen=True)
class Thresholds:
    """Counts at or below which a station is considered low on bikes or docks."""

    low_bikes: int = 3
    low_docks: int = 3

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if type(value) is not int or not 0 <= value <= _MAX_COUNT:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value!r}"
                )

    def updated(self, overrides: Self | ThresholdOverrides) -> Self:
        """Return a copy with the non-None overrides applied."""
        updates = {
            name: value for name, value in vars(overrides).items() if value is not None
        }
        return replace(self, **updates)


DEFAULT_THRESHOLDS = Thresholds()


def health_status_sql(low_bikes: int | str, low_docks: int | str) -> str:
    """Build the health status SQL. Each threshold can be a number or a SQL expression."""
    return f"""
        CASE
            WHEN NOT ({IN_SERVICE_SQL}) THEN '{OFFLINE}'
            WHEN bikes_available <= {low_bikes} THEN '{LOW_BIKES}'
            WHEN docks_available <= {low_docks} THEN '{LOW_DOCKS}'
            ELSE '{HEALTHY}'
        END"""


def health_status(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Classify a fact row's health. Offline takes precedence, then low bikes, then low docks."""
    return F.expr(health_status_sql(thresholds.low_bikes, thresholds.low_docks))


def in_service() -> Column:
    """Return whether the station is installed, renting and accepting returns."""
    return F.expr(IN_SERVICE_SQL)


def has_status(status: str) -> Column:
    """Return whether a row's ``health_status`` equals the given status."""
    return F.col("health_status") == status


def is_constrained() -> Column:
    """Return whether a row's ``health_status`` is anything other than healthy."""
    return F.col("health_status") != HEALTHY


def severity() -> Column:
    """Return the crew response priority: 1 for offline, 2 for low bikes, otherwise 3."""
    return F.when(has_status(OFFLINE), 1).when(has_status(LOW_BIKES), 2).otherwise(3)


def fill_ratio() -> Column:
    """Return available bikes divided by capacity, not capped at 1. Null unless capacity > 0."""
    return F.expr(FILL_RATIO_SQL)


def disabled_assets() -> Column:
    """Return the total number of disabled bikes and docks."""
    return F.col("bikes_disabled").cast("bigint") + F.col("docks_disabled")


def status_counts() -> list[Column]:
    """Return one row count aggregate per health status, aliased to the status name."""
    return [F.count_if(has_status(status)).alias(status) for status in STATUSES]
