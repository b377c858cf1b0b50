"""Job registry for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockledger.plans import (
    drills,
    health,
    landing,
    learning,
    live,
    loading,
    quality,
    rebalancing,
    reliability,
    staging,
)

_JOB_MODULES = (
    landing,
    staging,
    loading,
    quality,
    health,
    reliability,
    rebalancing,
    learning,
    live,
    drills,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
