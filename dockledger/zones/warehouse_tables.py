"""Storage definitions for the warehouse tables."""

from dataclasses import replace

from dockledger.operators import merging
from dockledger.sources import tables
from dockledger.sources.tables import Table

REPLAYED_RUNS = Table("replayed_runs", {"run_id": "string"})
STATIONS = replace(
    tables.DIM_STATION, types=tables.DIM_STATION.types | merging.STATION_LINEAGE
)
FACTS = replace(tables.FACT_STATUS, retired=REPLAYED_RUNS, looked_up_by="run_id")
WEATHER = replace(tables.FACT_WEATHER, retired=REPLAYED_RUNS, looked_up_by="run_id")
AUDIT = replace(tables.LOADED_RUNS, retired=REPLAYED_RUNS, looked_up_by="run_id")
HISTORY_TABLES = (STATIONS, FACTS, WEATHER, AUDIT)

# Runs in adopted history that have facts but no audit row. This lets a load distinguish a
# replay from a new run without scanning the facts.
UNAUDITED_RUNS = Table("unaudited_runs", {"run_id": "string"}, retired=REPLAYED_RUNS)
REJECTIONS = Table(
    "load_rejections",
    {
        "run_id": "string",
        "table_name": "string",
        "rule_name": "string",
        "column_name": "string",
        "violations": "bigint",
    },
    retired=Table("revalidated_runs", {"run_id": "string"}),
)
STATION_OBSERVATIONS = replace(
    tables.STAGED_STATIONS,
    name="station_sightings",
    retired=Table("resighted_runs", {"run_id": "string"}),
)
STATION_VERSIONS = Table(
    "station_versions",
    {
        "station_id": "string",
        "version_number": "int",
        **tables.STATION_ATTRIBUTES,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "sightings": "bigint",
    },
)
