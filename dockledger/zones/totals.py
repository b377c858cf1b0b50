"""Running totals per station, updated incrementally from the warehouse.

Totals are keyed by station id and include orphan facts. Names are joined at read time, so a renamed
station keeps its history and orphan facts are reported once their dimension row arrives.
"""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators.history import TOTAL_COLUMNS, adjust_totals, station_totals
from dockledger.operators.joins import filter_history_by_runs
from dockledger.operators.mart import classify_health
from dockledger.session import materialize
from dockledger.sources.store import Transaction, Store
from dockledger.sources.tables import Table
from dockledger.zones.warehouse import Warehouse
from dockledger.zones.warehouse_tables import FACTS

STATION_TOTALS = Table(
    "station_totals", {"station_id": "string"} | dict.fromkeys(TOTAL_COLUMNS, "bigint")
)

_WAREHOUSE_VERSION_KEY = "warehouse version"


class RunningTotals:
    """Stores the totals, along with the warehouse version and thresholds used to compute them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root)

    def read(self) -> DataFrame:
        """Return the totals as of the last refresh."""
        return self.store.read(STATION_TOTALS)

    def refresh(self, warehouse: Warehouse) -> None:
        """Add the runs loaded since the last refresh and subtract the facts they replaced.

        A full recompute happens only on the first refresh, or after a threshold change or compaction.
        """
        totals_snapshot = self.store.snapshot()
        current = warehouse.snapshot()
        previous = warehouse.store.snapshot(
            totals_snapshot.marks.get(_WAREHOUSE_VERSION_KEY, 0)
        )
        thresholds = warehouse.thresholds()
        same_thresholds = vars(thresholds).items() <= totals_snapshot.marks.items()
        if same_thresholds and previous.version == current.version:
            return
        if (
            same_thresholds
            and previous.folders(FACTS).keys() <= current.folders(FACTS).keys()
        ):
            new_facts = current.read(FACTS, after=previous.version)
            runs = materialize(new_facts.select("run_id").distinct())
            replaced_facts = filter_history_by_runs(
                previous.read(FACTS), runs, spread_by="station_id"
            )
            totals = adjust_totals(
                totals_snapshot.read(STATION_TOTALS),
                added=classify_health(new_facts, thresholds),
                removed=classify_health(replaced_facts, thresholds),
            )
        else:
            totals = station_totals(classify_health(current.read(FACTS), thresholds))

        txn = (
            Transaction(totals_snapshot)
            .overwrite(STATION_TOTALS, totals)
            .mark(_WAREHOUSE_VERSION_KEY, current.version)
        )
        for name, threshold in vars(thresholds).items():
            txn.mark(name, threshold)
        txn.publish()
