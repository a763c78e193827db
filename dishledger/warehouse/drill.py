"""Fault injection for recovery testing: interrupt a load at critical points and resume from persisted state only."""

from contextlib import suppress

from dishledger.sources.landing import Landing
from dishledger.warehouse import tables
from dishledger.warehouse.load import resolve_job_dependencies, run_jobs
from dishledger.warehouse.store import Snapshot, Warehouse


class InjectedLoadFailure(Exception):
    """Raised deliberately to simulate a failure during a load."""


class _FailBeforeEventCursor(Warehouse):
    """A warehouse that fails after the event job writes its files but before its cursor is committed."""

    def publish(self, base_snapshot: Snapshot, new_snapshot: Snapshot) -> None:
        if new_snapshot.cursor(tables.STG_EVENTS.name) != base_snapshot.cursor(
            tables.STG_EVENTS.name
        ):
            raise InjectedLoadFailure
        super().publish(base_snapshot, new_snapshot)


def load_sales_with_failures(landing: Landing, warehouse_dir: str) -> Snapshot:
    """Load the sales fact and its dependencies in three attempts, reopening the warehouse each time.

    The first fails after the events are written but before their cursor is committed. The second stops
    after the order dimension. The third runs every job, skipping the data that is already loaded.
    """
    spark = landing.spark
    with suppress(InjectedLoadFailure):
        run_jobs(
            _FailBeforeEventCursor(spark, warehouse_dir),
            resolve_job_dependencies("stg_events"),
            landing,
        )
    run_jobs(
        Warehouse(spark, warehouse_dir),
        resolve_job_dependencies("stg_events", "dim_orders"),
        landing,
    )
    return run_jobs(
        Warehouse(spark, warehouse_dir),
        resolve_job_dependencies("dim_timestamps", "fact_product_sales"),
        landing,
    )
