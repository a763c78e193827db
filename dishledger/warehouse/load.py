"""Run the load jobs in dependency order, each in its own transaction."""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from dishledger.plans.staging import LOOKBACK_DAYS
from dishledger.session import run_concurrently
from dishledger.sources import landing as source
from dishledger.sources.landing import Landing, Source
from dishledger.sources.payloads import COLLECTIONS
from dishledger.warehouse import core_jobs, documents, mart_jobs, staging_jobs, tables
from dishledger.warehouse.layout import Layout
from dishledger.warehouse.store import LOAD_NO, Snapshot, Warehouse

logger = logging.getLogger(__name__)

_LOADS_FINISHED = "loads_finished"


class Job(NamedTuple):
    """A load job. Staging jobs read a landing table; all others read the output of the upstream jobs in `after`."""

    run: Callable[..., None]
    reads: Source | None = None
    after: tuple[str, ...] = ()


# In topological order: every job is listed after its dependencies.
JOBS = {
    "stg_orders": Job(
        partial(documents.stage, collection=tables.STG_ORDERS), reads=source.ORDER_DOCS
    ),
    "stg_users": Job(
        partial(documents.stage, collection=tables.STG_USERS), reads=source.USER_DOCS
    ),
    "stg_restaurants": Job(
        partial(documents.stage, collection=tables.STG_RESTAURANTS),
        reads=source.RESTAURANT_DOCS,
    ),
    "stg_ranks": Job(staging_jobs.stage_ranks, reads=source.LOYALTY_RANKS),
    "stg_loyalty_users": Job(staging_jobs.stage_accounts, reads=source.LOYALTY_USERS),
    "stg_events": Job(staging_jobs.stage_events, reads=source.LOYALTY_OUTBOX),
    "stg_couriers": Job(staging_jobs.stage_couriers, reads=source.COURIER_FEED),
    "stg_deliveries": Job(staging_jobs.stage_deliveries, reads=source.DELIVERY_FEED),
    "dim_users": Job(core_jobs.load_users, after=("stg_users",)),
    "dim_restaurants": Job(core_jobs.load_restaurants, after=("stg_restaurants",)),
    "dim_timestamps": Job(core_jobs.load_timestamps, after=("stg_orders",)),
    "dim_couriers": Job(core_jobs.load_couriers, after=("stg_couriers",)),
    "dim_products": Job(core_jobs.load_products, after=("dim_restaurants",)),
    "dim_orders": Job(
        core_jobs.load_orders, after=("stg_orders", "dim_users", "dim_restaurants")
    ),
    "fact_product_sales": Job(
        core_jobs.load_sales, after=("stg_events", "dim_orders", "dim_products")
    ),
    "fact_deliveries": Job(
        core_jobs.load_deliveries,
        after=("stg_deliveries", "dim_orders", "dim_couriers"),
    ),
    "restaurant_settlement": Job(
        mart_jobs.load_settlement, after=("fact_product_sales",)
    ),
    "courier_ledger": Job(
        mart_jobs.load_ledger, after=("fact_product_sales", "fact_deliveries")
    ),
}

# A load has four sequential steps. The job chains within a step share no tables, so they run concurrently.
STEPS = (
    (
        ["stg_orders"],
        ["stg_users", "dim_users"],
        ["stg_restaurants", "dim_restaurants"],
        ["stg_deliveries"],
    ),
    (
        ["dim_orders"],
        ["dim_products"],
        ["stg_events"],
        ["stg_couriers", "dim_couriers"],
    ),
    (["fact_product_sales"], ["fact_deliveries"]),
    (
        ["restaurant_settlement"],
        ["courier_ledger"],
        ["dim_timestamps"],
        ["stg_ranks"],
        ["stg_loyalty_users"],
    ),
)


def load_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    targets: Iterable[str] = tuple(JOBS),
    lookback_days: int | None = LOOKBACK_DAYS,
    layout: Layout | None = None,
) -> Snapshot:
    """Create or incrementally update the warehouse at `warehouse_dir`, enforcing all constraints."""
    warehouse = Warehouse(spark, warehouse_dir, layout)
    return run_jobs(
        warehouse,
        resolve_job_dependencies(*targets),
        Landing(spark, landing_dir),
        lookback_days,
    )


def resolve_job_dependencies(*targets: str) -> list[str]:
    """Return the target jobs and their transitive dependencies, in topological order."""
    unknown = set(targets) - set(JOBS)
    if unknown:
        raise ValueError(f"Unknown jobs: {', '.join(sorted(unknown))}")
    required = set(targets)
    for name in reversed(JOBS):
        if name in required:
            required.update(JOBS[name].after)
    return [name for name in JOBS if name in required]


def run_jobs(
    warehouse: Warehouse,
    job_names: Iterable[str],
    landing: Landing | None = None,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> Snapshot:
    """Run exactly the given jobs as one load and return the resulting snapshot. Only staging jobs need `landing`.

    If a job fails, its downstream jobs are skipped, all others still run, and its error is then raised. The next call
    reuses the same load number.
    """
    selected, errors = set(job_names), {}

    def run_chain(chain: list[str]) -> None:
        for name in chain:
            if name in selected and not any(
                dependency in errors for dependency in resolve_job_dependencies(name)
            ):
                try:
                    _run_job(warehouse, name, landing, lookback_days)
                except Exception as error:
                    logger.error("%s failed: %s", name, error)
                    errors[name] = error

    with warehouse.transaction() as tx:
        tx.set_cursor(LOAD_NO, (tx.cursor(_LOADS_FINISHED) or 0) + 1)
    for step in STEPS:
        run_concurrently(
            warehouse.spark,
            *(
                partial(run_chain, chain)
                for chain in step
                if selected.intersection(chain)
            ),
        )
    if errors:
        raise errors[min(errors, key=list(JOBS).index)]
    with warehouse.transaction() as tx:
        tx.set_cursor(_LOADS_FINISHED, tx.load_no)
    return warehouse.snapshot()


def replay_staging(
    warehouse: Warehouse,
    targets: Iterable[str] = tuple(JOBS),
    reset_to: int | None = None,
) -> Snapshot:
    """Reset the dimension and fact cursors that `targets` depend on, by default to the start, and reprocess staging.

    Changed orders and payments that were previously skipped then propagate to the facts and marts. Existing users,
    restaurants and products keep their values, and nothing is deleted.
    """
    job_names = [
        name for name in resolve_job_dependencies(*targets) if not JOBS[name].reads
    ]
    with warehouse.transaction() as tx:
        for table in (*tables.DIMENSIONS, *tables.FACTS):
            if table.name in job_names:
                tx.set_cursor(table.name, reset_to)
    return run_jobs(warehouse, job_names)


def _run_job(
    warehouse: Warehouse, name: str, landing: Landing | None, lookback_days: int | None
) -> None:
    job = JOBS[name]
    inputs = [landing.read(job.reads)] if job.reads else []
    if job.reads in COLLECTIONS.values():
        inputs.append(lookback_days)
    with warehouse.transaction() as tx:
        job.run(tx, *inputs)
    logger.info("Finished %s", name)
