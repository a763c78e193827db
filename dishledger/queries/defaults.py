"""Default dates for the built-in queries, and helpers for temporary, application-scoped warehouses."""

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from dishledger.files import create_scratch_dir
from dishledger.plans.rebuild import Rebuild
from dishledger.sources.landing import Landing
from dishledger.warehouse.figures import StoredFigures
from dishledger.warehouse.load import resolve_job_dependencies, run_jobs
from dishledger.warehouse.store import Snapshot, Warehouse

# End timestamp of lookback windows.
AS_OF = datetime(2024, 4, 1)
# Boundary between the initial and incremental loads, and between a model's training and scoring data.
CUTOFF = datetime(2024, 3, 1)
# Eleven load cutoffs ten days apart, followed by a final load with no cutoff.
LOAD_SCHEDULE = (
    *(datetime(2023, 12, 1) + timedelta(days=10 * run_no) for run_no in range(1, 12)),
    None,
)
# (document cutoff, event cutoff) for each of five polls. The fourth poll adds only documents.
PAYMENT_POLLS = (
    *((datetime(2024, month, 1),) * 2 for month in (1, 2, 3)),
    (datetime(2024, 3, 2), datetime(2024, 3, 1)),
    (None, None),
)
RESTATED_MONTH = date(2024, 2, 1)
FORECAST_START = date(2024, 3, 25)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def warehouse_with(landing: Landing, *jobs: str) -> Warehouse:
    """Create a warehouse and run the given jobs and their dependencies once."""
    warehouse = create_empty_warehouse(landing.spark)
    run_jobs(warehouse, resolve_job_dependencies(*jobs), landing)
    return warehouse


def open_existing_warehouse(spark: SparkSession, warehouse_dir: str) -> Snapshot:
    snapshot = Warehouse(spark, warehouse_dir).snapshot()
    if not snapshot.state:
        raise FileNotFoundError(f"There is no warehouse at {warehouse_dir}")
    return snapshot


def get_audit_source(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    save_sales: bool = False,
) -> Rebuild | StoredFigures:
    """Return the data to audit: the warehouse at `warehouse_dir` if given, else a rebuild from the landing tables."""
    if warehouse_dir:
        return StoredFigures(open_existing_warehouse(spark, warehouse_dir))
    return Rebuild(Landing(spark, landing_dir), save_sales)


def rebuild_from_scratch(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None
) -> Rebuild:
    """Return a full rebuild from the staged data at `warehouse_dir` if given, else from the landing tables."""
    if warehouse_dir:
        return Rebuild(
            StoredFigures(open_existing_warehouse(spark, warehouse_dir)).staging
        )
    return Rebuild(Landing(spark, landing_dir))
