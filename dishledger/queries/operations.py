"""Warehouse operations: full and incremental loads, recovery, replays, restatements and exports."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.files import materialize, create_scratch_dir
from dishledger.functions import times
from dishledger.operators.merge import union_all
from dishledger.plans import current, staging
from dishledger.plans.rebuild import Rebuild
from dishledger.quality import load_gaps
from dishledger.queries.defaults import (
    AS_OF,
    CUTOFF,
    LOAD_SCHEDULE,
    RESTATED_MONTH,
    create_empty_warehouse,
    open_existing_warehouse,
    get_audit_source,
    rebuild_from_scratch,
    warehouse_with,
)
from dishledger.session import run_concurrently
from dishledger.sources import payloads
from dishledger.sources.landing import ORDER_DOCS, Landing
from dishledger.warehouse import exports, first_wins, journal, registers, trail, views
from dishledger.warehouse.drill import load_sales_with_failures
from dishledger.warehouse.load import (
    JOBS,
    resolve_job_dependencies,
    load_warehouse,
    replay_staging,
    run_jobs,
)
from dishledger.warehouse.store import Warehouse


def warehouse_full_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run a full warehouse load and return each job's row count and control total."""
    return views.load_summary(
        load_warehouse(spark, landing_dir, create_scratch_dir(spark, "warehouse"))
    )


def warehouse_incremental_load(
    spark: SparkSession, landing_dir: str, first_run: datetime = CUTOFF
) -> DataFrame:
    """Return the settlement after an initial load at `first_run` and an incremental load from the saved cursors."""
    landing = Landing(spark, landing_dir)
    warehouse = warehouse_with(landing.as_seen_at(first_run), "restaurant_settlement")
    return views.settlement(
        run_jobs(warehouse, resolve_job_dependencies("restaurant_settlement"), landing)
    )


def courier_ledger_incremental_load(
    spark: SparkSession, landing_dir: str, first_run: datetime = CUTOFF
) -> DataFrame:
    """Return the ledger after an initial load at `first_run` and a second load that revalidates staged deliveries."""
    landing = Landing(spark, landing_dir)
    warehouse = warehouse_with(landing.as_seen_at(first_run), "courier_ledger")
    return views.ledger(
        run_jobs(warehouse, resolve_job_dependencies("courier_ledger"), landing)
    )


def payout_audit_trail(
    spark: SparkSession,
    landing_dir: str,
    first_run: datetime = CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the lineage of every restaurant and courier payout: its fact rows and their source records.

    Reads the warehouse at `warehouse_dir` if given, otherwise runs two loads split at `first_run`.
    """
    if warehouse_dir:
        return trail.build_payout_lineage(open_existing_warehouse(spark, warehouse_dir))
    landing = Landing(spark, landing_dir)
    mart_jobs = ("restaurant_settlement", "courier_ledger")
    warehouse = warehouse_with(landing.as_seen_at(first_run), *mart_jobs)
    return trail.build_payout_lineage(
        run_jobs(warehouse, resolve_job_dependencies(*mart_jobs), landing)
    )


def warehouse_load_journal(
    spark: SparkSession,
    landing_dir: str,
    location: str | None = None,
    cutoffs: Sequence[datetime | None] = LOAD_SCHEDULE,
) -> DataFrame:
    """Run a load per cutoff into the warehouse at `location` and report its inserts, updates and deletes per table."""
    warehouse = (
        Warehouse(spark, location) if location else create_empty_warehouse(spark)
    )
    return journal.run_schedule(warehouse, Landing(spark, landing_dir), cutoffs)


def stored_key_conflicts(
    spark: SparkSession, landing_dir: str, strict: bool = False
) -> DataFrame:
    """Return the sales and deliveries that monthly appends reject as duplicates of a stored or earlier in-batch key."""
    history = first_wins.append_history(
        create_empty_warehouse(spark), Landing(spark, landing_dir), strict
    )
    return first_wins.read_key_conflicts(history)


def incremental_settlement_drift(
    spark: SparkSession,
    landing_dir: str,
    first_run: datetime = CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the restaurant-days whose payout differs between incremental loads and a full rebuild.

    Reads the incremental result from `warehouse_dir` if given, otherwise runs two loads split at `first_run`.
    """

    def get_incremental_settlement() -> DataFrame:
        if warehouse_dir:
            return get_audit_source(
                spark, landing_dir, warehouse_dir
            ).restaurant_settlement
        return warehouse_incremental_load(spark, landing_dir, first_run)

    def rebuild_settlement() -> DataFrame:
        return materialize(
            rebuild_from_scratch(
                spark, landing_dir, warehouse_dir
            ).restaurant_settlement
        )

    return load_gaps.find_settlement_drift(
        *run_concurrently(spark, get_incremental_settlement, rebuild_settlement)
    )


def warehouse_replay_from_staging(
    spark: SparkSession, landing_dir: str, first_run: datetime = CUTOFF
) -> DataFrame:
    """Return the settlement after an initial load at `first_run` and a full staging replay, with stale rows flagged."""
    landing = Landing(spark, landing_dir)
    warehouse = warehouse_with(landing.as_seen_at(first_run), "restaurant_settlement")
    run_jobs(
        warehouse,
        [
            name
            for name in resolve_job_dependencies("restaurant_settlement")
            if JOBS[name].reads
        ],
        landing,
    )
    return views.settlement_with_staleness(
        replay_staging(warehouse, ["restaurant_settlement"], reset_to=-1)
    )


def warehouse_restart_after_stop(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return row counts and cursors after a sales fact load that is interrupted twice and resumed."""
    return views.sales_progress(
        load_sales_with_failures(
            Landing(spark, landing_dir), create_scratch_dir(spark, "warehouse")
        )
    )


def settlement_month_backfill(
    spark: SparkSession,
    landing_dir: str,
    month: date = RESTATED_MONTH,
    stored_at: datetime = CUTOFF,
) -> DataFrame:
    """Return the settlement as of `stored_at`, with `month` backfilled from all available data."""
    landing = Landing(spark, landing_dir)
    warehouse = create_empty_warehouse(spark)
    historical_builder = Rebuild(landing.dated_before(stored_at))
    restated_settlement, _ = run_concurrently(
        spark,
        lambda: materialize(Rebuild(landing, month=month).restaurant_settlement),
        lambda: exports.store_settlement_by_month(
            warehouse, historical_builder.restaurant_settlement
        ),
    )
    return exports.restate_month(warehouse, restated_settlement, month)


def sales_star_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export the sales fact with all its dimensions, partitioned by order date, and read the export back."""
    return exports.export_sales_star(
        warehouse_with(Landing(spark, landing_dir), "fact_product_sales")
    )


def oldest_changed_documents(
    spark: SparkSession,
    landing_dir: str,
    as_of: datetime = AS_OF,
    batch_size: int = 10_000,
) -> DataFrame:
    """Return each collection's next batch: the least recently changed documents within the lookback window."""
    landing = Landing(spark, landing_dir)
    return union_all(
        staging.get_oldest_changed_documents(
            landing.read(source), as_of, batch_size
        ).selectExpr(f"'{name}' AS collection", "*")
        for name, source in payloads.COLLECTIONS.items()
    )


def assign_order_ids(
    spark: SparkSession, landing_dir: str, second_batch_from: datetime = CUTOFF
) -> DataFrame:
    """Assign sequential order IDs from 1 in arrival order, in two batches; the second preserves existing IDs."""
    records = Landing(spark, landing_dir).read(ORDER_DOCS)
    warehouse = create_empty_warehouse(spark)
    is_first_batch = f"read_ts < {times.timestamp_literal(second_batch_from)}"
    registers.assign_order_numbers(warehouse, records.filter(is_first_batch), batch=1)
    registers.assign_order_numbers(
        warehouse, records.filter(f"NOT {is_first_batch}"), batch=2
    )
    return warehouse.read(registers.ORDER_NUMBERS)


def sales_merge_changes(
    spark: SparkSession, landing_dir: str, batch_from: datetime = CUTOFF
) -> DataFrame:
    """Load the payment lines before `batch_from`, upsert the rest, and return each row's merge outcome."""
    payments = current.payments(Landing(spark, landing_dir))
    warehouse = create_empty_warehouse(spark)
    is_first_batch = f"event_ts < {times.timestamp_literal(batch_from)}"
    registers.merge_sales_lines(warehouse, payments.filter(is_first_batch))
    return registers.merge_sales_lines(
        warehouse, payments.filter(f"NOT {is_first_batch}")
    )


def all_or_nothing_order_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load orders in strict mode, rejecting any poll that contains an invalid record, and report on each poll."""
    return registers.load_orders_strictly(
        create_empty_warehouse(spark), Landing(spark, landing_dir).read(ORDER_DOCS)
    )
