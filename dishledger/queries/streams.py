"""Queries that run the streaming jobs over the landing tables' history.

Each query replays its input in batches, stops the stream after each one, resumes it from its
checkpoint, and returns the stream's output table.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.queries.defaults import (
    PAYMENT_POLLS,
    create_empty_warehouse,
    warehouse_with,
)
from dishledger.session import run_concurrently
from dishledger.sources.landing import LOYALTY_OUTBOX, Landing
from dishledger.streaming import marts, matching, orders, outbox
from dishledger.streaming.follow import STREAMS
from dishledger.streaming.replay import Replay, run_replays
from dishledger.streaming.sink import run_streams
from dishledger.warehouse import trail, views
from dishledger.warehouse.load import resolve_job_dependencies, run_jobs
from dishledger.warehouse.store import Warehouse


def stream_product_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the sales fact by merging each micro-batch from the outbox."""
    warehouse = _replay_stream(
        spark, landing_dir, "product_sales", after=("dim_orders", "dim_products")
    )
    return views.sales(warehouse.snapshot())


def stream_payment_retries(
    spark: SparkSession,
    landing_dir: str,
    polls: Sequence[tuple[datetime | None, datetime | None]] = PAYMENT_POLLS,
) -> DataFrame:
    """Return the outcome of each payment streamed into a warehouse whose orders and menus are still loading.

    Each poll loads the documents read before its first cutoff, then streams the events before its second cutoff.
    """
    landing = Landing(spark, landing_dir)
    warehouse = create_empty_warehouse(spark)
    replay = Replay(
        landing,
        LOYALTY_OUTBOX,
        [landing.as_seen_at(event_cutoff) for _, event_cutoff in polls],
    )
    for poll_index, (document_cutoff, _) in enumerate(polls):
        run_jobs(
            warehouse,
            resolve_job_dependencies("dim_orders", "dim_products"),
            landing.as_seen_at(document_cutoff),
        )
        replay.release(poll_index)
        run_streams([marts.sales_writer(replay.stream, warehouse)])
    return trail.build_payment_outcomes(warehouse.snapshot())


def stream_restaurant_settlement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Update the daily settlement incrementally as payments and their corrections arrive."""
    warehouse = _replay_stream(
        spark,
        landing_dir,
        "restaurant_settlement",
        after=("dim_orders", "dim_products"),
    )
    return views.settlement(warehouse.snapshot())


def stream_courier_ledger(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Update the monthly courier ledger incrementally as delivery polls revise ratings, tips and couriers."""
    warehouse = _replay_stream(
        spark,
        landing_dir,
        "courier_ledger",
        after=("fact_product_sales", "dim_couriers"),
    )
    return views.ledger(warehouse.snapshot())


def stream_shared_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Update restaurant and courier payouts in one shared warehouse from the payment and delivery streams."""
    warehouse = _replay_stream(
        spark,
        landing_dir,
        "payouts",
        after=("dim_orders", "dim_products", "dim_couriers"),
    )
    return views.payees(warehouse.snapshot())


def stream_outbox_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write outbox events to daily partitions exactly once, and summarize the written files."""
    warehouse = _replay_stream(spark, landing_dir, "outbox_landing")
    return outbox.summarize_landed_events(warehouse)


def stream_loyalty_balances(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Track each account's latest balance and rank, handling arbitrarily late events."""
    warehouse = _replay_stream(spark, landing_dir, "loyalty_balances")
    return warehouse.read(outbox.LOYALTY_BALANCES)


def stream_payment_windows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute payment volume in one-hour windows sliding every 15 minutes, deduplicating resent payments."""
    warehouse = _replay_stream(spark, landing_dir, "payment_windows")
    return warehouse.read(outbox.PAYMENT_WINDOWS)


def stream_current_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Maintain each order's current version from a stream of document versions."""
    warehouse = _replay_stream(spark, landing_dir, "current_orders")
    return orders.read_current_orders(warehouse.snapshot())


def stream_waiting_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return when each order is unblocked if it waits only for its own user and restaurant."""
    warehouse = _replay_stream(spark, landing_dir, "waiting_orders")
    return orders.read_order_outcomes(warehouse.snapshot())


def stream_payment_delivery_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Join each payment to its order's deliveries within the following two hours."""
    warehouse = _replay_stream(spark, landing_dir, "payment_delivery_match")
    return warehouse.read(matching.PAYMENT_MATCHES)


def _replay_stream(
    spark: SparkSession, landing_dir: str, name: str, after: tuple[str, ...] = ()
) -> Warehouse:
    """Create a warehouse, run the batch jobs in `after`, then run the named stream over the full history."""
    landing = Landing(spark, landing_dir)
    stream = STREAMS[name]
    warehouse, *replays = run_concurrently(
        spark,
        partial(warehouse_with, landing, *after),
        *(partial(Replay, landing, source) for source in stream.reads)
    )
    input_streams = [replay.stream for replay in replays]
    run_replays(
        replays, [writer(*input_streams, warehouse) for writer in stream.writers]
    )
    return warehouse
