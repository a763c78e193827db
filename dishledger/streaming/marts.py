"""Incrementally update the fact tables and marts from the outbox and the delivery polls.

Polls must arrive in order, and each micro-batch is resolved against the current state of the dimension
tables. There is no watermark, because a payment may be corrected months later.

Each fact table has its own cursor, so batch loads and streams can write to the same warehouse in any order without
double counting. A mart is refreshed for every order referenced in a micro-batch, whichever job loaded its facts.

A payment can arrive before its order or menu is loaded. Like a batch load, a stream retries rejected payments that
the fact's cursor has not passed: it saves them to a retry table and processes them ahead of the next trigger's events.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dishledger.files import materialize
from dishledger.operators.lookups import build_key_set
from dishledger.operators.verdicts import filter_accepted
from dishledger.plans import staging
from dishledger.session import run_concurrently
from dishledger.sources.landing import DELIVERY_FEED, LOYALTY_OUTBOX
from dishledger.sources.payloads import DELIVERY, PAYMENT_EVENT
from dishledger.streaming.sink import merge_polls
from dishledger.warehouse import core_jobs, tables
from dishledger.warehouse.mart_jobs import refresh_ledger, refresh_settlement
from dishledger.warehouse.store import Transaction, Warehouse
from dishledger.warehouse.table import MergeMode, Table


def payment_retry_table(stream_name: str) -> Table:
    """Return the table of payments that a stream will retry.

    Each stream has its own table, so that it refreshes its mart even if another job accepts the payments first.
    """
    return replace(
        tables.STG_EVENTS,
        name=f"{stream_name}_waiting_payments",
        merge=MergeMode.REPLACE,
    )


def sales_writer(outbox: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts payments into the sales fact table and quarantines rejected ones."""
    return _payments_writer(outbox, warehouse, "product_sales", lambda tx, orders: None)


def settlement_writer(outbox: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer like `sales_writer` that also recomputes the settlement for each affected restaurant and day."""
    return _payments_writer(
        outbox, warehouse, "restaurant_settlement", refresh_settlement
    )


def ledger_writer(delivery_feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that merges deliveries and courier assignments, and recomputes the ledger for affected months."""

    def process_batch(tx: Transaction, delivery_polls: DataFrame) -> None:
        refresh_ledger(tx, _merge_deliveries(tx, delivery_polls))

    return merge_polls(
        {DELIVERY_FEED: delivery_feed}, warehouse, "courier_ledger", process_batch
    )


def payouts_writer(
    outbox: DataFrame, delivery_feed: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that updates both fact tables and both marts.

    A payment affects both the restaurant's daily settlement and the courier's monthly ledger.
    """
    retry_table = payment_retry_table("payouts")

    def process_batch(
        tx: Transaction, events: DataFrame, delivery_polls: DataFrame
    ) -> None:
        paid_orders, delivered_orders = run_concurrently(
            tx.spark,
            lambda: materialize(_merge_payments(tx, events, retry_table)),
            lambda: _merge_deliveries(tx, delivery_polls),
        )
        affected_orders = paid_orders.unionByName(delivered_orders)
        run_concurrently(
            tx.spark,
            lambda: refresh_settlement(tx, paid_orders),
            lambda: refresh_ledger(tx, affected_orders),
        )

    return merge_polls(
        {LOYALTY_OUTBOX: outbox, DELIVERY_FEED: delivery_feed},
        warehouse,
        "payouts",
        process_batch,
        retry_table,
    )


def _payments_writer(
    outbox: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    refresh_mart: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    retry_table = payment_retry_table(stream_name)

    def process_batch(tx: Transaction, events: DataFrame) -> None:
        refresh_mart(tx, _merge_payments(tx, events, retry_table))

    return merge_polls(
        {LOYALTY_OUTBOX: outbox}, warehouse, stream_name, process_batch, retry_table
    )


def _merge_payments(
    tx: Transaction, events: DataFrame, retry_table: Table
) -> DataFrame:
    """Validate and merge new payments along with those pending retry, and return the affected stored orders."""
    new_payments = filter_accepted(staging.events(events)).filter(
        f"event_type = '{PAYMENT_EVENT}'"
    )
    return core_jobs.merge_payments(
        tx, tx.read(retry_table).unionByName(new_payments), retry_table
    )


def _merge_deliveries(tx: Transaction, delivery_polls: DataFrame) -> DataFrame:
    """Merge polled deliveries and return the affected orders: those they reference now and those they are stored under."""
    resolved = filter_accepted(
        core_jobs.merge_deliveries(
            tx, staging.decode_polled_objects(delivery_polls, DELIVERY)
        )
    )
    affected_keys = resolved.select("order_sk", "filed_on")
    # Only pre-existing deliveries need a lookup: newly inserted ones are stored under an order these polls reference.
    if tx.start.has(tables.DELIVERY_DAYS):
        existing_deliveries = tx.start.lookup(
            tables.DELIVERY_DAYS, build_key_set(resolved, ["delivery_id"])
        )
        affected_keys = affected_keys.union(
            existing_deliveries.select(affected_keys.columns)
        )
    return tx.lookup(
        tables.DIM_ORDERS,
        build_key_set(affected_keys, affected_keys.columns, day="filed_on"),
    )
