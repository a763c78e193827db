"""Run a streaming job on the landing directory, processing each poll as it arrives."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from dishledger.sources.landing import (
    DELIVERY_FEED,
    FILES_PER_BATCH,
    LOYALTY_OUTBOX,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Source,
)
from dishledger.streaming import marts, matching, orders, outbox
from dishledger.streaming.sink import run_streams
from dishledger.warehouse.store import Warehouse


class StreamingJob(NamedTuple):
    """A job's input landing tables, and the factories that build its writers from the input streams and a warehouse."""

    reads: list[Source]
    writers: list[Callable[..., DataStreamWriter]]


STREAMS = {
    "product_sales": StreamingJob([LOYALTY_OUTBOX], [marts.sales_writer]),
    "restaurant_settlement": StreamingJob([LOYALTY_OUTBOX], [marts.settlement_writer]),
    "courier_ledger": StreamingJob([DELIVERY_FEED], [marts.ledger_writer]),
    "payouts": StreamingJob([LOYALTY_OUTBOX, DELIVERY_FEED], [marts.payouts_writer]),
    "outbox_landing": StreamingJob(
        [LOYALTY_OUTBOX], [outbox.landing_writer, outbox.quarantine_writer]
    ),
    "loyalty_balances": StreamingJob([LOYALTY_OUTBOX], [outbox.balances_writer]),
    "payment_windows": StreamingJob([LOYALTY_OUTBOX], [outbox.payment_windows_writer]),
    "current_orders": StreamingJob([ORDER_DOCS], [orders.current_orders_writer]),
    "waiting_orders": StreamingJob(
        [USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS], [orders.waiting_orders_writer]
    ),
    "payment_delivery_match": StreamingJob(
        [LOYALTY_OUTBOX, DELIVERY_FEED], [matching.matches_writer]
    ),
}


def run_streaming_job(
    name: str,
    landing_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Resume a streaming job from its checkpoint. It stops once caught up, unless `trigger_interval` is set.

    The landing tables must be directories, as written by `sources.extract`. A backlog is processed in
    micro-batches of `max_files` files, rounded up to complete polls for the jobs that require them.
    """
    job = STREAMS[name]
    input_streams = [
        source.stream(warehouse.spark, f"{landing_dir}/{source.file_name}", max_files)
        for source in job.reads
    ]
    run_streams(
        [create_writer(*input_streams, warehouse) for create_writer in job.writers],
        trigger_interval,
    )
