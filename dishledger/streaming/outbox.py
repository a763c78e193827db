"""Loyalty outbox streams that need no dimension lookups: raw event files, balances and payment volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, window
from pyspark.sql.streaming import DataStreamWriter

from dishledger.functions import times
from dishledger.operators.lookups import build_key_set
from dishledger.operators.merge import first_per_key
from dishledger.operators.verdicts import filter_accepted
from dishledger.plans import staging
from dishledger.reports.loyalty import aggregate_account_status
from dishledger.sources import payloads
from dishledger.sources.decoding import valid
from dishledger.sources.landing import LOYALTY_OUTBOX
from dishledger.streaming.sink import checkpoint_location, merge_batches, merge_polls
from dishledger.warehouse.store import Transaction, Warehouse
from dishledger.warehouse.table import (
    BIGINT,
    MONEY,
    TIME,
    MergeMode,
    Partitioning,
    Table,
)

EVENTS_BY_DAY = "events_by_day"
EVENTS_BY_DAY_QUARANTINE = "events_by_day_quarantine"

LOYALTY_BALANCES = Table(
    "loyalty_balances",
    {
        "user_id": BIGINT,
        "balance": MONEY,
        "balance_ts": TIME,
        "peak_balance": MONEY,
        "rank_id": BIGINT,
        "events": BIGINT,
    },
    key=("user_id",),
    merge=MergeMode.UPSERT,
    nullable=("balance", "balance_ts", "peak_balance", "rank_id"),
)
_SUM_COLUMN_TYPES = {"amount": "decimal(29,5)", "bonus_paid": "decimal(29,5)"}
# Duplicates share an order date, so putting it first in the key lets a batch skip older files.
COUNTED_PAYMENTS = Table(
    "counted_payments",
    {"order_date": TIME, "digest": "binary", "event_ts": TIME, **_SUM_COLUMN_TYPES},
    key=("order_date", "digest"),
    merge=MergeMode.INSERT_MISSING,
)
PAYMENT_WINDOWS = Table(
    "payment_windows",
    {"window_start": TIME, "window_end": TIME, "payments": BIGINT, **_SUM_COLUMN_TYPES},
    key=("window_start",),
    merge=MergeMode.UPSERT,
    partitioning=Partitioning("window_start"),
)


def landing_writer(outbox: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that appends events with no null columns to Parquet, partitioned by event day."""
    valid_df = filter_accepted(staging.validate_events(outbox)).selectExpr(
        "*", f"{times.day_of('event_ts')} AS event_day"
    )
    return _build_file_sink_writer(
        valid_df.hint("rebalance", "event_day"), warehouse, EVENTS_BY_DAY
    ).partitionBy("event_day")


def quarantine_writer(outbox: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that appends the events rejected by `landing_writer` to a quarantine directory."""
    rejected_df = (
        staging.validate_events(outbox)
        .filter("reason IS NOT NULL")
        .select(*outbox.columns, "reason")
    )
    return _build_file_sink_writer(rejected_df, warehouse, EVENTS_BY_DAY_QUARANTINE)


def _build_file_sink_writer(
    df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Build a Parquet file sink writer. Spark logs each batch's files, so readers see every row exactly once."""
    options = {
        "path": warehouse.folder.path(name),
        "checkpointLocation": checkpoint_location(warehouse, name),
    }
    return df.writeStream.format("parquet").options(**options)


def summarize_landed_events(warehouse: Warehouse) -> DataFrame:
    """Return the count, id range and payload size of landed events per day and event type."""
    reader = warehouse.spark.read.schema(f"{LOYALTY_OUTBOX.schema}, event_day date")
    events_df = reader.parquet(warehouse.folder.path(EVENTS_BY_DAY))
    return events_df.groupBy("event_day", "event_type").agg(
        count("*").alias("events"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(octet_length("event_value")).alias("payload_bytes"),
    )


def balances_writer(outbox: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts each account's balance and rank.

    Spark's state store tracks the latest events, so late data cannot overwrite newer values.
    """
    events = valid(
        payloads.decode_events(outbox, payloads.BALANCE_EVENT, payloads.RANK_EVENT)
    )
    updates_df = aggregate_account_status(events).withColumnRenamed(
        "account_id", "user_id"
    )
    return merge_batches(
        updates_df,
        warehouse,
        LOYALTY_BALANCES.name,
        lambda tx, df: tx.merge(LOYALTY_BALANCES, df),
    )


def payment_windows_writer(outbox: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that sums payments over one-hour windows sliding every 15 minutes.

    Events must arrive in id order. Payments are deduplicated by payload hash, with no time limit.
    """
    return merge_polls(
        {LOYALTY_OUTBOX: outbox},
        warehouse,
        PAYMENT_WINDOWS.name,
        _update_payment_windows,
    )


def _update_payment_windows(tx: Transaction, events: DataFrame) -> None:
    payments_df = valid(
        payloads.decode_events(events, payloads.PAYMENT_EVENT)
    ).selectExpr(
        "order_date",
        "unhex(sha2(event_value, 256)) AS digest",
        "event_id",
        "event_ts",
        f"{payloads.sum_over_lines('line.product_cost')} AS amount",
        f"{payloads.sum_over_lines('line.bonus_payment')} AS bonus_paid",
    )
    inserted_df = tx.merge(
        COUNTED_PAYMENTS, first_per_key(payments_df, COUNTED_PAYMENTS.key, ["event_id"])
    )
    increments_df = inserted_df.withColumn(
        "window", window("event_ts", "1 hour", "15 minutes")
    ).selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "1L AS payments",
        "amount",
        "bonus_paid",
    )
    existing_df = tx.lookup(
        PAYMENT_WINDOWS, build_key_set(increments_df, ["window_start"])
    )
    sums = [F.sum(name).alias(name) for name in ("payments", "amount", "bonus_paid")]
    tx.merge(
        PAYMENT_WINDOWS,
        existing_df.unionByName(increments_df)
        .groupBy("window_start", "window_end")
        .agg(*sums),
    )
