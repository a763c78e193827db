"""Jobs that incrementally load the landing tables into staging."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dishledger.files import cached
from dishledger.functions import times
from dishledger.operators.verdicts import collapse_repeated
from dishledger.plans import staging
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload
from dishledger.warehouse import tables
from dishledger.warehouse.cursors import (
    time_cursor_sql,
    filter_after_position,
    filter_after_time,
)
from dishledger.warehouse.store import Transaction
from dishledger.warehouse.table import Table


def stage_ranks(tx: Transaction, snapshots: DataFrame) -> None:
    """Upsert ranks by id. Deletes in the source are not propagated."""
    _stage_snapshots(tx, snapshots, staging.ranks, tables.STG_RANKS)


def stage_accounts(tx: Transaction, snapshots: DataFrame) -> None:
    """Insert new loyalty accounts. The user of an existing account is never updated."""
    _stage_snapshots(tx, snapshots, staging.accounts, tables.STG_LOYALTY_USERS)


def stage_events(tx: Transaction, outbox: DataFrame) -> None:
    """Append the events after the cursor. Events and cursor are committed atomically, so retries are idempotent."""
    new_events = filter_after_position(outbox, "id", tx.cursor(tables.STG_EVENTS.name))
    tx.load(tables.STG_EVENTS, staging.events(new_events))


def stage_couriers(tx: Transaction, records: DataFrame) -> None:
    _stage_polls(
        tx, records, payloads.COURIER, tables.STG_COURIER_POLLS, tables.STG_COURIERS
    )


def stage_deliveries(tx: Transaction, records: DataFrame) -> None:
    _stage_polls(
        tx, records, payloads.DELIVERY, tables.STG_DELIVERY_POLLS, tables.STG_DELIVERIES
    )


def _stage_snapshots(
    tx: Transaction, snapshots: DataFrame, validate: Callable, table: Table
) -> None:
    new_snapshots = filter_after_time(snapshots, "read_ts", tx.cursor(table.name))
    tx.load(table, validate(new_snapshots), cursor=None)
    tx.advance_cursor(
        table.name, new_snapshots.selectExpr(time_cursor_sql("read_ts")).first()[0]
    )


def _stage_polls(
    tx: Transaction,
    records: DataFrame,
    payload: Payload,
    log_table: Table,
    latest_table: Table,
) -> None:
    """Append new polls to `log_table` and overwrite `latest_table` with the most recent one, even if it is empty."""
    previous_cursor = tx.cursor(log_table.name)
    new_records = filter_after_time(records, "read_ts", previous_cursor)
    with cached(staging.build_record_envelopes(new_records, payload)) as raw_envelopes:
        envelopes = tx.load(
            log_table,
            staging.deduplicate_within_poll(raw_envelopes, collapse_repeated),
            cursor=time_cursor_sql("load_ts"),
        )
    new_cursor = tx.cursor(log_table.name)
    if new_cursor != previous_cursor:
        tx.merge(
            latest_table, envelopes.filter(f"load_ts = {times.from_micros(new_cursor)}")
        )
