"""Incremental jobs that load dimension and fact tables from their upstream tables.

Each job reads only the staged rows after its cursor, then advances the cursor to the last accepted row.
Trailing rejected rows are therefore retried on the next run, while those behind the cursor are retried only
by a replay. The delivery job processes complete polls and always reprocesses the latest poll it has seen.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.files import cached, materialize, materialize_with_aggregate
from dishledger.operators import merge
from dishledger.operators.lookups import Probe, build_key_set, lookup_table
from dishledger.operators.ordering import add_row_numbers
from dishledger.operators.sizes import get_input_bytes, fits_broadcast
from dishledger.operators.verdicts import filter_accepted
from dishledger.plans import dimensions, facts
from dishledger.session import run_concurrently
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload, decode
from dishledger.warehouse import documents, tables
from dishledger.warehouse.cursors import (
    filter_from_time,
    time_cursor_sql,
    filter_after_position,
    filter_after_time,
)
from dishledger.warehouse.store import Snapshot, Transaction
from dishledger.warehouse.table import Table


def load_users(tx: Transaction) -> None:
    """Insert new valid users. Existing users are never updated."""
    staged_df = read_new_documents(
        tx, tables.STG_USERS, payloads.USER, tables.DIM_USERS
    )
    tx.load(tables.DIM_USERS, dimensions.users(staged_df))


def load_restaurants(tx: Transaction) -> None:
    """Insert new valid restaurants. Existing restaurants are never renamed or closed."""
    staged_df = read_new_documents(
        tx,
        tables.STG_RESTAURANTS,
        payloads.RESTAURANT_WITHOUT_MENU,
        tables.DIM_RESTAURANTS,
    )
    tx.load(tables.DIM_RESTAURANTS, dimensions.restaurants(staged_df))


def load_timestamps(tx: Transaction) -> None:
    """Insert missing timestamps for all orders with a valid date, even orders that cannot be loaded."""
    staged_df = read_new_documents(
        tx, tables.STG_ORDERS, payloads.ORDER_DATE, tables.DIM_TIMESTAMPS
    )
    tx.load(tables.DIM_TIMESTAMPS, dimensions.build_timestamp_dimension(staged_df))


def load_products(tx: Transaction) -> None:
    """Insert new menu items, stopping at the first restaurant that is not yet in the restaurant dimension."""
    table = tables.DIM_PRODUCTS
    staged_df = read_new_documents(
        tx, tables.STG_RESTAURANTS, payloads.RESTAURANT, table
    )
    restaurants_df = dimensions.resolve_restaurants(
        staged_df, tx.read(tables.DIM_RESTAURANTS)
    )
    last_restaurant_seq = restaurants_df.agg(F.max("first_seq")).first()[0]
    if last_restaurant_seq is None:
        return
    accepted_first_order = ["reason", "record_id", "item_no"]
    products_df = add_row_numbers(
        dimensions.products(restaurants_df),
        accepted_first_order,
        table.surrogate,
        next_surrogate_key(tx, table),
    )
    tx.load(table, products_df, cursor=None)
    tx.set_cursor(table.name, last_restaurant_seq)


def next_surrogate_key(snapshot: Snapshot, table: Table) -> int:
    """Return the table's highest surrogate key plus one, or 1 if the table is empty."""
    return (
        snapshot.read(table).agg(F.max(table.surrogate)).first()[0] + 1
        if snapshot.has(table)
        else 1
    )


def load_orders(tx: Transaction) -> None:
    """Upsert orders, stopping at the first with an unknown restaurant or user. Existing keys and couriers are preserved.

    A missing timestamp is inserted into its dimension instead of blocking the load, since a pending order's
    date can change.
    """
    staged_df = read_new_documents(
        tx, tables.STG_ORDERS, payloads.ORDER, tables.DIM_ORDERS
    )
    join_key_exprs = {
        tables.DIM_RESTAURANTS: "restaurant_id",
        tables.DIM_USERS: "user_id",
    }
    staged_df, restaurants_df, users_df = _prune_dimensions_for_batch(
        tx, tables.DIM_ORDERS, staged_df, join_key_exprs
    )
    orders_df = dimensions.orders(
        dimensions.order_queue(staged_df, restaurants_df, users_df)
    )
    timestamps_df = dimensions.add_calendar_columns(
        filter_accepted(orders_df).select("timestamp_sk").distinct()
    )
    run_concurrently(
        tx.spark,
        lambda: tx.load(tables.DIM_ORDERS, orders_df),
        lambda: tx.merge(tables.DIM_TIMESTAMPS, timestamps_df),
    )


def load_couriers(tx: Transaction) -> None:
    """Upsert each courier's latest name. Couriers no longer in the source are retained."""
    table = tables.DIM_COURIERS
    staged_df = filter_after_time(
        tx.read(tables.STG_COURIER_POLLS), "load_ts", tx.cursor(table.name)
    )
    tx.load(
        table,
        dimensions.couriers(decode(staged_df, payloads.COURIER, "object_value")),
        cursor=None,
    )
    tx.advance_cursor(table.name, tx.cursor(tables.STG_COURIER_POLLS.name))


def load_sales(tx: Transaction) -> None:
    """Merge staged payments into the sales fact. A payment that cannot be resolved is rejected with all its lines."""
    merge_payments(
        tx,
        filter_after_position(
            tx.read(tables.STG_EVENTS), "id", tx.cursor(tables.FACT_PRODUCT_SALES.name)
        ),
    )


def merge_payments(
    tx: Transaction, staged_events_df: DataFrame, waiting: Table | None = None
) -> DataFrame:
    """Upsert the payments after the cursor into the sales fact.

    Events that remain after the updated cursor are saved to the `waiting` retry table, if one is given.
    Returns the existing orders referenced by any of the events, including events already loaded by another job.
    """
    table = tables.FACT_PRODUCT_SALES
    join_key_exprs = {
        tables.DIM_ORDERS: "order_key",
        tables.DIM_PRODUCTS: "explode(lines.product_id)",
    }
    payments_df, orders_df, products_df = _prune_dimensions_for_batch(
        tx, table, facts.decode_payments(staged_events_df), join_key_exprs
    )
    resolved_df = facts.resolve_payments(payments_df, orders_df, products_df)
    new_payments_df = filter_after_position(
        resolved_df, "event_id", tx.cursor(table.name)
    )
    validation_df = facts.payment_verdicts(new_payments_df).selectExpr(
        "*", f"{tx.load_no} AS load_no"
    )
    # A payment with no lines is accepted but produces no sales rows, so the validation results drive the cursor.
    cursor_exprs = {table.name: "max(IF(rejection IS NULL, event_id, NULL))"}

    def save_validation_results() -> None:
        tx.merge(tables.PAYMENT_VERDICTS, validation_df, cursors=cursor_exprs)
        if waiting:
            tx.merge(
                waiting,
                filter_after_position(staged_events_df, "id", tx.cursor(table.name)),
            )

    run_concurrently(
        tx.spark,
        lambda: tx.load(table, facts.sales(new_payments_df, by_day=True), cursor=None),
        save_validation_results,
    )
    return merge.with_keys(
        orders_df, facts.first_line_per_payment(resolved_df), ["order_sk"]
    )


def load_deliveries(tx: Transaction) -> None:
    """Load the previous run's last poll and all newer polls, so deliveries with late-arriving orders are still paid."""
    table = tables.FACT_DELIVERIES
    last_poll_ts = tx.cursor(tables.STG_DELIVERY_POLLS.name)
    if last_poll_ts is not None:
        staged_df = filter_from_time(
            tx.read(tables.STG_DELIVERY_POLLS), "load_ts", tx.cursor(table.name)
        )
        merge_deliveries(tx, decode(staged_df, payloads.DELIVERY, "object_value"))
        tx.advance_cursor(table.name, last_poll_ts)


def merge_deliveries(tx: Transaction, staged_polls_df: DataFrame) -> DataFrame:
    """Merge the decoded polls at or after the cursor into the delivery fact and update each order's courier.

    Returns all input polls with their dimension keys resolved, including polls already loaded by another job.
    """
    table = tables.FACT_DELIVERIES
    join_key_exprs = {tables.DIM_ORDERS: "order_key", tables.DIM_COURIERS: "courier_id"}
    polls_df, orders_df, couriers_df = _prune_dimensions_for_batch(
        tx, table, staged_polls_df.drop("object_value"), join_key_exprs
    )
    resolved_df = facts.resolve_deliveries(polls_df, orders_df, couriers_df)
    resolved_df, last_poll_ts = materialize_with_aggregate(
        resolved_df, time_cursor_sql("load_ts")
    )
    if last_poll_ts is None:
        return resolved_df
    pending_df = filter_from_time(resolved_df, "load_ts", tx.cursor(table.name))
    deliveries_df = facts.deliveries(pending_df)
    if tx.has(tables.DELIVERY_DAYS):
        # Look up each delivery's existing partition day so the merge can prune the fact's other partitions.
        existing_days_df = tx.lookup(
            tables.DELIVERY_DAYS, build_key_set(pending_df, table.key)
        )
        deliveries_df = merge.update(
            deliveries_df, lookup_table(existing_days_df), table.key
        )
    with cached(deliveries_df):
        run_concurrently(
            tx.spark,
            lambda: tx.load(table, deliveries_df, cursor=None),
            lambda: tx.merge(tables.DELIVERY_DAYS, filter_accepted(deliveries_df)),
            lambda: tx.update(
                tables.ORDER_COURIERS, facts.order_couriers(pending_df), orders_df
            ),
        )
    tx.advance_cursor(table.name, last_poll_ts)
    return resolved_df


def read_new_documents(
    snapshot: Snapshot,
    collection: tables.StagedCollection,
    payload: Payload,
    target: Table,
) -> DataFrame:
    """Read and decode the staged documents after the cursor of `target`."""
    return documents.decoded(
        snapshot, collection, payload, after=snapshot.cursor(target.name)
    )


def _prune_dimensions_for_batch(
    snapshot: Snapshot,
    target: Table,
    batch: DataFrame,
    join_key_exprs: Mapping[Table, str],
) -> list[DataFrame]:
    """Return the batch for `target`, followed by each dimension pruned using the batch's join keys.

    `join_key_exprs` maps each dimension to the SQL expression for its join key in the batch.

    Dimensions keep growing, while an incremental batch references only a small fraction of their rows. Filtering
    by its keys skips files in an indexed dimension and avoids shuffling one that is too large to broadcast on every
    run. Key sets too large to broadcast only narrow the scan, since a semi join would shuffle the dimension twice.
    """
    if not snapshot.has(target):
        return [
            batch,
            *(_select_lookup_columns(snapshot, table) for table in join_key_exprs),
        ]
    batch = materialize(batch)

    def prune_dimension(table: Table) -> DataFrame:
        dim_df = _select_lookup_columns(snapshot, table)
        keys_df = batch.selectExpr(join_key_exprs[table]).toDF(*table.key)
        if not fits_broadcast(snapshot.spark, get_input_bytes(dim_df)):
            key_set = build_key_set(keys_df, table.key)
            return lookup_table(
                key_set.pick(dim_df) if key_set.is_small else key_set.narrow(dim_df)
            )
        return Probe.of(keys_df, *table.key).narrow(dim_df) if table.indexed else dim_df

    return [
        batch,
        *run_concurrently(
            snapshot.spark,
            *(partial(prune_dimension, table) for table in join_key_exprs),
        ),
    ]


def _select_lookup_columns(snapshot: Snapshot, dimension: Table) -> DataFrame:
    """Select a dimension's natural and surrogate keys.

    Orders keep all their columns, because these also determine how facts are partitioned and settled.
    """
    dim_df = snapshot.read(dimension)
    return (
        dim_df
        if dimension is tables.DIM_ORDERS
        else dim_df.select(*dimension.key, dimension.surrogate)
    )
