"""Match the payment stream with the delivery stream to find paid orders that were not delivered on time.

Either side may arrive weeks late, so a stream-stream join could never evict state, and it would pair
every payment of an order with every one of its delivery records. Instead, both sides are persisted in
tables, and each micro-batch recomputes the affected orders with a sweep-line pass over event time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import DataStreamWriter

from dishledger.files import materialize
from dishledger.functions import times
from dishledger.operators.lookups import build_key_set
from dishledger.operators.ordering import (
    latest,
    add_running_aggregates,
    sort_into_range_partitions,
    total,
)
from dishledger.sources import payloads
from dishledger.sources.decoding import decode, valid
from dishledger.streaming.sink import merge_batches
from dishledger.warehouse.store import Transaction, Warehouse
from dishledger.warehouse.table import (
    BIGINT,
    TEXT,
    TIME,
    MergeMode,
    Partitioning,
    Table,
)

DEADLINE_HOURS = 2

_PAYMENT_SCHEMA = {"event_id": BIGINT, "order_id": TEXT, "event_ts": TIME}
PAYMENT_MATCHES = Table(
    "payment_matches",
    {**_PAYMENT_SCHEMA, "deliveries": BIGINT, "first_delivery_ts": TIME},
    key=("event_id",),
    merge=MergeMode.UPSERT,
    nullable=("first_delivery_ts",),
    partitioning=Partitioning("event_ts"),
)
DELIVERY_TIMES = Table(
    "delivery_times",
    {"order_id": TEXT, "delivery_id": TEXT, "delivery_ts": TIME},
    key=("order_id", "delivery_id", "delivery_ts"),
    merge=MergeMode.INSERT_MISSING,
)


def matches_writer(
    outbox: DataFrame, delivery_feed: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that matches each valid payment to its order's deliveries within the deadline.

    A delivery matches if any of its versions falls within the deadline.
    """
    payments = valid(payloads.decode_events(outbox, payloads.PAYMENT_EVENT)).select(
        "order_key", "event_id", "event_ts"
    )
    deliveries = valid(decode(delivery_feed, payloads.DELIVERY)).select(
        "order_key", "delivery_id", "delivery_ts"
    )
    combined = payments.unionByName(
        deliveries, allowMissingColumns=True
    ).withColumnRenamed("order_key", "order_id")
    return merge_batches(combined, warehouse, PAYMENT_MATCHES.name, _update_matches)


def match(payments: DataFrame, delivery_times: DataFrame) -> DataFrame:
    """Return each payment with the count and earliest timestamp of the distinct deliveries within the deadline.

    The sweep runs in descending time order: a delivery becomes active at its timestamp and expires two hours earlier.
    """
    deadline = f"INTERVAL {DEADLINE_HOURS} HOURS"
    # For equal timestamps, `tie` sorts deliveries first, then payments, then expirations, so both bounds are inclusive.
    count_deltas = _merge_delivery_intervals(delivery_times, deadline).selectExpr(
        "order_id",
        f"stack(2, last_ts, 0, 1, first_ts - {deadline}, 2, -1) AS (instant, tie, step)",
    )
    delivery_events = delivery_times.selectExpr(
        "order_id", "delivery_ts AS instant", "0 AS tie", "delivery_ts"
    )
    payment_events = payments.selectExpr(
        "order_id", "event_ts AS instant", "1 AS tie", "event_id"
    )
    timeline = count_deltas.unionByName(
        delivery_events, allowMissingColumns=True
    ).unionByName(payment_events, allowMissingColumns=True)
    aggregated = timeline.groupBy("order_id", "instant", "tie", "event_id").agg(
        F.sum("step").alias("step"), F.max("delivery_ts").alias("delivery_ts")
    )
    sorted_desc = sort_into_range_partitions(
        aggregated, ["order_id"], [desc("instant"), "tie", "event_id"]
    )
    running_totals = add_running_aggregates(
        sorted_desc,
        ["order_id"],
        deliveries=total("step"),
        next_delivery=latest("delivery_ts"),
    )
    return running_totals.filter("event_id IS NOT NULL").selectExpr(
        "event_id",
        "order_id",
        "instant AS event_ts",
        "deliveries",
        "IF(deliveries > 0, next_delivery, NULL) AS first_delivery_ts",
    )


def _merge_delivery_intervals(delivery_times: DataFrame, deadline: str) -> DataFrame:
    """Merge a delivery's timestamps into intervals with no gap longer than `deadline`, so that it is counted once.

    Timestamps are pre-aggregated into two-hour buckets, so each window partition has at most twelve rows per day.
    """
    delivery_key = ["order_id", "delivery_id"]
    time_bucket = expr(
        f"floor({times.to_seconds('delivery_ts')} / {DEADLINE_HOURS * 3600}) AS block"
    )
    interval_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
        "last_ts"
    )
    point_intervals = delivery_times.selectExpr(
        "*", "delivery_ts AS first_ts", "delivery_ts AS last_ts"
    )
    bucketed = point_intervals.groupBy(*delivery_key, time_bucket).agg(*interval_bounds)
    over_clause = "OVER (PARTITION BY order_id, delivery_id ORDER BY block)"
    with_gap_flags = bucketed.selectExpr(
        "*", f"first_ts - lag(last_ts) {over_clause} > {deadline} AS after_gap"
    )
    with_interval_ids = with_gap_flags.selectExpr(
        "*", f"count_if(after_gap) {over_clause} AS reach"
    )
    return with_interval_ids.groupBy(*delivery_key, "reach").agg(*interval_bounds)


def _update_matches(tx: Transaction, batch: DataFrame) -> None:
    batch = materialize(batch.distinct())
    new_payments = batch.filter("event_id IS NOT NULL").select(*_PAYMENT_SCHEMA)
    new_delivery_times = tx.merge(
        DELIVERY_TIMES, batch.filter("delivery_id IS NOT NULL")
    )
    affected_keys = build_key_set(
        new_payments.select("order_id").union(new_delivery_times.select("order_id")),
        ["order_id"],
    )
    payments = (
        tx.lookup(PAYMENT_MATCHES, affected_keys)
        .select(*_PAYMENT_SCHEMA)
        .union(new_payments)
    )
    tx.merge(PAYMENT_MATCHES, match(payments, tx.lookup(DELIVERY_TIMES, affected_keys)))
