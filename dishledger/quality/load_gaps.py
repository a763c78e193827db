"""Report the records that the loads defer or skip, with the reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from dishledger.files import materialize_with_aggregate
from dishledger.operators.lookups import QueueSplit
from dishledger.operators.ordering import add_row_numbers


def find_pending_orders(order_queue: QueueSplit) -> DataFrame:
    """Return the first unresolved order and all valid orders after it, each with its own lookup failure, if any."""
    pending = order_queue.waiting.filter("reason IS NULL").select(
        "order_key", "first_seq", "miss"
    )
    blocking_order_key = (
        pending.filter("miss IS NOT NULL")
        .select(min_by("order_key", "first_seq"))
        .scalar()
    )
    queue = add_row_numbers(pending, ["first_seq"], "queue_position").withColumn(
        "blocked_by", blocking_order_key
    )
    return queue.selectExpr(
        "order_key",
        "first_seq",
        "queue_position",
        "coalesce(miss, 'waiting') AS reason",
        "blocked_by",
    )


def rejected_payments(resolved_payments: DataFrame) -> DataFrame:
    """Return payments rejected in full. Those the cursor has passed are marked `lost`; the rest will be retried."""
    line_costs = resolved_payments.selectExpr(
        "event_id",
        "IF(well_formed, order_key, NULL) AS order_id",
        "rejection AS reason",
        "IF(well_formed, coalesce(product_cost, 0), NULL) AS cost",
    )
    payments = line_costs.groupBy("event_id", "order_id", "reason").agg(
        F.sum("cost").alias("amount")
    )
    payments, cursor = materialize_with_aggregate(
        payments, "max(IF(reason IS NULL, event_id, NULL))"
    )
    is_lost = "false" if cursor is None else f"event_id < {cursor}"
    return payments.filter("reason IS NOT NULL").selectExpr("*", f"{is_lost} AS lost")


def rejected_deliveries(resolved_deliveries: DataFrame) -> DataFrame:
    """Return the deliveries in each poll that could not be upserted."""
    return resolved_deliveries.filter("reason IS NOT NULL").selectExpr(
        "load_ts AS read_ts",
        "delivery_id",
        "order_key AS order_id",
        "courier_id",
        "reason",
    )


def find_missed_order_changes(
    valid_versions: DataFrame, order_values: DataFrame
) -> DataFrame:
    """Find orders whose latest valid version differs from the first, the only one a cursor-based load sees.

    `revenue_change` is the amount the settlement would gain or lose by using the latest version.
    """
    state_sql = "struct(order_status, order_ts, restaurant_id, user_id)"
    first_and_last = valid_versions.groupBy("order_key").agg(
        expr(f"min_by({state_sql}, seq) AS first"),
        expr(f"max_by({state_sql}, seq) AS last"),
    )
    sign_sql = "int(last.order_status = 'CLOSED') - int(first.order_status = 'CLOSED')"
    changed = first_and_last.filter("first != last").join(
        order_values, "order_key", "left"
    )
    return changed.selectExpr(
        "order_key",
        "first.order_status AS first_status",
        "last.order_status AS last_status",
        "first.order_ts AS first_date",
        "last.order_ts AS last_date",
        f"CAST(coalesce(order_value, 0) * ({sign_sql}) AS decimal(29,5)) AS revenue_change",
    )


def find_settlement_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Find daily restaurant settlements whose stored reward differs from the recomputed one and needs a replay.

    Cursor-based loads miss order updates, new menu items and previously skipped payments. `underpaid` is
    the amount still owed to the restaurant as a result, and is negative if it was overpaid.
    """
    join_keys = ["restaurant_id", "settlement_date"]
    compared = stored.selectExpr(
        *join_keys, "restaurant_reward_sum AS stored_reward"
    ).join(
        recomputed.selectExpr(*join_keys, "restaurant_reward_sum AS fresh_reward"),
        join_keys,
        "full",
    )
    underpaid_sql = "CAST(coalesce(fresh_reward, 0) - coalesce(stored_reward, 0) AS decimal(24,2)) AS underpaid"
    return compared.filter("NOT stored_reward <=> fresh_reward").selectExpr(
        "*", underpaid_sql
    )
