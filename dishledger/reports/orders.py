"""Order-level audits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, sha2

from dishledger.files import materialize
from dishledger.operators.ordering import top_n_per_group
from dishledger.operators.verdicts import first_match_sql
from dishledger.plans.current import IS_CLOSED
from dishledger.reports.terms import ORDER_MONTH


def three_way_match(
    orders: DataFrame, order_values: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Full outer join orders, payments and deliveries, and label each order ID with its first discrepancy, if any."""
    delivery_counts = deliveries.groupBy("order_key").agg(
        count("*").alias("deliveries")
    )
    joined = (
        orders.join(order_values, "order_key", "full")
        .join(delivery_counts, "order_key", "full")
        .selectExpr(
            "order_key",
            "order_status",
            "order_value",
            "coalesce(deliveries, 0) AS deliveries",
        )
    )
    finding_sql = first_match_sql(
        {
            "no_order": "order_status IS NULL",
            "not_closed_but_active": f"NOT {IS_CLOSED} AND (order_value IS NOT NULL OR deliveries > 0)",
            "not_closed": f"NOT {IS_CLOSED}",
            "unpaid": "order_value IS NULL",
            "undelivered": "deliveries = 0",
            "several_deliveries": "deliveries > 1",
            "matched": "true",
        }
    )
    return joined.selectExpr("*", f"{finding_sql} AS finding")


def sample_orders_for_audit(
    valued_orders: DataFrame, per_stratum: int = 3
) -> DataFrame:
    """Draw a sample stratified by restaurant and month, with weights that sum to each stratum's order count.

    The sample is deterministic: it takes the orders whose IDs have the smallest SHA-256 digests.
    """
    stratum_cols = ["restaurant_id", "month"]
    orders = materialize(
        valued_orders.selectExpr(
            "order_key", "restaurant_id", ORDER_MONTH, "order_value"
        )
    )
    sampled = top_n_per_group(
        orders, stratum_cols, [sha2("order_key", 256)], per_stratum
    )
    stratum_sizes = orders.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_orders")
    )
    return sampled.join(stratum_sizes, stratum_cols).selectExpr(
        "order_key",
        *stratum_cols,
        "stratum_orders",
        f"stratum_orders / least(stratum_orders, {per_stratum}) AS weight",
        "order_value",
    )
