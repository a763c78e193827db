"""Audit trail queries: row-level lineage for payouts and the processing outcome of each payment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dishledger.plans import marts
from dishledger.warehouse import tables, views
from dishledger.warehouse.store import Snapshot
from dishledger.warehouse.table import FIRST_LOAD, MONEY, ROW_ID, Table


def build_payout_lineage(snapshot: Snapshot) -> DataFrame:
    """Return one row per mart row and contributing fact row, with the row id of each.

    `first_run` is the load that inserted the fact row, and `source_id` the event or feed record last applied to it.
    The ledger joins each sale of an order to each of its deliveries; `times_counted` records that fan-out.
    Weighted by it, a mart row's sales add up to its unrounded total, and its deliveries to its tips.
    """
    sales_df, deliveries_df = map(snapshot.read, tables.FACTS)
    sale_items_df = _items(
        views.with_source_ids(snapshot, sales_df, tables.DIM_PRODUCTS),
        "sale",
        "product_id",
        "total_sum",
    )
    delivery_items_df = _items(deliveries_df, "delivery", "delivery_id", "tip_sum")
    settled_orders_df = marts.get_settled_orders(snapshot.read(tables.DIM_ORDERS))
    delivered_orders_df = marts.delivered_orders(
        marts.get_settled_orders(snapshot.read_with(tables.ORDER_COURIERS)),
        sales_df,
        deliveries_df,
    )

    def join_payouts(
        payee_kind: str,
        mart: Table,
        orders_df: DataFrame,
        sale_weight: str,
        delivery_weight: str,
    ) -> DataFrame:
        payouts_df = snapshot.read(mart).selectExpr(
            *mart.key, f"{payee_kind}_id AS payee_id", f"{ROW_ID} AS mart_row_id"
        )
        return orders_df.join(payouts_df, list(mart.key)).selectExpr(
            "order_sk",
            "order_key",
            f"'{payee_kind}' AS payee_kind",
            "payee_id",
            f"{mart.partitioning.day} AS period_start",
            "mart_row_id",
            f"{sale_weight} AS per_sale",
            f"{delivery_weight} AS per_delivery",
        )

    # Resolve both payees of each order first, so that the much larger fact tables are joined only once.
    restaurant_payees_df = join_payouts(
        "restaurant", tables.RESTAURANT_SETTLEMENT, settled_orders_df, "1L", "0L"
    )
    payees_df = restaurant_payees_df.union(
        join_payouts(
            "courier",
            tables.COURIER_LEDGER,
            delivered_orders_df,
            "deliveries",
            "products",
        )
    )
    items_df = sale_items_df.union(delivery_items_df).join(payees_df, "order_sk")
    return items_df.selectExpr(
        "payee_kind",
        "payee_id",
        "period_start",
        "mart_row_id",
        "fact",
        "order_key",
        "item_id",
        "fact_row_id",
        "first_run",
        "source_id",
        "amount",
        "IF(fact = 'sale', per_sale, per_delivery) AS times_counted",
    ).filter("times_counted > 0")


def build_payment_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return one row per payment validated by a load or stream, with the first and last load that validated it.

    A rejected payment is `lost` once a later one was accepted, and `waiting` until then; its `reason` is the latest.
    `fact_amount` is what its line items still contribute to the sales fact, after all corrections.
    """
    validation_results_df = snapshot.read(tables.PAYMENT_VERDICTS).selectExpr(
        "*", "NULL AS total_sum"
    )
    current_sales_df = snapshot.read(tables.FACT_PRODUCT_SALES).selectExpr(
        "source_id AS event_id", "total_sum"
    )
    agg_exprs = [
        "min(load_no) AS first_poll",
        "max(load_no) AS last_poll",
        "max_by(rejection, struct(load_no, rejection IS NULL)) AS reason",
        "coalesce(sum(total_sum), 0) AS fact_amount",
    ]
    payments_df = (
        validation_results_df.unionByName(current_sales_df, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(*map(expr, agg_exprs))
    )
    cursor = snapshot.cursor(tables.FACT_PRODUCT_SALES.name)
    is_before_cursor = "false" if cursor is None else f"event_id < {cursor}"
    outcome_expr = f"CASE WHEN reason IS NULL THEN 'accepted' WHEN {is_before_cursor} THEN 'lost' ELSE 'waiting' END AS outcome"
    return payments_df.selectExpr(
        "event_id", "first_poll", "last_poll", outcome_expr, "reason", "fact_amount"
    )


def _items(
    df: DataFrame, fact_type: str, item_column: str, amount_column: str
) -> DataFrame:
    return df.selectExpr(
        "order_sk",
        f"'{fact_type}' AS fact",
        f"{item_column} AS item_id",
        f"{ROW_ID} AS fact_row_id",
        f"{FIRST_LOAD} AS first_run",
        "source_id",
        f"CAST({amount_column} AS {MONEY}) AS amount",
    )
