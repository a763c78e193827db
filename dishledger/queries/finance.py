"""Totals, payouts and audits for restaurant settlements and courier pay.

When given a `warehouse_dir`, a query reads that warehouse instead of the landing tables.
"""

from pyspark.sql import DataFrame, SparkSession

from dishledger.plans import current
from dishledger.queries.defaults import get_audit_source
from dishledger.reports import couriers, menus, orders, settlement
from dishledger.sources.landing import RESTAURANT_DOCS, Landing


def settlement_rollup(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the settlement per restaurant and month, per restaurant, per month and overall."""
    return settlement.rollup_settlement(
        get_audit_source(spark, landing_dir, warehouse_dir).restaurant_settlement
    )


def restaurant_payout_carry_forward(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each restaurant's daily payout, net of negative balances carried forward."""
    return settlement.compute_payouts(
        get_audit_source(spark, landing_dir, warehouse_dir).restaurant_settlement
    )


def mart_reconciliation(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the settlement with the ledger per month, and compute the platform's margin after courier pay."""
    audit_source = get_audit_source(spark, landing_dir, warehouse_dir, save_sales=True)
    return settlement.reconcile_with_ledger(
        audit_source.restaurant_settlement, audit_source.courier_ledger
    )


def courier_overpayment_audit(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the error in each courier's monthly reward caused by counting tips once per product."""
    audit_source = get_audit_source(spark, landing_dir, warehouse_dir)
    return couriers.compute_overpayment(
        audit_source.delivered_orders, audit_source.couriers
    )


def courier_order_pay_lines(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return courier pay itemised per order."""
    audit_source = get_audit_source(spark, landing_dir, warehouse_dir)
    return couriers.compute_pay_lines(
        audit_source.delivered_orders, audit_source.couriers
    )


def order_three_way_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile each order with its payments and deliveries."""
    landing = Landing(spark, landing_dir)
    return orders.three_way_match(
        current.orders(landing),
        current.order_values(landing),
        current.deliveries(landing),
    )


def settlement_audit_sample(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Draw a deterministic weighted sample of three closed orders per restaurant and month."""
    return orders.sample_orders_for_audit(
        current.closed_orders_with_values(Landing(spark, landing_dir))
    )


def sales_price_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the sales lines inconsistent with the effective menu version, or with their own price and quantity."""
    landing = Landing(spark, landing_dir)
    lines = current.lines(landing, "price", "quantity", "product_cost")
    return menus.audit_prices(
        lines,
        current.orders(landing),
        menus.get_menu_versions(landing.read(RESTAURANT_DOCS)),
    )
