"""Jobs that build the marts from the stored dimensions and facts, either in full or incrementally for given orders.

A day or month is always re-aggregated from the facts, so corrections need no reversal and rounding errors never
accumulate. Only partitions in which an amount changed are written.
"""

from pyspark.sql import DataFrame

from dishledger.operators.lookups import build_key_set
from dishledger.plans import marts
from dishledger.warehouse import tables
from dishledger.warehouse.store import Transaction
from dishledger.warehouse.table import WITHHELD, Grain


def load_settlement(tx: Transaction) -> None:
    """Recompute and upsert the settlement for every restaurant and day."""
    _settle(
        tx,
        marts.get_settled_orders(tx.read(tables.DIM_ORDERS)),
        tx.read(tables.FACT_PRODUCT_SALES),
    )


def refresh_settlement(tx: Transaction, touched_orders: DataFrame) -> None:
    """Upsert the restaurant days affected by `touched_orders`, reading only those days' orders and their sales."""
    day_keys = build_key_set(
        marts.get_settled_orders(touched_orders),
        marts.RESTAURANT_DAY_KEY,
        day="settlement_date",
    )
    if not day_keys.days:
        return
    candidate_orders = tx.read(tables.DIM_ORDERS).filter(
        f"order_day IN ({', '.join(f'DATE {day!r}' for day in day_keys.days)})"
    )
    affected_orders = day_keys.pick(marts.get_settled_orders(candidate_orders))
    order_keys = build_key_set(
        affected_orders,
        ["order_sk", "filed_on", *marts.RESTAURANT_DAY_KEY],
        day="filed_on",
    )
    sales = tx.read(tables.FACT_PRODUCT_SALES, order_keys.days)
    # A semi join on a large key set would shuffle every sale, so join to the much smaller per-order aggregates instead.
    _settle(
        tx,
        order_keys.rows,
        order_keys.pick(sales) if order_keys.is_small else order_keys.narrow(sales),
    )


def load_ledger(tx: Transaction) -> None:
    """Recompute every courier month and replace the mart, dropping months that no longer have orders."""
    _recompute_ledger_months(
        tx, marts.get_settled_orders(tx.read_with(tables.ORDER_COURIERS))
    )


def refresh_ledger(tx: Transaction, touched_orders: DataFrame) -> None:
    """Replace the ledger months affected by `touched_orders`. Files of other months are not rewritten.

    Each month is recomputed for all couriers, since another job's load may have reassigned an order away from one.
    """
    month_sql = f"left(CAST(settlement_date AS string), {Grain.MONTH.value})"
    months = (
        marts.get_settled_orders(touched_orders)
        .selectExpr(f"collect_set({month_sql})")
        .first()[0]
    )
    if not months:
        return
    month_filter = " OR ".join(
        f"order_day BETWEEN DATE '{month}-01' AND last_day(DATE '{month}-01')"
        for month in months
    )
    partition_days = (
        tx.read(tables.DIM_ORDERS)
        .filter(month_filter)
        .selectExpr("collect_set(CAST(filed_on AS string))")
        .first()[0]
    )
    _recompute_ledger_months(
        tx,
        marts.get_settled_orders(
            tx.read_with(tables.ORDER_COURIERS, partition_days).filter(month_filter)
        ),
        partition_days,
        months,
    )


def _settle(tx: Transaction, settled_orders: DataFrame, sales: DataFrame) -> None:
    """Upsert these orders' restaurant days. A quarantined day is also upserted as withheld, to hide its existing row."""
    settlement = marts.restaurant_settlement(
        settled_orders, sales, tx.read(tables.DIM_RESTAURANTS)
    )
    reasons_sql = "explode(array_distinct(array(reason, NULL))) AS reason"
    batch = settlement.selectExpr(
        "* EXCEPT (reason)", f"reason IS NOT NULL AS {WITHHELD}", reasons_sql
    )
    tx.load(tables.RESTAURANT_SETTLEMENT, batch, cursor=None)


def _recompute_ledger_months(
    tx: Transaction,
    settled_orders: DataFrame,
    partition_days: list[str] | None = None,
    months: list[str] | None = None,
) -> None:
    delivered_orders = marts.delivered_orders(
        settled_orders, *(tx.read(fact, partition_days) for fact in tables.FACTS)
    )
    ledger = marts.courier_ledger(delivered_orders, tx.read(tables.DIM_COURIERS))
    tx.load(tables.COURIER_LEDGER, ledger, cursor=None, within=months)
