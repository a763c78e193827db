"""Data mart plans: daily restaurant settlements and monthly courier payouts.

Both facts are pre-aggregated per order, so every join is one-to-one and cannot be skewed by a hot
restaurant, courier or order key. Orders already include their date, so the time dimension is not joined.

Both marts are validated batches: a day or month is rejected if any amount overflows its column type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dishledger.functions import money
from dishledger.operators.constraints import any_null
from dishledger.operators.verdicts import validate_rows
from dishledger.plans.current import IS_CLOSED

RESTAURANT_DAY_KEY = ("restaurant_sk", "settlement_date")
COURIER_MONTH_KEY = ("courier_sk", "settlement_year", "settlement_month")


def get_settled_orders(dim_orders: DataFrame) -> DataFrame:
    """Return closed orders with their settlement date (for restaurants) and year and month (for couriers)."""
    month_columns = (
        "year(order_day) AS settlement_year",
        "month(order_day) AS settlement_month",
    )
    return dim_orders.filter(IS_CLOSED).selectExpr(
        "*", "order_day AS settlement_date", *month_columns
    )


def restaurant_settlement(
    orders: DataFrame, sales: DataFrame, dim_restaurants: DataFrame
) -> DataFrame:
    """Aggregate settled `orders` into sales, bonuses, platform fee and reward per restaurant and day.

    `orders_count` counts units sold, not orders. All arithmetic is exact and each amount is rounded
    last, so the rounded columns may not reconcile to the cent. The reward may be negative.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("count", "total_sum", "bonus_payment", "bonus_grant")
    ]
    daily_totals = (
        orders.join(sales.groupBy("order_sk").agg(*sum_exprs), "order_sk")
        .groupBy(*RESTAURANT_DAY_KEY)
        .agg(*sum_exprs)
    )
    fee_sql = f"total_sum * {money.PROCESSING_FEE_RATE}"
    amount_exprs = {
        "orders_total_sum": "total_sum",
        "orders_bonus_payment_sum": "bonus_payment",
        "orders_bonus_granted_sum": "bonus_grant",
        "order_processing_fee": fee_sql,
        "restaurant_reward_sum": f"total_sum - {fee_sql} - bonus_payment",
    }
    restaurant_names = dim_restaurants.select(
        "restaurant_sk", "restaurant_id", "restaurant_name"
    )
    settlements = daily_totals.join(restaurant_names, "restaurant_sk").selectExpr(
        "restaurant_sk",
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        "count AS orders_count",
        *(
            f"{money.round_exact(amount)} AS {name}"
            for name, amount in amount_exprs.items()
        ),
        f"struct({', '.join(f'{amount} AS {name}' for name, amount in amount_exprs.items())}) AS unrounded",
    )
    return _validate_amounts(settlements, "restaurant_sk")


def delivered_orders(
    orders: DataFrame, sales: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the settled `orders` that have a courier, sales and deliveries, with counts and sums from both facts."""
    sales_totals = sales.groupBy("order_sk").agg(
        count("*").alias("products"), F.sum("total_sum").alias("order_total")
    )
    delivery_totals = deliveries.groupBy("order_sk").agg(
        count("*").alias("deliveries"),
        F.sum("rate").alias("rate_sum"),
        F.sum("tip_sum").alias("tips"),
    )
    return (
        orders.filter("courier_sk IS NOT NULL")
        .join(sales_totals, "order_sk")
        .join(delivery_totals, "order_sk")
    )


def courier_months(order_totals: DataFrame) -> DataFrame:
    """Aggregate the output of `delivered_orders` into unrounded metrics per courier and month.

    The ledger counts the cross product of an order's products and deliveries: each tip and rating
    once per product, and each sale once per delivery. The `paired_` columns reproduce this join fan-out
    by weighting, without performing the join. The `fair_` columns count each row once.
    """
    agg_exprs = [
        "count(*) AS orders_count",
        "sum(order_total * deliveries) AS paired_total",
        "sum(tips * products) AS paired_tips",
        "sum(rate_sum * products) / sum(deliveries * products) AS paired_rating",
        "sum(order_total) AS fair_total",
        "sum(tips) AS fair_tips",
        "sum(rate_sum) / sum(deliveries) AS fair_rating",
    ]
    return order_totals.groupBy(*COURIER_MONTH_KEY).agg(*map(expr, agg_exprs))


def monthly_reward_sql(prefix: str) -> str:
    """Return SQL for the rounded reward of a `courier_months` row, using the column `prefix` `paired` or `fair`."""
    reward_sql = money.courier_reward(
        f"{prefix}_total", "orders_count", f"{prefix}_rating", f"{prefix}_tips"
    )
    return money.round_float(reward_sql)


def courier_ledger(order_totals: DataFrame, dim_couriers: DataFrame) -> DataFrame:
    """Compute order count, rating, tiered pay, tips and reward per courier and order month.

    Tips are counted once per product in the order (see `courier_months`), which usually overpays; the
    overpayment audit reports by how much. Sums are exact, but pay is computed and rounded as doubles,
    so the same fee can differ from the restaurant settlement's by a cent.
    """
    fee_sql = f"double(paired_total) * {money.PROCESSING_FEE_RATE}D"
    order_pay_sql = money.courier_order_pay(
        "paired_total", "orders_count", "paired_rating"
    )
    monthly_totals = courier_months(order_totals).join(dim_couriers, "courier_sk")
    settlements = monthly_totals.selectExpr(
        "courier_sk",
        "courier_id",
        "courier_name",
        "settlement_year",
        "settlement_month",
        "orders_count",
        f"{money.round_exact('paired_total')} AS orders_total_sum",
        f"{money.round_float('paired_rating', 'decimal(3,2)')} AS rate_avg",
        f"{money.round_float(fee_sql)} AS order_processing_fee",
        f"{money.round_float(order_pay_sql)} AS courier_order_sum",
        f"{money.round_exact('paired_tips')} AS courier_tips_sum",
        f"{monthly_reward_sql('paired')} AS courier_reward_sum",
        "struct(paired_total AS orders_total_sum, paired_tips AS courier_tips_sum) AS unrounded",
    )
    return _validate_amounts(settlements, "courier_sk")


def _validate_amounts(settlements: DataFrame, payee_column: str) -> DataFrame:
    """Reject rows with a decimal overflow. The `unrounded` amounts are kept only in the rejected rows' payload."""
    has_overflow = any_null(
        [
            name
            for name, sql_type in settlements.dtypes
            if sql_type.startswith("decimal")
        ]
    )
    reason_sql = f"IF({has_overflow}, 'amount_too_large', NULL)"
    return validate_rows(
        settlements,
        ["* EXCEPT (unrounded)"],
        record_id=payee_column,
        reason=reason_sql,
        payload="to_json(struct(*))",
    )
