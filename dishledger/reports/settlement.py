"""Finance reports on the daily restaurant settlement mart. All totals sum the mart's rounded amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dishledger.functions import times
from dishledger.reports.terms import CUBE_LEVEL

_TOTAL_TYPE = "decimal(24,2)"


def rollup_settlement(settlement: DataFrame) -> DataFrame:
    """Compute totals per restaurant and month, per restaurant, per month and overall."""
    amount_cols = ("orders_total_sum", "order_processing_fee", "restaurant_reward_sum")
    daily_amounts = settlement.selectExpr(
        "restaurant_id",
        f"{times.month_start('settlement_date')} AS month",
        *amount_cols,
    )
    # A cube over empty input has no grand total. This row ensures a zero total without counting as a settled day.
    zero_row = settlement.sparkSession.sql(
        f"SELECT {', '.join(f'0.00 AS {name}' for name in amount_cols)}"
    )
    totals = (
        daily_amounts.unionByName(zero_row, allowMissingColumns=True)
        .cube("restaurant_id", "month")
        .agg(
            expr(CUBE_LEVEL),
            count("month").alias("settled_days"),
            expr("count_if(restaurant_reward_sum < 0) AS negative_days"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
    return totals.filter("settled_days > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def compute_payouts(settlement: DataFrame) -> DataFrame:
    """Compute daily payouts per restaurant, carrying negative rewards forward as debt.

    Payouts are never reversed, so the total paid is the running maximum of the cumulative reward, and the
    debt is that maximum minus the current cumulative reward. Window partitions hold one row per day.
    """
    window_spec = "PARTITION BY restaurant_id ORDER BY settlement_date"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    debts = (
        settlement.selectExpr(
            "restaurant_id", "settlement_date", "restaurant_reward_sum AS reward"
        )
        .selectExpr("*", f"sum(reward) {cumulative_window} AS earned")
        .selectExpr(
            "*",
            f"CAST(greatest(max(earned) {cumulative_window}, 0) - earned AS {_TOTAL_TYPE}) AS debt_after",
        )
        .selectExpr("*", f"lag(debt_after, 1, 0) OVER ({window_spec}) AS debt_before")
    )
    return debts.selectExpr(
        "restaurant_id",
        "settlement_date",
        "reward",
        "debt_before",
        f"CAST(greatest(reward - debt_before, 0) AS {_TOTAL_TYPE}) AS payout",
        "debt_after",
    )


def reconcile_with_ledger(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the settlement and ledger marts by month, reporting the sales gap and the margin after courier pay.

    Undelivered orders increase `total_gap`, and orders delivered twice decrease it.
    """
    restaurant_amounts = settlement.selectExpr(
        "year(settlement_date) AS settlement_year",
        "month(settlement_date) AS settlement_month",
        "orders_total_sum AS restaurant_total",
        "restaurant_reward_sum AS restaurant_rewards",
        "order_processing_fee AS fees",
    )
    courier_amounts = ledger.selectExpr(
        "settlement_year",
        "settlement_month",
        "orders_total_sum AS courier_total",
        "courier_order_sum AS courier_pay",
    )
    amount_cols = (
        "restaurant_total",
        "restaurant_rewards",
        "fees",
        "courier_total",
        "courier_pay",
    )
    monthly_totals = (
        restaurant_amounts.unionByName(courier_amounts, allowMissingColumns=True)
        .groupBy("settlement_year", "settlement_month")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in amount_cols))
    )
    return monthly_totals.selectExpr(
        "*",
        f"CAST(restaurant_total - courier_total AS {_TOTAL_TYPE}) AS total_gap",
        f"CAST(fees - courier_pay AS {_TOTAL_TYPE}) AS margin",
    )
