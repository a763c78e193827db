"""Courier reports: pay breakdowns, ratings, shifts and roster changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from dishledger.files import materialize
from dishledger.functions import money, times
from dishledger.operators.lookups import prepare_for_skew_join
from dishledger.operators.merge import last_per_key
from dishledger.operators.ordering import (
    previous,
    add_running_aggregates,
    sort_into_range_partitions,
)
from dishledger.operators.verdicts import first_match_sql
from dishledger.plans import marts
from dishledger.sources.decoding import decode
from dishledger.sources.payloads import COURIER

RATING_WINDOW_DAYS = 30
SHIFT_BREAK_HOURS = 4


def compute_overpayment(
    delivered_orders: DataFrame, dim_couriers: DataFrame
) -> DataFrame:
    """Compare each ledger reward with the reward computed by counting each sale and delivery only once."""
    courier_months = marts.courier_months(delivered_orders).join(
        dim_couriers, "courier_sk"
    )
    rewards = courier_months.selectExpr(
        "courier_id",
        "settlement_year",
        "settlement_month",
        f"{marts.monthly_reward_sql('paired')} AS ledger_reward",
        f"{money.round_exact('fair_total')} AS fair_total",
        f"{money.round_exact('fair_tips')} AS fair_tips",
        f"{money.round_float('fair_rating', 'decimal(3,2)')} AS fair_rate_avg",
        f"{marts.monthly_reward_sql('fair')} AS fair_reward",
    )
    return rewards.selectExpr(
        "*", f"{money.round_exact('ledger_reward - fair_reward')} AS overpaid"
    )


def compute_pay_lines(
    delivered_orders: DataFrame, dim_couriers: DataFrame
) -> DataFrame:
    """Compute pay per order at the monthly tier, applying the pay floor to each order rather than to the average."""
    orders = materialize(delivered_orders)
    pay_tiers = (
        marts.courier_months(orders)
        .join(dim_couriers, "courier_sk")
        .selectExpr(
            *marts.COURIER_MONTH_KEY,
            "courier_id",
            f"{money.pay_tier('paired_rating', 'percent')} AS pay_percent",
            f"{money.pay_tier('paired_rating', 'floor')} AS pay_floor",
        )
    )
    commission_sql = "order_total * (CAST(pay_percent AS decimal(3,0)) * 0.01)"
    return orders.join(
        prepare_for_skew_join(pay_tiers), list(marts.COURIER_MONTH_KEY)
    ).selectExpr(
        "order_key",
        "courier_id",
        "settlement_year",
        "settlement_month",
        "order_total",
        "tips",
        "pay_percent",
        f"{money.round_exact(f'greatest({commission_sql}, pay_floor)')} AS order_pay",
        f"{commission_sql} <= pay_floor AS at_floor",
    )


def compute_rolling_rating(deliveries: DataFrame) -> DataFrame:
    """Compute each courier's rolling 30-day rating per working day, and any resulting change in pay tier.

    Deliveries are pre-aggregated by day, so window partitions hold one row per day regardless of volume.
    """
    daily_totals = deliveries.groupBy(
        "courier_id", expr(f"{times.day_of('delivery_ts')} AS day")
    ).agg(count("*").alias("deliveries"), F.sum("rate").alias("rate_sum"))
    window_spec = "PARTITION BY courier_id ORDER BY day"
    rolling_window = f"OVER ({window_spec} RANGE {RATING_WINDOW_DAYS - 1} PRECEDING)"
    ratings = daily_totals.selectExpr(
        "courier_id",
        "day",
        f"sum(deliveries) {rolling_window} AS deliveries_30d",
        f"sum(rate_sum) {rolling_window} / sum(deliveries) {rolling_window} AS rate_avg_30d",
    ).selectExpr("*", f"{money.pay_tier('rate_avg_30d', 'number')} AS tier")
    tier_change_sql = f"sign(tier - lag(tier) OVER ({window_spec}))"
    return ratings.selectExpr(
        "*",
        f"CASE {tier_change_sql} WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' ELSE 'first' END AS move",
    )


def sessionize_shifts(deliveries: DataFrame) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, starting a new shift after any gap of over four hours.

    Such a gap cannot occur within a fixed four-hour time bucket, so deliveries are pre-aggregated by
    bucket. Window partitions then hold at most six rows per day regardless of volume.
    """
    bucket_sql = f"{times.to_seconds('delivery_ts')} / {SHIFT_BREAK_HOURS * 3600}"
    buckets = deliveries.groupBy(
        "courier_id", expr(f"floor({bucket_sql}) AS block")
    ).agg(
        F.min("delivery_ts").alias("first_ts"),
        F.max("delivery_ts").alias("last_ts"),
        count("*").alias("deliveries"),
        F.sum("tip_sum").alias("tips"),
        F.sum("rate").alias("rate_sum"),
    )
    courier_window = "OVER (PARTITION BY courier_id ORDER BY block)"
    with_shift_no = buckets.selectExpr(
        "*",
        f"first_ts - lag(last_ts) {courier_window} > INTERVAL {SHIFT_BREAK_HOURS} HOURS AS after_break",
    ).selectExpr("*", f"int(count_if(after_break) {courier_window}) + 1 AS shift_no")
    return with_shift_no.groupBy("courier_id", "shift_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("deliveries").alias("deliveries"),
        expr("CAST(sum(tips) AS decimal(24,2)) AS tips"),
        expr("sum(rate_sum) / sum(deliveries) AS rate_avg"),
    )


def detect_roster_changes(courier_feed: DataFrame) -> DataFrame:
    """Diff consecutive roster snapshots to find couriers who joined, left or were renamed."""
    decoded = decode(courier_feed, COURIER).select(
        "read_ts", "courier_id", "courier_name", "seq"
    )
    # Keep null keys for now so that a snapshot containing only such records still counts.
    entries = materialize(last_per_key(decoded, ["read_ts", "courier_id"], ["seq"]))
    snapshots_desc = sort_into_range_partitions(
        entries.select("read_ts").distinct(), [], [desc("read_ts")]
    )
    snapshots = add_running_aggregates(
        snapshots_desc, [], next_ts=previous("read_ts")
    ).select("read_ts", "next_ts")

    # Emit each entry twice: as the new value for its own snapshot and as the old value for the next.
    diff_rows = (
        entries.filter("courier_id IS NOT NULL")
        .join(snapshots, "read_ts")
        .selectExpr(
            "stack(2, read_ts, true, next_ts, false) AS (read_ts, is_new)",
            "courier_id",
            "courier_name",
        )
        .filter("read_ts IS NOT NULL")
    )
    compared = diff_rows.groupBy("read_ts", "courier_id").agg(
        expr("bool_and(is_new) AS only_new"),
        expr("NOT bool_or(is_new) AS only_old"),
        expr("max(IF(is_new, NULL, courier_name)) AS old_name"),
        expr("max(IF(is_new, courier_name, NULL)) AS new_name"),
    )
    change_sql = first_match_sql(
        {
            "joined": "only_new",
            "left": "only_old",
            "renamed": "NOT old_name <=> new_name",
        }
    )
    changes = compared.selectExpr(
        "read_ts", "courier_id", f"{change_sql} AS change", "old_name", "new_name"
    )
    return changes.filter("change IS NOT NULL")
