"""Restaurant performance reports: revenue, top products, delivery times and peak load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from dishledger.files import materialize
from dishledger.functions import times
from dishledger.operators.lookups import prepare_for_skew_join
from dishledger.operators.ordering import (
    add_running_aggregates,
    sort_into_range_partitions,
    top_n_per_group,
    total,
)
from dishledger.reports.terms import STACK_SCOPES, DELIVERY_SECONDS, ORDER_MONTH


def compute_revenue_trend(valued_orders: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per restaurant, with rolling seven-day and month-to-date revenue."""
    daily_totals = valued_orders.groupBy(
        "restaurant_id", expr(f"{times.day_of('order_ts')} AS open_day")
    ).agg(
        count("*").alias("orders"),
        expr("CAST(coalesce(sum(order_value), 0) AS decimal(29,5)) AS revenue"),
    )
    gap_end_sql = "date_sub(lead(open_day) OVER (PARTITION BY restaurant_id ORDER BY open_day), 1)"
    daily_series = (
        daily_totals.selectExpr("*", f"coalesce({gap_end_sql}, open_day) AS gap_end")
        .selectExpr(
            "*", "explode(sequence(0, date_diff(gap_end, open_day))) AS days_later"
        )
        .selectExpr(
            "restaurant_id",
            "date_add(open_day, days_later) AS day",
            "IF(days_later = 0, orders, 0) AS orders",
            "IF(days_later = 0, revenue, 0) AS revenue",
        )
    )
    rolling_7d_spec = "PARTITION BY restaurant_id ORDER BY day ROWS 6 PRECEDING"
    mtd_spec = f"PARTITION BY restaurant_id, {times.month_start('day')} ORDER BY day ROWS UNBOUNDED PRECEDING"
    return daily_series.selectExpr(
        "*",
        f"CAST(sum(revenue) OVER ({rolling_7d_spec}) AS decimal(29,5)) AS revenue_7d",
        f"CAST(sum(revenue) OVER ({mtd_spec}) AS decimal(29,5)) AS revenue_mtd",
    )


def rank_top_products(orders: DataFrame, lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top `top_n` products by revenue per restaurant and month, with their revenue share."""
    group_cols = ["restaurant_id", "month"]
    sales = lines.join(
        prepare_for_skew_join(
            orders.selectExpr("order_key", "restaurant_id", ORDER_MONTH)
        ),
        "order_key",
    )
    agg_exprs = F.sum("quantity").alias("pieces"), F.sum("product_cost").alias(
        "revenue"
    )
    product_totals = materialize(
        sales.groupBy(*group_cols, "product_id").agg(*agg_exprs)
    )
    top_products = top_n_per_group(
        product_totals, group_cols, [desc("revenue"), "product_id"], top_n
    )
    group_totals = product_totals.groupBy(*group_cols).agg(
        F.sum("revenue").alias("all_revenue")
    )
    share_sql = "try_divide(double(revenue), double(all_revenue)) AS share"
    return top_products.join(group_totals, group_cols).selectExpr(
        *group_cols, "position", "product_id", "pieces", "revenue", share_sql
    )


def compute_delivery_time_percentiles(
    delivered_orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank delivery time percentiles and the mean rating per restaurant and month.

    Deliveries are pre-aggregated into a histogram of durations in whole seconds, so window partition
    size does not grow with the number of orders.
    """
    durations = delivered_orders.selectExpr(
        "restaurant_id", ORDER_MONTH, f"{DELIVERY_SECONDS} AS seconds", "rate"
    )
    histogram = (
        durations.filter("seconds >= 0")
        .groupBy("restaurant_id", "month", "seconds")
        .agg(count("*").alias("deliveries"), F.sum("rate").alias("rate_sum"))
    )
    window_spec = "PARTITION BY restaurant_id, month"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(deliveries) OVER ({window_spec} ORDER BY seconds) AS at_least_as_fast",
        f"sum(deliveries) OVER ({window_spec}) AS all_deliveries",
    )
    return cumulative_counts.groupBy("restaurant_id", "month").agg(
        F.sum("deliveries").alias("deliveries"),
        *(
            expr(
                f"min(seconds) FILTER (WHERE at_least_as_fast * 100 >= all_deliveries * {p}) AS p{p}_seconds"
            )
            for p in percentiles
        ),
        expr("sum(rate_sum) / sum(deliveries) AS rate_avg"),
    )


def compute_peak_open_orders(delivered_orders: DataFrame) -> DataFrame:
    """Find the peak number of concurrent open orders and when it first occurred, per restaurant and platform-wide.

    An order is open from placement until its first subsequent delivery. Open and close events are netted per
    timestamp and cumulatively summed over range partitions, so even the platform-wide series runs in parallel.
    """
    scope_cols = ["scope", "restaurant_id"]
    open_intervals = (
        delivered_orders.filter("delivery_ts > order_ts")
        .groupBy("order_key", "restaurant_id", "order_ts")
        .agg(F.min("delivery_ts").alias("closed_ts"))
    )
    deltas = (
        open_intervals.selectExpr(
            "restaurant_id", "stack(2, order_ts, 1, closed_ts, -1) AS (instant, step)"
        )
        .selectExpr(STACK_SCOPES, "instant", "step")
        .groupBy(*scope_cols, "instant")
        .agg(F.sum("step").alias("net_step"), expr("count_if(step > 0) AS opened"))
    )
    open_counts = add_running_aggregates(
        sort_into_range_partitions(deltas, scope_cols, ["instant"]),
        scope_cols,
        open=total("net_step"),
    )
    return open_counts.groupBy(*scope_cols).agg(
        F.sum("opened").alias("orders"),
        F.max("open").alias("peak_open"),
        expr("min_by(instant, struct(-open, instant)) AS peak_ts"),
    )
