"""Customer retention reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dishledger.functions import times


def compute_cohort_retention(valued_orders: DataFrame) -> DataFrame:
    """Compute retention, orders and revenue by first-order week (cohort) and number of weeks since.

    Orders are pre-aggregated by customer and week, so every window partition holds one row per week.
    """
    weekly_totals = valued_orders.groupBy(
        "user_id", expr(f"{times.week_start('order_ts')} AS week")
    ).agg(count("*").alias("orders"), F.sum("order_value").alias("revenue"))
    cohorts = (
        weekly_totals.selectExpr(
            "*", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            expr("int(date_diff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(
            count("*").alias("active_users"),
            F.sum("orders").alias("orders"),
            expr("CAST(coalesce(sum(revenue), 0) AS decimal(29,5)) AS revenue"),
        )
    )
    cohort_size_sql = (
        "first(active_users) OVER (PARTITION BY cohort_week ORDER BY weeks_since)"
    )
    with_cohort_size = cohorts.selectExpr("*", f"{cohort_size_sql} AS cohort_size")
    return with_cohort_size.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
        "orders",
        "revenue",
    )
