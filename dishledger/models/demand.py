"""Daily order volume forecasts per restaurant."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dishledger.files import materialize
from dishledger.functions import times

HALF_LIFE_WEEKS = 3

_WEEKLY_DECAY = 0.5 ** (1 / HALF_LIFE_WEEKS)
# A slot identifies a weekday: the number of days before the last day of history, modulo seven.
_WEEKDAY_SLOTS = range(7)


def forecast_orders(orders: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Return forecast and actual order counts for `days` days from `start`, for each restaurant with prior orders.

    The forecast is the platform's baseline volume for the weekday multiplied by the restaurant's share of it.
    Weights decay exponentially by week, and days before a restaurant's first order are excluded.
    """
    day = expr(f"{times.day_of('order_ts')} AS day")
    daily_counts = materialize(
        orders.groupBy("restaurant_id", day).agg(count("*").alias("orders"))
    )
    # Cast weights to decimal so that their sums do not depend on partitioning.
    history = (
        daily_counts.selectExpr("*", f"date_diff(DATE '{start}', day) - 1 AS age")
        .filter("age >= 0")
        .selectExpr(
            "*",
            f"CAST(orders * pow({_WEEKLY_DECAY}, age DIV 7) AS decimal(28,12)) AS weighted",
        )
    )
    restaurant_stats = history.groupBy("restaurant_id").agg(
        F.sum("weighted").alias("own"), F.max("age").alias("oldest")
    )
    platform_volume_sql = " + ".join(
        f"usual[{slot}] * {_total_decay_weight_sql(slot, 'oldest')}"
        for slot in _WEEKDAY_SLOTS
    )
    forecasts = (
        restaurant_stats.withColumn("usual", _baseline_volumes(history))
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .selectExpr(
            "restaurant_id",
            f"date_add(DATE '{start}', ahead) AS day",
            f"double(own) / ({platform_volume_sql}) * usual[6 - ahead % 7] AS forecast_orders",
        )
    )
    with_actuals = forecasts.join(
        daily_counts.filter(f"day >= DATE '{start}'"), ["restaurant_id", "day"], "left"
    )
    return with_actuals.selectExpr(
        "restaurant_id",
        "day",
        "coalesce(orders, 0) AS actual_orders",
        "forecast_orders",
    )


def _baseline_volumes(history: DataFrame) -> Column:
    """Return the platform's orders per day for each weekday slot.

    Each slot is smoothed with one pseudo-order at the mean rate, which covers slots without history.
    """
    slot_weights = [
        _total_decay_weight_sql(slot, "max(age)") for slot in _WEEKDAY_SLOTS
    ]
    days_per_order = (
        f"({' + '.join(slot_weights)}) / greatest(double(sum(weighted)), 1)"
    )
    volumes = (
        f"(double(sum(IF(age % 7 = {slot}, weighted, 0))) + 1) / ({slot_weights[slot]} + {days_per_order})"
        for slot in _WEEKDAY_SLOTS
    )
    return history.selectExpr(f"array({', '.join(volumes)})").scalar()


def _total_decay_weight_sql(slot: int, max_age: str) -> str:
    """Return SQL for the total weight (a geometric series) of a slot's days that are at most `max_age` days old."""
    return f"(1 - pow({_WEEKLY_DECAY}, ({max_age} + {7 - slot}) DIV 7)) / {1 - _WEEKLY_DECAY}"
