"""Predictions for individual orders and deliveries.

Each model is trained on orders placed before `cutoff` and scores the rest, whose outcomes are held out.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from dishledger.files import materialize
from dishledger.functions import times
from dishledger.functions.money import PAY_TIERS
from dishledger.models.effects import fit_log_odds, fit_means
from dishledger.reports.terms import DELIVERY_SECONDS

# Durations outside this range are treated as clock errors.
_IS_PLAUSIBLE_DURATION = "minutes > 0 AND minutes <= 180"
_DELIVERY_MINUTES = f"{DELIVERY_SECONDS} / 60 AS minutes"
_ORDER_HOUR = "hour(order_ts) AS hour"
_DEFAULT_DELIVERY_MINUTES = 45


def cancellation_risk(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the cancellation probability of each finished order from its restaurant, user and hour."""
    finished_orders = orders.filter(
        "order_status IN ('CLOSED', 'CANCELLED')"
    ).selectExpr(
        "order_key",
        "order_ts",
        "restaurant_id",
        "user_id",
        _ORDER_HOUR,
        "order_status = 'CANCELLED' AS cancelled",
    )
    train_df, test_df = _split(finished_orders, cutoff)
    model = fit_log_odds(
        train_df, "cancelled", {"restaurant_id": 20, "user_id": 40, "hour": 50}
    )
    return model.probability(test_df).select("order_key", "cancelled", "probability")


def delivery_minutes(delivered: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict minutes from order to delivery as a baseline scaled by hour, restaurant and courier effects."""
    durations = delivered.selectExpr(
        "delivery_id",
        "order_ts",
        "restaurant_id",
        "courier_id",
        _ORDER_HOUR,
        _DELIVERY_MINUTES,
    )
    train_df, test_df = _split(durations.filter(_IS_PLAUSIBLE_DURATION), cutoff)
    model = fit_means(
        train_df,
        "ln(minutes)",
        {"hour": 2, "restaurant_id": 2, "courier_id": 2},
        math.log(_DEFAULT_DELIVERY_MINUTES),
    )
    return model.score(test_df).selectExpr(
        "delivery_id", "minutes AS actual_minutes", "exp(score) AS predicted_minutes"
    )


def low_rating_risk(delivered: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that a delivery is rated in the lowest pay tier from its courier and duration."""
    labelled = delivered.selectExpr("*", _DELIVERY_MINUTES).selectExpr(
        "delivery_id",
        "order_ts",
        "courier_id",
        f"IF({_IS_PLAUSIBLE_DURATION}, least(floor(minutes / 10), 9), -1) AS duration_band",
        f"rate < {PAY_TIERS[0].rating_below} AS low_rating",
    )
    train_df, test_df = _split(labelled, cutoff)
    model = fit_log_odds(train_df, "low_rating", {"courier_id": 5, "duration_band": 10})
    return model.probability(test_df).select(
        "delivery_id", "courier_id", "low_rating", "probability"
    )


def _split(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    rows = materialize(rows)
    is_before_cutoff = f"order_ts < {times.timestamp_literal(cutoff)}"
    return rows.filter(is_before_cutoff), rows.filter(f"NOT {is_before_cutoff}")
