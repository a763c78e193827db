"""Forecasts, risk scores, recommendations and segments."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions import times
from dishledger.models import anomalies, demand, orders, recommendations, segments
from dishledger.plans import current
from dishledger.queries.defaults import CUTOFF, FORECAST_START, get_audit_source
from dishledger.sources.landing import Landing


def order_cancellation_model(
    spark: SparkSession, landing_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order from `cutoff` onward, training on earlier orders."""
    return orders.cancellation_risk(current.orders(Landing(spark, landing_dir)), cutoff)


def delivery_time_model(
    spark: SparkSession, landing_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the delivery time in minutes of each order from `cutoff` onward, training on earlier orders."""
    return orders.delivery_minutes(
        current.deliveries_with_orders(Landing(spark, landing_dir)), cutoff
    )


def low_rating_model(
    spark: SparkSession, landing_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability of a rating below 4 for each delivery of an order from `cutoff` onward."""
    return orders.low_rating_risk(
        current.deliveries_with_orders(Landing(spark, landing_dir)), cutoff
    )


def restaurant_demand_forecast(
    spark: SparkSession, landing_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return each restaurant's forecast and actual closed order counts for the week beginning at `start`."""
    return demand.forecast_orders(
        current.closed_orders(Landing(spark, landing_dir)), start
    )


def product_recommendations(
    spark: SparkSession, landing_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten new products for each loyalty account, training on purchases before `cutoff`."""
    lines = current.lines(Landing(spark, landing_dir), "account_id", "order_date")
    return recommendations.recommend(
        lines.filter(f"order_date < {times.timestamp_literal(cutoff)}").drop(
            "order_date"
        )
    )


def customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM), and assign one of five segments."""
    return segments.segment_customers(
        current.closed_orders_with_values(Landing(spark, landing_dir))
    )


def settlement_anomaly_scores(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute per-restaurant anomaly scores for daily settlements, and flag those to review before payout."""
    return anomalies.score_settlement(
        get_audit_source(spark, landing_dir, warehouse_dir).restaurant_settlement
    )
