"""Marketplace metrics for restaurants, products, couriers and customers."""

from pyspark.sql import DataFrame, SparkSession

from dishledger.plans import current
from dishledger.queries.defaults import create_empty_warehouse
from dishledger.reports import (
    baskets,
    couriers,
    customers,
    estimates,
    menus,
    networks,
    restaurants,
)
from dishledger.sources.decoding import decode, valid
from dishledger.sources.landing import (
    COURIER_FEED,
    LOYALTY_USERS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Landing,
)
from dishledger.sources.payloads import USER


def restaurant_revenue_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each restaurant's gap-filled daily revenue, with rolling seven-day and month-to-date totals."""
    return restaurants.compute_revenue_trend(
        current.closed_orders_with_values(Landing(spark, landing_dir))
    )


def top_products_per_restaurant(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each restaurant's five best-selling products per month."""
    landing = Landing(spark, landing_dir)
    return restaurants.rank_top_products(
        current.closed_orders(landing),
        current.lines(landing, "quantity", "product_cost"),
    )


def delivery_time_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute exact delivery time percentiles for closed orders, per restaurant and month."""
    deliveries = current.deliveries_with_orders(Landing(spark, landing_dir))
    return restaurants.compute_delivery_time_percentiles(
        deliveries.filter(current.IS_CLOSED)
    )


def peak_open_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open orders, per restaurant and platform-wide."""
    deliveries = current.deliveries_with_orders(Landing(spark, landing_dir))
    return restaurants.compute_peak_open_orders(deliveries.filter(current.IS_CLOSED))


def product_price_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the validity periods of each product's name and price on each restaurant's menu."""
    return menus.build_price_history(
        menus.get_menu_versions(Landing(spark, landing_dir).read(RESTAURANT_DOCS))
    )


def products_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_frequent_pairs(
        current.lines(Landing(spark, landing_dir), "quantity")
    )


def courier_rolling_rating(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each courier's rolling 30-day rating and pay tier per day."""
    return couriers.compute_rolling_rating(
        current.deliveries(Landing(spark, landing_dir))
    )


def courier_shifts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, with tips and rating per shift."""
    return couriers.sessionize_shifts(current.deliveries(Landing(spark, landing_dir)))


def courier_snapshot_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the couriers added, removed or renamed in each roster snapshot."""
    return couriers.detect_roster_changes(
        Landing(spark, landing_dir).read(COURIER_FEED)
    )


def delivery_zones(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group restaurants and couriers that regularly work together into delivery zones."""
    return networks.assign_delivery_zones(
        current.deliveries_with_orders(Landing(spark, landing_dir))
    )


def user_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute retention and spending for each weekly cohort of new customers."""
    return customers.compute_cohort_retention(
        current.closed_orders_with_values(Landing(spark, landing_dir))
    )


def linked_user_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group user profiles linked, directly or transitively, by a shared login or loyalty account."""
    landing = Landing(spark, landing_dir)
    return networks.group_linked_users(
        valid(decode(landing.read(USER_DOCS), USER)), landing.read(LOYALTY_USERS)
    )


def approx_distinct_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate distinct customers per restaurant and month, and at coarser grains, from stored sketches."""
    orders = current.closed_orders(Landing(spark, landing_dir))
    return estimates.estimate_distinct_customers(
        estimates.store_customer_sketches(create_empty_warehouse(spark), orders)
    )


def approx_order_value_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, per restaurant and platform-wide."""
    return estimates.estimate_order_value_quantiles(
        current.closed_orders_with_values(Landing(spark, landing_dir))
    )


def approx_frequent_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the heavy hitters: accounts and products that make up more than 0.1% of the payment log."""
    return estimates.estimate_frequent_keys(
        current.payments(Landing(spark, landing_dir))
    )
