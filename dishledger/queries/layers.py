"""Queries that return each warehouse table after a single load from the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from dishledger.queries.defaults import warehouse_with
from dishledger.sources.landing import Landing
from dishledger.warehouse import tables, views
from dishledger.warehouse.store import Snapshot


def stg_ranks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all current and historical loyalty ranks with their latest valid values."""
    return _load_snapshot(spark, landing_dir, "stg_ranks").read(tables.STG_RANKS)


def stg_loyalty_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return every loyalty account with the first user it was linked to."""
    return _load_snapshot(spark, landing_dir, "stg_loyalty_users").read(
        tables.STG_LOYALTY_USERS
    )


def stg_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the raw outbox events of all types, excluding rows with a null in any column."""
    return _load_snapshot(spark, landing_dir, "stg_events").read(tables.STG_EVENTS)


def stg_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the latest version of every user, restaurant and order document as plain JSON."""
    return views.documents(
        _load_snapshot(spark, landing_dir, "stg_users", "stg_restaurants", "stg_orders")
    )


def stg_couriers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the courier service's latest roster."""
    return _load_snapshot(spark, landing_dir, "stg_couriers").read(tables.STG_COURIERS)


def stg_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the courier service's latest seven days of deliveries."""
    return _load_snapshot(spark, landing_dir, "stg_deliveries").read(
        tables.STG_DELIVERIES
    )


def dim_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the users whose staged document is valid."""
    return views.read_dimension(
        _load_snapshot(spark, landing_dir, "dim_users"), tables.DIM_USERS
    )


def dim_restaurants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the restaurants whose staged document is valid, with their validity period."""
    return views.read_dimension(
        _load_snapshot(spark, landing_dir, "dim_restaurants"), tables.DIM_RESTAURANTS
    )


def dim_timestamps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one calendar row per distinct order timestamp."""
    return views.read_dimension(
        _load_snapshot(spark, landing_dir, "dim_timestamps"), tables.DIM_TIMESTAMPS
    )


def dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the products on the staged menus, each with the restaurant that listed it first."""
    return views.products(_load_snapshot(spark, landing_dir, "dim_products"))


def dim_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the valid orders, stopping at the first with an unknown restaurant or user."""
    return views.orders(_load_snapshot(spark, landing_dir, "dim_orders"))


def dim_couriers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all current and former couriers with their latest name."""
    return views.read_dimension(
        _load_snapshot(spark, landing_dir, "dim_couriers"), tables.DIM_COURIERS
    )


def fact_product_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one sale per order and product, from the latest payment whose order and product keys all resolve."""
    return views.sales(_load_snapshot(spark, landing_dir, "fact_product_sales"))


def fact_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the deliveries with a known order and courier, with their latest rating, tip and time."""
    return views.deliveries(_load_snapshot(spark, landing_dir, "fact_deliveries"))


def order_couriers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each order with the courier of its latest accepted delivery, if any."""
    return views.order_couriers(_load_snapshot(spark, landing_dir, "fact_deliveries"))


def restaurant_settlement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the daily amount owed to each restaurant for its closed orders."""
    return views.settlement(_load_snapshot(spark, landing_dir, "restaurant_settlement"))


def courier_ledger(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the monthly amount owed to each courier: pay by rating tier, plus tips."""
    return views.ledger(_load_snapshot(spark, landing_dir, "courier_ledger"))


def _load_snapshot(spark: SparkSession, landing_dir: str, *jobs: str) -> Snapshot:
    return warehouse_with(Landing(spark, landing_dir), *jobs).snapshot()
