"""Export tables for downstream consumers, partitioned by day or month."""

from datetime import date

from pyspark.sql import DataFrame

from dishledger.functions import times
from dishledger.operators.lookups import range_partitioned_join
from dishledger.plans.dimensions import ORDER_TIME
from dishledger.warehouse import tables
from dishledger.warehouse.store import Snapshot, Warehouse
from dishledger.warehouse.table import (
    DATE,
    INT,
    MONEY,
    TEXT,
    TIME,
    Grain,
    MergeMode,
    Partitioning,
    Table,
)

SALES_STAR = Table(
    "sales_star",
    {
        "order_key": TEXT,
        "product_id": TEXT,
        "product_name": TEXT,
        "order_status": TEXT,
        "order_ts": TIME,
        "order_day": DATE,
        "restaurant_id": TEXT,
        "restaurant_name": TEXT,
        "user_id": TEXT,
        "user_name": TEXT,
        "count": INT,
        "total_sum": MONEY,
        "bonus_payment": MONEY,
        "bonus_grant": MONEY,
    },
    key=("order_key", "product_id"),
    merge=MergeMode.REPLACE,
    partitioning=Partitioning("order_day", grain=Grain.DAY),
    arranged=True,
)
SETTLEMENT_BY_MONTH = Table(
    "settlement_by_month",
    tables.SETTLEMENT_COLUMNS,
    key=("restaurant_id", "settlement_date"),
    merge=MergeMode.REPLACE,
    partitioning=Partitioning("settlement_date", grain=Grain.MONTH),
)


def sales_star(snapshot: Snapshot) -> DataFrame:
    """Join each sale to its order, product, restaurant and user. The restaurant comes from the order, not the product."""
    orders = (
        snapshot.read(tables.DIM_ORDERS)
        .join(snapshot.read(tables.DIM_RESTAURANTS), "restaurant_sk")
        .join(snapshot.read(tables.DIM_USERS), "user_sk")
        .selectExpr("*", f"{ORDER_TIME} AS order_ts")
    )
    products = snapshot.read(tables.DIM_PRODUCTS).select(
        "product_sk", "product_id", "product_name"
    )
    sales = snapshot.read(tables.FACT_PRODUCT_SALES).join(products, "product_sk")
    join_keys = ["filed_on", "order_sk"]

    def select_export_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *join_keys, *(name for name in df.columns if name in SALES_STAR.columns)
        )

    return range_partitioned_join(
        select_export_columns(sales), select_export_columns(orders), join_keys
    ).select(*SALES_STAR.columns)


def export_sales_star(warehouse: Warehouse) -> DataFrame:
    """Overwrite the denormalized sales export and return the written rows."""
    with warehouse.transaction() as tx:
        return tx.merge(SALES_STAR, sales_star(tx))


def store_settlement_by_month(warehouse: Warehouse, settlement: DataFrame) -> None:
    with warehouse.transaction() as tx:
        tx.merge(SETTLEMENT_BY_MONTH, settlement)


def restate_month(
    warehouse: Warehouse, new_settlement: DataFrame, month: date
) -> DataFrame:
    """Overwrite one month's partition with its recomputed rows, leaving all other partitions untouched.

    Returns the whole table, with each row's `previous_reward_sum`, which is null for a new row.
    """
    table = SETTLEMENT_BY_MONTH
    with warehouse.transaction() as tx:
        previous_rewards = tx.read(table).selectExpr(
            *table.key, "restaurant_reward_sum AS previous_reward_sum"
        )
        tx.merge(
            table,
            new_settlement.filter(times.in_month("settlement_date", month)),
            within=[f"{month:%Y-%m}"],
        )
    return (
        tx.read(table)
        .join(previous_rewards, list(table.key), "left")
        .select(*table.columns, "previous_reward_sum")
    )
