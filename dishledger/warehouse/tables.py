"""Warehouse table definitions, grouped by layer."""

from typing import NamedTuple

from dishledger.operators.constraints import any_null
from dishledger.plans.facts import DELIVERY_IMMUTABLE_COLUMNS, SALE_KEY
from dishledger.plans.marts import COURIER_MONTH_KEY, RESTAURANT_DAY_KEY
from dishledger.warehouse.table import (
    BIGINT,
    CENTS,
    DATE,
    FIRST_LOAD,
    INT,
    MONEY,
    ROW_ID,
    TEXT,
    TIME,
    WITHHELD,
    Grain,
    MergeMode,
    Partitioning,
    Table,
)

# Staging

STG_RANKS = Table(
    "stg_ranks",
    {
        "id": BIGINT,
        "name": TEXT,
        "bonus_percent": MONEY,
        "min_payment_threshold": MONEY,
    },
    key=("id",),
    merge=MergeMode.UPSERT,
    checks=("bonus_percent >= 0", "min_payment_threshold >= 0"),
)
STG_LOYALTY_USERS = Table(
    "stg_loyalty_users",
    {"id": BIGINT, "order_user_id": TEXT},
    key=("id",),
    merge=MergeMode.INSERT_MISSING,
)
STG_EVENTS = Table(
    "stg_events",
    {"id": BIGINT, "event_ts": TIME, "event_type": TEXT, "event_value": TEXT},
    key=("id",),
    merge=MergeMode.APPEND,
    holds_json=True,
)


class StagedCollection(NamedTuple):
    """`keys` has one row per document, whose `body_seq` references its current JSON in the append-only `bodies`."""

    keys: Table
    bodies: Table


def _staged_collection(name: str) -> StagedCollection:
    seq_columns = dict.fromkeys(("first_seq", "last_seq", "body_seq"), BIGINT)
    version_columns = {
        "object_id": TEXT,
        "update_ts": TIME,
        **seq_columns,
        "digest": "binary",
    }
    keys = Table(
        name,
        version_columns,
        key=("object_id",),
        merge=MergeMode.UPSERT,
        surrogate="first_seq",
        fixed=("update_ts", "first_seq"),
        partitioning=Partitioning("update_ts", follows_key=False),
        arranged=True,
    )
    bodies = Table(
        f"{name}_bodies",
        {**version_columns, "object_value": TEXT},
        key=("last_seq",),
        merge=MergeMode.APPEND,
        nullable=("object_value",),
        holds_json=True,
    )
    return StagedCollection(keys, bodies)


STG_USERS = _staged_collection("stg_users")
STG_RESTAURANTS = _staged_collection("stg_restaurants")
STG_ORDERS = _staged_collection("stg_orders")
STG_COLLECTIONS = {
    "users": STG_USERS,
    "restaurants": STG_RESTAURANTS,
    "orders": STG_ORDERS,
}

# The courier service's latest responses, and append-only logs of all its responses. Downstream layers read
# the logs so that they don't miss a poll when they run less often than staging.
_ENVELOPE_COLUMNS = {
    "object_id": TEXT,
    "object_value": TEXT,
    "first_seq": BIGINT,
    "load_ts": TIME,
}
STG_COURIERS = Table(
    "stg_couriers", _ENVELOPE_COLUMNS, key=("object_id",), merge=MergeMode.REPLACE
)
STG_DELIVERIES = Table(
    "stg_deliveries", _ENVELOPE_COLUMNS, key=("object_id",), merge=MergeMode.REPLACE
)
_POLL_COLUMNS = {**_ENVELOPE_COLUMNS, "last_seq": BIGINT}
STG_COURIER_POLLS = Table(
    "stg_courier_polls",
    _POLL_COLUMNS,
    ("object_id", "load_ts"),
    MergeMode.APPEND,
    holds_json=True,
)
STG_DELIVERY_POLLS = Table(
    "stg_delivery_polls",
    _POLL_COLUMNS,
    ("object_id", "load_ts"),
    MergeMode.APPEND,
    holds_json=True,
)

# Dimensions

DIM_USERS = Table(
    "dim_users",
    {"user_sk": BIGINT, "user_id": TEXT, "user_name": TEXT, "user_login": TEXT},
    key=("user_id",),
    merge=MergeMode.INSERT_MISSING,
    surrogate="user_sk",
)
DIM_RESTAURANTS = Table(
    "dim_restaurants",
    {
        "restaurant_sk": BIGINT,
        "restaurant_id": TEXT,
        "restaurant_name": TEXT,
        "active_from": TIME,
        "active_to": TIME,
    },
    key=("restaurant_id",),
    merge=MergeMode.INSERT_MISSING,
    surrogate="restaurant_sk",
)
DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_sk": BIGINT,
        "product_id": TEXT,
        "product_name": TEXT,
        "product_price": MONEY,
        "active_from": TIME,
        "active_to": TIME,
        "restaurant_sk": BIGINT,
    },
    key=("product_id",),
    merge=MergeMode.INSERT_MISSING,
    surrogate="product_sk",
    checks=("product_price >= 0",),
    parents=(DIM_RESTAURANTS,),
)
DIM_TIMESTAMPS = Table(
    "dim_timestamps",
    {
        "timestamp_sk": BIGINT,
        "ts": TIME,
        "year": INT,
        "month": INT,
        "day": INT,
        "time": TEXT,
        "date": DATE,
    },
    key=("ts",),
    merge=MergeMode.INSERT_MISSING,
    surrogate="timestamp_sk",
    checks=("year BETWEEN 2020 AND 2499",),
)
DIM_COURIERS = Table(
    "dim_couriers",
    {"courier_sk": BIGINT, "courier_id": TEXT, "courier_name": TEXT},
    key=("courier_id",),
    merge=MergeMode.UPSERT,
    surrogate="courier_sk",
    fixed=("courier_sk",),
)
# `filed_on` is the order's date when it was first loaded. The order and its facts are partitioned by that
# date, so they stay in the same partition if a replay changes `order_day`.
DIM_ORDERS = Table(
    "dim_orders",
    {
        "order_sk": BIGINT,
        "order_key": TEXT,
        "order_status": TEXT,
        "restaurant_sk": BIGINT,
        "timestamp_sk": BIGINT,
        "user_sk": BIGINT,
        "order_day": DATE,
        "filed_on": DATE,
    },
    key=("order_key",),
    merge=MergeMode.UPSERT,
    surrogate="order_sk",
    fixed=("order_sk", "filed_on"),
    parents=(DIM_RESTAURANTS, DIM_TIMESTAMPS, DIM_USERS),
    partitioning=Partitioning("filed_on", follows_key=False, grain=Grain.DAY),
    indexed=True,
)
ORDER_COURIERS = DIM_ORDERS.side_table(
    "order_couriers", {"courier_sk": BIGINT}, parents=(DIM_COURIERS,)
)

# Facts

_BY_ORDER_DAY = Partitioning("filed_on", grain=Grain.DAY)
# `source_id` is the offset of the last accepted event or feed record applied to a row.
_LINEAGE_COLUMNS = {ROW_ID: BIGINT, FIRST_LOAD: INT, "source_id": BIGINT}
_SALE_MEASURES = {
    "count": INT,
    "price": MONEY,
    "total_sum": MONEY,
    "bonus_payment": MONEY,
    "bonus_grant": MONEY,
}
FACT_PRODUCT_SALES = Table(
    "fact_product_sales",
    {
        "order_sk": BIGINT,
        "product_sk": BIGINT,
        **_SALE_MEASURES,
        "filed_on": DATE,
        **_LINEAGE_COLUMNS,
    },
    key=SALE_KEY,
    merge=MergeMode.UPSERT,
    lineage=("source_id",),
    checks=tuple(f"{measure} >= 0" for measure in _SALE_MEASURES),
    parents=(DIM_ORDERS, DIM_PRODUCTS),
    partitioning=_BY_ORDER_DAY,
    arranged=True,
)
# One row per payment validation attempt. `rejection` is null if the payment was accepted.
PAYMENT_VERDICTS = Table(
    "payment_verdicts",
    {"event_id": BIGINT, "load_no": INT, "rejection": TEXT},
    key=(),
    merge=MergeMode.APPEND,
    nullable=("rejection",),
)
FACT_DELIVERIES = Table(
    "fact_deliveries",
    {
        "delivery_id": TEXT,
        "order_sk": BIGINT,
        "courier_sk": BIGINT,
        "rate": INT,
        "tip_sum": CENTS,
        "delivery_ts": TIME,
        "load_ts": TIME,
        "filed_on": DATE,
        **_LINEAGE_COLUMNS,
    },
    key=("delivery_id",),
    merge=MergeMode.UPSERT,
    fixed=DELIVERY_IMMUTABLE_COLUMNS,
    lineage=("source_id",),
    checks=("rate BETWEEN 1 AND 5",),
    parents=(DIM_ORDERS, DIM_COURIERS),
    partitioning=_BY_ORDER_DAY,
)
# Maps each delivery to its stored order and partition date, since a later poll may reference a different order.
DELIVERY_DAYS = Table(
    "delivery_days",
    {"delivery_id": TEXT, "order_sk": BIGINT, "filed_on": DATE},
    key=("delivery_id",),
    merge=MergeMode.INSERT_MISSING,
    indexed=True,
)

# Marts

SETTLEMENT_COLUMNS = {
    "restaurant_id": TEXT,
    "restaurant_name": TEXT,
    "settlement_date": DATE,
    "orders_count": BIGINT,
    "orders_total_sum": CENTS,
    "orders_bonus_payment_sum": CENTS,
    "orders_bonus_granted_sum": CENTS,
    "order_processing_fee": CENTS,
    "restaurant_reward_sum": CENTS,
}
_SETTLEMENT_AMOUNT_COLUMNS = tuple(
    name for name, sql_type in SETTLEMENT_COLUMNS.items() if sql_type == CENTS
)
# Rows are never deleted. A day is flagged as withheld while any of its amounts overflows its column type.
RESTAURANT_SETTLEMENT = Table(
    "restaurant_settlement",
    {
        ROW_ID: BIGINT,
        "restaurant_sk": BIGINT,
        **SETTLEMENT_COLUMNS,
        WITHHELD: "boolean",
    },
    key=RESTAURANT_DAY_KEY,
    merge=MergeMode.UPSERT,
    fixed=("restaurant_name",),
    nullable=_SETTLEMENT_AMOUNT_COLUMNS,
    checks=(f"{WITHHELD} OR NOT {any_null(_SETTLEMENT_AMOUNT_COLUMNS)}",),
    parents=(DIM_RESTAURANTS,),
    partitioning=Partitioning("settlement_date"),
)
COURIER_LEDGER = Table(
    "courier_ledger",
    {
        ROW_ID: BIGINT,
        "courier_sk": BIGINT,
        "courier_id": TEXT,
        "courier_name": TEXT,
        "settlement_year": INT,
        "settlement_month": INT,
        "orders_count": BIGINT,
        "orders_total_sum": CENTS,
        "rate_avg": "decimal(3,2)",
        "order_processing_fee": CENTS,
        "courier_order_sum": CENTS,
        "courier_tips_sum": CENTS,
        "courier_reward_sum": CENTS,
    },
    key=COURIER_MONTH_KEY,
    merge=MergeMode.MIRROR,
    checks=("settlement_month BETWEEN 1 AND 12",),
    parents=(DIM_COURIERS,),
    partitioning=Partitioning(
        "make_date(settlement_year, settlement_month, 1)", grain=Grain.MONTH
    ),
    sorted_by=("courier_id", "settlement_year", "settlement_month"),
)

STAGING = (
    STG_RANKS,
    STG_LOYALTY_USERS,
    STG_EVENTS,
    *(table for collection in STG_COLLECTIONS.values() for table in collection),
    STG_COURIERS,
    STG_DELIVERIES,
    STG_COURIER_POLLS,
    STG_DELIVERY_POLLS,
)
DIMENSIONS = (
    DIM_USERS,
    DIM_RESTAURANTS,
    DIM_PRODUCTS,
    DIM_TIMESTAMPS,
    DIM_COURIERS,
    DIM_ORDERS,
)
FACTS = (FACT_PRODUCT_SALES, FACT_DELIVERIES)
MARTS = (RESTAURANT_SETTLEMENT, COURIER_LEDGER)
ALL = (
    *STAGING,
    *DIMENSIONS,
    ORDER_COURIERS,
    *FACTS,
    PAYMENT_VERDICTS,
    DELIVERY_DAYS,
    *MARTS,
)
