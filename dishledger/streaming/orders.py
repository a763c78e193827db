"""Streaming jobs that track order state from the document collections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from dishledger.files import materialize
from dishledger.operators.lookups import build_key_set, lookup_table
from dishledger.operators.merge import first_per_key, union_all
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload, decode, valid
from dishledger.sources.landing import ORDER_DOCS, RESTAURANT_DOCS, USER_DOCS
from dishledger.streaming.sink import merge_batches, merge_polls
from dishledger.warehouse.store import Snapshot, Transaction, Warehouse
from dishledger.warehouse.table import (
    BIGINT,
    TEXT,
    TIME,
    MergeMode,
    Partitioning,
    Table,
)

_ORDER_FIELDS = {
    "order_status": TEXT,
    "order_ts": TIME,
    "restaurant_id": TEXT,
    "user_id": TEXT,
}
_VERSION_SCHEMA = {**_ORDER_FIELDS, "is_valid": "boolean", "read_ts": TIME}

ORDER_VERSIONS = Table(
    "order_versions",
    {"seq": BIGINT, "order_key": TEXT, **_VERSION_SCHEMA},
    key=("seq",),
    merge=MergeMode.INSERT_MISSING,
    nullable=tuple(_ORDER_FIELDS),
)
# An order whose latest version is invalid is kept as a tombstone, so that an older version cannot restore it.
LATEST_ORDER_VERSIONS = Table(
    "latest_order_versions",
    {"order_key": TEXT, "last_seq": BIGINT, **_VERSION_SCHEMA, "versions": BIGINT},
    key=("order_key",),
    merge=MergeMode.UPSERT,
    nullable=tuple(_ORDER_FIELDS),
    partitioning=Partitioning("read_ts", follows_key=False),
)

_WAITING_ORDER_SCHEMA = {
    "order_key": TEXT,
    "user_id": TEXT,
    "restaurant_id": TEXT,
    "arrived_ts": TIME,
}
# The first arrival time of each document. For orders, `needs` holds the user and restaurant the order depends on.
ARRIVALS = Table(
    "arrivals",
    {
        "kind": TEXT,
        "id": TEXT,
        "arrived_ts": TIME,
        "needs": "struct<user_id: string, restaurant_id: string>",
    },
    key=("id", "kind"),
    merge=MergeMode.INSERT_MISSING,
    nullable=("needs",),
)
WAITING_ORDERS = Table(
    "waiting_orders", _WAITING_ORDER_SCHEMA, key=("order_key",), merge=MergeMode.REPLACE
)
RELEASED_ORDERS = Table(
    "released_orders",
    {**_WAITING_ORDER_SCHEMA, "released_ts": TIME},
    key=("order_key",),
    merge=MergeMode.APPEND,
)


def current_orders_writer(
    order_docs: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts each order's latest version and version count.

    Out-of-order and duplicate records are tolerated.
    """
    keyed_orders = decode(order_docs, payloads.ORDER).filter("order_key IS NOT NULL")
    versions = keyed_orders.selectExpr(
        "order_key", "seq", *_ORDER_FIELDS, "defect IS NULL AS is_valid", "read_ts"
    )
    return merge_batches(versions, warehouse, "current_orders", _merge_versions)


def read_current_orders(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read(LATEST_ORDER_VERSIONS)
        .filter("is_valid")
        .drop("is_valid", "read_ts")
    )


def _merge_versions(tx: Transaction, versions: DataFrame) -> None:
    new_versions = tx.merge(ORDER_VERSIONS, versions.distinct())
    state_columns = ["last_seq", *_VERSION_SCHEMA]
    updates = new_versions.withColumnRenamed("seq", "last_seq").selectExpr(
        "order_key", *state_columns, "1L AS versions"
    )
    existing = tx.lookup(
        LATEST_ORDER_VERSIONS, build_key_set(new_versions, ["order_key"])
    )
    merged = (
        existing.unionByName(updates)
        .groupBy("order_key")
        .agg(
            max_by(struct(*state_columns), "last_seq").alias("newest"),
            F.sum("versions").alias("versions"),
        )
    )
    tx.merge(LATEST_ORDER_VERSIONS, merged.select("order_key", "newest.*", "versions"))


def waiting_orders_writer(
    user_docs: DataFrame,
    restaurant_docs: DataFrame,
    order_docs: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Build a writer that buffers each order until its user and restaurant have arrived, then releases it exactly once.

    Each stream must arrive in ingestion order, but the three streams may interleave arbitrarily.
    """

    def extract_arrivals(
        records: DataFrame, payload: Payload, kind: str, dependencies_expr: str = "NULL"
    ) -> DataFrame:
        return valid(decode(records, payload)).selectExpr(
            f"'{kind}' AS kind",
            f"{payload.key} AS id",
            "read_ts AS arrived_ts",
            "seq",
            f"{dependencies_expr} AS needs",
        )

    def process_batch(
        tx: Transaction, users: DataFrame, restaurants: DataFrame, orders: DataFrame
    ) -> None:
        arrivals = [
            extract_arrivals(
                orders,
                payloads.ORDER,
                "order",
                dependencies_expr="struct(user_id, restaurant_id)",
            ),
            extract_arrivals(users, payloads.USER, "user"),
            extract_arrivals(
                restaurants, payloads.RESTAURANT_WITHOUT_MENU, "restaurant"
            ),
        ]
        _release_orders(tx, union_all(arrivals))

    streams = {
        USER_DOCS: user_docs,
        RESTAURANT_DOCS: restaurant_docs,
        ORDER_DOCS: order_docs,
    }
    return merge_polls(streams, warehouse, WAITING_ORDERS.name, process_batch)


def read_order_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return all released and waiting orders with an `outcome` of `at_once`, `delayed` or `waiting`."""
    orders = snapshot.read(RELEASED_ORDERS).unionByName(
        snapshot.read(WAITING_ORDERS), allowMissingColumns=True
    )
    outcome_expr = "IF(released_ts IS NULL, 'waiting', IF(released_ts > arrived_ts, 'delayed', 'at_once'))"
    return orders.selectExpr("*", f"{outcome_expr} AS outcome")


def _release_orders(tx: Transaction, arrivals: DataFrame) -> None:
    new_arrivals = tx.merge(
        ARRIVALS, first_per_key(arrivals, ARRIVALS.key, ["arrived_ts", "seq"])
    )
    new_orders = new_arrivals.filter("kind = 'order'").selectExpr(
        "id AS order_key", "needs.*", "arrived_ts"
    )
    orders = tx.read(WAITING_ORDERS).unionByName(new_orders)
    for kind in ("user", "restaurant"):
        dependency_keys = build_key_set(
            orders.selectExpr(f"{kind}_id AS id", f"'{kind}' AS kind"), ARRIVALS.key
        )
        arrival_times = tx.lookup(ARRIVALS, dependency_keys).selectExpr(
            f"id AS {kind}_id", f"arrived_ts AS {kind}_ts"
        )
        orders = orders.join(lookup_table(arrival_times), f"{kind}_id", "left")
    orders = materialize(
        orders.selectExpr(
            "*", "greatest(arrived_ts, user_ts, restaurant_ts) AS released_ts"
        )
    )
    is_ready = "user_ts IS NOT NULL AND restaurant_ts IS NOT NULL"
    tx.merge(RELEASED_ORDERS, orders.filter(is_ready))
    tx.merge(WAITING_ORDERS, orders.filter(f"NOT ({is_ready})"))
