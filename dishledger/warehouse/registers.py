"""Tables loaded directly from the sources, keyed by natural keys and without dimension lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from dishledger.files import materialize
from dishledger.operators.merge import (
    deduplicate_by_key,
    last_per_key,
    with_keys,
    without_keys,
)
from dishledger.operators.ordering import (
    add_row_numbers,
    add_running_aggregates,
    sort_into_range_partitions,
    total,
)
from dishledger.plans import current
from dishledger.sources.decoding import decode
from dishledger.sources.payloads import LINE_NUMERIC_FIELDS, ORDER
from dishledger.warehouse.core_jobs import next_surrogate_key
from dishledger.warehouse.store import Warehouse
from dishledger.warehouse.table import (
    BIGINT,
    INT,
    MONEY,
    TEXT,
    TIME,
    MergeMode,
    Partitioning,
    Table,
)

ORDER_NUMBERS = Table(
    "order_numbers",
    {"order_key": TEXT, "id": BIGINT, "batch": INT, "first_seq": BIGINT},
    key=("order_key",),
    merge=MergeMode.APPEND,
    surrogate="id",
)
SALES_LINES = Table(
    "sales_lines",
    {
        "order_id": TEXT,
        "product_id": TEXT,
        "event_id": BIGINT,
        "event_ts": TIME,
        "price": MONEY,
        "quantity": INT,
        "product_cost": MONEY,
        "bonus_payment": MONEY,
        "bonus_grant": MONEY,
    },
    key=("order_id", "product_id"),
    merge=MergeMode.UPSERT,
    partitioning=Partitioning("event_ts", follows_key=False),
)
STRICT_ORDERS = Table(
    "strict_orders",
    {
        "order_key": TEXT,
        "order_ts": TIME,
        "order_status": TEXT,
        "restaurant_id": TEXT,
        "user_id": TEXT,
        "update_ts": TIME,
        "first_read_ts": TIME,
    },
    key=("order_key",),
    merge=MergeMode.UPSERT,
    fixed=("first_read_ts",),
    partitioning=Partitioning("first_read_ts", follows_key=False),
)


def assign_order_numbers(warehouse: Warehouse, records: DataFrame, batch: int) -> None:
    """Assign gapless sequential ids to new orders, in arrival order."""
    keyed_records = decode(records, ORDER.only("order_key")).filter(
        "order_key IS NOT NULL"
    )
    first_seen = (
        keyed_records.groupBy("order_key")
        .agg(F.min("seq").alias("first_seq"))
        .withColumn("batch", lit(batch))
    )
    with warehouse.transaction() as tx:
        new_orders = without_keys(first_seen, tx.read(ORDER_NUMBERS), ORDER_NUMBERS.key)
        tx.merge(
            ORDER_NUMBERS,
            add_row_numbers(
                new_orders,
                ["first_seq"],
                "id",
                start=next_surrogate_key(tx, ORDER_NUMBERS),
            ),
        )


def merge_sales_lines(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Upsert a batch of valid payments and return each row's action: inserted, updated, unchanged or kept."""
    key_columns = list(SALES_LINES.key)
    lines = current.explode_payment_lines(payments).withColumnRenamed(
        "order_key", "order_id"
    )
    batch = materialize(
        last_per_key(
            lines.select(*SALES_LINES.columns, "line_no"),
            key_columns,
            ["event_id", "line_no"],
        )
    )
    with warehouse.transaction() as tx:
        tx.merge(SALES_LINES, batch)

    def select_for_diff(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *key_columns,
            f"event_id AS {alias}_event",
            f"struct({', '.join(LINE_NUMERIC_FIELDS)}) AS {alias}",
        )

    action_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                     WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    diff = select_for_diff(tx.start.read(SALES_LINES), "old").join(
        select_for_diff(batch, "new"), key_columns, "full"
    )
    return diff.selectExpr(
        *key_columns,
        f"{action_sql} AS action",
        "old.product_cost AS old_cost",
        "coalesce(new.product_cost, old.product_cost) AS new_cost",
        "coalesce(new_event, old_event) AS event_id",
    )


def load_orders_strictly(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load only the polls in which every record is valid, and return one summary row per poll.

    The polls must be newer than those already loaded. All are validated in one pass, with the same result
    as loading them sequentially.
    """
    decoded = decode(records, ORDER).selectExpr(
        "seq", "read_ts", *ORDER.columns, "defect IS NOT NULL AS invalid"
    )
    versions = materialize(decoded.dropDuplicates(["seq"]))
    aggregates = [
        "count(*) AS records",
        "count_if(invalid) AS invalid_records",
        "NOT bool_or(invalid) AS committed",
    ]
    poll_stats = materialize(versions.groupBy("read_ts").agg(*map(expr, aggregates)))
    committed = with_keys(
        versions, poll_stats.filter("committed"), ["read_ts"]
    ).selectExpr("*", "read_ts AS first_read_ts")
    with warehouse.transaction() as tx:
        tx.merge(
            STRICT_ORDERS,
            deduplicate_by_key(
                committed, ["order_key"], ["read_ts", "seq"], first=STRICT_ORDERS.fixed
            ),
        )

    insert_counts = (
        tx.read(STRICT_ORDERS)
        .groupBy(col("first_read_ts").alias("read_ts"))
        .agg(count("*").alias("added"))
    )
    history = sort_into_range_partitions(
        poll_stats.join(insert_counts, "read_ts", "full"), [], ["read_ts"]
    )
    running_totals = add_running_aggregates(history, [], orders_after=total("added"))
    return running_totals.filter("records IS NOT NULL").select(
        *poll_stats.columns, "orders_after"
    )
