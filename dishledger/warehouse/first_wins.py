"""Append-only, first-write-wins tables. Later rows with the same key are rejected and recorded with a reason."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.files import (
    StorageDirectory,
    materialize_with_aggregate,
    create_scratch_dir,
)
from dishledger.functions import times
from dishledger.operators.lookups import build_key_set, prepare_for_skew_join
from dishledger.operators.merge import union_all
from dishledger.operators.verdicts import first_match_sql
from dishledger.plans import current
from dishledger.session import run_concurrently
from dishledger.sources.decoding import decode, valid
from dishledger.sources.landing import DELIVERY_FEED, Landing
from dishledger.sources.payloads import DELIVERY
from dishledger.warehouse.batches import ConstraintError
from dishledger.warehouse.store import Snapshot, Warehouse
from dishledger.warehouse.table import (
    BIGINT,
    CENTS,
    INT,
    MONEY,
    TEXT,
    TIME,
    MergeMode,
    Table,
)

# A row's position in its source, also used to order rows within a batch.
_POSITION_COLUMNS = {"record_id": BIGINT, "line_no": INT}
_AMOUNT_COLUMNS = dict.fromkeys(
    ("price", "product_cost", "bonus_payment", "bonus_grant"), MONEY
)

FIRST_SALES = Table(
    "first_sales",
    {
        "order_key": TEXT,
        "product_id": TEXT,
        **_POSITION_COLUMNS,
        "quantity": INT,
        **_AMOUNT_COLUMNS,
    },
    key=("order_key", "product_id"),
    merge=MergeMode.APPEND,
)
FIRST_DELIVERIES = Table(
    "first_deliveries",
    {
        "delivery_id": TEXT,
        **_POSITION_COLUMNS,
        "order_key": TEXT,
        "courier_id": TEXT,
        "rate": INT,
        "tip_sum": CENTS,
        "delivery_ts": TIME,
    },
    key=("delivery_id",),
    merge=MergeMode.APPEND,
)


def conflicts_table(table: Table) -> Table:
    """Define the table of rows rejected from `table`, each with the `record_id` of the row it conflicts with."""
    columns = {
        **_POSITION_COLUMNS,
        **{name: table.columns[name] for name in table.key},
        "reason": TEXT,
        "holder_id": BIGINT,
    }
    return Table(
        f"{table.name}_refused",
        columns,
        tuple(_POSITION_COLUMNS),
        MergeMode.INSERT_MISSING,
    )


def append_batch(
    warehouse: Warehouse, table: Table, batch: DataFrame, strict: bool = False
) -> None:
    """Append the first row for each new key and write all other rows to the conflicts table.

    With `strict`, any conflict raises `ConstraintError` and nothing from the batch is stored.
    """
    key_columns = list(table.key)
    position_sql = f"struct({', '.join(_POSITION_COLUMNS)})"
    reason_sql = first_match_sql(
        {
            "already_stored": "stored_id IS NOT NULL",
            "repeated_in_batch": f"{position_sql} != first",
        }
    )
    with warehouse.transaction() as tx:
        existing = (
            tx.lookup(table, build_key_set(batch, key_columns))
            if tx.has(table)
            else tx.read(table)
        )
        candidates = batch.selectExpr(
            *key_columns, f"{position_sql} AS place", "NULL AS stored_id"
        ).union(existing.selectExpr(*key_columns, "NULL", "record_id"))
        first_per_key = candidates.groupBy(key_columns).agg(
            F.min("place").alias("first"), F.max("stored_id").alias("stored_id")
        )
        validated = batch.join(
            prepare_for_skew_join(first_per_key), key_columns
        ).selectExpr(
            *table.columns,
            f"{reason_sql} AS reason",
            "coalesce(stored_id, first.record_id) AS holder_id",
        )
        validated, conflict_count = materialize_with_aggregate(
            validated, "count(reason)"
        )
        if strict and conflict_count:
            raise ConstraintError(table.name, f"unique ({', '.join(key_columns)})")
        writes = (table, validated.filter("reason IS NULL")), (
            conflicts_table(table),
            validated.filter("reason IS NOT NULL"),
        )
        run_concurrently(tx.spark, *(partial(tx.merge, *write) for write in writes))


def append_by_month(
    warehouse: Warehouse, table: Table, rows: DataFrame, time: str, strict: bool = False
) -> None:
    """Append one batch per calendar month of the column `time`, oldest first. The rows are computed only once."""
    scratch_dir = StorageDirectory(
        warehouse.spark, create_scratch_dir(warehouse.spark, table.name)
    )
    rows_with_month = rows.selectExpr(
        *table.typed_columns, f"{times.month_start(time)} AS month"
    )
    rows_with_month.write.options(**scratch_dir.parquet_options).partitionBy(
        "month"
    ).parquet(scratch_dir.path("rows"))
    for month_dir in scratch_dir.subfolders("rows"):
        append_batch(
            warehouse,
            table,
            warehouse.spark.read.schema(table.schema).parquet(
                scratch_dir.path(month_dir)
            ),
            strict,
        )


def append_history(
    warehouse: Warehouse, landing: Landing, strict: bool = False
) -> Snapshot:
    """Backfill the lines of all valid payments and all valid delivery records in monthly batches."""
    sales = current.explode_payment_lines(current.payments(landing)).withColumnRenamed(
        "event_id", "record_id"
    )
    delivery_records = valid(decode(landing.read(DELIVERY_FEED), DELIVERY))
    deliveries = delivery_records.selectExpr(
        *DELIVERY.columns, "read_ts", "seq AS record_id", "0 AS line_no"
    ).distinct()
    run_concurrently(
        warehouse.spark,
        partial(append_by_month, warehouse, FIRST_SALES, sales, "event_ts", strict),
        partial(
            append_by_month, warehouse, FIRST_DELIVERIES, deliveries, "read_ts", strict
        ),
    )
    return warehouse.snapshot()


def read_key_conflicts(snapshot: Snapshot) -> DataFrame:
    """Return the rejected sales and deliveries. Deliveries have a single-column key, so their `key_2` is empty."""
    targets = {
        "sales": (FIRST_SALES, "order_key", "product_id"),
        "deliveries": (FIRST_DELIVERIES, "delivery_id", "''"),
    }
    return union_all(
        snapshot.read(conflicts_table(table)).selectExpr(
            f"'{target}' AS target",
            *_POSITION_COLUMNS,
            f"{key_1} AS key_1",
            f"{key_2} AS key_2",
            "reason",
            "holder_id",
        )
        for target, (table, key_1, key_2) in targets.items()
    )
