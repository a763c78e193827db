"""Reporting views over the warehouse tables, with source system ids in place of surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dishledger.operators.merge import union_all, with_keys
from dishledger.plans import marts
from dishledger.plans.dimensions import ORDER_TIME
from dishledger.warehouse import tables
from dishledger.warehouse.documents import read_current_documents
from dishledger.warehouse.store import Snapshot
from dishledger.warehouse.table import ROW_ID, Table

# The control total column used to reconcile each fact or mart.
_CONTROL_TOTALS = {
    tables.FACT_PRODUCT_SALES.name: "total_sum",
    tables.FACT_DELIVERIES.name: "tip_sum",
    tables.RESTAURANT_SETTLEMENT.name: "restaurant_reward_sum",
    tables.COURIER_LEDGER.name: "courier_reward_sum",
}
_SALES_PIPELINE_TABLES = (
    tables.STG_EVENTS,
    tables.DIM_USERS,
    tables.DIM_RESTAURANTS,
    tables.DIM_PRODUCTS,
    tables.DIM_TIMESTAMPS,
    tables.DIM_ORDERS,
    tables.FACT_PRODUCT_SALES,
)


def with_source_ids(stored: Snapshot, df: DataFrame, *dimensions: Table) -> DataFrame:
    """Left join each dimension on its surrogate key to add its source id."""
    for table in dimensions:
        df = df.join(
            stored.read(table).select(table.surrogate, *table.key),
            table.surrogate,
            "left",
        )
    return df


def documents(stored: Snapshot) -> DataFrame:
    return union_all(
        read_current_documents(stored, collection).selectExpr(
            f"'{name}' AS collection", "*"
        )
        for name, collection in tables.STG_COLLECTIONS.items()
    )


def read_dimension(stored: Snapshot, table: Table) -> DataFrame:
    """Read a dimension with its surrogate key renamed to `id`."""
    return stored.read(table).withColumnRenamed(table.surrogate, "id")


def products(stored: Snapshot) -> DataFrame:
    return with_source_ids(
        stored, read_dimension(stored, tables.DIM_PRODUCTS), tables.DIM_RESTAURANTS
    ).drop("restaurant_sk")


def orders(stored: Snapshot) -> DataFrame:
    df = with_source_ids(
        stored,
        read_dimension(stored, tables.DIM_ORDERS),
        tables.DIM_RESTAURANTS,
        tables.DIM_USERS,
    )
    return df.selectExpr(
        "id",
        "order_key",
        "order_status",
        "restaurant_id",
        "user_id",
        f"{ORDER_TIME} AS order_ts",
    )


def order_couriers(stored: Snapshot) -> DataFrame:
    df = with_source_ids(
        stored, stored.read_with(tables.ORDER_COURIERS), tables.DIM_COURIERS
    )
    return df.select("order_key", "order_status", "courier_id")


def sales(stored: Snapshot) -> DataFrame:
    df = with_source_ids(
        stored,
        stored.read(tables.FACT_PRODUCT_SALES),
        tables.DIM_ORDERS,
        tables.DIM_PRODUCTS,
    )
    return df.select(
        "order_key",
        "product_id",
        "count",
        "price",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def deliveries(stored: Snapshot) -> DataFrame:
    df = with_source_ids(
        stored,
        stored.read(tables.FACT_DELIVERIES),
        tables.DIM_ORDERS,
        tables.DIM_COURIERS,
    )
    return df.select(
        "delivery_id",
        "order_key",
        "courier_id",
        "rate",
        "tip_sum",
        "delivery_ts",
        "load_ts",
    )


def settlement(stored: Snapshot) -> DataFrame:
    return stored.read(tables.RESTAURANT_SETTLEMENT).select(*tables.SETTLEMENT_COLUMNS)


def settlement_with_staleness(stored: Snapshot) -> DataFrame:
    """Return the settlement, flagging as `stale` the days that no run refreshes as no closed order with sales remains."""
    settled_orders_df = marts.get_settled_orders(stored.read(tables.DIM_ORDERS))
    orders_with_sales_df = with_keys(
        settled_orders_df, stored.read(tables.FACT_PRODUCT_SALES), ["order_sk"]
    )
    active_days_df = orders_with_sales_df.selectExpr(
        *marts.RESTAURANT_DAY_KEY, "true AS is_live"
    ).distinct()
    settlement_df = stored.read(tables.RESTAURANT_SETTLEMENT).join(
        active_days_df, list(marts.RESTAURANT_DAY_KEY), "left"
    )
    return settlement_df.selectExpr(
        *tables.SETTLEMENT_COLUMNS, "is_live IS NULL AS stale"
    )


def ledger(stored: Snapshot) -> DataFrame:
    return stored.read(tables.COURIER_LEDGER).drop(ROW_ID, "courier_sk")


def payees(stored: Snapshot) -> DataFrame:
    """Union both marts into payouts per payee and day or month. Each mart keeps its own counting and rounding rules."""
    marts_by_payee_kind = {
        "restaurant": (settlement(stored), "settlement_date"),
        "courier": (ledger(stored), "make_date(settlement_year, settlement_month, 1)"),
    }
    return union_all(
        df.selectExpr(
            f"'{payee_kind}' AS payee_kind",
            f"{payee_kind}_id AS payee_id",
            f"{payee_kind}_name AS payee_name",
            f"{period_start} AS period_start",
            "orders_count",
            "orders_total_sum",
            "order_processing_fee",
            f"{payee_kind}_reward_sum AS reward",
        )
        for payee_kind, (df, period_start) in marts_by_payee_kind.items()
    )


def load_summary(stored: Snapshot) -> DataFrame:
    """Return each job's stored row count and, for facts and marts, a control total."""
    job_tables = [tables.STG_RANKS, tables.STG_LOYALTY_USERS, tables.STG_EVENTS]
    job_tables += [
        tables.STG_COURIERS,
        tables.STG_DELIVERIES,
        *tables.DIMENSIONS,
        *tables.FACTS,
        *tables.MARTS,
    ]
    dfs_by_job = {table.name: stored.read(table) for table in job_tables}
    dfs_by_job["stg_documents"] = union_all(
        stored.read(collection.keys) for collection in tables.STG_COLLECTIONS.values()
    )
    dfs_by_job["order_couriers"] = stored.read(tables.ORDER_COURIERS)
    return totals(stored.spark, dfs_by_job)


def sales_progress(stored: Snapshot) -> DataFrame:
    """Return the row count and cursor of each sales pipeline job. The cursor is -1 until the job accepts a row."""
    cursors = {
        table.name: stored.cursor(table.name) for table in _SALES_PIPELINE_TABLES
    }
    when_clauses = " ".join(
        f"WHEN '{job}' THEN {-1 if cursor is None else cursor}L"
        for job, cursor in cursors.items()
    )
    counts_df = totals(
        stored.spark,
        {table.name: stored.read(table) for table in _SALES_PIPELINE_TABLES},
    )
    return counts_df.selectExpr(
        "job", "row_count", f"CASE job {when_clauses} END AS last_loaded"
    )


def quarantine(stored: Snapshot) -> DataFrame:
    """Return all quarantined records, each with the name of its target table."""
    return union_all(
        stored.read(table.quarantine).selectExpr(f"'{table.name}' AS target", "*")
        for table in tables.ALL
    )


def totals(spark: SparkSession, dfs_by_job: Mapping[str, DataFrame]) -> DataFrame:
    """Count and sum several tables in one aggregation. A zero row per job keeps empty tables in the result."""
    zero_rows = ", ".join(
        f"('{job}', 0, {0 if job in _CONTROL_TOTALS else 'NULL'})" for job in dfs_by_job
    )
    dfs = [
        spark.sql(f"SELECT * FROM VALUES {zero_rows} AS zeros(job, row_count, amount)")
    ]
    for job, df in dfs_by_job.items():
        amount_expr = _CONTROL_TOTALS.get(job, "NULL")
        dfs.append(
            df.selectExpr(
                f"'{job}' AS job", "1 AS row_count", f"{amount_expr} AS amount"
            )
        )
    agg_exprs = [
        "sum(row_count) AS row_count",
        "sum(CAST(amount AS decimal(19,5))) AS amount",
    ]
    return union_all(dfs).groupBy("job").agg(*map(expr, agg_exprs))
