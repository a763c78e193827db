"""Shuffle count tests for batches that are too large to broadcast. All test data is synthetic."""

import re
import shutil

import pytest

from dishledger.operators.verdicts import (
    filter_accepted,
    collapse_accepted,
    collapse_repeated,
    validate_rows,
)
from dishledger.plans import dimensions, staging
from dishledger.sources.landing import LOYALTY_OUTBOX, ORDER_DOCS, Landing
from dishledger.sources.payloads import ORDER
from dishledger.warehouse import (
    batches,
    core_jobs,
    documents,
    exports,
    mart_jobs,
    tables,
    views,
)
from dishledger.warehouse.batches import BatchWriter
from dishledger.warehouse.layout import Layout
from dishledger.warehouse.load import resolve_job_dependencies, run_jobs
from dishledger.warehouse.store import Warehouse
from dishledger.warehouse.table import Grain, MergeMode, Partitioning, Table
from tests.builders import LandingBuilder, make_payment_line
from tests.comparison import assert_same_rows, explain_plan, count_shuffled_rows

READINGS_COLUMNS = {"id": "bigint", "value": "bigint", "day": "date"}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture
def write_plans(configure, monkeypatch) -> dict[str, str]:
    """Capture the query plan of each table's latest write, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    original_write, plans = BatchWriter._write, {}

    def spy_write(writer, df, metrics):
        plans[writer.table.name] = explain_plan(df)
        return original_write(writer, df, metrics)

    monkeypatch.setattr(BatchWriter, "_write", spy_write)
    return plans


@pytest.mark.parametrize(
    "merge, buckets",
    [(MergeMode.UPSERT, 1), (MergeMode.UPSERT, 3), (MergeMode.MIRROR, 1)],
)
def test_merge_shuffles_rewritten_rows_once(
    spark, tmp_path, write_plans, merge, buckets
):
    table = Table(
        "readings",
        READINGS_COLUMNS,
        ("id",),
        merge,
        partitioning=Partitioning("day", False, Grain.DAY),
    )
    old_df = spark.range(100).selectExpr(
        "id", "0L AS value", "DATE '2024-01-01' + int(id % 2) AS day"
    )
    new_df = spark.range(50, 150).selectExpr(
        "id", "id % 5 AS value", "DATE '2024-01-01' + int(id % 3) AS day"
    )
    with Warehouse(spark, str(tmp_path), Layout(buckets)).transaction() as tx:
        tx.merge(table, old_df)
        tx.merge(table, new_df)
    assert_same_rows(
        tx.read(table),
        new_df if merge is MergeMode.MIRROR else new_df.union(old_df.filter("id < 50")),
    )
    assert count_shuffles(write_plans["readings"]) == 1


def test_only_documents_that_unwrapping_may_change_are_parsed_twice(spark, tmp_path):
    sources = LandingBuilder()
    sources.order("plain", "r1", "u1", "2024-01-31 10:00:00", "OPEN")
    sources.order("plain", {"$oid": "r1"}, "u1", {"$date": "2024-01-31T10:00:00.5Z"})
    sources.order("early", "r1", "u1", "1999-01-31 10:00:00")
    sources.order("wrapped", "r1", "u1", "2024-01-31 10:00:00", {"$oid": "CLOSED"})
    sources.order("escaped", "r1", "é", "2024-01-31 10:00:00")
    sources.order("undated", "r1", "u1", "soon")
    sources.document("order_docs", "old", update_ts="2020-01-01 00:00:00")
    sources.record("order_docs", {"_id": "timeless"})
    raw_df = Landing(spark, sources.write(tmp_path)).read(ORDER_DOCS)
    decoded_df = staging.decode_documents(raw_df, ORDER)
    expected_df = dimensions.decode_staged(
        filter_accepted(staging.documents(raw_df)), ORDER
    )
    assert_same_rows(decoded_df.drop("object_value"), expected_df.drop("object_value"))
    reparsed_df = decoded_df.filter("object_value IS NOT NULL").select("order_key")
    assert_same_rows(reparsed_df, [("wrapped",), ("escaped",), ("undated",)])


def test_change_detection_shuffles_only_updates_when_batch_adds_partitions(
    spark, warehouse, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    materialize, shuffled = batches.materialize, []
    monkeypatch.setattr(
        batches,
        "materialize",
        lambda df: shuffled.append(count_shuffled_rows(df)) or materialize(df),
    )
    table = Table(
        "readings",
        READINGS_COLUMNS,
        ("id",),
        MergeMode.UPSERT,
        partitioning=Partitioning("day", grain=Grain.DAY),
    )
    readings_df = spark.range(2_000).selectExpr(
        "id", "DATE '2024-01-01' + int(id DIV 1000) AS day"
    )
    with warehouse.transaction() as tx:
        tx.merge(table, readings_df.filter("id < 1000").selectExpr("*", "0 AS value"))
        tx.merge(table, readings_df.filter("id >= 995").selectExpr("*", "1 AS value"))
    assert_same_rows(
        tx.read(table).drop("day"), [(key, int(key >= 995)) for key in range(2_000)]
    )
    assert tx.changes(table) == (2_000, 5, 0) and shuffled == [10]


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> Warehouse:
    sources = LandingBuilder()
    folder = tmp_path_factory.mktemp("first_load")
    sources.user("u1", "Some Guest")
    sources.restaurant("r1", "Pasta Place", p1=10, p2=20)
    sources.restaurant("r2", "Steak Stop")
    for order, restaurant in (("o1", "r1"), ("o2", "r2"), ("o3", "r1")):
        sources.order(order, restaurant, "u1", "2024-01-31 10:00:00")
        sources.payment(
            order, make_payment_line("p1", 1, 10), make_payment_line("p2", 1, 20)
        )
    sources.order("unpaid", "r2", "u1", "2024-01-30 10:00:00")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    run_jobs(
        warehouse,
        resolve_job_dependencies("fact_product_sales"),
        Landing(spark, sources.write(folder / "landing")),
    )
    return warehouse


@pytest.fixture
def with_sales(spark, first_load, tmp_path) -> Warehouse:
    """Return a copy of the warehouse after its first load."""
    return Warehouse(
        spark, shutil.copytree(first_load.folder.root, str(tmp_path / "warehouse"))
    )


def test_large_settlement_refresh_does_not_shuffle_sales_lines(
    with_sales, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    original_settle, shuffled = mart_jobs._settle, []

    def spy_settle(tx, orders_df, sales_df):
        shuffled.append(count_shuffled_rows(sales_df))
        original_settle(tx, orders_df, sales_df)

    monkeypatch.setattr(mart_jobs, "_settle", spy_settle)
    with with_sales.transaction() as tx:
        mart_jobs.refresh_settlement(
            tx, tx.read(tables.DIM_ORDERS).filter("order_key = 'o1'")
        )
    assert_same_rows(
        views.settlement(tx).select("restaurant_id", "orders_total_sum"), [("r1", 60)]
    )
    assert shuffled == [0]


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark, configure):
    df = spark.range(105).union(spark.range(50, 52)).selectExpr("id", "id % 100 AS key")
    validated_df = validate_rows(
        df,
        ["*"],
        record_id="id",
        reason="IF(id IN (50, 101), 'odd', NULL)",
        payload="'text'",
    )
    for threshold, max_shuffled_rows in (("10m", 14), ("1", 107)):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        deduplicated_df = collapse_repeated(
            validated_df, ["key"], ["record_id"], first=["id"]
        )
        assert count_shuffled_rows(deduplicated_df) <= max_shuffled_rows
        assert_same_rows(
            deduplicated_df,
            collapse_accepted(validated_df, ["key"], ["record_id"], first=["id"]),
        )


def test_export_does_not_shuffle_denormalized_rows(with_sales, write_plans):
    exported_df = exports.export_sales_star(with_sales).select(
        "order_key", "restaurant_name", "product_name"
    )
    orders = ("o1", "Pasta Place"), ("o2", "Steak Stop"), ("o3", "Pasta Place")
    assert_same_rows(
        exported_df,
        [(*order, dish) for order in orders for dish in ("Dish p1", "Dish p2")],
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", write_plans["sales_star"])
    assert shuffle_inputs and not any(
        "user_name" in cols and "product_name" in cols for cols in shuffle_inputs
    )


def test_dimension_is_pruned_for_large_batch_without_shuffle(
    spark, first_load, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    lookup_table = core_jobs.lookup_table
    shuffled = []
    monkeypatch.setattr(
        core_jobs,
        "lookup_table",
        lambda df: shuffled.append(count_shuffled_rows(df)) or lookup_table(df),
    )
    batch_df = spark.range(2, 4).selectExpr("'o' || id AS order_key")
    join_keys = {tables.DIM_ORDERS: "order_key"}
    _, orders_df = core_jobs._prune_dimensions_for_batch(
        first_load.snapshot(), tables.FACT_PRODUCT_SALES, batch_df, join_keys
    )
    assert_same_rows(orders_df.select("order_key"), batch_df)
    assert shuffled == [0]


def test_payment_lines_are_deduplicated_and_partitioned_in_one_shuffle(
    spark, with_sales, write_plans, tmp_path
):
    sources = LandingBuilder()
    table = tables.FACT_PRODUCT_SALES
    sources.payment(
        "o1", make_payment_line("p1", 1, 10), make_payment_line("p2", 1, 20)
    )
    sources.payment(
        "o1", make_payment_line("p1", 1, 11), make_payment_line("p1", 1, 12)
    )
    sources.payment("unknown", make_payment_line("p1", 1, 10))
    with with_sales.transaction() as tx:
        tx.state[f"table:{table.name}"] = []
        tx.set_cursor(table.name, None)
        core_jobs.merge_payments(
            tx, Landing(spark, sources.write(tmp_path / "landing")).read(LOYALTY_OUTBOX)
        )
    assert_same_rows(
        views.sales(tx).select("product_id", "total_sum"), [("p1", 12), ("p2", 20)]
    )
    assert_same_rows(tx.read(table.quarantine).drop("payload"), [(3, "unknown_order")])
    assert count_shuffles(write_plans[table.name]) == 1


def test_documents_are_joined_with_keys_only_after_redelivery(
    spark, warehouse, tmp_path
):
    sources = LandingBuilder()
    sources.order("o1", "r1", "u1", "2024-01-31 10:00:00", "NEW")
    for status, expects_join in (("OPEN", False), ("CLOSED", True)):
        sources.order("o1", "r1", "u1", "2024-01-31 10:00:00", status)
        snapshot = run_jobs(
            warehouse, ["stg_orders"], Landing(spark, sources.write(tmp_path / status))
        )
        orders_df, incremental_df = (
            documents.decoded(snapshot, tables.STG_ORDERS, ORDER, cursor)
            for cursor in (None, 1)
        )
        assert_same_rows(orders_df.select("first_seq", "order_status"), [(1, status)])
        assert (
            incremental_df.isEmpty()
            and ("Join" in explain_plan(orders_df)) == expects_join
        )
