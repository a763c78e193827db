"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dishledger import files
from dishledger.operators.lookups import (
    build_key_set,
    lookup_table,
    prepare_for_skew_join,
)
from dishledger.operators.ordering import top_n_per_group
from dishledger.plans import current, staging
from dishledger.plans.rebuild import Rebuild
from dishledger.queries.catalog import QUERIES
from dishledger.sources import payloads
from dishledger.sources.landing import DELIVERY_FEED, ORDER_DOCS, Landing
from dishledger.warehouse.cursors import filter_after_position, filter_after_time
from dishledger.warehouse.table import MergeMode, Table
from tests.comparison import explain_plan, to_rows


@pytest.fixture
def landing(spark, awkward_dir):
    return Landing(spark, awkward_dir)


def test_cursor_and_event_type_filters_are_pushed_down(landing):
    documents_df = staging.documents(
        filter_after_position(landing.read(ORDER_DOCS), "seq", 41)
    )
    deliveries_df = staging.build_object_envelopes(
        filter_after_time(landing.read(DELIVERY_FEED), "read_ts", 0), payloads.DELIVERY
    )
    assert "GreaterThan(seq,41)" in explain_plan(documents_df)
    assert "GreaterThan(read_ts,1970-01-01T00:00)" in explain_plan(deliveries_df)
    assert "EqualTo(event_type,bonus_transaction)" in explain_plan(
        current.payments(landing)
    )


@pytest.mark.parametrize(
    "name, payload_tables",
    [
        ("unnest_payment_lines", 1),
        ("order_three_way_match", 3),
        ("foreign_key_violations", 6),
        ("payload_key_profile", 6),
    ],
)
def test_each_payload_is_parsed_once_in_jvm(spark, awkward_dir, name, payload_tables):
    plan = explain_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("parseJson") == payload_tables
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_deduplication_and_top_n_reduce_rows_before_shuffle(landing):
    orders_df = current.orders(landing)
    assert "partial_max_by" in explain_plan(orders_df)
    assert "row_number(), 3, Partial" in explain_plan(
        top_n_per_group(orders_df, ["restaurant_id"], ["order_ts"], 3)
    )


def test_skewed_partition_is_split_when_joined_with_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("id"))
    for right_df, is_split in (
        (totals_df, False),
        (prepare_for_skew_join(totals_df), True),
    ):
        joined_df = skewed_df.join(right_df, "key")
        joined_df.toArrow()
        assert ("skew=true" in explain_plan(joined_df)) == is_split


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (1000, False)])
def test_lookup_table_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure, name_length, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    names_df = (
        spark.range(100_000)
        .filter("id % 1000 = 0")
        .selectExpr("id", f"repeat('x', {name_length}) AS name")
    )
    joined_df = spark.range(100_000).join(lookup_table(names_df), "id")
    assert ("BroadcastHashJoin" in explain_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


def test_small_key_lookup_pushes_down_filter_and_avoids_shuffle(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    table = Table(
        "counters",
        {"id": "bigint", "version": "int"},
        key=("id",),
        merge=MergeMode.UPSERT,
    )
    with warehouse.transaction() as tx:
        for version in range(3):
            tx.merge(
                table, spark.range(version, 20_000).withColumn("version", lit(version))
            )
    matched_df = tx.lookup(table, build_key_set(spark.range(3), ["id"]))
    assert "LessThanOrEqual(id,2)" in explain_plan(
        matched_df
    ) and "hashpartitioning" not in explain_plan(matched_df)
    assert sorted(to_rows(matched_df)) == [(0, 0), (1, 1), (2, 2)]


def test_payment_lines_are_shuffled_only_by_sale_key(landing):
    assert re.findall(
        r"hashpartitioning\((\w+)", explain_plan(Rebuild(landing).sales)
    ) == ["order_sk"]


def test_restatement_filters_by_month_before_product_join_and_aggregation(landing):
    payment_lines_df = Rebuild(landing, month=date(2024, 2, 1)).resolved_payments
    assert to_rows(payment_lines_df.selectExpr("month(filed_on)").distinct()) == [(2,)]


@pytest.mark.parametrize(
    "name", ["bonus_balance_reconciliation", "loyalty_rank_history"]
)
def test_nested_running_totals_scan_and_shuffle_sorted_events_once(
    spark, awkward_dir, name
):
    plan = explain_plan(QUERIES[name](spark, awkward_dir))
    assert (
        len(re.findall(r"Scan ExistingRDD.*\nOutput.*event_id", plan))
        == plan.count("hashpartitioning(_slice")
        == 1
    )


def test_earned_rank_lookup_does_not_sort_accounts(spark, awkward_dir):
    assert "_slice" not in explain_plan(
        QUERIES["loyalty_account_state"](spark, awkward_dir)
    )


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    first_dir, second_dir = (files.create_scratch_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.sparkContext.getCheckpointDir()
    )
