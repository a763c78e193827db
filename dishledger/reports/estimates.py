"""Approximate aggregations using sketches: bounded-size, mergeable summaries that tasks build independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    spark_partition_id,
)

from dishledger.files import materialize
from dishledger.operators.lookups import build_key_set, prepare_for_skew_join
from dishledger.reports.terms import STACK_SCOPES, CUBE_LEVEL, ORDER_MONTH
from dishledger.warehouse.store import Warehouse
from dishledger.warehouse.table import (
    BIGINT,
    DATE,
    TEXT,
    Grain,
    MergeMode,
    Partitioning,
    Table,
)

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Frequent-items sketches are large, so per-task sketches are merged into this many shards rather than one.
SKETCH_SHARDS = 512

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    {"restaurant_id": TEXT, "month": DATE, "orders": BIGINT, "sketch": "binary"},
    key=("restaurant_id", "month"),
    merge=MergeMode.UPSERT,
    partitioning=Partitioning("month", grain=Grain.MONTH),
)


def store_customer_sketches(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Merge new `orders` into the HyperLogLog customer sketches per restaurant and month, and return all sketches."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs.
    customers = orders.selectExpr(
        "restaurant_id", ORDER_MONTH, "xxhash64(user_id) AS customer"
    )
    sketches = customers.groupBy("restaurant_id", "month").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer", HLL_LG_CONFIG_K).alias("sketch"),
    )
    with warehouse.transaction() as tx:
        if tx.has(CUSTOMER_SKETCHES):
            sketches = materialize(sketches)
            existing = tx.lookup(
                CUSTOMER_SKETCHES,
                build_key_set(sketches, CUSTOMER_SKETCHES.key, day="month"),
            )
            agg_exprs = F.sum("orders").alias("orders"), hll_union_agg("sketch").alias(
                "sketch"
            )
            sketches = (
                sketches.unionByName(existing)
                .groupBy(*CUSTOMER_SKETCHES.key)
                .agg(*agg_exprs)
            )
        tx.merge(CUSTOMER_SKETCHES, sketches)
    return warehouse.read(CUSTOMER_SKETCHES)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct customer counts, cubed by restaurant and month."""
    merged = sketches.cube("restaurant_id", "month").agg(
        expr(CUBE_LEVEL),
        F.sum("orders").alias("orders"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers"),
    )
    return merged.selectExpr("level", "* EXCEPT (level)")


def estimate_order_value_quantiles(
    valued_orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per restaurant and platform-wide.

    The sketch stores doubles, which can lose precision, so each estimate is joined back to an actual
    order value.
    """
    scope_cols = ["scope", "restaurant_id"]
    order_values = materialize(
        valued_orders.filter("order_value IS NOT NULL").select(
            "restaurant_id", "order_value"
        )
    )
    scoped_values = order_values.selectExpr(
        STACK_SCOPES, "order_value", "double(order_value) AS estimate"
    )
    fractions_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles = scoped_values.groupBy(*scope_cols).agg(
        count("*").alias("orders"),
        expr(
            f"percentile_approx(estimate, array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    percentile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    estimates = quantiles.selectExpr(
        *scope_cols,
        "orders",
        f"explode({percentile_map_sql}) AS (percentile, estimate)",
    )
    matched = scoped_values.join(
        prepare_for_skew_join(estimates), [*scope_cols, "estimate"]
    )
    return matched.groupBy(*scope_cols, "percentile", "orders").agg(
        F.min("order_value").alias("order_value")
    )


def estimate_frequent_keys(
    payments: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Estimate counts of the accounts and products that appear in over 1 / `inverse_support` of payments or lines.

    Each input shard builds a frequent-items sketch whose count error is at most a quarter of that
    shard's share of the threshold. The total error is therefore at most a quarter of the threshold, so
    filtering at 75% of it retains every key above the threshold and excludes every key below half of it.
    """
    account_sql = "array(struct('account' AS kind, string(account_id) AS key_value))"
    products_sql = "transform(lines, line -> struct('product' AS kind, line.product_id AS key_value))"
    occurrences = payments.selectExpr(f"inline(concat({account_sql}, {products_sql}))")
    shards = materialize(
        occurrences.groupBy(
            "kind", (spark_partition_id() % SKETCH_SHARDS).alias("shard")
        ).agg(
            count("*").alias("in_shard"),
            expr(
                f"approx_top_k(key_value, {4 * inverse_support}, {24 * inverse_support}) AS top"
            ),
        )
    )
    counts = (
        shards.selectExpr("kind", "inline(top) AS (key_value, estimate)")
        .groupBy("kind", "key_value")
        .agg(F.sum("estimate").alias("occurrences"))
    )
    totals_by_kind = broadcast(
        shards.groupBy("kind").agg(F.sum("in_shard").alias("total"))
    )
    return counts.join(totals_by_kind, "kind").filter(
        f"occurrences > 0.75 * total / {inverse_support}"
    )
