"""Check that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from dishledger.queries import marketplace
from dishledger.reports.estimates import (
    estimate_distinct_customers,
    estimate_frequent_keys,
    estimate_order_value_quantiles,
    store_customer_sketches,
)
from tests.brute_force.reports import cube_groups, month_of
from tests.brute_force.sources import PAYMENT, group_by
from tests.comparison import make_df, to_rows


@pytest.fixture(scope="module", params=["awkward", "generated"])
def folder(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def test_distinct_customers(spark, folder, sources_in):
    groups = cube_groups(
        sources_in(folder).closed_orders, lambda order: order.restaurant, month_of
    )
    rows = to_rows(marketplace.approx_distinct_customers(spark, folder))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(orders) for key, orders in groups.items()
    }
    for *key, _, estimate in rows:
        exact = len({order.user for order in groups[tuple(key)]})
        assert abs(estimate - exact) <= max(0.05 * exact, 1)


def test_new_orders_are_merged_into_stored_monthly_sketch(spark, warehouse):
    for users_df in (spark.range(100), spark.range(95, 110)):
        orders_df = users_df.selectExpr(
            "'r1' AS restaurant_id",
            "TIMESTAMP_NTZ '2024-01-05' AS order_ts",
            "id AS user_id",
        )
        sketches_df = store_customer_sketches(warehouse, orders_df)
    assert set(
        to_rows(estimate_distinct_customers(sketches_df).select("orders", "customers"))
    ) == {(115, 110)}


def test_order_value_quantiles(spark, folder, sources_in):
    order_values = sources_in(folder).order_values
    orders = [
        order for order in sources_in(folder).closed_orders if order.key in order_values
    ]
    groups = group_by(orders, lambda order: ("restaurant", order.restaurant)) | {
        ("platform", ""): orders
    }
    estimates = group_by(
        sorted(to_rows(marketplace.approx_order_value_quantiles(spark, folder))),
        lambda row: row[:2],
    )
    assert estimates.keys() == groups.keys()
    for key, rows in estimates.items():
        exact = sorted(order_values[order.key] for order in groups[key])
        assert [row[2:4] for row in rows] == [
            (percentile, len(exact)) for percentile in (50, 90, 99)
        ]
        assert rows[0][4] <= rows[1][4] <= rows[2][4]
        for _, _, percentile, size, value in rows:
            ranks = range(bisect_left(exact, value) + 1, bisect_right(exact, value) + 1)
            assert any(
                abs(rank - size * percentile / 100) <= size / 200 + 1 for rank in ranks
            )


def test_quantiles_return_observed_amounts_beyond_double_precision(spark):
    amount = Decimal("12345678901234.56789")
    orders_df = make_df(
        spark, [("r1", amount)], "restaurant_id string, order_value decimal(29,5)"
    )
    assert {row[-1] for row in to_rows(estimate_order_value_quantiles(orders_df))} == {
        amount
    }


def test_frequent_keys(spark, folder, sources_in):
    payments = sources_in(folder).valid_events(PAYMENT)
    exact_counts = {
        "account": Counter(str(payment.account) for payment in payments),
        "product": Counter(
            line.product_id for payment in payments for line in payment.lines
        ),
    }
    assert_frequent_keys(
        to_rows(marketplace.approx_frequent_keys(spark, folder)), exact_counts
    )


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys = [key for key in range(30) for _ in range(10 * key)] + list(
        range(100, 150_000)
    )
    payments_df = make_df(
        spark, [(key,) for key in keys], "account_id bigint"
    ).repartition(4)
    estimates_df = estimate_frequent_keys(
        payments_df.selectExpr("*", "array(struct('p' AS product_id)) AS lines")
    )
    assert_frequent_keys(
        to_rows(estimates_df),
        {"account": Counter(map(str, keys)), "product": Counter(p=len(keys))},
    )


def assert_frequent_keys(rows, exact_counts):
    for key_type, counts in exact_counts.items():
        total, estimates = counts.total(), {
            row[1]: row[2:] for row in rows if row[0] == key_type
        }
        assert {
            key for key, count in counts.items() if count > total / 1000
        } <= estimates.keys()
        for key, (estimate, reported_total) in estimates.items():
            assert reported_total == total and counts[key] >= total / 2000 >= abs(
                estimate - counts[key]
            )
