"""Tests of model accuracy on holdout data, with checks for data leakage."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from dishledger.files import materialize
from dishledger.functions import times
from dishledger.models import anomalies, demand, orders, recommendations, segments
from dishledger.plans import current
from dishledger.queries import predictions
from dishledger.queries.defaults import CUTOFF, FORECAST_START
from dishledger.sources.landing import Landing
from tests.brute_force.loads import restaurant_settlement
from tests.brute_force.reports import seconds_to_deliver
from tests.brute_force.sources import group_by
from tests.builders import at
from tests.comparison import assert_same_rows, make_df, to_rows

IS_SCORED = f"order_ts >= {times.timestamp_literal(CUTOFF)}"


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def sources(sources_in, folder):
    return sources_in(folder)


def area_under_curve(labelled_scores) -> float:
    labels, scores = map(np.array, zip(*labelled_scores))
    assert ((0 <= scores) & (scores <= 1)).all()
    positives = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * (~labels).sum())


def test_cancellation_model_meets_auc_threshold(spark, folder, sources):
    rows = to_rows(predictions.order_cancellation_model(spark, folder))
    finished = [
        order
        for order in sources.current("order_docs").values()
        if order.status in ("CLOSED", "CANCELLED")
    ]
    expected = [
        (order.key, order.status == "CANCELLED")
        for order in finished
        if order.date >= CUTOFF
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert area_under_curve(row[1:] for row in rows) >= 0.68


def test_low_rating_model_meets_auc_threshold(spark, folder, sources):
    rows = to_rows(predictions.low_rating_model(spark, folder))
    holdout = [
        delivery
        for delivery, order in sources.deliveries_with_orders
        if order.date >= CUTOFF
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(d.key, d.courier, d.rate < 4) for d in holdout]
    )
    assert area_under_curve(row[2:] for row in rows) >= 0.85


def test_delivery_time_model_beats_median_baseline(spark, folder, sources):
    rows = to_rows(predictions.delivery_time_model(spark, folder))
    deliveries = sources.deliveries_with_orders
    durations = [
        (order.date, delivery.key, seconds_to_deliver(delivery, order) / 60)
        for delivery, order in deliveries
    ]
    split = group_by(
        [row for row in durations if 0 < row[2] <= 180], lambda row: row[0] >= CUTOFF
    )
    assert_same_rows([row[:2] for row in rows], [row[1:] for row in split[True]])
    median = np.median([row[2] for row in split[False]])
    assert sum(abs(actual - pred) for _, actual, pred in rows) <= 0.5 * sum(
        abs(row[1] - median) for row in rows
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, folder, sources):
    rows = to_rows(predictions.restaurant_demand_forecast(spark, folder))
    counts = Counter(
        (order.restaurant, order.date.date()) for order in sources.closed_orders
    )
    restaurants = {restaurant for restaurant, day in counts if day < FORECAST_START}
    week = [FORECAST_START + timedelta(offset) for offset in range(7)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, day, counts[key, day]) for key in restaurants for day in week],
    )
    baseline_error = sum(
        abs(actual - counts[key, day - timedelta(7)]) for key, day, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        <= 0.85 * baseline_error
    )


def test_predictions_have_no_target_leakage(spark, awkward_dir):
    deliveries_df = materialize(
        current.deliveries_with_orders(Landing(spark, awkward_dir))
    )
    finished_df = deliveries_df.where("order_status IN ('CLOSED', 'CANCELLED')")
    perturbations = [
        (
            orders.cancellation_risk,
            "order_status",
            "IF(order_status = 'CLOSED', 'CANCELLED', 'CLOSED')",
        ),
        (orders.low_rating_risk, "rate", "6 - rate"),
        (
            orders.delivery_minutes,
            "delivery_ts",
            "order_ts + (delivery_ts - order_ts) * 1.1",
        ),
    ]
    for model, column, replacement in perturbations:
        altered_df = finished_df.withColumn(
            column, expr(f"IF({IS_SCORED}, {replacement}, {column})")
        ).repartition(3)
        before, after = (
            {(row[0], row[-1]) for row in to_rows(model(df, CUTOFF))}
            for df in (finished_df, altered_df)
        )
        assert before and before <= after


def test_constant_demand_forecast_ignores_future_data_and_days_before_opening(spark):
    days = [at("2024-03-15") + timedelta(offset) for offset in range(10)]
    order_rows = [("r1", day) for day in days] * 100 + [
        ("r1", at("2024-03-25")),
        ("new", at("2024-03-26")),
    ] * 500
    history_df = make_df(
        spark, order_rows, "restaurant_id string, order_ts timestamp_ntz"
    )
    rows = to_rows(demand.forecast_orders(history_df, FORECAST_START))
    assert [row[0] for row in rows] == ["r1"] * 7
    assert [row[3] for row in rows] == pytest.approx([100] * 7, rel=0.01)


def test_recommendations_beat_popularity_baseline(spark, folder, sources):
    lines = sources.current_lines.values()
    purchases = {
        (payment.account, line.product_id, payment.order_date < CUTOFF)
        for payment, line in lines
    }
    train, test = (
        {(user, product) for user, product, is_train in purchases if is_train == flag}
        for flag in (True, False)
    )
    recs_by_user = group_by(
        sorted(to_rows(predictions.product_recommendations(spark, folder))),
        lambda row: row[0],
    )
    buyer_counts = Counter(product for _, product in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recs_by_user.keys() == {user for user, _ in train}
    hits = baseline_hits = 0
    for user, rows in recs_by_user.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(
                {
                    product
                    for product in products
                    if product in buyer_counts and (user, product) not in train
                }
            )
            == 10
        )
        hits += any((user, product) in test for product in products)
        baseline_recs = islice(
            (product for product in best_sellers if (user, product) not in train), 10
        )
        baseline_hits += any((user, product) in test for product in baseline_recs)
    assert hits > 3 * baseline_hits


def test_recommends_remaining_products_when_account_purchased_nearly_all(spark):
    purchases = [(1, f"o{product}", f"p{product}") for product in range(2500)] + [
        (2, "other", "rare")
    ]
    schema = "account_id bigint, order_key string, product_id string"
    recs_by_user = group_by(
        to_rows(recommendations.recommend(make_df(spark, purchases, schema))),
        lambda row: row[0],
    )
    assert [row[2] for row in recs_by_user[1]] == ["rare"] and len(
        recs_by_user[2]
    ) == 10


def test_segments_have_low_within_cluster_variance(spark, folder, sources):
    rows = to_rows(predictions.customer_segments(spark, folder))
    as_of_date = max(order.date for order in sources.closed_orders).date()
    expected = [
        (
            user,
            (as_of_date - max(order.date for order in user_orders).date()).days,
            len(user_orders),
            sum(sources.order_values.get(order.key, 0) for order in user_orders),
        )
        for user, user_orders in group_by(
            sources.closed_orders, lambda order: order.user
        ).items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    features, labels = np.log1p(np.array([row[1:4] for row in rows], float)), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("values", [[5], [5, 5], [5, None, 900]])
def test_fewer_customers_than_segments(spark, values):
    order_rows = [
        (f"u{index}", at("2024-01-01"), value) for index, value in enumerate(values)
    ]
    orders_df = make_df(
        spark, order_rows, "user_id string, order_ts timestamp_ntz, order_value int"
    )
    rows = to_rows(segments.segment_customers(orders_df))
    assert len(rows) == len(values) and len({row[-1] for row in rows}) == len(
        set(values)
    )


def test_only_injected_anomalies_are_flagged_for_review(spark):
    rng = random.Random(5)
    sales = [("r1", offset, rng.randrange(7000, 13000), 0.05) for offset in range(60)]
    sales += [
        ("r1", 60, 900_000, 0.05),
        ("r1", 61, 10_000, 0.6),
        ("one day only", 0, 5, 1),
    ]
    settlement_df = make_df(
        spark, sales, "restaurant_id string, day int, total int, bonus_share double"
    ).selectExpr(
        "restaurant_id",
        "DATE '2024-01-01' + day AS settlement_date",
        "total DIV 200 AS orders_count",
        "total AS orders_total_sum",
        "total * bonus_share AS orders_bonus_payment_sum",
        "total * (0.75 - bonus_share) AS restaurant_reward_sum",
    )
    scored_df = anomalies.score_settlement(settlement_df)
    assert scored_df.count() == len(sales)
    flagged = dict(
        to_rows(
            scored_df.where("needs_review").select("settlement_date", "main_signal")
        )
    )
    assert (
        flagged.keys() == {date(2024, 3, 1), date(2024, 3, 2)}
        and flagged[date(2024, 3, 2)] == "bonus_use"
    )


def test_all_settlement_days_are_scored_and_few_are_flagged(spark, folder, sources):
    scored = predictions.settlement_anomaly_scores(spark, folder).toArrow()
    settlements = scored.select(
        ["restaurant_id", "settlement_date", "restaurant_reward_sum"]
    )
    assert_same_rows(
        settlements,
        [(row[0], row[2], row[-1]) for row in restaurant_settlement(sources)],
    )
    assert min(scored["anomaly_score"].to_pylist()) >= 0
    assert 0 < sum(scored["needs_review"].to_pylist()) < 0.03 * len(scored)
