import random
from decimal import Decimal

from dishledger.functions import money, times
from dishledger.queries.loyalty import bonus_grant_audit
from tests.builders import LandingBuilder, at, make_payment_line
from tests.comparison import assert_matches_brute_force, make_df, to_rows


def test_each_tier_pays_greater_of_percentage_and_minimum(spark):
    cases = [
        (total, rating) for total in (10_000, 100) for rating in (3.99, 4.0, 4.5, 4.9)
    ]
    monthly_df = make_df(spark, cases, "t int, r double")
    payouts = [
        round(amount)
        for (amount,) in to_rows(
            monthly_df.selectExpr(money.courier_order_pay("t", "1", "r"))
        )
    ]
    assert payouts == [500, 700, 800, 1000, 100, 150, 175, 200]


def test_minimum_pay_uses_average_order_and_tier_uses_unrounded_rating(spark):
    result_df = spark.range(1).selectExpr(
        money.courier_order_pay("100 + 3900", "2", "5"),
        money.round_float("4.496D", "decimal(3,2)"),
        money.pay_tier("4.496D", "percent"),
    )
    assert to_rows(result_df) == [(400.0, Decimal("4.50"), 7)]


def test_decimals_round_half_up_and_doubles_half_even(spark):
    fees_df = spark.range(1).selectExpr(
        *map(money.round_exact, ("437.625", "-437.625")), money.round_float("437.625D")
    )
    assert to_rows(fees_df) == [
        (Decimal("437.63"), Decimal("-437.63"), Decimal("437.62"))
    ]


def test_doubles_round_by_their_exact_binary_value(spark):
    rng = random.Random(1)
    values = [
        n / 1000
        for n in (*range(-200, 3000), *(rng.randrange(10**12) for _ in range(5000)))
    ]
    rounded_df = make_df(spark, [(value,) for value in values], "x double").selectExpr(
        "x", money.round_float("x")
    )
    assert all(
        result == Decimal(f"{value:.2f}") for value, result in to_rows(rounded_df)
    )


def test_expected_grants_are_rounded_once_regardless_of_precision(
    spark, sources_in, tmp_path
):
    builder = LandingBuilder()
    builder.rank(1, "Odd", "49.99999", 0)
    builder.event(
        "user_rank", {"user_id": 1, "rank_id": 1, "rank_name": "Odd", "rank_award": 0}
    )
    for cost, bonus_payment in ((0.01, 0), (0, 0.03), (99_999_999_999_999, 0.00001)):
        builder.payment("o1", make_payment_line("p1", 1, cost, bonus_payment, price=1))
    landing_dir = builder.write(tmp_path)
    assert_matches_brute_force(
        "bonus_grant_audit",
        bonus_grant_audit(spark, landing_dir),
        sources_in(landing_dir),
    )


def test_timestamp_conversions_handle_dst_gap_and_pre_epoch_dates(spark):
    input_df = make_df(
        spark,
        [(at("2024-03-10 02:30:00.7"),), (at("1969-12-31 23:59:59.5"),)],
        "ts timestamp_ntz",
    )
    converted_df = input_df.selectExpr(
        times.to_seconds("ts"),
        times.format_timestamp("ts"),
        f"{times.from_micros(times.to_micros('ts'))} = ts",
    )
    assert to_rows(converted_df) == [
        (1710037800, "2024-03-10 02:30:00", True),
        (-1, "1969-12-31 23:59:59", True),
    ]
