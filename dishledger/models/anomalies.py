"""Detect anomalous settlement days that should be reviewed before payout."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Signal(NamedTuple):
    """SQL expressions for a metric and its minimum spread, which avoids false positives on short or flat histories."""

    value: str
    least_spread: str


SIGNALS = {
    # Revenue varies multiplicatively, so it is compared on a log scale.
    "revenue": Signal("log1p(orders_total_sum)", "0.5"),
    # One customer's bonus payment can dominate a low-volume day, so the minimum spread shrinks with the order count.
    "bonus_use": Signal(
        "double(orders_bonus_payment_sum) / greatest(orders_total_sum, 1)",
        "0.05 + 0.4 / sqrt(orders_count + 1)",
    ),
    # `asinh` is a log-like transform that also handles negative rewards.
    "reward": Signal("asinh(restaurant_reward_sum / usual_revenue)", "0.5"),
}

# The standard threshold for modified z-scores (Iglewicz and Hoaglin, 1993).
REVIEW_THRESHOLD = 3.5
# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
_MAD_TO_SIGMA = 1.4826
_RESTAURANT_WINDOW = "OVER (PARTITION BY restaurant_id)"
_OUTPUT_COLUMNS = (
    "restaurant_id",
    "settlement_date",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "restaurant_reward_sum",
)


def score_settlement(settlement_df: DataFrame) -> DataFrame:
    """Score each day by how far its revenue, bonus use and reward deviate from the restaurant's baseline.

    Modified z-scores use the median and the median absolute deviation, which are robust to outliers.
    `anomaly_score` is the largest of the three absolute z-scores, and `main_signal` names that signal.
    Each window partition holds one row per day.
    """
    deviation_exprs = [
        f"{value} - median({value}) {_RESTAURANT_WINDOW} AS {name}_gap"
        for name, (value, _) in SIGNALS.items()
    ]
    z_score_exprs = [
        f"{name}_gap / greatest({_MAD_TO_SIGMA} * median(abs({name}_gap)) {_RESTAURANT_WINDOW}, {min_spread}) AS {name}_z"
        for name, (_, min_spread) in SIGNALS.items()
    ]
    score_structs = ", ".join(
        f"struct(abs({name}_z) AS anomaly_score, '{name}' AS main_signal)"
        for name in SIGNALS
    )
    return (
        settlement_df.selectExpr(
            "*",
            f"greatest(median(orders_total_sum) {_RESTAURANT_WINDOW}, 1) AS usual_revenue",
        )
        .selectExpr("*", *deviation_exprs)
        .selectExpr(*_OUTPUT_COLUMNS, *z_score_exprs)
        .selectExpr("*", f"greatest({score_structs}) AS worst")
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.*",
            f"worst.anomaly_score > {REVIEW_THRESHOLD} AS needs_review",
        )
    )
