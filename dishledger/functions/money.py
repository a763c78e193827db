"""SQL expressions for the platform fee, courier pay and the two monetary rounding modes."""

from typing import NamedTuple


class PayTier(NamedTuple):
    number: int
    rating_below: float | None
    percent: int
    floor: int


# Commercial terms: the platform's share of sales, the courier's share of tips, and the
# courier's percentage and minimum pay per order, tiered by average rating.
PROCESSING_FEE_RATE = "0.25"
COURIER_TIP_SHARE = "0.95"
PAY_TIERS = (
    PayTier(number=1, rating_below=4.0, percent=5, floor=100),
    PayTier(number=2, rating_below=4.5, percent=7, floor=150),
    PayTier(number=3, rating_below=4.9, percent=8, floor=175),
    PayTier(number=4, rating_below=None, percent=10, floor=200),
)


def round_exact(amount: str) -> str:
    """Round a decimal to cents, with ties away from zero. Amounts with more than 12 integer digits become null."""
    return f"try_cast({amount} AS decimal(14,2))"


def round_float(amount: str, sql_type: str = "decimal(14,2)") -> str:
    """Round a double half-even to two decimal places using its exact binary value. Overflow yields null.

    `round` and `bround` use the double's shortest decimal representation instead, so they treat
    2.675 as a tie even though it is stored as 2.67499999...
    """
    return f"try_cast(format_number({amount}, '0.00') AS {sql_type})"


def pay_tier(rating: str, field: str) -> str:
    """Return SQL for one field (`number`, `percent` or `floor`) of the pay tier for an average rating."""
    *bounded_tiers, top_tier = PAY_TIERS
    branches = " ".join(
        f"WHEN {rating} < {tier.rating_below}D THEN {getattr(tier, field)}"
        for tier in bounded_tiers
    )
    return f"CASE {branches} ELSE {getattr(top_tier, field)} END"


def courier_order_pay(order_total: str, order_count: str, rating: str) -> str:
    """Return SQL for monthly order pay, as a double. The minimum pay applies to the month's average order."""
    avg_order_pay = f"double({order_total}) / {order_count} * ({pay_tier(rating, 'percent')} / 100D)"
    return f"(greatest({avg_order_pay}, double({pay_tier(rating, 'floor')})) * {order_count})"


def courier_reward(order_total: str, order_count: str, rating: str, tips: str) -> str:
    """Return SQL for monthly order pay plus the courier's share of tips, as a double."""
    return f"({courier_order_pay(order_total, order_count, rating)} + double({tips}) * {COURIER_TIP_SHARE}D)"
