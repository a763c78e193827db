"""SQL expressions shared by multiple reports."""

from dishledger.functions import times

ORDER_MONTH = f"{times.month_start('order_ts')} AS month"
DELIVERY_SECONDS = (
    f"({times.to_seconds('delivery_ts')} - {times.to_seconds('order_ts')})"
)

# Emits each row twice: once at restaurant scope and once at platform scope.
STACK_SCOPES = (
    "stack(2, 'restaurant', restaurant_id, 'platform', '') AS (scope, restaurant_id)"
)

# Labels the grouping levels of a cube over restaurant_id and month.
CUBE_LEVEL = "elt(int(grouping_id()) + 1, 'restaurant_month', 'restaurant', 'month', 'total') AS level"
