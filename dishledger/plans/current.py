"""Current state of the source systems, read directly from the landing tables.

These views apply no lookback window or reference lookups, so they reflect the source systems rather
than what the warehouse has accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.operators.lookups import prepare_for_skew_join
from dishledger.operators.merge import last_per_key
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload, decode, valid
from dishledger.sources.landing import (
    DELIVERY_FEED,
    LOYALTY_OUTBOX,
    ORDER_DOCS,
    Landing,
)

IS_CLOSED = "order_status = 'CLOSED'"


def get_latest_versions(records: DataFrame, payload: Payload) -> DataFrame:
    """Return each key's latest version by `seq` if it is valid, with no fallback to older versions."""
    versions = (
        decode(records, payload)
        .filter(f"{payload.key} IS NOT NULL")
        .selectExpr(*payload.columns, "seq", "defect")
    )
    return valid(last_per_key(versions, [payload.key], ["seq"])).drop("seq")


def orders(landing: Landing) -> DataFrame:
    return get_latest_versions(landing.read(ORDER_DOCS), payloads.ORDER)


def closed_orders(landing: Landing) -> DataFrame:
    return orders(landing).filter(IS_CLOSED)


def deliveries(landing: Landing) -> DataFrame:
    return get_latest_versions(landing.read(DELIVERY_FEED), payloads.DELIVERY)


def deliveries_with_orders(landing: Landing) -> DataFrame:
    """Return current deliveries inner-joined with the current version of their order."""
    return deliveries(landing).join(prepare_for_skew_join(orders(landing)), "order_key")


def events(landing: Landing, *event_types: str) -> DataFrame:
    """Return valid loyalty events of the given types, including resent duplicates."""
    return valid(payloads.decode_events(landing.read(LOYALTY_OUTBOX), *event_types))


def payments(landing: Landing) -> DataFrame:
    return events(landing, payloads.PAYMENT_EVENT)


def explode_payment_lines(decoded_payments: DataFrame) -> DataFrame:
    """Return one row per payment line, with its 0-based index `line_no` and the payment's columns."""
    exploded = decoded_payments.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (line_no, line)"
    )
    return exploded.selectExpr("* EXCEPT (line)", "line.*")


def lines(landing: Landing, *columns: str) -> DataFrame:
    """Return the latest valid payment line per order and product, with the requested columns."""
    keys = ["order_key", "product_id"]
    order_by = ["event_id", "line_no"]
    return last_per_key(
        explode_payment_lines(payments(landing)).selectExpr(*keys, *order_by, *columns),
        keys,
        order_by,
    ).drop(*order_by)


def order_values(landing: Landing) -> DataFrame:
    """Return `order_value`, the total cost of the current lines, for each order that has lines."""
    return (
        lines(landing, "product_cost")
        .groupBy("order_key")
        .agg(F.sum("product_cost").alias("order_value"))
    )


def closed_orders_with_values(landing: Landing) -> DataFrame:
    """Return closed orders with their `order_value`, which is null for orders without lines."""
    return closed_orders(landing).join(order_values(landing), "order_key", "left")


def explode_menu_items(restaurants: DataFrame) -> DataFrame:
    """Return one row per menu item, with its index `item_no`, an item-level `defect` and the restaurant's columns."""
    exploded = restaurants.drop("defect").selectExpr(
        "* EXCEPT (menu)", "posexplode(menu) AS (item_no, item)"
    )
    return exploded.selectExpr(
        "* EXCEPT (item)", "item.*", f"{payloads.MENU_ITEM_DEFECT} AS defect"
    )
