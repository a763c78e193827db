"""Menu price history and audits of sales against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from dishledger.files import materialize
from dishledger.functions import times
from dishledger.operators.lookups import as_of_join, prepare_for_skew_join
from dishledger.operators.merge import first_per_key, last_per_key
from dishledger.operators.ordering import (
    previous,
    add_running_aggregates,
    sort_into_range_partitions,
)
from dishledger.operators.verdicts import first_match_sql
from dishledger.plans import current
from dishledger.sources.decoding import decode, valid
from dishledger.sources.payloads import RESTAURANT


def get_menu_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Return valid menu versions, deduplicated by restaurant and update time, keeping the last one ingested."""
    versions = valid(decode(restaurant_docs, RESTAURANT)).select(
        "restaurant_id", "update_ts", "seq", "menu"
    )
    return materialize(last_per_key(versions, ["restaurant_id", "update_ts"], ["seq"]))


def build_price_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product and contiguous period with the same name and price.

    Each listing emits +1 at its menu version and -1 at the next. These cancel out for unchanged items,
    so only actual changes need to be sorted.
    """
    restaurant_cols = ["restaurant_id"]
    versions_desc = sort_into_range_partitions(
        versions.drop("menu"), restaurant_cols, [desc("update_ts")]
    )
    version_periods = add_running_aggregates(
        versions_desc, restaurant_cols, next_ts=previous("update_ts")
    )

    listing_cols = ["restaurant_id", "product_id", "product_name", "product_price"]
    changes = (
        _get_valid_menu_items(versions)
        .join(version_periods, "seq")
        .selectExpr(
            *listing_cols, "stack(2, update_ts, 1, next_ts, -1) AS (changed_at, step)"
        )
        .filter("changed_at IS NOT NULL")
        .groupBy(*listing_cols, "changed_at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    with_end_ts = add_running_aggregates(
        sort_into_range_partitions(changes, listing_cols, [desc("changed_at")]),
        listing_cols,
        until=previous("changed_at"),
    )
    return with_end_ts.filter("step > 0").selectExpr(
        "restaurant_id",
        "product_id",
        "changed_at AS active_from",
        f"coalesce(until, {times.END_OF_TIME}) AS active_to",
        "product_name",
        "product_price",
    )


def audit_prices(lines: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Return order lines that were not on the menu at order time, or that have a price or cost mismatch."""
    order_menu_versions = as_of_join(
        orders.select("order_key", "restaurant_id", "order_ts"),
        versions.selectExpr("restaurant_id", "update_ts AS order_ts", "seq"),
        ["restaurant_id"],
        ["order_ts"],
    )
    menu_prices = _get_valid_menu_items(versions).selectExpr(
        "seq", "product_id", "product_price AS menu_price"
    )
    with_menu_price = lines.join(order_menu_versions, "order_key").join(
        prepare_for_skew_join(menu_prices), ["seq", "product_id"], "left"
    )
    finding_sql = first_match_sql(
        {
            "not_on_menu": "menu_price IS NULL",
            "price_differs": "price != menu_price",
            "cost_differs": "product_cost != price * quantity",
        }
    )
    return with_menu_price.selectExpr(
        "order_key AS order_id",
        "product_id",
        "restaurant_id",
        "price",
        "menu_price",
        "quantity",
        "product_cost",
        f"{finding_sql} AS finding",
    ).filter("finding IS NOT NULL")


def _get_valid_menu_items(versions: DataFrame) -> DataFrame:
    """Return the first valid item for each menu version (`seq`) and product."""
    items = valid(current.explode_menu_items(versions.select("seq", "menu")))
    return first_per_key(items, ["seq", "product_id"], ["item_no"])
