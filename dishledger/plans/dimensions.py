"""Dimension plans: build validated batches from decoded staging rows.

Columns ending in `_sk` are integer surrogate keys; natural keys from the source systems keep their names.
Users, restaurants, orders and couriers use their staging id as the surrogate key, and timestamps use
Unix epoch seconds, so these keys are deterministic across runs and can be assigned without a shuffle.
"""

from pyspark.sql import DataFrame

from dishledger.functions import times
from dishledger.operators.lookups import QueueSplit, split_at_first_unresolved
from dishledger.operators.verdicts import (
    collapse_accepted,
    first_match_sql,
    validate_rows,
)
from dishledger.plans import current
from dishledger.sources.decoding import Payload, decode

ORDER_TIME = times.from_seconds("timestamp_sk")

_VALIDITY_COLUMNS = ["update_ts AS active_from", f"{times.END_OF_TIME} AS active_to"]


def decode_staged(envelopes: DataFrame, payload: Payload) -> DataFrame:
    """Decode staged documents from `object_value`, which staging has already stripped of Extended JSON wrappers."""
    return decode(
        envelopes.select("first_seq", "object_value"), payload, "object_value"
    )


def users(staged: DataFrame) -> DataFrame:
    return _validate_staged(
        staged, ["first_seq AS user_sk", "user_id", "user_name", "user_login"]
    )


def restaurants(staged: DataFrame) -> DataFrame:
    return _validate_staged(
        staged,
        [
            "first_seq AS restaurant_sk",
            "restaurant_id",
            "restaurant_name",
            *_VALIDITY_COLUMNS,
        ],
    )


def couriers(staged_polls: DataFrame) -> DataFrame:
    """Deduplicate couriers, taking each name from the latest poll with a valid one."""
    validated = _validate_staged(
        staged_polls,
        ["first_seq AS courier_sk", "courier_id", "courier_name", "load_ts"],
    )
    return collapse_accepted(
        validated, ["courier_id"], ["load_ts"], first=["courier_sk"]
    )


def build_timestamp_dimension(staged_orders: DataFrame) -> DataFrame:
    """Build one calendar row per distinct valid order timestamp."""
    validated = _validate_staged(
        staged_orders, [f"{times.to_seconds('order_ts')} AS timestamp_sk"]
    )
    return add_calendar_columns(
        collapse_accepted(validated, ["timestamp_sk"], ["record_id"])
    )


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the timestamp, year, month, day, time and date columns derived from `timestamp_sk`."""
    return df.selectExpr("*", f"{ORDER_TIME} AS ts").selectExpr(
        "*",
        "year(ts) AS year",
        "month(ts) AS month",
        "day(ts) AS day",
        f"right({times.format_timestamp('ts')}, 8) AS time",
        f"{times.day_of('ts')} AS date",
    )


def resolve_restaurants(staged: DataFrame, dim_restaurants: DataFrame) -> DataFrame:
    """Look up `restaurant_sk` for valid staged restaurants, stopping before the first one missing from the dimension."""
    restaurant_keys = dim_restaurants.select("restaurant_id", "restaurant_sk")
    resolved = (
        staged.filter("defect IS NULL")
        .drop("object_value")
        .join(restaurant_keys, "restaurant_id", "left")
    )
    return split_at_first_unresolved(
        resolved, "first_seq", "restaurant_sk IS NULL"
    ).ready


def products(resolved_restaurants: DataFrame) -> DataFrame:
    """Deduplicate valid menu items by product id, keeping the first by restaurant staging order, then menu position."""
    validated = validate_rows(
        current.explode_menu_items(resolved_restaurants),
        [
            "product_id",
            "product_name",
            "product_price",
            *_VALIDITY_COLUMNS,
            "restaurant_sk",
            "item_no",
        ],
        record_id="first_seq",
        reason="defect",
        payload="to_json(struct(restaurant_id, item_no, product_id, product_name, product_price))",
    )
    keep_first_columns = [
        name
        for name in validated.columns
        if name not in ("product_id", "reason", "payload")
    ]
    return collapse_accepted(
        validated, ["product_id"], ["record_id", "item_no"], keep_first_columns
    )


def order_queue(
    staged: DataFrame, dim_restaurants: DataFrame, dim_users: DataFrame
) -> QueueSplit:
    """Look up each staged order's restaurant and user keys, and split at the first valid order missing either.

    `miss` identifies the failed lookup. It is always null for invalid orders, so they never block the queue.
    """
    miss_reason_sql = first_match_sql(
        {
            "unknown_restaurant": "restaurant_sk IS NULL",
            "unknown_user": "user_sk IS NULL",
        }
    )
    validated = _validate_staged(
        staged,
        [
            "order_key",
            "order_status",
            "order_ts",
            "restaurant_id",
            "user_id",
            "first_seq",
        ],
    )
    resolved = (
        validated.join(
            dim_restaurants.select("restaurant_id", "restaurant_sk"),
            "restaurant_id",
            "left",
        )
        .join(dim_users.select("user_id", "user_sk"), "user_id", "left")
        .selectExpr(
            "* EXCEPT (restaurant_id, user_id)",
            f"IF(reason IS NULL, {miss_reason_sql}, NULL) AS miss",
        )
    )
    return split_at_first_unresolved(resolved, "first_seq", "miss IS NOT NULL")


def orders(queue: QueueSplit) -> DataFrame:
    """Return the orders before the first failed lookup. The rest are deferred so that the cursor skips none."""
    return queue.ready.selectExpr(
        "first_seq AS order_sk",
        f"{times.to_seconds('order_ts')} AS timestamp_sk",
        f"{times.day_of('order_ts')} AS order_day",
        f"{times.day_of('order_ts')} AS filed_on",
        "* EXCEPT (first_seq, order_ts, miss)",
    )


def _validate_staged(staged: DataFrame, columns: list[str]) -> DataFrame:
    return validate_rows(
        staged, columns, record_id="first_seq", reason="defect", payload="object_value"
    )
