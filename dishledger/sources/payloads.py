"""Schemas and validation rules for every JSON payload sent by the source systems."""

from dataclasses import replace

from pyspark.sql import DataFrame

from dishledger.functions import json_fields as read
from dishledger.operators.constraints import any_null
from dishledger.operators.verdicts import first_match_sql
from dishledger.sources import landing
from dishledger.sources.decoding import Field, Payload, decode

USER = Payload(
    [
        Field("user_id", "_id", read.document_id),
        Field("user_name", "name", read.text),
        Field("user_login", "login", read.text),
        Field("update_ts", "update_ts", read.document_time),
    ]
)

_MENU_ITEM_FIELDS = {
    "product_id": ("_id", read.document_id),
    "product_name": ("name", read.text),
    "product_price": ("price", read.money),
}
MENU_ITEM_DEFECT = first_match_sql(
    {
        "unreadable_item": any_null([f"item.{name}" for name in _MENU_ITEM_FIELDS]),
        "negative": "item.product_price < 0",
    }
)
VALID_MENU = f"filter(menu, item -> {MENU_ITEM_DEFECT} IS NULL)"

RESTAURANT = Payload(
    [
        Field("restaurant_id", "_id", read.document_id),
        Field("restaurant_name", "name", read.text),
        Field("update_ts", "update_ts", read.document_time),
        # Menu items are validated individually, so an invalid item never invalidates the restaurant.
        Field(
            "menu", "menu", read.ListReader(_MENU_ITEM_FIELDS), unreadable_if="false"
        ),
    ]
)
RESTAURANT_WITHOUT_MENU = RESTAURANT.only(
    "restaurant_id", "restaurant_name", "update_ts"
)

ORDER = Payload(
    [
        Field("order_key", "_id", read.document_id),
        Field("order_ts", "date", read.document_time),
        Field("order_status", "final_status", read.text),
        Field("restaurant_id", "restaurant.id", read.document_id),
        Field("user_id", "user.id", read.document_id),
        Field("update_ts", "update_ts", read.document_time),
    ],
    violations={"year_range": "year(order_ts) NOT BETWEEN 2020 AND 2499"},
)
ORDER_DATE = replace(ORDER.only("order_ts"), violations=ORDER.violations)

# The fields that staging needs from every document, regardless of collection.
ANY_DOCUMENT = Payload(
    [
        Field("object_id", "_id", read.document_id),
        Field("update_ts", "update_ts", read.document_time),
    ]
)

COURIER = Payload(
    [Field("courier_id", "_id", read.text), Field("courier_name", "name", read.text)]
)

DELIVERY = Payload(
    [
        Field("delivery_id", "delivery_id", read.text),
        Field("order_key", "order_id", read.text),
        Field("courier_id", "courier_id", read.text),
        Field("rate", "rate", read.integer),
        Field("tip_sum", "tip_sum", read.cents_or_zero),
        Field("delivery_ts", "delivery_ts", read.precise_time),
    ],
    violations={"rate_range": "rate NOT BETWEEN 1 AND 5"},
)

COLLECTIONS = {
    "users": landing.USER_DOCS,
    "restaurants": landing.RESTAURANT_DOCS,
    "orders": landing.ORDER_DOCS,
}
PAYLOADS_BY_SOURCE = {
    landing.USER_DOCS: USER,
    landing.RESTAURANT_DOCS: RESTAURANT_WITHOUT_MENU,
    landing.ORDER_DOCS: ORDER,
    landing.COURIER_FEED: COURIER,
    landing.DELIVERY_FEED: DELIVERY,
}

# The event types of the loyalty outbox.
PAYMENT_EVENT = "bonus_transaction"
RANK_EVENT = "user_rank"
BALANCE_EVENT = "user_balance"

_PAYMENT_LINE_FIELDS = {
    "product_id": ("product_id", read.text),
    "product_name": ("product_name", read.text),
    "price": ("price", read.money),
    "quantity": ("quantity", read.integer),
    "product_cost": ("product_cost", read.money),
    "bonus_payment": ("bonus_payment", read.money),
    "bonus_grant": ("bonus_grant", read.money),
}
LINE_NUMERIC_FIELDS = (
    "price",
    "quantity",
    "product_cost",
    "bonus_payment",
    "bonus_grant",
)
NEGATIVE_LINE_COUNT = f"size(filter(lines, line -> {' OR '.join(f'line.{name} < 0' for name in LINE_NUMERIC_FIELDS)}))"
_HAS_UNREADABLE_LINES = f"lines IS NULL OR exists(lines, line -> {any_null([f'line.{name}' for name in _PAYMENT_LINE_FIELDS])})"

_ACCOUNT_ID_FIELD = Field("account_id", "user_id", read.bigint)
_EVENT_PAYLOADS = {
    PAYMENT_EVENT: Payload(
        [
            Field("order_key", "order_id", read.text),
            Field("order_date", "order_date", read.time),
            Field(
                "lines",
                "product_payments",
                read.ListReader(_PAYMENT_LINE_FIELDS),
                unreadable_if=_HAS_UNREADABLE_LINES,
            ),
        ],
        violations={"negative": f"{NEGATIVE_LINE_COUNT} > 0"},
    ),
    RANK_EVENT: Payload(
        [
            Field("rank_id", "rank_id", read.bigint),
            Field("rank_name", "rank_name", read.text),
            Field("rank_award", "rank_award", read.money),
        ]
    ),
    BALANCE_EVENT: Payload([Field("balance", "balance", read.money)]),
}
EVENT_TYPES = tuple(_EVENT_PAYLOADS)


def decode_events(outbox: DataFrame, *event_types: str) -> DataFrame:
    """Decode events of the given types in one pass, each with its own schema, and rename `id` to `event_id`.

    Every event has `account_id`. Columns that belong to other event types are null, even if present in the payload.
    """
    fields = [_ACCOUNT_ID_FIELD]
    violations = {"required": "event_ts IS NULL"}
    for event_type in event_types:
        fields += [
            replace(field, only_if=f"event_type = '{event_type}'")
            for field in _EVENT_PAYLOADS[event_type].fields
        ]
        violations |= _EVENT_PAYLOADS[event_type].violations
    events = outbox.filter(
        f"event_type IN ({', '.join(map(repr, event_types))})"
    ).withColumnRenamed("id", "event_id")
    return decode(events, Payload(fields, violations), "event_value")


def sum_over_lines(amount_expr: str) -> str:
    """Build SQL for the exact sum of `amount_expr`, an expression on `line`, over a payment's lines (0 if empty)."""
    decimal_type = "decimal(29,5)"
    return f"aggregate(lines, CAST(0 AS {decimal_type}), (so_far, line) -> CAST(so_far + ({amount_expr}) AS {decimal_type}))"
