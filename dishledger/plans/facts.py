"""Fact plans: build product sales from payments, and deliveries from courier service polls."""

from pyspark.sql import DataFrame

from dishledger.files import materialize
from dishledger.operators.lookups import lookup_table
from dishledger.operators.merge import last_per_key
from dishledger.operators.verdicts import (
    filter_accepted,
    collapse_accepted,
    first_match_sql,
    validate_rows,
)
from dishledger.sources import payloads

SALE_KEY = ("order_sk", "product_sk")

# Set by the first poll in which a delivery is accepted, and never updated.
DELIVERY_IMMUTABLE_COLUMNS = ("order_sk", "filed_on", "courier_sk", "load_ts")

_ORDER_COLUMNS = ("order_key", "order_sk", "filed_on")
_SALE_MEASURES = (
    "quantity AS count",
    "price",
    "product_cost AS total_sum",
    "bonus_payment",
    "bonus_grant",
)
_PAYMENT_REJECTION_RULES = {
    "malformed": "NOT well_formed",
    "unknown_order": "order_sk IS NULL",
    "unknown_product": "has_unknown_product",
    "negative": "defect = 'negative'",
}
_DELIVERY_REJECTION_RULES = {
    "unknown_order": "order_sk IS NULL",
    "unknown_courier": "courier_sk IS NULL",
    "bad_rate": f"rate IS NULL OR {payloads.DELIVERY.violations['rate_range']}",
    "bad_tip": "tip_sum IS NULL",
    "bad_time": "delivery_ts IS NULL",
}


def decode_payments(staged_events: DataFrame) -> DataFrame:
    """Decode payment events, dropping product names because Spark would carry unused array fields through every join."""
    payments = payloads.decode_events(staged_events, payloads.PAYMENT_EVENT)
    line_fields = ", ".join(
        f"lines.{name}" for name in ("product_id", *payloads.LINE_NUMERIC_FIELDS)
    )
    return payments.selectExpr(
        "event_id",
        "order_key",
        "well_formed",
        "defect",
        f"arrays_zip({line_fields}) AS lines",
    )


def resolve_payments(
    payments: DataFrame, dim_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return one row per payment line (or per payment without lines), with the payment's `rejection` or null.

    One unknown product rejects every line of its payment. Such payments are rare, so their ids are joined
    back as a small lookup table to avoid shuffling all lines by payment.
    """
    lines = materialize(
        payments.join(dim_orders.select(*_ORDER_COLUMNS), "order_key", "left")
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (line_no, line)")
        .selectExpr("* EXCEPT (line)", "line.*")
        .join(dim_products.select("product_id", "product_sk"), "product_id", "left")
        .drop("product_id")
    )
    unmatched_lines = lines.filter(
        "order_sk IS NOT NULL AND line_no IS NOT NULL AND product_sk IS NULL"
    )
    flagged_payments = lookup_table(
        unmatched_lines.selectExpr("event_id", "true AS has_unknown_product").distinct()
    )
    rejection_sql = f"{first_match_sql(_PAYMENT_REJECTION_RULES)} AS rejection"
    return lines.join(flagged_payments, "event_id", "left").selectExpr(
        *lines.columns, rejection_sql
    )


def first_line_per_payment(resolved_payments: DataFrame) -> DataFrame:
    """Return one row per payment, including payments without lines."""
    return resolved_payments.filter("coalesce(line_no, 0) = 0")


def payment_verdicts(resolved_payments: DataFrame) -> DataFrame:
    """Return the `event_id` and `rejection` of each payment."""
    return first_line_per_payment(resolved_payments).select("event_id", "rejection")


def sales(resolved_payments: DataFrame, by_day: bool = False) -> DataFrame:
    """Return a validated batch with the latest accepted line per order and product, and one row per rejected payment.

    Later lines overwrite earlier ones; they are never summed. Costs are used as provided by the source.
    With `by_day`, the deduplication shuffle also range-partitions the rows by `filed_on`.
    """
    validated = validate_rows(
        resolved_payments.filter(
            "IF(rejection IS NULL, line_no IS NOT NULL, coalesce(line_no, 0) = 0)"
        ),
        [*SALE_KEY, *_SALE_MEASURES, "filed_on", "event_id AS source_id", "line_no"],
        record_id="event_id",
        reason="rejection",
        payload="to_json(struct(event_id, order_key, defect))",
    )
    dedup_keys = ("filed_on", *SALE_KEY) if by_day else SALE_KEY
    return collapse_accepted(
        validated, dedup_keys, ["record_id", "line_no"], in_ranges=by_day
    ).drop("line_no")


def resolve_deliveries(
    staged_polls: DataFrame, dim_orders: DataFrame, dim_couriers: DataFrame
) -> DataFrame:
    """Look up order and courier keys, and return a validated batch with one row per poll and delivery."""
    resolved = staged_polls.join(
        dim_orders.select(*_ORDER_COLUMNS), "order_key", "left"
    ).join(dim_couriers.select("courier_id", "courier_sk"), "courier_id", "left")
    return validate_rows(
        resolved,
        [
            *payloads.DELIVERY.columns,
            *DELIVERY_IMMUTABLE_COLUMNS,
            "first_seq",
            "last_seq AS source_id",
        ],
        record_id="first_seq",
        reason=first_match_sql(_DELIVERY_REJECTION_RULES),
        payload=f"to_json(struct({', '.join(payloads.DELIVERY.columns)}))",
    )


def deliveries(resolved_deliveries: DataFrame) -> DataFrame:
    """Return a validated batch with one accepted row per delivery. Later polls update only its rating, tip and time."""
    validated = resolved_deliveries.drop(
        "order_key", "courier_id", "first_seq"
    ).selectExpr("*", "load_ts AS polled_ts")
    return collapse_accepted(
        validated, ["delivery_id"], ["polled_ts"], first=DELIVERY_IMMUTABLE_COLUMNS
    )


def order_couriers(resolved_deliveries: DataFrame) -> DataFrame:
    """Return the courier of each order's latest accepted delivery, by poll time and then position in the poll.

    This uses the polls rather than the merged fact table, so reassigning a delivery updates the order's courier.
    """
    assignments = filter_accepted(resolved_deliveries).select(
        "order_sk", "courier_sk", "load_ts", "first_seq"
    )
    return last_per_key(assignments, ["order_sk"], ["load_ts", "first_seq"]).select(
        "order_sk", "courier_sk"
    )
