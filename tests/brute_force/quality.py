"""Reference implementations of the data quality queries."""

from collections import Counter, defaultdict
from decimal import Decimal

from tests.brute_force.loads import ReferenceWarehouse
from tests.brute_force.sources import (
    COLLECTIONS,
    PAYMENT,
    RANK,
    group_by,
    parse_object,
    has_valid_date,
    valid_menu_items,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def malformed_record_quarantine(sources):
    all_records = [
        (table, record.seq, record)
        for table, records in sources.records.items()
        for record in records
    ]
    all_records += [("loyalty_outbox", event.id, event) for event in sources.events]
    return [
        (
            table,
            record_id,
            *(
                ("unreadable_field", record.fault)
                if record.is_object
                else ("not_object", None)
            ),
            record.body,
        )
        for table, record_id, record in all_records
        if record.fault
    ]


def payload_key_profile(sources):
    payloads = [
        (table, record.read_ts, record.body)
        for table, records in sources.records.items()
        for record in records
    ]
    payloads += [
        ("loyalty_outbox", row["event_ts"], row["event_value"])
        for row in sources.rows["loyalty_outbox"]
    ]
    timestamps_by_key = defaultdict(list)
    for table, ts, body in payloads:
        for key, value in (parse_object(body) or {}).items():
            timestamps_by_key[table, key, JSON_TYPES.get(type(value), "null")].append(
                ts
            )
    return [
        (
            *key,
            len(timestamps),
            min(filter(None, timestamps), default=None),
            max(filter(None, timestamps), default=None),
        )
        for key, timestamps in timestamps_by_key.items()
    ]


def row_rule_violations(sources):
    violations = Counter()
    for table in ("loyalty_ranks", "loyalty_users", "loyalty_outbox"):
        for row in sources.rows[table]:
            violations[table, row["id"], "required"] += None in row.values()
            amounts = [value for value in row.values() if isinstance(value, Decimal)]
            violations[table, row["id"], "negative"] += any(
                amount < 0 for amount in amounts
            )
    for event in sources.events:
        violations["loyalty_outbox", event.id, "negative"] += (
            0 if event.fault else event.negative_lines
        )
    for restaurant in sources.records["restaurant_docs"]:
        violations["restaurant_docs", restaurant.seq, "negative"] += sum(
            (item.price or 0) < 0 for item in restaurant.menu
        )
    for order in sources.records["order_docs"]:
        violations[
            "order_docs", order.seq, "year_range"
        ] += order.date is not None and not has_valid_date(order)
    for delivery in sources.records["delivery_feed"]:
        violations["delivery_feed", delivery.seq, "rate_range"] += (
            delivery.rate is not None and not 1 <= delivery.rate <= 5
        )
    return [(*key, count) for key, count in violations.items() if count]


def unique_key_violations(sources):
    restaurants = sources.current("restaurant_docs").values()
    keys = [
        ("product", item.key, "")
        for restaurant in restaurants
        for item in valid_menu_items(restaurant)
    ]
    keys += [
        ("sale", payment.order, line.product_id)
        for payment in sources.valid_events(PAYMENT)
        for line in payment.lines
    ]
    for entity in ("courier", "delivery"):
        records = [
            record
            for record in sources.records[f"{entity}_feed"]
            if record.key is not None
        ]
        keys += [
            (entity, record.key, record.read_ts.isoformat(" ", "seconds"))
            for record in records
        ]
    return [(*key, count) for key, count in Counter(keys).items() if count > 1]


def foreign_key_violations(sources):
    orders = sources.current("order_docs")
    restaurants = sources.current("restaurant_docs")
    payments = sources.valid_events(PAYMENT)
    deliveries = sources.current("delivery_feed").values()
    products = {
        item.key
        for restaurant in restaurants.values()
        for item in valid_menu_items(restaurant)
    }
    accounts, ranks = (
        {row["id"] for row in sources.rows[table]}
        for table in ("loyalty_users", "loyalty_ranks")
    )
    constraints = {
        "order_user": (
            [order.user for order in orders.values()],
            sources.current("user_docs"),
        ),
        "order_restaurant": (
            [order.restaurant for order in orders.values()],
            restaurants,
        ),
        "payment_order": ([payment.order for payment in payments], orders),
        "payment_account": ([payment.account for payment in payments], accounts),
        "line_product": (
            [line.product_id for payment in payments for line in payment.lines],
            products,
        ),
        "event_rank": ([event.rank for event in sources.valid_events(RANK)], ranks),
        "delivery_order": ([delivery.order for delivery in deliveries], orders),
        "delivery_courier": (
            [delivery.courier for delivery in deliveries],
            sources.current("courier_feed"),
        ),
    }
    return [
        (constraint, str(key), count)
        for constraint, (foreign_keys, parent_keys) in constraints.items()
        for key, count in Counter(foreign_keys).items()
        if key not in parent_keys
    ]


def source_arrival_lag(sources):
    arrivals = [
        (table, record.update_ts, record.read_ts)
        for table in COLLECTIONS.values()
        for record in sources.records[table]
        if record.update_ts is not None
    ]
    max_event_ts = None
    for row in sorted(sources.rows["loyalty_outbox"], key=lambda row: row["id"]):
        if row["event_ts"] is not None:
            max_event_ts = max(max_event_ts or row["event_ts"], row["event_ts"])
            arrivals.append(("loyalty_outbox", row["event_ts"], max_event_ts))
    daily_lags = defaultdict(list)
    for table, change_ts, arrival_ts in arrivals:
        lag = arrival_ts.replace(microsecond=0) - change_ts.replace(microsecond=0)
        daily_lags[table, change_ts.date()].append(int(lag.total_seconds()))
    return [
        (
            *key,
            len(lags),
            sum(lag > 900 for lag in lags),
            sum(lag >= 8 * 86400 for lag in lags),
            max(lags),
        )
        for key, lags in daily_lags.items()
    ]


def pending_orders(sources):
    warehouse = ReferenceWarehouse(sources)
    return [
        (
            order.key,
            first_seq,
            position,
            warehouse.miss(order) or "waiting",
            warehouse.waiting[0][1].key,
        )
        for position, (first_seq, order) in enumerate(warehouse.waiting, 1)
    ]


def rejected_payment_events(sources):
    warehouse = ReferenceWarehouse(sources)
    return [
        (
            payment.id,
            None if payment.fault else payment.order,
            warehouse.rejection(payment),
            None if payment.fault else sum(line.product_cost for line in payment.lines),
            payment.id < warehouse.cursors["fact_product_sales"],
        )
        for payment in warehouse.rejected_payments
    ]


def rejected_deliveries(sources):
    return ReferenceWarehouse(sources).rejected_deliveries


def missed_order_changes(sources):
    rows = []
    for key, versions in group_by(
        sources.valid_records("order_docs"), lambda order: order.key
    ).items():
        first, last = versions[0], versions[-1]
        if any(
            getattr(first, name) != getattr(last, name)
            for name in ("status", "date", "restaurant", "user")
        ):
            revenue_delta = sources.order_values.get(key, 0) * (
                (last.status == "CLOSED") - (first.status == "CLOSED")
            )
            rows.append(
                (key, first.status, last.status, first.date, last.date, revenue_delta)
            )
    return rows
