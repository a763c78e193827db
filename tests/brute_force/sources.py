"""In-memory landing tables and strict parsers for their JSON payloads."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

TABLES = (
    "loyalty_ranks",
    "loyalty_users",
    "loyalty_outbox",
    "user_docs",
    "restaurant_docs",
    "order_docs",
    "courier_feed",
    "delivery_feed",
)
COLLECTIONS = {
    "users": "user_docs",
    "restaurants": "restaurant_docs",
    "orders": "order_docs",
}
PAYMENT = "bonus_transaction"
RANK = "user_rank"
BALANCE = "user_balance"
NUMERIC_FIELDS = ("price", "quantity", "product_cost", "bonus_payment", "bonus_grant")
MISSING = object()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def text(value):
    return value if isinstance(value, str) else None


def make_int_parser(bits):
    return lambda value: (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def number(precision, scale):
    def parse(value):
        if type(value) not in (int, Decimal) or abs(value) > 10**precision:
            return None
        rounded = Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10 ** (precision - scale) else None

    return parse


def parse_timestamp(value, pattern):
    match = re.fullmatch(pattern, value, re.ASCII) if isinstance(value, str) else None
    try:
        return datetime.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def plain_time(value):
    return parse_timestamp(value, r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)")


def is_wrapper(value, key):
    return isinstance(value, dict) and list(value) == [key]


def document_id(value):
    return text(value["$oid"] if is_wrapper(value, "$oid") else value)


def document_time(value):
    if is_wrapper(value, "$date"):
        return parse_timestamp(
            value["$date"], r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?Z"
        )
    return plain_time(value)


money, bigint = number(19, 5), make_int_parser(64)


def read_fields(document, fields):
    """Parse `fields` into a record's attributes, setting `fault` to the first path that fails to parse."""
    record = SimpleNamespace(fault=None, is_object=isinstance(document, dict))
    for name, (path, parse) in fields.items():
        value = document
        for key in path.split("."):
            value = value.get(key, MISSING) if isinstance(value, dict) else None
        setattr(record, name, parse(value))
        if getattr(record, name) is None and record.fault is None:
            record.fault = path
    return record


LINE_FIELDS = {name: (name, money) for name in NUMERIC_FIELDS} | {
    "quantity": ("quantity", make_int_parser(32)),
    "product_id": ("product_id", text),
    "product_name": ("product_name", text),
}
MENU_ITEM_FIELDS = {
    "key": ("_id", document_id),
    "name": ("name", text),
    "price": ("price", money),
}


def payment_lines(value):
    lines = (
        [read_fields(line, LINE_FIELDS) for line in value]
        if isinstance(value, list)
        else None
    )
    return None if lines is None or any(line.fault for line in lines) else lines


def menu(value):
    return (
        [read_fields(item, MENU_ITEM_FIELDS) for item in value]
        if isinstance(value, list)
        else []
    )


def valid_menu_items(restaurant):
    return [item for item in restaurant.menu if not item.fault and item.price >= 0]


UPDATE_TS_FIELDS = {"update_ts": ("update_ts", document_time)}
RECORD_FIELDS = {
    "user_docs": {
        "key": ("_id", document_id),
        "name": ("name", text),
        "login": ("login", text),
        **UPDATE_TS_FIELDS,
    },
    "restaurant_docs": {
        "key": ("_id", document_id),
        "name": ("name", text),
        **UPDATE_TS_FIELDS,
        "menu": ("menu", menu),
    },
    "order_docs": {
        "key": ("_id", document_id),
        "date": ("date", document_time),
        "status": ("final_status", text),
        "restaurant": ("restaurant.id", document_id),
        "user": ("user.id", document_id),
        **UPDATE_TS_FIELDS,
    },
    "courier_feed": {"key": ("_id", text), "name": ("name", text)},
    "delivery_feed": {
        "key": ("delivery_id", text),
        "order": ("order_id", text),
        "courier": ("courier_id", text),
        "rate": ("rate", make_int_parser(32)),
        "tip": (
            "tip_sum",
            lambda value: Decimal(0) if value is MISSING else number(14, 2)(value),
        ),
        "ts": (
            "delivery_ts",
            lambda value: parse_timestamp(
                value, r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?)"
            ),
        ),
    },
}
ACCOUNT_FIELDS = {"account": ("user_id", bigint)}
EVENT_FIELDS = {
    PAYMENT: {
        **ACCOUNT_FIELDS,
        "order": ("order_id", text),
        "order_date": ("order_date", plain_time),
        "lines": ("product_payments", payment_lines),
    },
    RANK: {
        **ACCOUNT_FIELDS,
        "rank": ("rank_id", bigint),
        "rank_name": ("rank_name", text),
        "award": ("rank_award", money),
    },
    BALANCE: {**ACCOUNT_FIELDS, "balance": ("balance", money)},
}


def has_valid_date(order):
    return order.date is not None and 2020 <= order.date.year <= 2499


class Sources:
    def __init__(self, rows):
        self.rows = rows

    @classmethod
    def load(cls, folder):
        return cls(
            {
                table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
                for table in TABLES
            }
        )

    def dated_before(self, cutoff):
        def is_before_cutoff(row):
            ts = row.get("read_ts") or row["event_ts"]
            return ts is not None and ts < cutoff

        return Sources(
            {
                table: list(filter(is_before_cutoff, rows))
                for table, rows in self.rows.items()
            }
        )

    def as_seen_at(self, cutoff):
        visible_rows = {table: [] for table in self.rows}
        for table, rows in self.rows.items():
            for row in sorted(rows, key=lambda row: row.get("seq", row.get("id"))):
                ts = row.get("read_ts") or row["event_ts"]
                if ts is None or ts < cutoff:
                    visible_rows[table].append(row)
                elif not table.endswith("_feed"):
                    break
        return Sources(visible_rows)

    @cached_property
    def records(self):
        """Parsed records for each polled table, deduplicated and ordered by `seq`."""
        tables = {}
        for table, fields in RECORD_FIELDS.items():
            tables[table] = []
            for seq, row in sorted(
                {row["seq"]: row for row in self.rows[table]}.items()
            ):
                record = read_fields(parse_object(row["body"]), fields)
                record.seq, record.read_ts, record.body = (
                    seq,
                    row["read_ts"],
                    row["body"],
                )
                record.valid = (
                    not record.fault
                    and (table != "order_docs" or has_valid_date(record))
                    and (table != "delivery_feed" or 1 <= record.rate <= 5)
                )
                tables[table].append(record)
        return tables

    @cached_property
    def events(self):
        """Parsed outbox events of known types, ordered by id."""
        events = []
        for row in sorted(self.rows["loyalty_outbox"], key=lambda row: row["id"]):
            if row["event_type"] in EVENT_FIELDS:
                event = read_fields(
                    parse_object(row["event_value"]), EVENT_FIELDS[row["event_type"]]
                )
                event.id, event.ts, event.type, event.body = row.values()
                lines = getattr(event, "lines", None) or []
                event.negative_lines = sum(
                    any(getattr(line, name) < 0 for name in NUMERIC_FIELDS)
                    for line in lines
                )
                event.valid = (
                    not event.fault
                    and event.ts is not None
                    and not event.negative_lines
                )
                events.append(event)
        return events

    def valid_events(self, *types):
        return [event for event in self.events if event.valid and event.type in types]

    def valid_records(self, table):
        return [record for record in self.records[table] if record.valid]

    def newest(self, table):
        return {
            record.key: record
            for record in self.records[table]
            if record.key is not None
        }

    def current(self, table):
        return {
            key: record for key, record in self.newest(table).items() if record.valid
        }

    def polls(self, table):
        """Return each key's (latest record, first seq) per poll, with polls in time order and keys by first seq."""
        polls = {}
        for read_ts, records in sorted(
            group_by(self.records[table], lambda record: record.read_ts).items()
        ):
            by_key = group_by(
                [record for record in records if record.key is not None],
                lambda record: record.key,
            )
            polls[read_ts] = [
                (versions[-1], versions[0].seq) for versions in by_key.values()
            ]
        return polls

    @cached_property
    def closed_orders(self):
        return [
            order
            for order in self.current("order_docs").values()
            if order.status == "CLOSED"
        ]

    @cached_property
    def current_lines(self):
        return latest_payment_lines(self.valid_events(PAYMENT))

    @cached_property
    def order_values(self):
        totals = defaultdict(Decimal)
        for payment, line in self.current_lines.values():
            totals[payment.order] += line.product_cost
        return dict(totals)

    @cached_property
    def deliveries_with_orders(self):
        orders = self.current("order_docs")
        return [
            (d, orders[d.order])
            for d in self.current("delivery_feed").values()
            if d.order in orders
        ]


def latest_payment_lines(payments):
    return {
        (payment.order, line.product_id): (payment, line)
        for payment in payments
        for line in payment.lines
    }
