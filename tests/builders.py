"""Helpers for building small landing tables row by row. All people, orders and amounts are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
MONEY = pa.decimal128(19, 5)
POLL_COLUMNS = {"seq": pa.int64(), "read_ts": TIME, "body": pa.string()}
SCHEMAS = {
    "loyalty_ranks": {
        "id": pa.int64(),
        "name": pa.string(),
        "bonus_percent": MONEY,
        "min_payment_threshold": MONEY,
        "read_ts": TIME,
    },
    "loyalty_users": {"id": pa.int64(), "order_user_id": pa.string(), "read_ts": TIME},
    "loyalty_outbox": {
        "id": pa.int64(),
        "event_ts": TIME,
        "event_type": pa.string(),
        "event_value": pa.string(),
    },
    **dict.fromkeys(
        ("user_docs", "restaurant_docs", "order_docs", "courier_feed", "delivery_feed"),
        POLL_COLUMNS,
    ),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_payment_line(
    product_id, quantity, cost, bonus_payment=0, bonus_grant=0, price=None
) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Dish {product_id}",
        "price": cost / quantity if price is None else price,
        "quantity": quantity,
        "product_cost": cost,
        "bonus_payment": bonus_payment,
        "bonus_grant": bonus_grant,
    }


class LandingBuilder:
    """Collects source rows, timestamped with `now`. Polled records and events get their table's next `seq` or id."""

    def __init__(self, now: str = "2024-02-01 12:00:00"):
        self.now = at(now)
        self.rows = {table: [] for table in SCHEMAS}

    def next_position(self, table: str) -> int:
        return max((row[0] for row in self.rows[table]), default=0) + 1

    def record(self, table: str, body) -> None:
        payload = json.dumps(body) if isinstance(body, dict) else body
        self.rows[table].append((self.next_position(table), self.now, payload))

    def document(self, table: str, key: str, **fields) -> None:
        self.record(
            table,
            {
                "_id": {"$oid": key},
                "update_ts": {"$date": f"{self.now.isoformat()}Z"},
                **fields,
            },
        )

    def user(self, key: str, name: str = "Someone", login: str | None = None) -> None:
        self.document(
            "user_docs", key, name=name, login=key if login is None else login
        )

    def restaurant(self, key: str, name: str = "Somewhere", **prices) -> None:
        menu = [
            {"_id": {"$oid": item}, "name": f"Dish {item}", "price": price}
            for item, price in prices.items()
        ]
        self.document("restaurant_docs", key, name=name, menu=menu)

    def order(
        self, key: str, restaurant: str, user: str, date: str, status: str = "CLOSED"
    ) -> None:
        references = {"restaurant": {"id": restaurant}, "user": {"id": user}}
        self.document("order_docs", key, date=date, final_status=status, **references)

    def courier(self, key: str, name: str = "Some Rider") -> None:
        self.record("courier_feed", {"_id": key, "name": name})

    def delivery(
        self,
        key: str,
        order: str,
        courier: str,
        rate: int,
        delivery_ts: str,
        **extra_fields,
    ) -> None:
        body = {
            "delivery_id": key,
            "order_id": order,
            "courier_id": courier,
            "rate": rate,
            "delivery_ts": delivery_ts,
        }
        self.record("delivery_feed", body | extra_fields)

    def event(self, event_type: str | None, body) -> None:
        payload = json.dumps(body) if isinstance(body, dict) else body
        self.rows["loyalty_outbox"].append(
            (self.next_position("loyalty_outbox"), self.now, event_type, payload)
        )

    def payment(self, order: str, *lines: dict, account: int = 1) -> None:
        body = {
            "user_id": account,
            "order_id": order,
            "order_date": f"{self.now:%F %T}",
            "product_payments": lines,
        }
        self.event("bonus_transaction", body)

    def rank(self, key: int, name: str | None, percent, threshold) -> None:
        amounts = [
            None if amount is None else Decimal(str(amount))
            for amount in (percent, threshold)
        ]
        self.rows["loyalty_ranks"].append((key, name, *amounts, self.now))

    def account(self, key: int, user: str | None) -> None:
        self.rows["loyalty_users"].append((key, user, self.now))

    def write(self, folder: Path, without: str | None = None) -> str:
        folder.mkdir(exist_ok=True)
        for table in SCHEMAS.keys() - {without}:
            rows = [dict(zip(SCHEMAS[table], row)) for row in self.rows[table]]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])),
                folder / f"{table}.parquet",
            )
        return str(folder)
