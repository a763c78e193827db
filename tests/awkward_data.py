"""Generate a small marketplace dataset full of edge cases. All test data, including the corrupted text, is synthetic.

Keys are skewed: one user, restaurant, courier and account each have a third of the rows. Timestamps tie, cross month
boundaries and fall into a daylight-saving gap. Records are duplicated, updated, malformed, wrongly typed and truncated.
"""

import json
import random
from datetime import timedelta

from tests.builders import LandingBuilder, at, make_payment_line

START = at("2024-01-27 00:00:00")
DAYS = 65
NAMES = [
    "",
    " Ada ",
    "Жанна",
    "Zoé",
    "Zoé",
    "🍜 & Co",
    'say "hi" \\',
    '{"$oid": "x"}',
    "5",
    "null",
    "a:b\n",
]
USERS = [
    "",
    "U1",
    "u1",
    "u1 ",
    "ю",
    "😀",
    "～",
    *(f"u{number}" for number in range(2, 25)),
]
RESTAURANTS = ["r0", "", "r:2", "R3", "ресторан", "r5"]
COURIERS = ["c0", "", "c:2", "C3", "курьер", "c5", "c6", "c7"]
ACCOUNTS = [2**33, -7, 0, *range(1, 12)]
ARRIVAL_LAGS = [
    timedelta(days=8),
    timedelta(days=8, seconds=-1),
    timedelta(minutes=16),
    timedelta(hours=-1),
]
STATUSES = ["CLOSED"] * 12 + ["CANCELLED", "CANCELLED", "OPEN", "closed", "CLOSED "]
INVALID_VALUES = [
    None,
    True,
    7,
    2.5,
    "7",
    [],
    {},
    2**70,
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01",
]
JSON_CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: text[: len(text) // 2],
    lambda text: text + " trailing",
    lambda text: text + "]",
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: text[:-1] + ",}",
    lambda text: text[:-1] + ', "extra": NaN}',
    lambda text: "gateway timeout",
]


class MarketplaceSimulator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.landing = LandingBuilder(str(START))
        self.menus = {
            key: {f"p{index}{item}": 100 + 50.5 * item for item in range(5)}
            for index, key in enumerate(RESTAURANTS)
        }
        self.orders = []
        self.deliveries = []
        self.payments = []

    def sometimes(self, share: float) -> bool:
        return self.random.random() < share

    def skewed(self, keys):
        return keys[0] if self.sometimes(1 / 3) else self.random.choice(keys)

    def wrapped_id(self, key):
        return {"$oid": key} if self.sometimes(0.7) else key

    def rewrapped(self, text: str):
        """Occasionally wrap a plain string in `$oid`, so that it cannot be parsed until staging unwraps it."""
        return {"$oid": text} if len(self.orders) % 7 == 3 else text

    def wrapped_time(self, timestamp):
        fraction = self.random.choice(["", ".9", ".123", ".999999999"])
        return (
            {"$date": f"{timestamp:%FT%T}{fraction}Z"}
            if self.sometimes(0.7)
            else f"{timestamp:%F %T}"
        )

    def mistyped(self, fields: dict, share: float) -> dict:
        if not self.sometimes(share):
            return fields
        key = self.random.choice(list(fields))
        other_fields = {name: value for name, value in fields.items() if name != key}
        return (
            other_fields
            if self.sometimes(0.3)
            else other_fields | {key: self.random.choice(INVALID_VALUES)}
        )

    def spelled(self, fields: dict, dirt: float = 0.06) -> str | None:
        members = list(self.mistyped(fields, dirt).items())
        self.random.shuffle(members)
        text = json.dumps(
            dict(members),
            ensure_ascii=self.sometimes(0.5),
            indent=self.random.choice([None, None, 1]),
        )
        if self.sometimes(0.1):
            text = f' {{"{members[0][0]}": "overruled", {text[1:]}\n'
        if self.sometimes(0.1):
            text = text.replace("$", "\\u0024").replace("_id", "\\u005fid")
        return (
            self.random.choice(JSON_CORRUPTIONS)(text.strip())
            if self.sometimes(dirt)
            else text
        )

    def document(self, table: str, key: str, fields: dict, dirt: float) -> None:
        arrival_lag = self.random.choice(ARRIVAL_LAGS)
        update_ts = self.landing.now - (
            arrival_lag if self.sometimes(2 * dirt) else timedelta()
        )
        extra_fields = {
            "seen": [
                {"$date": "2024-02-29T01:02:03.4Z"},
                {"$date": "2023-02-29T01:02:03Z"},
                {"by": {"$oid": 5}},
            ]
        }
        body = {
            "_id": self.wrapped_id(key),
            "update_ts": self.wrapped_time(update_ts),
            **fields,
        }
        self.landing.record(
            table,
            self.spelled(body | (extra_fields if self.sometimes(0.2) else {}), dirt),
        )

    def user(self, key: str, dirt: float = 0) -> None:
        login = self.random.choice(
            [
                "",
                " ",
                "É",
                "é",
                *(f"{prefix}{n}" for prefix in ("k", " K") for n in range(25)),
            ]
        )
        self.document(
            "user_docs",
            key,
            {"name": self.rewrapped(self.random.choice(NAMES)), "login": login},
            dirt,
        )

    def restaurant(self, key: str, dirt: float = 0) -> None:
        prices = self.menus.get(key, {"stray": 1})
        prices[self.random.choice(list(prices))] += self.random.choice(
            [0, 10, 0.000005]
        )
        items = [
            {
                "_id": self.wrapped_id(item),
                "name": f"Dish {item}",
                "price": prices[item],
            }
            for item in prices
        ]
        edge_case_items = [
            None,
            5,
            items[0] | {"price": 1},
            items[-1] | {"price": -1},
            {"_id": "p00", "name": "", "price": 0},
        ]
        menu = [self.mistyped(item, 0.05) for item in items] + self.random.sample(
            edge_case_items, 2
        )
        self.random.shuffle(menu)
        self.document(
            "restaurant_docs",
            key,
            {"name": self.random.choice(NAMES), "menu": menu},
            dirt,
        )

    def order(self, order: dict) -> None:
        fields = {
            "date": self.wrapped_time(order["date"]),
            "final_status": self.rewrapped(self.random.choice(STATUSES)),
            "restaurant": {"id": self.wrapped_id(order["restaurant"])},
            "user": {"id": self.wrapped_id(order["user"])},
        }
        self.document("order_docs", order["key"], fields, 0.04)

    def event(self, event_type: str, payload: str | None, event_ts) -> None:
        event_type = (
            self.random.choice([None, event_type.upper(), "ping"])
            if self.sometimes(0.03)
            else event_type
        )
        event_id = self.landing.next_position("loyalty_outbox")
        self.landing.rows["loyalty_outbox"].append(
            (event_id, None if self.sometimes(0.02) else event_ts, event_type, payload)
        )

    def payment(self, order: dict, event_ts) -> None:
        line_items = []
        menu = list(self.menus[order["restaurant"]].items())
        for product, price in self.random.choices(menu, k=self.random.randrange(5)):
            quantity = self.random.choice([0, 1, 1, 2, 3, 30] * 8 + [-1])
            cost = price * quantity + self.random.choice([0, 0, 0, 0.005, 0.000015])
            bonus_payment = self.random.choice([0, 0, 10, cost])
            line_item = make_payment_line(
                "unknown" if self.sometimes(0.02) else product,
                quantity,
                cost,
                bonus_payment,
                (cost - bonus_payment) / 20,
                price,
            )
            line_items.append(self.mistyped(line_item, 0.02))
        body = {
            "user_id": self.skewed(ACCOUNTS),
            "order_id": order["key"],
            "order_date": f"{order['date']:%F %T}",
        }
        self.payments.append(
            self.spelled(body | {"product_payments": line_items}, 0.03)
        )
        self.event("bonus_transaction", self.payments[-1], event_ts)

    def delivery(self, key: str, order: dict) -> dict:
        minutes = self.random.choice([-5, 0, 30, 30, 60, 60, 90, 120, 240, 3000])
        delivery_ts = order["date"] + timedelta(
            minutes=minutes, microseconds=self.random.choice([0, 0, 1, 250_000])
        )
        tip = (
            {}
            if self.sometimes(0.2)
            else {"tip_sum": self.random.choice([0, 10, 2.675, 33.3, -4.005, 1e2])}
        )
        courier = "unknown" if self.sometimes(0.03) else self.skewed(COURIERS)
        rate = self.random.choice([5] * 14 + [4] * 6 + [3, 2, 1, 0, 6])
        ids = {"delivery_id": key, "order_id": order["key"], "courier_id": courier}
        return ids | {"rate": rate, "delivery_ts": str(delivery_ts)} | tip

    def trade(self, day: int) -> None:
        """Generate one order with its payment and deliveries, plus random updates to earlier records."""
        now = self.landing.now
        user = {29: "latecomer", DAYS - 2: "nobody"}.get(day) or self.skewed(USERS)
        order = {
            "key": f"o{len(self.orders)}",
            "restaurant": self.skewed(RESTAURANTS),
            "user": user,
            "date": now,
        }
        self.orders.append(order)
        self.order(order)
        self.payment(order, now)
        for _ in range(self.random.choice([0, 1, 1, 1, 2])):
            self.deliveries.append(self.delivery(f"d{len(self.deliveries)}", order))

        recent_order = self.random.choice(self.orders[-40:])
        if self.sometimes(0.4):
            self.order(
                recent_order
                | {
                    "date": recent_order["date"]
                    + timedelta(days=self.random.choice([0, 0, 1, 3, -2000]))
                }
            )
        if self.sometimes(0.3):
            self.payment(recent_order, self.random.choice([now, recent_order["date"]]))
        if self.sometimes(0.15):
            self.event("bonus_transaction", self.random.choice(self.payments), now)
        event_ts = now - timedelta(days=self.random.choice([0, 0, 0, 20]))
        rank = {
            "rank_id": self.random.randrange(1, 7),
            "rank_name": self.random.choice(NAMES),
            "rank_award": -1.5,
        }
        rank_and_balance = {
            "user_id": self.skewed(ACCOUNTS),
            "balance": self.random.randrange(-50, 500) / 8,
            **rank,
        }
        for event_type in self.random.sample(
            ["user_rank", "user_balance"], self.random.randrange(3)
        ):
            self.event(event_type, self.spelled(rank_and_balance), event_ts)

    def poll_courier_service(self) -> None:
        for key in self.random.choices(COURIERS, k=10):
            self.landing.record(
                "courier_feed",
                self.spelled({"_id": key, "name": self.random.choice(NAMES[:3])}, 0.1),
            )
        recent = self.deliveries[-40:]
        revised = [
            self.delivery(
                delivery["delivery_id"], self.random.choice(self.orders[-40:])
            )
            for delivery in recent[::6]
        ]
        time_shifted = [
            delivery
            | {"delivery_ts": str(at(delivery["delivery_ts"]) + timedelta(hours=1))}
            for delivery in recent[::5]
        ]
        for body in self.random.sample(recent + revised + time_shifted, len(recent)):
            self.landing.record("delivery_feed", self.spelled(body, 0.04))

    def snapshot_loyalty(self) -> None:
        for key in self.random.sample(range(1, 6), 4):
            percent = self.random.choice([5, 5, 5, 3.33333, -1, None])
            name = self.random.choice([*NAMES, None])
            threshold = self.random.choice([1, 9000, 9000, 30000])
            self.landing.rank(key, name, percent, threshold)
        for key in self.random.sample([*ACCOUNTS[:-1], 99], 9):
            self.landing.account(
                key,
                self.random.choice(
                    [None, "nobody", f"u{key % 20}", f"u{key % 20 + 1}"]
                ),
            )

    def live(self, day: int) -> None:
        self.landing.now = START + timedelta(days=day)
        if day % 20 == 0:
            self.snapshot_loyalty()
        if day % 6 == 4:
            self.poll_courier_service()
        if day == 19:
            self.landing.record("courier_feed", "service unavailable")
        if day == 40:
            self.user("latecomer")
        self.user(self.skewed(USERS))
        self.user(f"visitor{day % 9}", dirt=0.3)
        self.restaurant(self.skewed(RESTAURANTS))
        self.restaurant(f"kiosk{day % 5}", dirt=0.3)
        for hours in sorted(
            [2.5, *self.random.choices([0, 2.5, 3, 3.5, 4, 7, 11, 23.75], k=4)]
        ):
            self.landing.now = START + timedelta(days=day, hours=hours)
            self.trade(day)


def build_landing(seed: int = 1) -> LandingBuilder:
    simulator = MarketplaceSimulator(seed)
    for key in USERS:
        simulator.user(key)
    for key in RESTAURANTS:
        simulator.restaurant(key)
    for day in range(DAYS):
        simulator.live(day)

    tables = simulator.landing.rows
    # Rescale event ids so that the first are negative and the last exceed 32 bits.
    tables["loyalty_outbox"] = [
        ((event_id - 5) * 10**7, *rest) for event_id, *rest in tables["loyalty_outbox"]
    ]
    for table, rows in tables.items():
        if not table.startswith("loyalty"):
            rows += simulator.random.choices(rows, k=len(rows) // 10)
        simulator.random.shuffle(rows)
    return simulator.landing
