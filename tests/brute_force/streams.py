"""Expected contents of each streaming output table after all input has been processed."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.brute_force import loads
from tests.brute_force.reports import first_matching_condition, sorted_valid_events
from tests.brute_force.sources import BALANCE, PAYMENT, RANK, group_by

stream_product_sales = loads.fact_product_sales
stream_restaurant_settlement = loads.restaurant_settlement
stream_courier_ledger = loads.courier_ledger


def stream_payment_retries(sources):
    cutoffs = (
        datetime(2024, month, day) for month, day in ((1, 1), (2, 1), (3, 1), (3, 2))
    )
    first, second, third, fourth = map(sources.as_seen_at, cutoffs)
    warehouse = (
        loads.ReferenceWarehouse(first)
        .run(second)
        .run(third)
        .run(fourth, outbox=third)
        .run(sources)
    )
    rows = []
    sales_by_event = group_by(
        warehouse.sales, lambda sale: warehouse.source["sale", *sale]
    )
    for event_id, attempts in warehouse.verdicts.items():
        (first_poll, _), (last_poll, reason) = attempts[0], attempts[-1]
        outcome = first_matching_condition(
            accepted=not reason,
            lost=event_id < warehouse.cursors["fact_product_sales"],
            waiting=True,
        )
        amount = sum(
            warehouse.sales[sale].product_cost
            for sale in sales_by_event.get(event_id, [])
        )
        rows.append((event_id, first_poll, last_poll, outcome, reason, amount))
    return rows


def stream_outbox_landing(sources):
    complete_rows = [
        row for row in sources.rows["loyalty_outbox"] if None not in row.values()
    ]
    rows = []
    for key, events in group_by(
        complete_rows, lambda row: (row["event_ts"].date(), row["event_type"])
    ).items():
        ids = [event["id"] for event in events]
        rows.append(
            (
                *key,
                len(ids),
                min(ids),
                max(ids),
                sum(len(event["event_value"].encode()) for event in events),
            )
        )
    return rows


def stream_loyalty_balances(sources):
    rows = []
    for account, events in group_by(
        sorted_valid_events(sources, BALANCE, RANK), lambda event: event.account
    ).items():
        balances = [
            (event.balance, event.ts) for event in events if event.type == BALANCE
        ] or [(None, None)]
        ranks = [event.rank for event in events if event.type == RANK] or [None]
        rows.append((account, *balances[-1], max(balances)[0], ranks[-1], len(events)))
    return rows


def stream_payment_windows(sources):
    windows = defaultdict(list)
    for payment, *_ in group_by(
        sources.valid_events(PAYMENT), lambda event: event.body
    ).values():
        latest_start = payment.ts.replace(
            minute=payment.ts.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            windows[latest_start - timedelta(minutes=15 * offset)].append(payment)
    rows = []
    for start, payments in windows.items():
        lines = [line for payment in payments for line in payment.lines]
        totals = sum(line.product_cost for line in lines), sum(
            line.bonus_payment for line in lines
        )
        rows.append((start, start + timedelta(hours=1), len(payments), *totals))
    return rows


def stream_current_orders(sources):
    version_counts = Counter(record.key for record in sources.records["order_docs"])
    return [
        (
            key,
            order.seq,
            order.status,
            order.date,
            order.restaurant,
            order.user,
            version_counts[key],
        )
        for key, order in sources.current("order_docs").items()
    ]


def stream_waiting_orders(sources):
    def earliest_by_key(table):
        newest_first = sorted(
            sources.valid_records(table), key=lambda r: (r.read_ts, r.seq), reverse=True
        )
        return {record.key: record for record in newest_first}

    users = earliest_by_key("user_docs")
    restaurants = earliest_by_key("restaurant_docs")
    rows = []
    for key, order in earliest_by_key("order_docs").items():
        released_ts = None
        if order.user in users and order.restaurant in restaurants:
            released_ts = max(
                order.read_ts,
                users[order.user].read_ts,
                restaurants[order.restaurant].read_ts,
            )
        outcome = first_matching_condition(
            waiting=released_ts is None,
            at_once=released_ts == order.read_ts,
            delayed=True,
        )
        rows.append(
            (key, order.user, order.restaurant, order.read_ts, released_ts, outcome)
        )
    return rows


def stream_payment_delivery_match(sources):
    deliveries = group_by(
        sources.valid_records("delivery_feed"), lambda delivery: delivery.order
    )
    rows = []
    for payment in sources.valid_events(PAYMENT):
        deadline = payment.ts + timedelta(hours=2)
        matches = [
            delivery
            for delivery in deliveries.get(payment.order, [])
            if payment.ts <= delivery.ts <= deadline
        ]
        first_delivery_ts = min((delivery.ts for delivery in matches), default=None)
        rows.append(
            (
                payment.id,
                payment.order,
                payment.ts,
                len({delivery.key for delivery in matches}),
                first_delivery_ts,
            )
        )
    return rows
