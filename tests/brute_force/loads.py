"""In-memory reference warehouse that loads one record at a time, plus the queries over its tables."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from tests.brute_force.sources import (
    COLLECTIONS,
    NUMERIC_FIELDS,
    PAYMENT,
    RECORD_FIELDS,
    cents,
    document_id,
    document_time,
    group_by,
    latest_payment_lines,
    parse_object,
    read_fields,
    has_valid_date,
    valid_menu_items,
)

CUTOFF = datetime(2024, 3, 1)
AS_OF = datetime(2024, 4, 1)
END_OF_TIME = datetime(2099, 12, 31)
LOOKBACK = timedelta(days=8)
# Four runs: the initial load, one with orders blocked on a late-arriving user, one that loads them, and a no-op.
JOURNAL_CUTOFFS = (datetime(2024, 2, 9), datetime(2024, 2, 29), None, None)


def staged_versions(sources, table):
    """Return the first and last staged version of each document, in staging order."""
    staged_records = [
        record
        for record in sources.records[table]
        if record.key is not None
        and record.update_ts is not None
        and record.update_ts > record.read_ts - LOOKBACK
    ]
    return [
        (versions[0], versions[-1])
        for versions in group_by(staged_records, lambda record: record.key).values()
    ]


def parse_staged_record(record, table):
    """Parse a document as the load jobs do: from its staged JSON, with ID and date wrappers removed."""
    staged = read_fields(unwrapped(parse_object(record.body)), RECORD_FIELDS[table])
    staged.valid = not staged.fault and (
        table != "order_docs" or has_valid_date(staged)
    )
    return staged


def round_float_to_cents(value):
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def get_rating_tier(rating):
    """Return the tier number, the pay rate as a float and as a percentage, and the minimum pay per order."""
    tier_index = sum(rating >= threshold for threshold in (4, 4.5, 4.9))
    return [
        (1, 0.05, 5, 100),
        (2, 0.07, 7, 150),
        (3, 0.08, 8, 175),
        (4, 0.10, 10, 200),
    ][tier_index]


def compute_monthly_payout(orders, line_totals, ratings, tips):
    total = float(sum(line_totals))
    avg_rating = sum(ratings) / len(ratings)
    _, pay_rate, _, min_pay = get_rating_tier(avg_rating)
    pay = max(total / orders * pay_rate, min_pay) * orders
    total_tips = float(sum(tips))
    rounded_metrics = [
        round_float_to_cents(value)
        for value in (
            avg_rating,
            total * 0.25,
            pay,
            total_tips,
            pay + total_tips * 0.95,
        )
    ]
    return (orders, cents(sum(line_totals)), *rounded_metrics)


class ReferenceWarehouse:
    def __init__(self, sources):
        self.users = {}
        self.restaurants = {}
        self.products = {}
        self.orders = {}
        self.sales = {}
        self.times = set()
        self.mart = {}
        self.cursors = defaultdict(lambda: -math.inf)
        self.couriers = {}
        self.deliveries = {}
        self.order_courier = {}
        self.staged_poll = datetime.min
        self.runs = 0
        self.verdicts = defaultdict(list)
        self.first_run = {}
        self.source = {}
        self.run(sources)

    def past_cursor(self, sources, table, job):
        cursor = self.cursors[job]
        staged = staged_versions(sources, table)
        return [
            (first.seq, parse_staged_record(last, table))
            for first, last in staged
            if first.seq > cursor
        ]

    def applied(self, fact_key, record_id):
        self.first_run.setdefault(fact_key, self.runs)
        self.source[fact_key] = record_id

    def run(self, sources, outbox=None):
        self.runs += 1
        for table, job, target in (
            ("user_docs", "dim_users", self.users),
            ("restaurant_docs", "dim_restaurants", self.restaurants),
        ):
            for seq, document in self.past_cursor(sources, table, job):
                if document.valid:
                    target.setdefault(document.key, document)
                    self.cursors[job] = seq
        for seq, restaurant in self.past_cursor(
            sources, "restaurant_docs", "dim_products"
        ):
            if restaurant.valid:
                for item in valid_menu_items(restaurant):
                    self.products.setdefault(item.key, (item, restaurant))
                self.cursors["dim_products"] = seq
        for seq, order in self.past_cursor(sources, "order_docs", "dim_timestamps"):
            if has_valid_date(order):
                self.times.add(order.date)
                self.cursors["dim_timestamps"] = seq
        self.load_orders(sources)
        self.load_sales(outbox or sources)
        self.load_deliveries(sources)
        self.fresh = self.settle()
        self.mart.update(self.fresh)
        return self

    def miss(self, order):
        if order.restaurant not in self.restaurants:
            return "unknown_restaurant"
        return None if order.user in self.users else "unknown_user"

    def load_orders(self, sources):
        self.waiting = []
        for seq, order in self.past_cursor(sources, "order_docs", "dim_orders"):
            if order.valid and (self.waiting or self.miss(order)):
                self.waiting.append((seq, order))
            elif order.valid:
                self.orders[order.key] = order
                self.times.add(order.date)
                self.cursors["dim_orders"] = seq

    def rejection(self, payment):
        if payment.fault:
            return "malformed"
        if payment.order not in self.orders:
            return "unknown_order"
        if any(line.product_id not in self.products for line in payment.lines):
            return "unknown_product"
        return "negative" if payment.negative_lines else None

    def load_sales(self, sources):
        self.rejected_payments, cursor = [], max(self.cursors["fact_product_sales"], -1)
        for event in sources.events:
            if (
                event.type != PAYMENT
                or event.id <= cursor
                or event.ts is None
                or event.body is None
            ):
                continue
            self.verdicts[event.id].append((self.runs, self.rejection(event)))
            if self.rejection(event):
                self.rejected_payments.append(event)
            else:
                self.sales.update(
                    {(event.order, line.product_id): line for line in event.lines}
                )
                self.cursors["fact_product_sales"] = event.id
                for line in event.lines:
                    self.applied(("sale", event.order, line.product_id), event.id)

    def settle(self):
        sales_with_orders = [
            (self.orders[key], line) for (key, _), line in self.sales.items()
        ]
        closed_sales = [
            (order, line)
            for order, line in sales_with_orders
            if order.status == "CLOSED"
        ]
        rows = {}
        for (restaurant, day), daily_sales in group_by(
            closed_sales, lambda sale: (sale[0].restaurant, sale[0].date.date())
        ).items():
            quantity, total, bonus_payment, bonus_grant = (
                sum(getattr(line, name) for _, line in daily_sales)
                for name in NUMERIC_FIELDS[1:]
            )
            amounts = map(
                cents,
                (
                    total,
                    bonus_payment,
                    bonus_grant,
                    total / 4,
                    total - total / 4 - bonus_payment,
                ),
            )
            rows[restaurant, day] = (
                restaurant,
                self.restaurants[restaurant].name,
                day,
                quantity,
                *amounts,
            )
        return rows

    def load_deliveries(self, sources):
        self.rejected_deliveries = []
        for poll in sources.polls("courier_feed").values():
            self.couriers.update(
                {courier.key: courier.name for courier, _ in poll if courier.valid}
            )
        for read_ts, poll in sources.polls("delivery_feed").items():
            if read_ts < self.staged_poll:
                continue
            self.staged_poll = read_ts
            for delivery, _ in poll:
                rejection_checks = {
                    "unknown_order": delivery.order not in self.orders,
                    "unknown_courier": delivery.courier not in self.couriers,
                    "bad_rate": delivery.rate not in range(1, 6),
                    "bad_tip": delivery.tip is None,
                    "bad_time": delivery.ts is None,
                }
                reason = next(
                    (name for name, failed in rejection_checks.items() if failed), None
                )
                if reason:
                    self.rejected_deliveries.append(
                        (
                            read_ts,
                            delivery.key,
                            delivery.order,
                            delivery.courier,
                            reason,
                        )
                    )
                else:
                    first_version = self.deliveries.get(delivery.key, (delivery,))[0]
                    self.deliveries[delivery.key] = (first_version, delivery)
                    self.applied(
                        ("delivery", first_version.order, delivery.key), delivery.seq
                    )
                    self.order_courier[delivery.order] = delivery.courier

    def courier_months(self):
        """Group closed orders that have sales and deliveries by courier, year and month, as (key, lines, deliveries)."""
        sales_by_order = group_by(self.sales.items(), lambda sale: sale[0][0])
        deliveries_by_order = group_by(
            self.deliveries.values(), lambda versions: versions[0].order
        )
        orders_by_courier_month = defaultdict(list)
        for key, courier in self.order_courier.items():
            order = self.orders[key]
            if (
                order.status == "CLOSED"
                and key in sales_by_order
                and key in deliveries_by_order
            ):
                entry = (
                    key,
                    [line for _, line in sales_by_order[key]],
                    [last for _, last in deliveries_by_order[key]],
                )
                orders_by_courier_month[
                    courier, order.date.year, order.date.month
                ].append(entry)
        return orders_by_courier_month

    def ledger(self):
        return [
            (
                courier,
                self.couriers[courier],
                year,
                month,
                *compute_payout_from_pairs(orders),
            )
            for (courier, year, month), orders in self.courier_months().items()
        ]

    def contents(self):
        """Return each journaled job's rows by key. For facts and marts, the last value is the measure to sum."""
        return {
            "dim_users": {
                key: (user.name, user.login) for key, user in self.users.items()
            },
            "dim_restaurants": {
                key: (restaurant.name, restaurant.update_ts)
                for key, restaurant in self.restaurants.items()
            },
            "dim_products": {
                key: (item.name, item.price, restaurant.key)
                for key, (item, restaurant) in self.products.items()
            },
            "dim_couriers": dict(self.couriers),
            "order_couriers": {
                key: (order.status, self.order_courier.get(key))
                for key, order in self.orders.items()
            },
            "fact_product_sales": {
                key: (
                    *(getattr(line, name) for name in NUMERIC_FIELDS),
                    line.product_cost,
                )
                for key, line in self.sales.items()
            },
            "fact_deliveries": {
                key: (last.rate, last.ts, last.tip)
                for key, (_, last) in self.deliveries.items()
            },
            "restaurant_settlement": dict(self.mart),
            "courier_ledger": {(row[0], *row[2:4]): row for row in self.ledger()},
        }


def paired(orders):
    return [
        (line, delivery)
        for _, lines, deliveries in orders
        for line in lines
        for delivery in deliveries
    ]


def compute_payout_from_pairs(orders):
    pairs = paired(orders)
    line_totals = [line.product_cost for line, _ in pairs]
    return compute_monthly_payout(
        len(orders),
        line_totals,
        [delivery.rate for _, delivery in pairs],
        [delivery.tip for _, delivery in pairs],
    )


def unwrapped(value):
    if isinstance(value, list):
        return [unwrapped(item) for item in value]
    if not isinstance(value, dict):
        return value
    if document_id(value) is not None:
        return document_id(value)
    if document_time(value) is not None:
        return document_time(value).isoformat(" ")
    return {key: unwrapped(item) for key, item in value.items()}


def stg_ranks(sources):
    rows = [
        tuple(row.values())[:4]
        for row in sorted(sources.rows["loyalty_ranks"], key=lambda row: row["read_ts"])
    ]
    return list(
        {row[0]: row for row in rows if None not in row and min(row[2:]) >= 0}.values()
    )


def stg_loyalty_users(sources):
    newest_first = sorted(
        sources.rows["loyalty_users"], key=lambda row: row["read_ts"], reverse=True
    )
    return list(
        {
            row["id"]: row["order_user_id"]
            for row in newest_first
            if row["order_user_id"] is not None
        }.items()
    )


def stg_events(sources):
    rows = [tuple(row.values()) for row in sources.rows["loyalty_outbox"]]
    return [row for row in rows if row[0] >= 0 and None not in row]


def stg_documents(sources):
    return [
        (
            collection,
            first.key,
            unwrapped(parse_object(last.body)),
            first.update_ts,
            first.seq,
            last.seq,
        )
        for collection, table in COLLECTIONS.items()
        for first, last in staged_versions(sources, table)
    ]


def latest_poll(sources, table):
    polls = list(sources.polls(table).items())[-1:]
    return [
        (record.key, record.body, first_seq, read_ts)
        for read_ts, poll in polls
        for record, first_seq in poll
    ]


def stg_couriers(sources):
    return latest_poll(sources, "courier_feed")


def stg_deliveries(sources):
    return latest_poll(sources, "delivery_feed")


def dim_users(sources):
    return [
        (user.key, user.name, user.login)
        for user in ReferenceWarehouse(sources).users.values()
    ]


def dim_restaurants(sources):
    return [
        (restaurant.key, restaurant.name, restaurant.update_ts, END_OF_TIME)
        for restaurant in ReferenceWarehouse(sources).restaurants.values()
    ]


def dim_timestamps(sources):
    return [
        (ts, ts.year, ts.month, ts.day, f"{ts:%H:%M:%S}", ts.date())
        for ts in ReferenceWarehouse(sources).times
    ]


def dim_products(sources):
    return [
        (
            item.key,
            item.name,
            item.price,
            restaurant.update_ts,
            END_OF_TIME,
            restaurant.key,
        )
        for item, restaurant in ReferenceWarehouse(sources).products.values()
    ]


def dim_orders(sources):
    return [
        (order.key, order.status, order.restaurant, order.user, order.date)
        for order in ReferenceWarehouse(sources).orders.values()
    ]


def dim_couriers(sources):
    return list(ReferenceWarehouse(sources).couriers.items())


def fact_product_sales(sources):
    return [
        (
            *key,
            line.quantity,
            line.price,
            line.product_cost,
            line.bonus_payment,
            line.bonus_grant,
        )
        for key, line in ReferenceWarehouse(sources).sales.items()
    ]


def fact_deliveries(sources):
    return [
        (
            first.key,
            first.order,
            first.courier,
            last.rate,
            last.tip,
            last.ts,
            first.read_ts,
        )
        for first, last in ReferenceWarehouse(sources).deliveries.values()
    ]


def order_couriers(sources):
    warehouse = ReferenceWarehouse(sources)
    return [
        (key, order.status, warehouse.order_courier.get(key))
        for key, order in warehouse.orders.items()
    ]


def restaurant_settlement(sources):
    return list(ReferenceWarehouse(sources).mart.values())


def courier_ledger(sources):
    return ReferenceWarehouse(sources).ledger()


def warehouse_full_load(sources):
    count_only_jobs = [
        stg_ranks,
        stg_loyalty_users,
        stg_events,
        stg_documents,
        stg_couriers,
        stg_deliveries,
    ]
    count_only_jobs += [
        dim_users,
        dim_restaurants,
        dim_timestamps,
        dim_products,
        dim_orders,
        dim_couriers,
    ]
    rows = [(job.__name__, len(job(sources)), None) for job in count_only_jobs]
    rows.append(
        ("order_couriers", len(ReferenceWarehouse(sources).order_courier), None)
    )
    amount_column_by_job = {
        fact_product_sales: 4,
        fact_deliveries: 4,
        restaurant_settlement: -1,
        courier_ledger: -1,
    }
    for job, column in amount_column_by_job.items():
        result = job(sources)
        rows.append(
            (
                job.__name__,
                len(result),
                sum((row[column] for row in result), Decimal(0)),
            )
        )
    return rows


def warehouse_incremental_load(sources):
    return list(
        ReferenceWarehouse(sources.as_seen_at(CUTOFF)).run(sources).mart.values()
    )


def courier_ledger_incremental_load(sources):
    return ReferenceWarehouse(sources.as_seen_at(CUTOFF)).run(sources).ledger()


def payout_audit_trail(sources):
    warehouse = ReferenceWarehouse(sources.as_seen_at(CUTOFF)).run(sources)
    contributions = []
    for (key, product), line in warehouse.sales.items():
        order = warehouse.orders[key]
        if order.status == "CLOSED":
            payee = ("restaurant", order.restaurant, order.date.date())
            contributions.append((payee, ("sale", key, product), line.product_cost))
    for (courier, year, month), orders in warehouse.courier_months().items():
        payee = ("courier", courier, datetime(year, month, 1).date())
        for order in orders:
            for line, delivery in paired([order]):
                contributions.append(
                    (payee, ("sale", order[0], line.product_id), line.product_cost)
                )
                contributions.append(
                    (payee, ("delivery", order[0], delivery.key), delivery.tip)
                )
    return [
        (
            *payee,
            *fact_key,
            warehouse.first_run[fact_key],
            warehouse.source[fact_key],
            amount,
            count,
        )
        for (payee, fact_key, amount), count in Counter(contributions).items()
    ]


def warehouse_load_journal(sources):
    snapshots = [
        sources.as_seen_at(cutoff) if cutoff else sources for cutoff in JOURNAL_CUTOFFS
    ]
    warehouse = ReferenceWarehouse(sources.as_seen_at(datetime.min))
    rows = []
    for run_no, snapshot in enumerate(snapshots, 1):
        before = warehouse.contents()
        for job, new in warehouse.run(snapshot).contents().items():
            old = before[job]
            updated_count = sum(new[key] != old[key] for key in new.keys() & old.keys())
            amount = (
                None
                if job.startswith(("dim_", "order_"))
                else sum((row[-1] for row in new.values()), Decimal(0))
            )
            rows.append(
                (
                    run_no,
                    job,
                    len(new.keys() - old),
                    updated_count,
                    len(old.keys() - new),
                    len(new),
                    amount,
                )
            )
    return rows


def stored_key_conflicts(sources):
    incoming_rows = [
        (
            f"{payment.ts:%Y-%m}",
            "sales",
            payment.id,
            line_no,
            payment.order,
            line.product_id,
        )
        for payment in sources.valid_events(PAYMENT)
        for line_no, line in enumerate(payment.lines)
    ]
    deliveries = sources.valid_records("delivery_feed")
    incoming_rows += [
        (f"{delivery.read_ts:%Y-%m}", "deliveries", delivery.seq, 0, delivery.key, "")
        for delivery in deliveries
    ]
    first_by_key, rows = {}, []
    for month, target, record_id, line_no, *key in sorted(incoming_rows):
        first = first_by_key.setdefault((target, *key), (month, record_id, line_no))
        if first != (month, record_id, line_no):
            reason = "repeated_in_batch" if first[0] == month else "already_stored"
            rows.append((target, record_id, line_no, *key, reason, first[1]))
    return rows


def incremental_settlement_drift(sources):
    marts = warehouse_incremental_load(sources), restaurant_settlement(sources)
    incremental, rebuilt = (
        {(row[0], row[2]): row[-1] for row in mart} for mart in marts
    )
    return [
        (
            *key,
            incremental.get(key),
            rebuilt.get(key),
            rebuilt.get(key, 0) - incremental.get(key, 0),
        )
        for key in incremental.keys() | rebuilt.keys()
        if incremental.get(key) != rebuilt.get(key)
    ]


def warehouse_replay_from_staging(sources):
    warehouse = ReferenceWarehouse(sources.as_seen_at(CUTOFF))
    warehouse.cursors = defaultdict(lambda: -1)
    return [
        (*row, key not in warehouse.fresh)
        for key, row in warehouse.run(sources).mart.items()
    ]


def warehouse_restart_after_stop(sources):
    cursors = ReferenceWarehouse(sources).cursors
    cursors["stg_events"] = max((row[0] for row in stg_events(sources)), default=-1)
    jobs = (
        stg_events,
        dim_users,
        dim_restaurants,
        dim_products,
        dim_timestamps,
        dim_orders,
        fact_product_sales,
    )
    return [
        (job.__name__, len(job(sources)), max(cursors[job.__name__], -1))
        for job in jobs
    ]


def settlement_month_backfill(sources):
    stored = ReferenceWarehouse(sources.dated_before(CUTOFF)).mart
    rebuilt = ReferenceWarehouse(sources).mart
    backfilled = {
        key: row for key, row in stored.items() if f"{key[1]:%Y-%m}" != "2024-02"
    }
    backfilled |= {
        key: row for key, row in rebuilt.items() if f"{key[1]:%Y-%m}" == "2024-02"
    }
    return [
        (*row, stored[key][-1] if key in stored else None)
        for key, row in backfilled.items()
    ]


def sales_star_export(sources):
    warehouse, rows = ReferenceWarehouse(sources), []
    for (key, product), line in warehouse.sales.items():
        order = warehouse.orders[key]
        sale = (
            key,
            product,
            warehouse.products[product][0].name,
            order.status,
            order.date,
            order.date.date(),
        )
        restaurant = warehouse.restaurants[order.restaurant]
        user = warehouse.users[order.user]
        dimension_values = (restaurant.key, restaurant.name, user.key, user.name)
        rows.append(
            (
                *sale,
                *dimension_values,
                line.quantity,
                line.product_cost,
                line.bonus_payment,
                line.bonus_grant,
            )
        )
    return rows


def oldest_changed_documents(sources, batch_size=10_000):
    rows = []
    for collection, table in COLLECTIONS.items():
        changes = [
            (record.update_ts, key)
            for key, record in sources.newest(table).items()
            if record.update_ts is not None
        ]
        batch = sorted(change for change in changes if change[0] > AS_OF - LOOKBACK)[
            :batch_size
        ]
        rows += [
            (collection, key, update_ts, position)
            for position, (update_ts, key) in enumerate(batch, 1)
        ]
    return rows


def assign_order_ids(sources):
    rows_by_key = {}
    for record in sorted(
        sources.records["order_docs"],
        key=lambda record: (record.read_ts >= CUTOFF, record.seq),
    ):
        if record.key is not None:
            rows_by_key.setdefault(
                record.key,
                (
                    record.key,
                    len(rows_by_key) + 1,
                    1 + (record.read_ts >= CUTOFF),
                    record.seq,
                ),
            )
    return list(rows_by_key.values())


def sales_merge_changes(sources):
    stored = latest_payment_lines(
        event for event in sources.valid_events(PAYMENT) if event.ts < CUTOFF
    )
    batch = latest_payment_lines(
        event for event in sources.valid_events(PAYMENT) if event.ts >= CUTOFF
    )
    rows = []
    for key, (payment, line) in (stored | batch).items():
        if key in stored and key in batch:
            is_unchanged = all(
                getattr(line, name) == getattr(stored[key][1], name)
                for name in NUMERIC_FIELDS
            )
            action = "unchanged" if is_unchanged else "updated"
        else:
            action = "kept" if key in stored else "inserted"
        old_cost = stored[key][1].product_cost if key in stored else None
        rows.append((*key, action, old_cost, line.product_cost, payment.id))
    return rows


def all_or_nothing_order_load(sources):
    rows, loaded_keys = [], set()
    for read_ts, poll in sorted(
        group_by(sources.records["order_docs"], lambda record: record.read_ts).items()
    ):
        invalid_count = sum(not record.valid for record in poll)
        if not invalid_count:
            loaded_keys.update(record.key for record in poll)
        rows.append(
            (read_ts, len(poll), invalid_count, not invalid_count, len(loaded_keys))
        )
    return rows
