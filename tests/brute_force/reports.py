"""Reference implementations of the finance, marketplace and loyalty reports."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, groupby

from tests.brute_force import loads
from tests.brute_force.loads import (
    END_OF_TIME,
    ReferenceWarehouse,
    paired,
    compute_monthly_payout,
    compute_payout_from_pairs,
    get_rating_tier,
)
from tests.brute_force.sources import (
    BALANCE,
    NUMERIC_FIELDS,
    PAYMENT,
    RANK,
    cents,
    group_by,
    valid_menu_items,
)


def first_matching_condition(**conditions):
    return next((name for name, is_met in conditions.items() if is_met), None)


def month_of(order):
    return order.date.date().replace(day=1)


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def cube_groups(items, restaurant, month):
    groups = defaultdict(list)
    for item in items:
        groups["restaurant_month", restaurant(item), month(item)].append(item)
        groups["restaurant", restaurant(item), None].append(item)
        groups["month", None, month(item)].append(item)
        groups["total", None, None].append(item)
    return groups


def settlement_rollup(sources):
    groups = cube_groups(
        loads.restaurant_settlement(sources),
        lambda row: row[0],
        lambda row: row[2].replace(day=1),
    )
    groups.setdefault(("total", None, None), [])
    return [
        (
            *key,
            len(rows),
            sum(row[8] < 0 for row in rows),
            *(sum(row[column] for row in rows) for column in (4, 7, 8)),
        )
        for key, rows in groups.items()
    ]


def restaurant_payout_carry_forward(sources):
    rows, debts = [], defaultdict(Decimal)
    for restaurant, _, day, *_, reward in sorted(loads.restaurant_settlement(sources)):
        opening_debt = debts[restaurant]
        debts[restaurant] = max(opening_debt - reward, 0)
        rows.append(
            (
                restaurant,
                day,
                reward,
                opening_debt,
                max(reward - opening_debt, 0),
                debts[restaurant],
            )
        )
    return rows


def mart_reconciliation(sources):
    settlement_by_month = group_by(
        loads.restaurant_settlement(sources), lambda row: (row[2].year, row[2].month)
    )
    ledger_by_month = group_by(loads.courier_ledger(sources), lambda row: row[2:4])
    rows = []
    for key in settlement_by_month.keys() | ledger_by_month.keys():
        total, rewards, fees = (
            sum(row[column] for row in settlement_by_month.get(key, []))
            for column in (4, 8, 7)
        )
        delivered_total, courier_pay = (
            sum(row[column] for row in ledger_by_month.get(key, []))
            for column in (5, 8)
        )
        rows.append(
            (
                *key,
                total,
                rewards,
                fees,
                delivered_total,
                courier_pay,
                total - delivered_total,
                fees - courier_pay,
            )
        )
    return rows


def courier_overpayment_audit(sources):
    rows = []
    for key, orders in ReferenceWarehouse(sources).courier_months().items():
        line_totals = [line.product_cost for _, lines, _ in orders for line in lines]
        deliveries = [
            delivery
            for _, _, order_deliveries in orders
            for delivery in order_deliveries
        ]
        expected = compute_monthly_payout(
            len(orders),
            line_totals,
            [delivery.rate for delivery in deliveries],
            [delivery.tip for delivery in deliveries],
        )
        paid = compute_payout_from_pairs(orders)[-1]
        rows.append(
            (
                *key,
                paid,
                expected[1],
                expected[5],
                expected[2],
                expected[6],
                paid - expected[6],
            )
        )
    return rows


def courier_order_pay_lines(sources):
    rows = []
    for courier_month, orders in ReferenceWarehouse(sources).courier_months().items():
        _, _, percent, min_pay = get_rating_tier(
            mean(delivery.rate for _, delivery in paired(orders))
        )
        for key, lines, deliveries in orders:
            total = sum(line.product_cost for line in lines)
            tips = sum(delivery.tip for delivery in deliveries)
            commission = total * percent / 100
            rows.append(
                (
                    key,
                    *courier_month,
                    total,
                    tips,
                    percent,
                    cents(max(commission, min_pay)),
                    commission <= min_pay,
                )
            )
    return rows


def order_three_way_match(sources):
    orders = sources.current("order_docs")
    order_values = sources.order_values
    delivery_counts = Counter(
        delivery.order for delivery in sources.current("delivery_feed").values()
    )
    rows = []
    for key in {*orders, *order_values, *delivery_counts}:
        status = orders[key].status if key in orders else None
        finding = first_matching_condition(
            no_order=status is None,
            not_closed_but_active=status != "CLOSED"
            and (key in order_values or delivery_counts[key]),
            not_closed=status != "CLOSED",
            unpaid=key not in order_values,
            undelivered=not delivery_counts[key],
            several_deliveries=delivery_counts[key] > 1,
            matched=True,
        )
        rows.append((key, status, order_values.get(key), delivery_counts[key], finding))
    return rows


def settlement_audit_sample(sources):
    rows = []
    for stratum, orders in group_by(
        sources.closed_orders, lambda order: (order.restaurant, month_of(order))
    ).items():
        sampled_keys = sorted(
            (order.key for order in orders),
            key=lambda key: hashlib.sha256(key.encode()).digest(),
        )[:3]
        rows += [
            (
                key,
                *stratum,
                len(orders),
                len(orders) / len(sampled_keys),
                sources.order_values.get(key),
            )
            for key in sampled_keys
        ]
    return rows


def build_menu_history(sources):
    """Return each restaurant's menu versions in time order, as (update_ts, {product: (name, price)}) pairs."""
    history = defaultdict(dict)
    for version in sources.valid_records("restaurant_docs"):
        items = {
            item.key: (item.name, item.price)
            for item in reversed(valid_menu_items(version))
        }
        history[version.key][version.update_ts] = items
    return {restaurant: sorted(menus.items()) for restaurant, menus in history.items()}


def product_price_history(sources):
    rows = []
    for restaurant, menus in build_menu_history(sources).items():
        valid_from = {}
        for update_ts, items in [*menus, (END_OF_TIME, {})]:
            for product, listing in [
                key for key in valid_from if key not in items.items()
            ]:
                rows.append(
                    (
                        restaurant,
                        product,
                        valid_from.pop((product, listing)),
                        update_ts,
                        *listing,
                    )
                )
            for key in items.items():
                valid_from.setdefault(key, update_ts)
    return rows


def sales_price_audit(sources):
    orders = sources.current("order_docs")
    history = build_menu_history(sources)
    rows = []
    for (key, product), (_, line) in sources.current_lines.items():
        if key not in orders:
            continue
        order = orders[key]
        menus = [{}] + [
            items
            for update_ts, items in history.get(order.restaurant, [])
            if update_ts <= order.date
        ]
        menu_price = menus[-1].get(product, (None, None))[1]
        finding = first_matching_condition(
            not_on_menu=menu_price is None,
            price_differs=line.price != menu_price,
            cost_differs=line.product_cost != line.price * line.quantity,
        )
        if finding:
            rows.append(
                (
                    key,
                    product,
                    order.restaurant,
                    line.price,
                    menu_price,
                    line.quantity,
                    line.product_cost,
                    finding,
                )
            )
    return rows


def restaurant_revenue_trend(sources):
    rows = []
    for restaurant, orders in group_by(
        sources.closed_orders, lambda order: order.restaurant
    ).items():
        orders_by_day = group_by(orders, lambda order: order.date.date())
        revenue = {
            day: sum(sources.order_values.get(order.key, 0) for order in daily_orders)
            for day, daily_orders in orders_by_day.items()
        }
        for offset in range((max(orders_by_day) - min(orders_by_day)).days + 1):
            day = min(orders_by_day) + timedelta(offset)
            window_sums = [
                sum(revenue.get(day - timedelta(lag), 0) for lag in range(window_days))
                for window_days in (1, 7, day.day)
            ]
            rows.append(
                (restaurant, day, len(orders_by_day.get(day, [])), *window_sums)
            )
    return rows


def top_products_per_restaurant(sources):
    orders = {order.key: order for order in sources.closed_orders}
    closed_sales = [
        (orders[key], line)
        for (key, _), (_, line) in sources.current_lines.items()
        if key in orders
    ]
    rows = []
    for key, sales in group_by(
        closed_sales, lambda sale: (sale[0].restaurant, month_of(sale[0]))
    ).items():
        total = sum(line.product_cost for _, line in sales)
        products = [
            (
                product,
                sum(line.quantity for line in lines),
                sum(line.product_cost for line in lines),
            )
            for product, lines in group_by(
                [line for _, line in sales], lambda line: line.product_id
            ).items()
        ]
        top_products = sorted(products, key=lambda product: (-product[2], product[0]))[
            :5
        ]
        rows += [
            (*key, rank, *product, float(product[2] / total) if total else None)
            for rank, product in enumerate(top_products, 1)
        ]
    return rows


def seconds_to_deliver(delivery, order):
    return int((delivery.ts.replace(microsecond=0) - order.date).total_seconds())


def delivery_time_percentiles(sources):
    groups = defaultdict(list)
    for delivery, order in sources.deliveries_with_orders:
        if order.status == "CLOSED" and seconds_to_deliver(delivery, order) >= 0:
            groups[order.restaurant, month_of(order)].append(
                (seconds_to_deliver(delivery, order), delivery.rate)
            )
    rows = []
    for key, samples in groups.items():
        percentiles = [
            sorted(samples)[math.ceil(Fraction(len(samples) * percent, 100)) - 1][0]
            for percent in (50, 90, 99)
        ]
        rows.append(
            (*key, len(samples), *percentiles, mean(rating for _, rating in samples))
        )
    return rows


def peak_open_orders(sources):
    intervals_by_scope = defaultdict(dict)
    for delivery, order in sorted(
        sources.deliveries_with_orders, key=lambda pair: pair[0].ts
    ):
        if order.status == "CLOSED" and delivery.ts > order.date:
            for scope in (("restaurant", order.restaurant), ("platform", "")):
                intervals_by_scope[scope].setdefault(
                    order.key, (order.date, delivery.ts)
                )
    rows = []
    for scope, intervals in intervals_by_scope.items():
        open_count, peak = 0, (0, None)
        for ts, delta in sorted(
            event
            for start, end in intervals.values()
            for event in ((start, 1), (end, -1))
        ):
            open_count += delta
            if open_count > peak[0]:
                peak = (open_count, ts)
        rows.append((*scope, len(intervals), *peak))
    return rows


def frequent_pairs(baskets):
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (
            a,
            b,
            count,
            product_counts[a],
            product_counts[b],
            count * len(baskets) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]


def products_bought_together(sources):
    baskets = defaultdict(set)
    for (order, product), (_, line) in sources.current_lines.items():
        if line.quantity > 0:
            baskets[order].add(product)
    return frequent_pairs(list(baskets.values()))


def group_deliveries_by_courier(sources):
    sorted_deliveries = sorted(
        sources.current("delivery_feed").values(), key=lambda delivery: delivery.ts
    )
    return group_by(sorted_deliveries, lambda delivery: delivery.courier)


def courier_rolling_rating(sources):
    rows = []
    for courier, deliveries in group_deliveries_by_courier(sources).items():
        prev_tier = 0
        for day in sorted({delivery.ts.date() for delivery in deliveries}):
            ratings = [
                delivery.rate
                for delivery in deliveries
                if 0 <= (day - delivery.ts.date()).days < 30
            ]
            tier = get_rating_tier(mean(ratings))[0]
            tier_change = first_matching_condition(
                first=not prev_tier,
                up=tier > prev_tier,
                down=tier < prev_tier,
                same=True,
            )
            rows.append((courier, day, len(ratings), mean(ratings), tier, tier_change))
            prev_tier = tier
    return rows


def courier_shifts(sources):
    rows = []
    for courier, deliveries in group_deliveries_by_courier(sources).items():
        shifts = []
        for delivery in deliveries:
            if not shifts or delivery.ts - shifts[-1][-1].ts > timedelta(hours=4):
                shifts.append([])
            shifts[-1].append(delivery)
        for shift_no, shift in enumerate(shifts, 1):
            tips = sum(delivery.tip for delivery in shift)
            avg_rating = mean(delivery.rate for delivery in shift)
            rows.append(
                (
                    courier,
                    shift_no,
                    shift[0].ts,
                    shift[-1].ts,
                    len(shift),
                    tips,
                    avg_rating,
                )
            )
    return rows


def courier_snapshot_changes(sources):
    rows, old = [], {}
    for read_ts, poll in sources.polls("courier_feed").items():
        new = {courier.key: courier.name for courier, _ in poll}
        for key in old.keys() | new.keys():
            change = first_matching_condition(
                joined=key not in old,
                left=key not in new,
                renamed=old.get(key) != new.get(key),
            )
            if change:
                rows.append((read_ts, key, change, old.get(key), new.get(key)))
        old = new
    return rows


def components(nodes, linked_sets):
    """Map each node to the smallest node in its connected component and the component's size."""
    component_by_node = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(*(component_by_node[node] for node in linked_nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


def linked_user_groups(sources):
    users = {user.key for user in sources.valid_records("user_docs")}
    users_by_identifier = defaultdict(set)
    for user in sources.valid_records("user_docs"):
        users_by_identifier[
            re.sub("[A-Z]", lambda match: match[0].lower(), user.login.strip(" "))
        ].add(user.key)
    users_by_identifier.pop("", None)
    for row in sources.rows["loyalty_users"]:
        if row["order_user_id"] in users:
            users_by_identifier[row["id"]].add(row["order_user_id"])
    return [
        (user, *group)
        for user, group in components(users, users_by_identifier.values()).items()
    ]


def delivery_zones(sources):
    deliveries_with_orders = sources.deliveries_with_orders
    pairs = [
        (f"courier:{delivery.courier}", f"restaurant:{order.restaurant}")
        for delivery, order in deliveries_with_orders
    ]
    delivery_counts = Counter(node for pair in pairs for node in pair)
    edges = [
        (a, b)
        for (a, b), weight in Counter(pairs).items()
        if weight >= 2 and weight * 20 >= max(delivery_counts[a], delivery_counts[b])
    ]
    return [
        (*node.split(":", 1), *zone)
        for node, zone in components(delivery_counts, edges).items()
    ]


def user_cohort_retention(sources):
    def week_start(order):
        return order.date.date() - timedelta(order.date.weekday())

    orders_by_user = group_by(sources.closed_orders, lambda order: order.user)
    cohort_by_user = {
        user: min(map(week_start, orders)) for user, orders in orders_by_user.items()
    }
    cohort_sizes = Counter(cohort_by_user.values())
    rows = []
    orders_by_cohort_week = group_by(
        sources.closed_orders,
        lambda order: (cohort_by_user[order.user], week_start(order)),
    )
    for (cohort, week), orders in orders_by_cohort_week.items():
        active_users = len({order.user for order in orders})
        revenue = sum(sources.order_values.get(order.key, 0) for order in orders)
        cohort_size = cohort_sizes[cohort]
        rows.append(
            (
                cohort,
                (week - cohort).days // 7,
                cohort_size,
                active_users,
                active_users / cohort_size,
                len(orders),
                revenue,
            )
        )
    return rows


def decode_loyalty_events(sources):
    optional_fields = ("rank", "rank_name", "award", "balance")
    return [
        (
            event.id,
            event.ts,
            event.type,
            event.account,
            *(getattr(event, name, None) for name in optional_fields),
        )
        for event in sources.valid_events(RANK, BALANCE)
    ]


def unnest_payment_lines(sources):
    columns = ("product_id", "product_name", *NUMERIC_FIELDS)
    return [
        (
            event.id,
            line_no,
            event.ts,
            event.account,
            event.order,
            event.order_date,
            *map(vars(line).get, columns),
        )
        for event in sources.events
        if event.type == PAYMENT and not event.fault
        for line_no, line in enumerate(event.lines)
    ]


def sorted_valid_events(sources, *event_types):
    return sorted(
        sources.valid_events(*event_types), key=lambda event: (event.ts, event.id)
    )


def loyalty_account_state(sources):
    ranks = loads.stg_ranks(sources)
    users = sources.current("user_docs")
    percent_by_rank = {rank[0]: rank[2] for rank in ranks}
    rank_by_account = {
        event.account: event.rank for event in sorted_valid_events(sources, RANK)
    }
    balances = {
        event.account: event.balance for event in sorted_valid_events(sources, BALANCE)
    }
    spend_by_account = defaultdict(Decimal)
    for payment, line in sources.current_lines.values():
        spend_by_account[payment.account] += line.product_cost
    rows = []
    for account, user in loads.stg_loyalty_users(sources):
        total_spend, rank = spend_by_account[account], rank_by_account.get(account)
        earned_rank = min(
            (
                (-rank_row[3], rank_row[0])
                for rank_row in ranks
                if rank_row[3] <= total_spend
            ),
            default=(None, None),
        )[1]
        name = users[user].name if user in users else None
        rows.append(
            (
                account,
                user,
                name,
                rank,
                percent_by_rank.get(rank),
                balances.get(account),
                total_spend,
                earned_rank,
            )
        )
    return rows


def loyalty_rank_history(sources):
    rows = []
    for account, events in group_by(
        sorted_valid_events(sources, RANK), lambda event: event.account
    ).items():
        periods = [
            list(period) for _, period in groupby(events, lambda event: event.rank)
        ]
        for index, period in enumerate(periods):
            prev_rank = periods[index - 1][0].rank if index else None
            valid_to = periods[index + 1][0].ts if index + 1 < len(periods) else None
            awards = sum(event.award for event in period)
            rows.append(
                (
                    account,
                    index + 1,
                    period[0].rank,
                    prev_rank,
                    period[0].ts,
                    valid_to,
                    awards,
                )
            )
    return rows


def bonus_grant_audit(sources):
    percent_by_rank = {rank[0]: rank[2] for rank in loads.stg_ranks(sources)}
    rank_by_account = {}
    rows = []
    for event in sorted_valid_events(sources, PAYMENT, RANK):
        if event.type == RANK:
            rank_by_account[event.account] = event.rank
            continue
        rank, granted = rank_by_account.get(event.account), sum(
            line.bonus_grant for line in event.lines
        )
        expected, finding = None, "no_rank"
        if rank in percent_by_rank:
            expected = cents(
                percent_by_rank[rank]
                * sum(line.product_cost - line.bonus_payment for line in event.lines)
                / 100
            )
            finding = first_matching_condition(
                ok=abs(granted - expected) <= Decimal("0.01"),
                over=granted > expected,
                under=True,
            )
        rows.append((event.id, event.account, rank, granted, expected, finding))
    return rows


def bonus_balance_reconciliation(sources):
    rows = []
    reported_balances = {}
    net_changes = defaultdict(Decimal)
    for event in sorted_valid_events(sources, PAYMENT, RANK, BALANCE):
        if event.type == RANK:
            net_changes[event.account] += event.award
        elif event.type == PAYMENT:
            net_changes[event.account] += sum(
                line.bonus_grant - line.bonus_payment for line in event.lines
            )
        else:
            prev_balance = reported_balances.get(event.account)
            net_change = net_changes.pop(event.account, 0)
            discrepancy = (
                None
                if prev_balance is None
                else event.balance - prev_balance - net_change
            )
            rows.append(
                (
                    event.id,
                    event.account,
                    event.balance,
                    prev_balance,
                    net_change,
                    discrepancy,
                )
            )
            reported_balances[event.account] = event.balance
    return rows
