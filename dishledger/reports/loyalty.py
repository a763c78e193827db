"""Loyalty programme reports: account states, rank history, and audits of bonus grants and balances.

Shared accounts can heavily skew the event log, so these reports avoid putting all of an account's events
in one window partition. They process events in range partitions instead (see `operators.ordering`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct

from dishledger.files import materialize
from dishledger.operators.lookups import as_of_join, lookup_table, prepare_for_skew_join
from dishledger.operators.ordering import (
    previous,
    add_running_aggregates,
    sort_into_range_partitions,
    total,
)
from dishledger.operators.verdicts import first_match_sql
from dishledger.sources.payloads import (
    BALANCE_EVENT,
    PAYMENT_EVENT,
    RANK_EVENT,
    sum_over_lines,
)

# Order by event time so that late-committed events are sequenced correctly.
EVENT_ORDER = ["event_ts", "event_id"]
GRANT_TOLERANCE = "0.01"

_ACCOUNT_KEY = ["account_id"]
_WIDE_DECIMAL_TYPE = "decimal(29,5)"


def aggregate_account_status(events: DataFrame) -> DataFrame:
    """Return each account's latest rank, latest balance and peak balance. Supports batch and streaming input."""
    sort_key_sql = f"struct({', '.join(EVENT_ORDER)})"

    def latest_value_sql(column: str, event_type: str) -> str:
        return (
            f"max_by({column}, IF(event_type = '{event_type}', {sort_key_sql}, NULL))"
        )

    return events.groupBy("account_id").agg(
        expr(f"{latest_value_sql('balance', BALANCE_EVENT)} AS balance"),
        expr(f"{latest_value_sql('event_ts', BALANCE_EVENT)} AS balance_ts"),
        F.max("balance").alias("peak_balance"),
        expr(f"{latest_value_sql('rank_id', RANK_EVENT)} AS rank_id"),
        count("*").alias("events"),
    )


def build_account_states(
    accounts: DataFrame,
    users: DataFrame,
    ranks: DataFrame,
    events: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Enrich each account with its user, latest rank and balance, total spend, and the rank that spend earns."""
    spending = lines.groupBy("account_id").agg(F.sum("product_cost").alias("spent"))
    bonus_rates = ranks.selectExpr("id AS rank_id", "bonus_percent")
    states = (
        accounts.selectExpr("id AS account_id", "order_user_id")
        .join(
            aggregate_account_status(events).select("account_id", "rank_id", "balance"),
            "account_id",
            "left",
        )
        .join(spending, "account_id", "left")
        .join(
            prepare_for_skew_join(
                users.selectExpr("user_id AS order_user_id", "user_name")
            ),
            "order_user_id",
            "left",
        )
        .withColumn("spent", expr("coalesce(spent, 0)"))
    )
    # There are only a few ranks regardless of account count, so collect them into a sorted array in a scalar subquery.
    thresholds = ranks.groupBy(expr("min_payment_threshold AS threshold")).agg(
        F.min("id").alias("id")
    )
    sorted_thresholds = thresholds.select(
        sort_array(collect_list(struct("threshold", "id")), asc=False)
    ).scalar()
    enriched = states.join(lookup_table(bonus_rates), "rank_id", "left").withColumn(
        "ladder", sorted_thresholds
    )
    earned_rank_sql = (
        "get(filter(ladder, step -> step.threshold <= spent), 0).id AS earned_rank_id"
    )
    return enriched.selectExpr(
        "account_id",
        "order_user_id",
        "user_name",
        "rank_id",
        "bonus_percent",
        "balance",
        "spent",
        earned_rank_sql,
    )


def build_rank_history(rank_events: DataFrame) -> DataFrame:
    """Return one row per account and rank period, numbered from 1, with the period's total awards."""
    events = materialize(
        rank_events.select("account_id", *EVENT_ORDER, "rank_id", "rank_award")
    )
    with_previous_rank = add_running_aggregates(
        sort_into_range_partitions(events, _ACCOUNT_KEY, EVENT_ORDER),
        _ACCOUNT_KEY,
        rank_before=previous("rank_id"),
    )
    with_period_no = add_running_aggregates(
        with_previous_rank,
        _ACCOUNT_KEY,
        period_no=total("int(NOT rank_id <=> rank_before)"),
    )
    # Emit each rank change twice: once for its own period and once to close the previous period.
    rank_changed_sql = "rank_id != rank_before"
    exploded = with_period_no.selectExpr(
        "*",
        f"explode(IF({rank_changed_sql}, array(false, true), array(false))) AS ends",
    )
    return exploded.groupBy(
        expr("account_id AS user_id"), expr("int(period_no) - int(ends) AS period_no")
    ).agg(
        expr("max(rank_id) FILTER (WHERE NOT ends) AS rank_id"),
        expr(
            f"max(rank_before) FILTER (WHERE NOT ends AND {rank_changed_sql}) AS previous_rank_id"
        ),
        expr("min(event_ts) AS held_from"),
        expr("max(event_ts) FILTER (WHERE ends) AS held_to"),
        expr("sum(rank_award) FILTER (WHERE NOT ends) AS awards"),
    )


def audit_bonus_grants(events: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compare each payment's bonus grant with the amount expected for the account's rank as of that payment."""
    event_totals = materialize(
        events.selectExpr(
            "account_id",
            *EVENT_ORDER,
            f"event_type = '{PAYMENT_EVENT}' AS is_payment",
            "rank_id",
            f"{sum_over_lines('line.bonus_grant')} AS granted",
            f"{sum_over_lines('line.product_cost - line.bonus_payment')} AS paid_in_money",
        )
    )
    rank_events = event_totals.filter("NOT is_payment").select(
        "account_id", *EVENT_ORDER, "rank_id"
    )
    payments = as_of_join(
        event_totals.filter("is_payment").drop("rank_id"),
        rank_events,
        _ACCOUNT_KEY,
        EVENT_ORDER,
    )
    with_bonus_rate = payments.join(
        lookup_table(ranks.selectExpr("id AS rank_id", "bonus_percent")),
        "rank_id",
        "left",
    )
    finding_sql = first_match_sql(
        {
            "no_rank": "expected IS NULL",
            "ok": f"abs(granted - expected) <= {GRANT_TOLERANCE}",
            "over": "granted > expected",
            "under": "true",
        }
    )
    expected_sql = _rounded_percentage_sql("paid_in_money", "bonus_percent")
    audited = with_bonus_rate.selectExpr(
        "event_id",
        "account_id AS user_id",
        "rank_id",
        "granted",
        f"{expected_sql} AS expected",
    )
    return audited.selectExpr("*", f"{finding_sql} AS finding")


def reconcile_balances(events: DataFrame) -> DataFrame:
    """Reconcile each reported balance with the previous balance and the intervening grants, payments and awards."""
    delta_sql = f"coalesce({sum_over_lines('line.bonus_grant - line.bonus_payment')}, rank_award)"
    deltas = materialize(
        events.selectExpr(
            "account_id", *EVENT_ORDER, "balance", f"{delta_sql} AS change"
        )
    )
    running_totals = add_running_aggregates(
        sort_into_range_partitions(deltas, _ACCOUNT_KEY, EVENT_ORDER),
        _ACCOUNT_KEY,
        moved=total("change"),
    )
    with_previous_balance = add_running_aggregates(
        running_totals,
        _ACCOUNT_KEY,
        before=previous("IF(balance IS NULL, NULL, struct(balance, moved))"),
    )
    balances = with_previous_balance.filter("balance IS NOT NULL").selectExpr(
        "event_id",
        "account_id AS user_id",
        "balance",
        "before.balance AS previous_balance",
        f"CAST(moved - coalesce(before.moved, 0) AS {_WIDE_DECIMAL_TYPE}) AS movement",
    )
    return balances.selectExpr(
        "*",
        f"CAST(balance - previous_balance - movement AS {_WIDE_DECIMAL_TYPE}) AS discrepancy",
    )


def _rounded_percentage_sql(amount: str, percent: str) -> str:
    """Return SQL for `percent` percent of `amount` (both of scale 5), rounded half up to cents.

    Multiplying them directly would exceed 38 digits of precision, so Spark would round the product before
    the final rounding. Scaling both operands to integers keeps the multiplication exact.
    """
    product_sql = f"CAST({amount} * 100000 AS decimal(29,0)) * CAST({percent} * 100000 AS decimal(19,0))"
    cents_sql = f"CAST(round({product_sql}, -10) / 10000000000 AS decimal(24,0))"
    return f"CAST({cents_sql} * 0.01 AS decimal(24,2))"
