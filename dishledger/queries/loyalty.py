"""Queries for loyalty programme events, accounts and audits."""

from pyspark.sql import DataFrame, SparkSession

from dishledger.operators.verdicts import filter_accepted
from dishledger.plans import current, staging
from dishledger.reports import loyalty
from dishledger.sources import payloads
from dishledger.sources.landing import (
    LOYALTY_OUTBOX,
    LOYALTY_RANKS,
    LOYALTY_USERS,
    USER_DOCS,
    Landing,
)
from dishledger.sources.payloads import BALANCE_EVENT, PAYMENT_EVENT, RANK_EVENT


def decode_loyalty_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Decode the valid rank and balance events into typed rows."""
    return current.events(
        Landing(spark, landing_dir), RANK_EVENT, BALANCE_EVENT
    ).selectExpr(
        "event_id",
        "event_ts",
        "event_type",
        "account_id AS user_id",
        "rank_id",
        "rank_name",
        "rank_award",
        "balance",
    )


def unnest_payment_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Explode well-formed payments into one row per line, without applying validation rules or merging lines."""
    outbox = Landing(spark, landing_dir).read(LOYALTY_OUTBOX)
    return current.explode_payment_lines(
        payloads.decode_events(outbox, PAYMENT_EVENT).filter("well_formed")
    ).selectExpr(
        "event_id",
        "line_no",
        "event_ts",
        "account_id AS user_id",
        "order_key AS order_id",
        "order_date",
        "product_id",
        "product_name",
        *payloads.LINE_NUMERIC_FIELDS,
    )


def loyalty_account_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each account's user, rank, balance and spending, and the rank that spending qualifies for."""
    landing = Landing(spark, landing_dir)
    return loyalty.build_account_states(
        accounts=filter_accepted(staging.accounts(landing.read(LOYALTY_USERS))),
        users=current.get_latest_versions(landing.read(USER_DOCS), payloads.USER),
        ranks=_ranks(landing),
        events=current.events(landing, RANK_EVENT, BALANCE_EVENT),
        lines=current.lines(landing, "account_id", "product_cost"),
    )


def loyalty_rank_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each account's rank history as validity periods."""
    return loyalty.build_rank_history(
        current.events(Landing(spark, landing_dir), RANK_EVENT)
    )


def bonus_grant_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check that each payment granted the expected bonus for the account's rank."""
    landing = Landing(spark, landing_dir)
    return loyalty.audit_bonus_grants(
        current.events(landing, PAYMENT_EVENT, RANK_EVENT), _ranks(landing)
    )


def bonus_balance_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile each reported balance with the previous balance and the events in between."""
    return loyalty.reconcile_balances(
        current.events(Landing(spark, landing_dir), *payloads.EVENT_TYPES)
    )


def _ranks(landing: Landing) -> DataFrame:
    return filter_accepted(staging.ranks(landing.read(LOYALTY_RANKS)))
