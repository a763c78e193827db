"""Data quality checks on the sources, and reports on the records that loads exclude as a result.

Given a `warehouse_dir`, the two rejection queries validate all of its staged data, as a full rebuild would.
Records rejected by that warehouse's own past loads are in its quarantine.
"""

from pyspark.sql import DataFrame, SparkSession

from dishledger.plans import current
from dishledger.quality import arrival, load_gaps, payloads, violations
from dishledger.queries.defaults import (
    create_empty_warehouse,
    get_audit_source,
    rebuild_from_scratch,
)
from dishledger.sources.decoding import decode, valid
from dishledger.sources.landing import ORDER_DOCS, Landing
from dishledger.sources.payloads import ORDER


def malformed_record_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return every payload that cannot be parsed with its schema, along with the first invalid field."""
    return payloads.quarantine_malformed_records(
        Landing(spark, landing_dir), create_empty_warehouse(spark)
    )


def payload_key_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile the top-level keys and JSON types of all payloads to detect schema drift."""
    return payloads.profile_payload_keys(Landing(spark, landing_dir))


def row_rule_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the source rows that violate a not-null or range constraint."""
    return violations.row_rules(Landing(spark, landing_dir))


def unique_key_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the business keys that are duplicated within a load."""
    return violations.unique_keys(Landing(spark, landing_dir))


def foreign_key_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the foreign keys that have no match in the referenced source."""
    return violations.find_foreign_key_violations(Landing(spark, landing_dir))


def source_arrival_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the arrival lag of documents and events per source and day."""
    return arrival.compute_arrival_lag(Landing(spark, landing_dir))


def pending_orders(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the orders blocked by the first order with an unknown restaurant or user."""
    return load_gaps.find_pending_orders(
        get_audit_source(spark, landing_dir, warehouse_dir).order_queue
    )


def rejected_payment_events(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the payments rejected by the sales load, and whether each will be retried."""
    return load_gaps.rejected_payments(
        rebuild_from_scratch(spark, landing_dir, warehouse_dir).resolved_payments
    )


def rejected_deliveries(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the polled deliveries rejected by the delivery load, with the rejection reason."""
    return load_gaps.rejected_deliveries(
        rebuild_from_scratch(spark, landing_dir, warehouse_dir).resolved_deliveries
    )


def missed_order_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the orders that changed after they were first read, with the affected revenue."""
    landing = Landing(spark, landing_dir)
    return load_gaps.find_missed_order_changes(
        valid(decode(landing.read(ORDER_DOCS), ORDER)), current.order_values(landing)
    )
