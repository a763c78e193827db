"""Staging plans: extract keys from source rows and keep their full payloads.

Each function accepts any number of snapshots or polls at once and returns a validated batch whose
accepted rows match the result of applying them sequentially.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dishledger.functions import extended_json, times
from dishledger.operators.constraints import any_null
from dishledger.operators.merge import deduplicate_by_key
from dishledger.operators.verdicts import (
    collapse_accepted,
    first_match_sql,
    validate_rows,
)
from dishledger.plans import current
from dishledger.sources.decoding import Payload, decode
from dishledger.sources.payloads import ANY_DOCUMENT

# By default, a document is staged only if it was updated less than this many days before it was read.
LOOKBACK_DAYS = 8

# The outbox cursor starts here, so events with negative ids are never staged.
INITIAL_OUTBOX_CURSOR = -1

RANK_VIOLATIONS = {
    "required": any_null(["name", "bonus_percent", "min_payment_threshold"]),
    "negative": "bonus_percent < 0 OR min_payment_threshold < 0",
}
ACCOUNT_VIOLATIONS = {"required": "order_user_id IS NULL"}
EVENT_VIOLATIONS = {"required": any_null(["event_ts", "event_type", "event_value"])}

_POLL_METADATA_COLUMNS = ("seq AS first_seq", "seq AS last_seq", "read_ts AS load_ts")


def ranks(snapshots: DataFrame) -> DataFrame:
    """Deduplicate ranks, keeping the latest valid row for each."""
    return collapse_accepted(
        _validate_table_rows(snapshots, RANK_VIOLATIONS), ["id"], ["read_ts"]
    )


def accounts(snapshots: DataFrame) -> DataFrame:
    """Deduplicate loyalty accounts, keeping the first non-null `order_user_id` for each."""
    validated = _validate_table_rows(snapshots, ACCOUNT_VIOLATIONS)
    return collapse_accepted(validated, ["id"], ["read_ts"], first=["order_user_id"])


def validate_events(outbox: DataFrame) -> DataFrame:
    """Accept every event with no null columns, regardless of its type or payload."""
    return _validate_table_rows(outbox, EVENT_VIOLATIONS)


def events(outbox: DataFrame) -> DataFrame:
    """Validate the events with ids above the initial outbox cursor."""
    return validate_events(outbox.filter(f"id > {INITIAL_OUTBOX_CURSOR}"))


def documents(
    records: DataFrame, lookback_days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Build one envelope per document of any collection, containing its latest version as plain JSON.

    `first_seq` and `update_ts` come from the first version. `first_seq` is unique, immutable and increases
    in arrival order, so it serves as the document's staging id and no global row numbering is needed.
    If `lookback_days` is None, documents are staged regardless of when they were updated.
    """
    validated = validate_rows(
        decode(records, ANY_DOCUMENT),
        [
            "object_id",
            "body AS object_value",
            "update_ts",
            "seq AS first_seq",
            "seq AS last_seq",
        ],
        record_id="seq",
        reason=f"coalesce(defect, IF({_lookback_predicate('read_ts', lookback_days)}, NULL, 'beyond_lookback'))",
        payload="body",
    )
    envelopes = collapse_accepted(
        validated, ["object_id"], ["last_seq"], first=["update_ts", "first_seq"]
    )
    return envelopes.withColumn(
        "object_value", extended_json.unwrap_extended_json("object_value")
    )


def decode_documents(records: DataFrame, payload: Payload) -> DataFrame:
    """Return the same result as decoding the accepted rows of `documents`, while shuffling less JSON.

    The payload must have an id, an update timestamp and no array. Unwrapping Extended JSON does not change fields
    that already parse, so a document's text is shuffled, unwrapped and reparsed only if it has an unparseable
    field or Unicode escapes that unwrapping may normalize.
    """
    columns = [*payload.columns, "well_formed", "defect"]
    is_staged = (
        f"{payload.key} IS NOT NULL AND {_lookback_predicate('read_ts', LOOKBACK_DAYS)}"
    )
    can_skip_reparse = r"well_formed AND NOT contains(body, '\\' || 'u00')"
    staged = decode(records, payload).filter(is_staged)
    versions = staged.selectExpr(
        f"{payload.key} AS object_id",
        "seq AS first_seq",
        f"struct({', '.join(columns)}) AS _as_sent",
        f"IF({can_skip_reparse}, NULL, body) AS object_value",
    )
    latest = deduplicate_by_key(
        versions, ["object_id"], ["first_seq"], first=["first_seq"]
    )
    reparsed = decode(
        latest.withColumn(
            "object_value", extended_json.unwrap_extended_json("object_value")
        ),
        payload,
        "object_value",
    )
    column_exprs = (
        f"IF(object_value IS NULL, _as_sent.{name}, {name}) AS {name}"
        for name in columns
    )
    return reparsed.selectExpr("first_seq", "object_value", *column_exprs)


def build_record_envelopes(records: DataFrame, payload: Payload) -> DataFrame:
    """Build one envelope per polled record, without deduplicating keys."""
    return validate_rows(
        decode(records, payload.only(payload.key)),
        [
            f"{payload.key} AS object_id",
            "body AS object_value",
            *_POLL_METADATA_COLUMNS,
        ],
        record_id="seq",
        reason="defect",
        payload="body",
    )


def deduplicate_within_poll(
    envelopes: DataFrame, dedup_fn: Callable[..., DataFrame] = collapse_accepted
) -> DataFrame:
    """Deduplicate by key within each poll, keeping the earliest `first_seq` and the latest body."""
    return dedup_fn(
        envelopes, ["object_id", "load_ts"], ["record_id"], first=["first_seq"]
    )


def build_object_envelopes(records: DataFrame, payload: Payload) -> DataFrame:
    """Build one envelope per poll and key."""
    return deduplicate_within_poll(build_record_envelopes(records, payload))


def decode_polled_objects(records: DataFrame, payload: Payload) -> DataFrame:
    """Return the same result as decoding the accepted rows of `build_object_envelopes`, without shuffling raw JSON."""
    keyed_records = decode(records, payload).filter(f"{payload.key} IS NOT NULL")
    versions = keyed_records.selectExpr(
        *payload.columns, "defect", *_POLL_METADATA_COLUMNS
    )
    staged = deduplicate_by_key(
        versions, [payload.key, "load_ts"], ["first_seq"], first=["first_seq"]
    )
    return staged.selectExpr("*", "CAST(NULL AS string) AS object_value")


def get_oldest_changed_documents(
    records: DataFrame, as_of: datetime, batch_size: int, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the `batch_size` least recently updated documents in the lookback window, numbered by `position`."""
    changed = current.get_latest_versions(records, ANY_DOCUMENT).filter(
        _lookback_predicate(times.timestamp_literal(as_of), days)
    )
    batch = changed.orderBy("update_ts", "object_id").limit(batch_size)
    return batch.withColumn(
        "position", expr("row_number() OVER (ORDER BY update_ts, object_id)")
    )


def _lookback_predicate(as_of_sql: str, days: int | None) -> str:
    return (
        "true" if days is None else f"update_ts > {as_of_sql} - INTERVAL {days:d} DAYS"
    )


def _validate_table_rows(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    return validate_rows(
        df,
        ["*"],
        record_id="id",
        reason=first_match_sql(rules),
        payload="to_json(struct(*))",
    )
