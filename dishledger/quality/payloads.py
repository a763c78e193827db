"""Check raw JSON payloads for malformed records and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dishledger.functions import json_fields
from dishledger.operators.merge import union_all
from dishledger.sources import payloads
from dishledger.sources.decoding import decode
from dishledger.sources.landing import LOYALTY_OUTBOX, Landing, Source
from dishledger.warehouse.store import Warehouse
from dishledger.warehouse.table import BIGINT, TEXT, MergeMode, Table

MALFORMED_RECORDS = Table(
    "malformed_records",
    {
        "source": TEXT,
        "record_id": BIGINT,
        "reason": TEXT,
        "field": TEXT,
        "payload": TEXT,
    },
    key=("source", "record_id"),
    merge=MergeMode.REPLACE,
    nullable=("field", "payload"),
)

_PROFILE_AGGREGATES = (
    "sum(payloads) AS payloads",
    "min(first_seen) AS first_seen",
    "max(last_seen) AS last_seen",
)


def find_malformed_records(landing: Landing) -> DataFrame:
    """Return malformed records and malformed events of known types, each with its first unparseable field."""

    def select_malformed(
        decoded: DataFrame, source: Source, id_column: str
    ) -> DataFrame:
        return decoded.filter("NOT well_formed").selectExpr(
            f"'{source.name}' AS source",
            f"{id_column} AS record_id",
            "split_part(defect, ':', 1) AS reason",
            "nullif(split_part(defect, ':', 2), '') AS field",
            f"{source.text} AS payload",
        )

    malformed_dfs = [
        select_malformed(decode(landing.read(table), payload), table, "seq")
        for table, payload in payloads.PAYLOADS_BY_SOURCE.items()
    ]
    events = payloads.decode_events(landing.read(LOYALTY_OUTBOX), *payloads.EVENT_TYPES)
    return union_all(
        [*malformed_dfs, select_malformed(events, LOYALTY_OUTBOX, "event_id")]
    ).distinct()


def quarantine_malformed_records(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Write the malformed records and their raw payloads to the warehouse, and return the stored rows."""
    with warehouse.transaction() as tx:
        return tx.merge(MALFORMED_RECORDS, find_malformed_records(landing))


def profile_payload_keys(landing: Landing) -> DataFrame:
    """Return the payload count and first and last seen times per source, top-level key and JSON type."""
    raw_payloads = union_all(
        landing.read(source).selectExpr(
            f"'{source.name}' AS source",
            f"{source.position} AS record_id",
            f"{source.time} AS seen",
            f"{source.text} AS text",
        )
        for source in (*payloads.PAYLOADS_BY_SOURCE, LOYALTY_OUTBOX)
    )
    parsed = raw_payloads.selectExpr(
        "*", f"{json_fields.parse_with_checksum('text')} AS framed"
    )
    fields_sql = json_fields.extract_validated_object(
        "text", "framed", "map<string,variant>"
    )
    schema_sql = f"map_entries(transform_values({fields_sql}, (key, value) -> {json_fields.json_type('value')}))"
    schema_counts = _count_payload_schemas(
        parsed.selectExpr(
            "record_id", "seen", f"struct(source, {schema_sql} AS members) AS shape"
        )
    )
    key_counts = schema_counts.selectExpr(
        "*", "shape.source AS source", "inline(shape.members) AS (json_key, json_type)"
    )
    return key_counts.groupBy("source", "json_key", "json_type").agg(
        *map(expr, _PROFILE_AGGREGATES)
    )


def _count_payload_schemas(records: DataFrame) -> DataFrame:
    """Return the distinct record count (`payloads`) and first and last seen times per schema (`shape`).

    Schemas are wide, so each task holds only one copy of each. Records are counted separately in a bitmap keyed by
    the schema's 128-bit hash: each record sets one bit of a 64-bit word, and its duplicates set the same bit.
    """
    hash_exprs = [f"xxhash64({seed}, shape) AS digest_{seed}" for seed in (1, 2)]
    exploded = records.selectExpr("*", *hash_exprs).selectExpr(
        "*", "explode(array(true, false)) AS counts"
    )
    entries = exploded.selectExpr(
        "digest_1",
        "digest_2",
        "IF(counts, NULL, shape) AS shape",
        "IF(counts, NULL, seen) AS seen",
        "IF(counts, coalesce(shiftright(record_id, 6), xxhash64(seen)), NULL) AS word",
        "IF(counts, shiftleft(1L, int(coalesce(record_id, 0) & 63)), 0L) AS bit",
    )
    agg_exprs = (
        "bit_count(bit_or(bit)) AS payloads",
        "min(seen) AS first_seen",
        "max(seen) AS last_seen",
    )
    bitmap_counts = entries.groupBy("digest_1", "digest_2", "word", "shape").agg(
        *map(expr, agg_exprs)
    )
    partial_counts = bitmap_counts.groupBy("digest_1", "digest_2", "shape").agg(
        *map(expr, _PROFILE_AGGREGATES)
    )
    return partial_counts.groupBy("digest_1", "digest_2").agg(
        *map(expr, ("max(shape) AS shape", *_PROFILE_AGGREGATES))
    )
