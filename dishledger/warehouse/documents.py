"""Staged document collections that store JSON bodies separately from their keys.

Each body is written once to an append-only log. Merges apply only to a narrow key table with one row per document,
holding the digest of its current body and that body's offset in the log. Updating one document therefore never
rewrites another's JSON, and a document that is resent unchanged stores no additional JSON.
"""

from pyspark.sql import DataFrame

from dishledger.files import cached
from dishledger.operators.lookups import build_key_set, lookup_table
from dishledger.plans import staging
from dishledger.sources.decoding import Payload, decode
from dishledger.warehouse.cursors import filter_after_position
from dishledger.warehouse.store import Snapshot, Transaction
from dishledger.warehouse.tables import StagedCollection


def stage(
    tx: Transaction,
    records: DataFrame,
    lookback_days: int | None,
    collection: StagedCollection,
) -> None:
    """Merge new records into a staged collection. Rejections are permanent, so the cursor advances past them too."""
    new_records_df = filter_after_position(
        records, "seq", tx.cursor(collection.bodies.name)
    )
    versions_df = staging.documents(new_records_df, lookback_days).selectExpr(
        "*", "unhex(sha2(object_value, 256)) AS digest"
    )
    if not tx.has(collection.keys):
        _store_versions(
            tx, collection, versions_df.selectExpr("*", "last_seq AS body_seq")
        )
        return
    with cached(versions_df):
        existing_df = tx.lookup(
            collection.keys, build_key_set(versions_df, ["object_id", "digest"])
        )
        known_digests_df = lookup_table(
            existing_df.selectExpr("object_id", "digest", "body_seq AS known_seq")
        )
        deduplicated_df = versions_df.join(
            known_digests_df, ["object_id", "digest"], "left"
        ).selectExpr(
            "* EXCEPT (object_value)",
            "IF(known_seq IS NULL, object_value, NULL) AS object_value",
            "coalesce(known_seq, last_seq) AS body_seq",
        )
        _store_versions(tx, collection, deduplicated_df)


def read_current_documents(
    snapshot: Snapshot, collection: StagedCollection
) -> DataFrame:
    """Return each document with its current JSON body."""
    joined_df = snapshot.read(collection.keys).join(
        _read_bodies(snapshot, collection), "body_seq"
    )
    return joined_df.select(
        "object_id", "object_value", "update_ts", "first_seq", "last_seq"
    )


def decoded(
    snapshot: Snapshot,
    collection: StagedCollection,
    payload: Payload,
    after: int | None,
) -> DataFrame:
    """Decode the documents first staged after the cursor `after`. Only invalid ones keep their raw JSON, to limit shuffle size.

    A body is never older than its document, so the cursor also prunes the body log. Until an existing document
    is resent, the log has exactly one body per document and the join to the key table can be skipped.
    """
    has_updates = snapshot.changes(collection.keys).updated > 0
    offset_col = "body_seq" if has_updates else "first_seq"
    bodies_df = decode(
        filter_after_position(
            _read_bodies(snapshot, collection, offset_col), offset_col, after
        ),
        payload,
        "object_value",
    )
    decoded_df = bodies_df.selectExpr(
        "* EXCEPT (object_value)",
        "IF(defect IS NULL, NULL, object_value) AS object_value",
    )
    if not has_updates:
        return decoded_df
    current_keys_df = filter_after_position(
        snapshot.read(collection.keys), "first_seq", after
    ).select("body_seq", "first_seq")
    return decoded_df.join(current_keys_df, "body_seq").drop("body_seq")


def _store_versions(
    tx: Transaction, collection: StagedCollection, versions_df: DataFrame
) -> None:
    tx.merge(
        collection.keys,
        tx.load(collection.bodies, versions_df, cursor="max(record_id)"),
    )


def _read_bodies(
    snapshot: Snapshot, collection: StagedCollection, offset_col: str = "body_seq"
) -> DataFrame:
    return (
        snapshot.read(collection.bodies)
        .filter("object_value IS NOT NULL")
        .select(offset_col, "object_value")
    )
