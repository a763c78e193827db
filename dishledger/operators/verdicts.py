"""Validated batches that hold accepted and rejected rows in one DataFrame.

A validated batch has three extra columns: `record_id` is the source record's position, `reason` is
null for accepted rows, and `payload` holds the content of rejected rows. Keeping both together
lets a job parse its input once and write its target table and quarantine in the same pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dishledger.operators.lookups import build_key_set
from dishledger.operators.merge import deduplicate_by_key, with_keys, without_keys

VALIDATION_COLUMNS = ("record_id", "reason", "payload")

# SQL for the cursor position after processing a validated batch.
LAST_ACCEPTED_ID = "max(IF(reason IS NULL, record_id, NULL))"


def first_match_sql(conditions: Mapping[str, str]) -> str:
    """Return SQL that evaluates to the name of the first true condition, or null if there is none."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
        )
        + " END"
    )


def validate_rows(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    record_id: str,
    reason: str,
    payload: str,
) -> DataFrame:
    """Select `columns` and add the validation columns. All arguments after `rows` are SQL expressions."""
    return rows.selectExpr(
        *columns,
        f"{record_id} AS record_id",
        f"{reason} AS reason",
        f"IF(({reason}) IS NULL, NULL, coalesce({payload}, '')) AS payload",
    )


def filter_accepted(judged: DataFrame) -> DataFrame:
    return judged.filter("reason IS NULL").drop(*VALIDATION_COLUMNS)


def collapse_accepted(
    judged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Deduplicate accepted rows with `deduplicate_by_key`, and keep one row per rejected record.

    `in_ranges` range-partitions by key. This reads `judged` twice and defers all aggregation until after the shuffle.
    """
    tagged = judged.selectExpr(
        "*", "IF(reason IS NULL, NULL, record_id) AS _rejected_id"
    )
    if in_ranges:
        tagged = tagged.repartitionByRange(*keys, "_rejected_id")
    return deduplicate_by_key(
        tagged, [*keys, "_rejected_id", "reason", "payload"], order, first
    ).drop("_rejected_id")


def collapse_repeated(
    judged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate like `collapse_accepted`, optimized for a cached batch of wide rows with few duplicate keys.

    Only rows with a duplicate key hash are shuffled. If there are too many such hashes to broadcast, all rows are.
    """
    hashed = judged.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    duplicate_hashes = build_key_set(
        hashed.groupBy("_hash").count().filter("count > 1"), ["_hash"]
    )
    if not duplicate_hashes.is_small:
        return collapse_accepted(judged, keys, order, first)
    duplicate_rows, unique_rows = (
        join_fn(hashed, duplicate_hashes.rows, ["_hash"]).drop("_hash")
        for join_fn in (with_keys, without_keys)
    )
    return collapse_accepted(duplicate_rows, keys, order, first).unionByName(
        unique_rows
    )
