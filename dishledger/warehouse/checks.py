"""Enforce unique and foreign key constraints across a transaction's batches and the existing rows."""

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dishledger.operators.merge import union_all, with_keys
from dishledger.operators.sizes import get_input_bytes, fits_broadcast
from dishledger.warehouse.batches import Batch, ConstraintError
from dishledger.warehouse.layout import period_of
from dishledger.warehouse.table import BIGINT, DATE, INT, MergeMode, Table

# Reads a table's rows for the given periods (None for all), excluding the given folders. Returns None if there are none.
type OtherRows = Callable[[Table, list[str] | None, list[str]], DataFrame | None]

_TO_BIGINT_SQL = {
    INT: "bigint({})",
    BIGINT: "bigint({})",
    DATE: "bigint(unix_date({}))",
}


class AppliedBatch(NamedTuple):
    """A batch applied to a table, with its incoming rows and whether the table already had data."""

    table: Table
    batch: Batch
    rows: DataFrame
    joins_stored_rows: bool


class _KeyConstraint(NamedTuple):
    """Requires each `key` in a batch to match exactly one row in `others`, plus the batch itself if `own` is set."""

    text: str
    key: tuple[str, ...]
    own: bool
    others: DataFrame | None


def check_keys(batches: Collection[AppliedBatch], read_other_rows: OtherRows) -> None:
    """Raise `ConstraintError` if a new row violates a unique or foreign key constraint.

    All constraints share one scan of each batch and one aggregation, which encodes each key as a bit in a 64-bit
    bitmap word. Nearby integer keys share a word, so a task shuffles up to 64 of them as a single row.
    """
    if _find_first_violation(batches, read_other_rows, screening=True) and (
        violation := _find_first_violation(batches, read_other_rows)
    ):
        raise violation


def _find_first_violation(
    batches: Collection[AppliedBatch],
    read_other_rows: OtherRows,
    screening: bool = False,
) -> ConstraintError | None:
    """Return an error for the first violated constraint, or None.

    With `screening`, hashed unique keys are compared on half of their hash. This can produce false positives
    but no false negatives.
    """
    errors, key_count_dfs = [], []
    for applied in batches:
        batch_structs = []
        for constraint in _build_key_constraints(applied, read_other_rows):
            position_sql = _key_bitmap_position_sql(
                applied.table, constraint.key, by_half_hash=screening and constraint.own
            )
            batch_structs.append(
                _key_count_struct_sql(
                    len(errors), constraint.key, position_sql, holders=constraint.own
                )
            )
            if constraint.others is not None:
                existing_struct = _key_count_struct_sql(
                    len(errors), constraint.key, position_sql, holders=1
                )
                key_count_dfs.append(
                    _prefilter_stored_rows(applied, constraint).selectExpr(
                        f"inline(array({existing_struct}))"
                    )
                )
            errors.append(ConstraintError(applied.table.name, constraint.text))
        if batch_structs:
            key_count_dfs.append(
                applied.rows.selectExpr(f"inline(array({', '.join(batch_structs)}))")
            )
    if not key_count_dfs:
        return None
    aggregates = (
        "sum(holders) AS holders",
        "bit_or(bit) AS named",
        "bit_or(bit * holders) AS held",
    )
    bitmaps_df = (
        union_all(key_count_dfs)
        .filter("rule IS NOT NULL")
        .groupBy("rule", "high", "word")
        .agg(*map(expr, aggregates))
    )
    violation = (
        bitmaps_df.filter("named != held OR holders != bit_count(held)")
        .orderBy("rule")
        .first()
    )
    return errors[violation.rule] if violation else None


def _build_key_constraints(
    applied: AppliedBatch, read_other_rows: OtherRows
) -> Iterator[_KeyConstraint]:
    table = applied.table
    folders = applied.batch.folders
    periods = list(map(period_of, folders))
    for key in table.unique_keys:
        other_df, count_batch_rows = None, True
        if key != table.key and applied.batch.offered is not None:
            # The batch's folders mix copied and incoming rows, so count keys over the whole table, including them.
            other_df = read_other_rows(table, None, [])
            count_batch_rows = False
        # Every merge mode except append has already matched the primary key against existing rows.
        elif key != table.key or table.merge is MergeMode.APPEND:
            partitioned_by_key = (
                key == table.key
                and table.partitioning
                and table.partitioning.follows_key
            )
            other_df = read_other_rows(
                table, periods if partitioned_by_key else None, folders
            )
        yield _KeyConstraint(
            f"unique ({', '.join(key)})", key, count_batch_rows, other_df
        )
    for parent in table.parents:
        is_copartitioned = (
            table.partitioning and table.partitioning.day == parent.day_column
        )
        other_df = read_other_rows(parent, periods if is_copartitioned else None, [])
        yield _KeyConstraint(
            f"{parent.surrogate} in {parent.name}", (parent.surrogate,), False, other_df
        )


def _prefilter_stored_rows(
    applied: AppliedBatch, constraint: _KeyConstraint
) -> DataFrame:
    """Return the existing rows that may match a new key. On incremental loads, large tables are pruned before the shuffle."""
    spark = applied.rows.sparkSession
    leading_col = constraint.key[0]
    if not applied.joins_stored_rows or fits_broadcast(
        spark, get_input_bytes(constraint.others)
    ):
        return constraint.others
    in_range_df = applied.batch.spans[leading_col].narrow(
        constraint.others, leading_col
    )
    can_broadcast = fits_broadcast(spark, applied.batch.measured["checked_bytes"])
    return (
        with_keys(in_range_df, broadcast(applied.rows), constraint.key)
        if can_broadcast
        else in_range_df
    )


def _key_bitmap_position_sql(
    table: Table, key: tuple[str, ...], by_half_hash: bool
) -> str:
    """Return SQL for a key's position in the bitmap.

    Keys of one or two integer or date columns are encoded directly, unless the second column is nullable.
    Any other key gets its own word, addressed by a 128-bit hash (64-bit with `by_half_hash`).
    """
    cast_templates = [_TO_BIGINT_SQL.get(table.columns[name]) for name in key]
    if len(key) <= 2 and all(cast_templates) and not set(key[1:]) & set(table.nullable):
        high, low = [
            "0L",
            *(template.format(name) for template, name in zip(cast_templates, key)),
        ][-2:]
        return f"{high} AS high, shiftright({low}, 6) AS word, shiftleft(1L, int({low} & 63)) AS bit"
    high, low = (f"xxhash64({seed}, {', '.join(key)})" for seed in (1, 2))
    return f"{'0L' if by_half_hash else high} AS high, {low} AS word, 1L AS bit"


def _key_count_struct_sql(
    number: int, key: tuple[str, ...], position_sql: str, holders: int
) -> str:
    return f"struct(IF({key[0]} IS NULL, NULL, {number}) AS rule, {position_sql}, {holders:d} AS holders)"
