"""Deduplicate rows by key and merge batches into stored rows.

Deduplication uses aggregation, so each task partially aggregates its share of a hot key
before the shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, taking the `first` columns from its first row by `order` and the rest from its last."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    last_columns = [name for name in rows.columns if name not in (*keys, *first)]
    columns_by_agg = {
        agg: names
        for agg, names in (("min_by", first), ("max_by", last_columns))
        if names
    }
    aggregated = rows.groupBy(*keys).agg(
        *(
            expr(f"{agg}(struct({', '.join(names)}), {sort_key}) AS _{agg}")
            for agg, names in columns_by_agg.items()
        )
    )
    return aggregated.selectExpr(*keys, *(f"_{agg}.*" for agg in columns_by_agg))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return deduplicate_by_key(rows, keys, order)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return deduplicate_by_key(
        rows, keys, order, first=[name for name in rows.columns if name not in keys]
    )


def with_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `others` (semi join). Spark avoids shuffling `rows` if `others` is small."""
    return rows.join(others.selectExpr(*keys), list(keys), "left_semi")


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `others` (anti join)."""
    return rows.join(others.selectExpr(*keys), list(keys), "left_anti")


def update(rows: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all `rows`, overwriting matched ones with the non-key columns of `changes`, including nulls."""
    changed_columns = [name for name in changes.columns if name not in keys]
    change_structs = changes.selectExpr(
        *keys, f"struct({', '.join(changed_columns)}) AS _new"
    )
    columns = [
        (
            f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
            if name in changed_columns
            else name
        )
        for name in rows.columns
    ]
    return rows.join(change_structs, list(keys), "left").selectExpr(*columns)


def get_updated_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the stored rows that match `changes`, with the changes applied. Adds new columns but no new rows."""
    changed_columns = [name for name in changes.columns if name not in keys]
    return stored.drop(*changed_columns).join(changes, list(keys))


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    fixed: Sequence[str] = (),
    lineage: Sequence[str] = (),
    unmatched: str = "kept",
) -> DataFrame:
    """Upsert `batch` into `stored` with one full outer join, adding each row's `action` and prior values as `before`.

    Existing keys take the batch's values, including nulls, except in the `fixed` columns. The action is `inserted`,
    `updated`, `resent` (only `lineage` columns differ), `unchanged`, or the value of `unmatched` for keys missing
    from the batch.
    """

    def pack_values(rows: DataFrame, alias: str) -> DataFrame:
        fields = ["true", *(column for column in rows.columns if column not in keys)]
        return rows.selectExpr(*keys, f"struct({', '.join(fields)}) AS {alias}")

    def any_changed_sql(names: Iterable[str]) -> str:
        return " OR ".join(
            ["false", *(f"NOT before.{name} <=> offered.{name}" for name in names)]
        )

    def merge_column_sql(name: str) -> str:
        preferred, fallback = (
            ("before", "offered") if name in fixed else ("offered", "before")
        )
        return (
            name
            if name in keys
            else f"IF({preferred} IS NULL, {fallback}.{name}, {preferred}.{name}) AS {name}"
        )

    tracked_columns = [
        name for name in batch.columns if name not in (*keys, *fixed, *lineage)
    ]
    action = f"""CASE WHEN before IS NULL THEN 'inserted' WHEN offered IS NULL THEN '{unmatched}'
                      WHEN {any_changed_sql(tracked_columns)} THEN 'updated' WHEN {any_changed_sql(lineage)} THEN 'resent' ELSE 'unchanged' END"""
    joined = pack_values(stored, "before").join(
        pack_values(batch, "offered"), list(keys), "full"
    )
    return joined.selectExpr(
        *map(merge_column_sql, batch.columns), f"{action} AS action", "before"
    )
