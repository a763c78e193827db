"""Lookup joins that enrich each row with a single row from another table."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from dishledger.files import materialize_with_aggregate
from dishledger.operators.ordering import (
    latest,
    add_running_aggregates,
    sort_into_range_partitions,
)
from dishledger.operators.sizes import get_input_bytes, fits_broadcast, row_size_sql

_MAX_IN_LIST_KEYS = 1000


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key with a DataFrame that is skewed on that key.

    Spark splits a hot key across tasks only if each side of the join has its own shuffle. An
    aggregate is already partitioned by its key, so it would not get one without this hint.
    """
    return aggregated.hint("rebalance")


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the right side of a join, and broadcast it if its measured size is within the threshold.

    Spark cannot estimate the size of a filtered or joined result, and would shuffle the other side before
    finding out. Larger tables fall back to a shuffle join that splits hot keys.
    """
    materialized, size_bytes = materialize_with_aggregate(
        rows, f"coalesce(sum({row_size_sql(rows)}), 0)"
    )
    return broadcast_if_small(materialized, size_bytes)


class ValueRange(NamedTuple):
    """The minimum and maximum of a column, as strings. Both are None if it has no non-null values."""

    lowest: str | None
    highest: str | None

    @staticmethod
    def sql(value: str) -> str:
        return f"struct(CAST(min({value}) AS string) AS lowest, CAST(max({value}) AS string) AS highest)"

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter to rows within the range. IDs increase over time, so the Parquet scan can skip most older files."""
        return rows.filter(
            col(column).between(
                *(lit(bound).cast(rows.schema[column].dataType) for bound in self)
            )
        )


class Probe(NamedTuple):
    """A Parquet pushdown filter for a batch's keys: the `lowest` as SQL literals, and whether there may be `more`.

    IDs increase over time, so the lowest keys belong to late-arriving rows. Checking them individually against Bloom
    filters keeps the remaining range narrow; otherwise one old correction would widen it to all subsequent history.
    """

    column: str
    lowest: list[str]
    more: bool

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, max_keys: int = _MAX_IN_LIST_KEYS
    ) -> "Probe":
        lowest_keys = (
            rows.selectExpr(column)
            .filter(f"{column} IS NOT NULL")
            .orderBy(column)
            .limit(max_keys)
        )
        key_rows, [(_, sql_type)] = (
            lowest_keys.selectExpr(f"CAST({column} AS string)").collect(),
            lowest_keys.dtypes,
        )
        return cls(
            column,
            [_to_sql_literal(value, sql_type) for (value,) in dict.fromkeys(key_rows)],
            len(key_rows) == max_keys,
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter to rows that may match a key. A single scan can prune by an IN list or by a range, but not both."""
        in_list_matches = rows.filter(
            f"{self.column} IN ({', '.join(self.lowest) or 'NULL'})"
        )
        return (
            in_list_matches.union(rows.filter(f"{self.column} > {self.lowest[-1]}"))
            if self.more
            else in_list_matches
        )


def prefilter_by_batch(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter to stored rows that may match the batch on `column`.

    Small tables are returned unfiltered, since scanning them is cheaper than building a probe.
    """
    is_small = fits_broadcast(stored.sparkSession, get_input_bytes(stored))
    return stored if is_small else Probe.of(batch, column).narrow(stored)


def _to_sql_literal(value: str, sql_type: str) -> str:
    if sql_type == "string":
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w-]*", value)
            else f"string(X'{value.encode().hex()}')"
        )
    return value if sql_type in ("int", "bigint") else f"CAST('{value}' AS {sql_type})"


class KeySet(NamedTuple):
    """The distinct keys of a batch, with statistics for scan pruning: their range and, optionally, their days."""

    saved: DataFrame
    size: int
    span: ValueRange
    days: list[str] | None

    @property
    def rows(self) -> DataFrame:
        return broadcast_if_small(self.saved, self.size)

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.saved.sparkSession, self.size)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter to rows that may match a key, using only pushdown predicates and no shuffle."""
        leading_key = self.saved.columns[0]
        in_range = self.span.narrow(table, leading_key)
        return (
            prefilter_by_batch(in_range, self.saved, leading_key)
            if self.days is None
            else in_range
        )

    def pick(self, table: DataFrame) -> DataFrame:
        """Semi-join a much larger table with the keys on all columns they have in common."""
        join_keys = [name for name in self.saved.columns if name in table.columns]
        return self.narrow(table).join(self.rows, join_keys, "left_semi")


def build_key_set(
    rows: DataFrame, keys: Sequence[str], day: str | None = None
) -> KeySet:
    """Materialize the distinct `keys` and collect their statistics. They are broadcast if small enough.

    `day` optionally names the date column among the keys.
    """
    distinct_keys = rows.select(*keys).distinct()
    days = f"array_join(collect_set(CAST({day or 'NULL'} AS string)), ' ')"
    stats_sql = f"struct(coalesce(sum({row_size_sql(distinct_keys)}), 0), {ValueRange.sql(keys[0])}, {days})"
    materialized, (size_bytes, bounds, days) = materialize_with_aggregate(
        distinct_keys, stats_sql
    )
    return KeySet(
        materialized, size_bytes, ValueRange(*bounds), days.split() if day else None
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast `rows` if `size_bytes`, an upper bound on their size, is within the session's threshold."""
    return broadcast(rows) if fits_broadcast(rows.sparkSession, size_bytes) else rows


class QueueSplit(NamedTuple):
    """Rows split, by arrival order, at the first one that cannot be resolved yet."""

    ready: DataFrame
    waiting: DataFrame


def split_at_first_unresolved(
    rows: DataFrame, position: str, is_unresolved: str
) -> QueueSplit:
    """Split into the rows before the lowest `position` where the predicate `is_unresolved` holds, and the rest."""
    rows, first_unresolved = materialize_with_aggregate(
        rows, f"min(IF({is_unresolved}, {position}, NULL))"
    )
    is_ready = (
        "true" if first_unresolved is None else f"{position} < {first_unresolved}"
    )
    return QueueSplit(
        ready=rows.filter(is_ready), waiting=rows.filter(f"NOT {is_ready}")
    )


def range_partitioned_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join using range partitioning on `keys`, which must be non-null, and unique in `lookup`.

    With a day as the leading key, the result can be written partitioned by day without another shuffle, and
    high-volume days are split across tasks.
    """
    value_columns = [name for name in lookup.columns if name not in keys]
    lookup_structs = lookup.selectExpr(
        *keys, f"struct({', '.join(value_columns)}) AS _owner"
    )
    partitioned = rows.unionByName(
        lookup_structs, allowMissingColumns=True
    ).repartitionByRange(*keys)
    matched = partitioned.selectExpr(
        "*", f"first(_owner, true) OVER (PARTITION BY {', '.join(keys)}) AS _found"
    )
    return matched.filter("_owner IS NULL AND _found IS NOT NULL").selectExpr(
        *rows.columns, "_found.*"
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add to each row the value columns of the latest `history` row with the same keys at or before it.

    Both sides must have the `keys` and `order` columns, which together are unique in `history`. The sides are
    unioned and sorted rather than joined, so the cost stays linear regardless of a key's history length.
    """
    value_columns = [name for name in history.columns if name not in (*keys, *order)]
    states = history.selectExpr(
        *keys, *order, f"struct({', '.join(value_columns)}) AS _state"
    )
    # History rows have a null `_probe` and sort first. The hash acts as a salt, spreading ties across partitions.
    probes = rows.selectExpr("*", "xxhash64(*) AS _probe")
    timeline = sort_into_range_partitions(
        probes.unionByName(states, allowMissingColumns=True), keys, [*order, "_probe"]
    )
    matched = add_running_aggregates(timeline, keys, _found=latest("_state"))
    return matched.filter("_probe IS NOT NULL").selectExpr(*rows.columns, "_found.*")
