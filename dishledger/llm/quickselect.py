"""Find the k-th smallest composite key of a table without sorting it, using quickselect (Hoare, 1961).

Each round samples random pivots from the candidate keys and counts exactly how many keys are below, equal to and
above each pivot. Only the partition containing the k-th key is kept for the next round. Rows are never shuffled, and
each round collects only its pivots and their counts, so heavily duplicated keys add no cost.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

type Key = tuple[int, ...]


def kth_smallest(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    pivots_per_round: int = 63,
    seed: int = 0,
) -> Key:
    """Return the key at 1-based position `k` when ordered by the non-null integer `columns`.

    `df` is scanned twice per round, so it should be materialized. Each round keeps about 2 / `pivots_per_round` of the
    candidates; neither that setting nor `seed` affects the result. Raises `IndexError` if `k` is out of range.
    """
    candidates_df = df.select(*columns)
    for round_index in count():
        sample_df = candidates_df.orderBy(
            xxhash64(lit(seed), lit(round_index), *columns)
        ).limit(pivots_per_round)
        pivots = sorted(set(map(tuple, sample_df.collect())))
        partition_sizes = (
            candidates_df.groupBy(expr(_partition_index_sql(columns, pivots)))
            .count()
            .collect()
        )
        partition_index, k = _locate_partition(sorted(partition_sizes), k)
        pivot_index, is_pivot = divmod(partition_index, 2)
        if is_pivot:
            return pivots[pivot_index]
        if pivot_index > 0:
            candidates_df = candidates_df.filter(
                build_key_predicate(columns, ">", pivots[pivot_index - 1])
            )
        if pivot_index < len(pivots):
            candidates_df = candidates_df.filter(
                build_key_predicate(columns, "<", pivots[pivot_index])
            )


def build_key_predicate(columns: Sequence[str], operator: str, key: Key) -> str:
    """Build a lexicographic `<` or `>` SQL comparison against `key` that supports Parquet predicate pushdown."""
    leading_predicate = f"{columns[0]} {operator} {key[0]}L"
    if len(columns) == 1:
        return leading_predicate
    return f"({leading_predicate} OR {columns[0]} = {key[0]}L AND {build_key_predicate(columns[1:], operator, key[1:])})"


def _partition_index_sql(
    columns: Sequence[str], pivots: list[Key], offset: int = 0
) -> str:
    """Build SQL for a row's partition index: `2i + 1` if its key equals pivot `i`, `2i` for the range just below."""
    if not pivots:
        return f"int({offset})"
    middle = len(pivots) // 2
    pivot_partition = offset + 2 * middle + 1
    below_sql = _partition_index_sql(columns, pivots[:middle], offset)
    above_sql = _partition_index_sql(columns, pivots[middle + 1 :], pivot_partition + 1)
    is_below, is_above = (
        build_key_predicate(columns, operator, pivots[middle]) for operator in "<>"
    )
    return f"CASE WHEN {is_below} THEN {below_sql} WHEN {is_above} THEN {above_sql} ELSE {pivot_partition} END"


def _locate_partition(
    partition_sizes: Sequence[tuple[int, int]], position: int
) -> tuple[int, int]:
    """Return the index of the partition containing `position`, and the relative position within it."""
    for partition_index, size in partition_sizes:
        if 1 <= position <= size:
            return partition_index, position
        position -= size
    raise IndexError("The table has no key at that position")
