"""Running aggregates, row numbers and top-N over groups too large for one task.

A Spark window processes each group in a single task. Here rows are range-partitioned on both the
group and order columns, so a large group spans consecutive partitions. Windows run within each
partition and are combined with an offset row that aggregates the preceding partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from dishledger.files import materialize

# The lower 33 bits of monotonically_increasing_id() hold the 0-based row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


class RunningAggregate(NamedTuple):
    """SQL templates that aggregate over a window frame, aggregate a whole partition, and merge two partial results."""

    value: str
    over_frame: str
    over_slice: str
    combine: str
    frame_end: str = "CURRENT ROW"


def total(value: str) -> RunningAggregate:
    """Define a running sum that defaults to 0."""
    return RunningAggregate(
        value, "sum({0})", "sum({0})", "coalesce({earlier}, 0) + coalesce({own}, 0)"
    )


def highest(value: str) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, "max({0})", "max({0})", "greatest({earlier}, {own})")


def latest(value: str) -> RunningAggregate:
    """Define a forward fill: the last non-null value up to and including the current row."""
    over_partition = "max_by({0}, _row) FILTER (WHERE {0} IS NOT NULL)"
    return RunningAggregate(
        value, "last({0}, true)", over_partition, "coalesce({own}, {earlier})"
    )


def previous(value: str) -> RunningAggregate:
    """Define a lag that ignores nulls: the last non-null value before the current row."""
    return latest(value)._replace(frame_end="1 PRECEDING")


def sort_into_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort by `keys` and `order`, adding the partition ID `_slice` and the row index `_row`.

    Partitions are of similar size. Their boundaries are sampled, so the result is materialized to
    keep them stable across downstream reads and task retries.
    """
    sort_columns = [*keys, *order]
    partitioned = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return materialize(
        partitioned.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_INDEX_IN_PARTITION} AS _row"
        )
    )


def add_running_aggregates(
    partitioned: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed over each key's rows in order.

    `partitioned` must be the unfiltered output of `sort_into_range_partitions` for the same keys, which
    must be non-null. The result preserves the partitioning, so calls can be chained.
    """
    group_columns = ["_slice", *keys]
    window_spec = f"PARTITION BY {', '.join(group_columns)} ORDER BY _row"
    columns = []
    for name, agg in aggregates.items():
        frame = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {agg.frame_end}"
        local_agg = f"{agg.over_frame.format(agg.value)} OVER ({frame})"
        columns.append(
            f"{agg.combine.format(earlier=f'_earlier_{name}', own=local_agg)} AS {name}"
        )
    # Each partition boundary splits at most one key, so there are fewer offset rows than partitions.
    # Materializing them keeps a single scan of the input in the plan, however many calls are chained.
    offsets = broadcast(
        materialize(_compute_partition_offsets(partitioned, keys, aggregates))
    )
    return partitioned.join(offsets, group_columns, "left").selectExpr(
        *partitioned.columns, *columns
    )


def _compute_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each partition that continues a key, aggregate that key's rows in the preceding partitions."""
    if keys:
        boundary_keys = broadcast(partitioned.filter("_row = 0").selectExpr(*keys))
        partitioned = partitioned.join(boundary_keys, list(keys), "left_semi")
    partial_aggs = partitioned.groupBy("_slice", *keys).agg(
        *(
            expr(f"{agg.over_slice.format(agg.value)} AS _all_{name}")
            for name, agg in aggregates.items()
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    over_preceding = f"OVER ({partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offset_exprs = [
        f"{agg.over_frame.format(f'_all_{name}')} {over_preceding} AS _earlier_{name}"
        for name, agg in aggregates.items()
    ]
    return partial_aggs.selectExpr(
        "_slice", *keys, *offset_exprs, f"count(*) {over_preceding} > 0 AS _continues"
    ).filter("_continues")


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output_column: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively by `order`, beginning at `start`, with a single shuffle."""
    partitioned = sort_into_range_partitions(rows, [], order)
    offset_expr = "sum(count) OVER (ORDER BY _slice) - count AS _rows_before"
    offsets = broadcast(
        partitioned.groupBy("_slice").count().selectExpr("_slice", offset_expr)
    )
    with_offsets = partitioned.join(offsets, "_slice")
    return with_offsets.selectExpr(
        *rows.columns, f"{start} + _rows_before + _row AS {output_column}"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group with their 1-based `position`.

    For counts up to 1,000, Spark applies the limit within each task before the shuffle, so a
    large group is not sent to a single task in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {count}")
