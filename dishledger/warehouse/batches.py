"""Write a batch to new Parquet directories, validating rows and collecting metrics in the same pass."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from dishledger.files import StorageDirectory, materialize
from dishledger.operators import merge
from dishledger.operators.lookups import ValueRange, broadcast_if_small
from dishledger.operators.sizes import fits_broadcast, row_size_sql
from dishledger.warehouse.layout import (
    REJECTED,
    Layout,
    partition_name_sql,
    partition_names_sql,
    period_of,
)
from dishledger.warehouse.table import FIRST_LOAD, ROW_ID, WITHHELD, MergeMode, Table

_JSON_ROWS_PER_ROW_GROUP = 8_192
_INDEXED_ROWS_PER_PAGE = 1_024


class ConstraintError(Exception):
    """Raised when a batch violates a table constraint. No part of the transaction is committed."""

    def __init__(self, table_name: str, constraint: str):
        super().__init__(f"Rows for {table_name} break the rule: {constraint}")


class ChangeCounts(NamedTuple):
    """Counts of inserted, updated and deleted keys among a table's visible rows."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class Batch(NamedTuple):
    """Rows that have been written to storage but not yet added to a table.

    The data in `folders` replaces the existing partitions listed in `rewritten`. `rejected` lists the directories
    to quarantine, and `spans` holds the min/max range of each lookup column. After a merge, `folders` also contains
    existing rows that were only copied over; `offered` excludes those rows.
    """

    folders: list[str]
    rejected: list[str]
    rewritten: list[str]
    changes: ChangeCounts
    spans: Mapping[str, ValueRange]
    measured: Mapping[str, Any]
    offered: DataFrame | None = None


@dataclass(frozen=True)
class BatchWriter:
    """Writes rows that match the table schema. New rows get ids above `last_row_id` and the current load number."""

    root: StorageDirectory
    table: Table
    layout: Layout
    last_row_id: int
    load_no: int

    def add(
        self, df: DataFrame, metric_exprs: Mapping[str, str], accepted: str = "true"
    ) -> Batch:
        """Write new rows, routing those that fail the `accepted` predicate to a separate partition.

        `metric_exprs` are SQL aggregates computed over both accepted and rejected rows.
        """
        partition_exprs = self.layout.columns(self.table)
        partition_exprs["period"] = (
            f"IF({accepted}, {partition_exprs['period']}, '{REJECTED}')"
        )
        output_df = df.selectExpr("*", *_alias_expressions(partition_exprs))
        if self.table.arranged and "bucket" not in partition_exprs:
            output_df = output_df.sortWithinPartitions(*self._file_order)
        elif (
            self.table.sorted_by
            or self.table.partitioning
            or "bucket" in partition_exprs
        ):
            output_df = self._gathered(output_df)
        elif self.table.indexed:
            # Each file may span the full key range, but sorting lets the page index limit a lookup to a few pages.
            output_df = output_df.sortWithinPartitions(*self._file_order)
        return self._write(output_df, metric_exprs)

    def merge(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        read_partitions: Callable[[list[str]], DataFrame],
        is_new: str = "false",
    ) -> Batch:
        """Compare `source_df` with the candidate matches in `target_df` and write the resulting changes.

        Rows matching the SQL predicate `is_new` are known to be absent from the target and bypass the join.
        A partition is read with `read_partitions` and rewritten only if one of its rows is updated or deleted.
        Otherwise only its new rows are written, except in a mirrored table, whose partitions are always rewritten
        in full to stay sorted. Both the comparison and the write split a large partition across many tasks.
        """
        table = self.table
        diff_df, metrics = self._compare(target_df, source_df, is_new)
        rewritten = sorted(set(metrics["rewritten"].split()))
        changes = ChangeCounts(
            *(metrics[change_type] for change_type in ChangeCounts._fields)
        )
        if not metrics["changed"]:
            return Batch([], [], [], changes, {}, {})

        columns = [
            name if name in table.key else f"_values.{name}" for name in table.columns
        ]
        upserts_df = diff_df.filter("_values IS NOT NULL").selectExpr(*columns)
        if rewritten:
            outdated_df = diff_df.filter("action NOT IN ('inserted', 'unchanged')")
            output_df = self._with_copies(
                upserts_df,
                read_partitions(rewritten),
                outdated_df,
                metrics["outdated_bytes"],
            )
        else:
            output_df = self._gathered(self._placed(upserts_df))
        batch = self._write(output_df, {})
        was_copied = f"action = 'unchanged' AND _was_in IN ({', '.join(map(repr, rewritten)) or 'NULL'})"
        incoming_df = diff_df.filter(f"_values IS NOT NULL OR {was_copied}").selectExpr(
            *columns
        )
        return batch._replace(
            rewritten=rewritten,
            changes=changes,
            measured=batch.measured | metrics,
            offered=incoming_df,
        )

    def _compare(
        self, target_df: DataFrame, source_df: DataFrame, is_new: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the diff between source and target, along with its metrics.

        Each incoming or deleted key has its `action`, its previous partition (`_was_in`) and any new `_values`.
        """
        table = self.table
        partition_exprs = self.layout.columns(self.table)
        upsert = partial(
            merge.upsert,
            keys=table.key,
            fixed=table.fixed + table.generated_columns,
            lineage=table.lineage,
            unmatched="deleted" if table.merge is MergeMode.MIRROR else "kept",
        )
        existing_df = target_df.selectExpr(
            "*", f"{partition_exprs['period']} AS period"
        )
        merged_df = upsert(existing_df, source_df.filter(f"NOT ({is_new})")).union(
            upsert(existing_df.limit(0), source_df.filter(is_new))
        )
        old_partition_exprs = partition_exprs | {"period": "before.period"}
        is_changed = "action != 'unchanged'"
        rewrite_exprs = (
            [old_partition_exprs, partition_exprs]
            if table.merge is MergeMode.MIRROR
            else [old_partition_exprs]
        )
        key_bytes_sql = self._key_bytes(source_df)
        metric_exprs = {
            **self._change_counts(),
            "changed": f"count_if({is_changed})",
            "rewritten": " || ' ' || ".join(
                partition_names_sql(exprs, is_changed) for exprs in rewrite_exprs
            ),
            "checked_bytes": f"sum({key_bytes_sql})",
            "outdated_bytes": f"sum(IF({is_changed} AND before IS NOT NULL, {key_bytes_sql}, 0))",
        }
        observed_df, observation = _observe_metrics(
            merged_df.filter("action != 'kept'"), metric_exprs
        )
        struct_fields = ", ".join(
            ["true", *(name for name in table.columns if name not in table.key)]
        )
        new_values_sql = f"IF(action IN ('unchanged', 'deleted'), NULL, struct({struct_fields})) AS _values"
        diff_df = observed_df.selectExpr(
            *table.key,
            "action",
            f"{partition_name_sql(old_partition_exprs)} AS _was_in",
            new_values_sql,
        )
        return materialize(diff_df), observation.get

    def _with_copies(
        self,
        upserts_df: DataFrame,
        existing_df: DataFrame,
        outdated_df: DataFrame,
        outdated_bytes: int,
    ) -> DataFrame:
        """Combine `upserts_df` with the existing rows whose keys are not in `outdated_df`, ready for writing.

        Outdated keys that are too large to broadcast are shuffled with the data as tombstones and applied in the
        write tasks. An anti join would shuffle every existing row a second time.
        """
        table = self.table
        partition_cols = list(self.layout.columns(self.table))
        if table.sorted_by or fits_broadcast(upserts_df.sparkSession, outdated_bytes):
            unchanged_df = merge.without_keys(
                existing_df, broadcast_if_small(outdated_df, outdated_bytes), table.key
            )
            return self._gathered(
                self._placed(upserts_df.union(unchanged_df.select(*table.columns)))
            )
        old_partition_exprs = {
            name: f"str_to_map(_was_in, '/', '=')['{name}']" for name in partition_cols
        }
        combined_df = self._placed(
            upserts_df.selectExpr("*", "true AS _is_new").union(
                existing_df.selectExpr(*table.columns, "false")
            )
        )
        tombstones_df = outdated_df.selectExpr(
            *table.key, *_alias_expressions(old_partition_exprs)
        )
        repartitioned_df = combined_df.unionByName(
            tombstones_df, allowMissingColumns=True
        ).repartitionByRange(*self._file_order)
        has_tombstone = f"bool_or(_is_new IS NULL) OVER (PARTITION BY {', '.join(self._file_order)}) AS _is_marked"
        retained_df = repartitioned_df.selectExpr("*", has_tombstone).filter(
            "_is_new OR NOT _is_marked"
        )
        return retained_df.select(*table.columns, *partition_cols).sortWithinPartitions(
            *self._file_order
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *_alias_expressions(self.layout.columns(self.table)))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle and sort rows for writing.

        Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        """
        if self.table.sorted_by:
            return df.orderBy(*self._file_order)
        return df.hint(
            "rebalance", *self.layout.columns(self.table)
        ).sortWithinPartitions(*self._file_order)

    @property
    def _file_order(self) -> list[str]:
        return [
            *self.layout.columns(self.table),
            *(self.table.sorted_by or self.table.key),
        ]

    def _key_bytes(self, df: DataFrame) -> str:
        return row_size_sql(
            df.select(*dict.fromkeys([*self.table.key, *self.table.searched_columns]))
        )

    def _is_shown(self, prefix: str = "") -> str:
        return f"NOT {prefix}{WITHHELD}" if WITHHELD in self.table.columns else "true"

    def _change_counts(self) -> dict[str, str]:
        was_visible = f"(before IS NOT NULL AND {self._is_shown('before.')})"
        is_visible = f"(action != 'deleted' AND {self._is_shown()})"
        predicates = (
            f"{is_visible} AND NOT {was_visible}",
            f"{is_visible} AND {was_visible} AND action = 'updated'",
            f"{was_visible} AND NOT {is_visible}",
        )
        return {
            name: f"count_if({predicate})"
            for name, predicate in zip(ChangeCounts._fields, predicates)
        }

    def _write(self, df: DataFrame, metric_exprs: Mapping[str, str]) -> Batch:
        """Write rows to a new directory. Raise `ConstraintError` if an accepted row violates a row-level constraint."""
        table = self.table
        partition_cols = list(self.layout.columns(self.table))
        accepted = f"period IS DISTINCT FROM '{REJECTED}'"
        violation_cases = " ".join(
            f"WHEN NOT ({rule}) THEN {index}"
            for index, rule in enumerate(table.row_rules)
        )
        aggregates = {
            **metric_exprs,
            **{
                f"span_{name}": ValueRange.sql(f"IF({accepted}, {name}, NULL)")
                for name in table.searched_columns
            },
            "last_row_id": f"max({ROW_ID if ROW_ID in table.columns else 'bigint(NULL)'})",
            "shown_rows": f"count_if({accepted} AND {self._is_shown()})",
            "checked_bytes": f"sum({self._key_bytes(df)})",
            "broken_rule": f"min(IF({accepted}, CASE {violation_cases} END, NULL))",
            "partitions": partition_names_sql({name: name for name in partition_cols}),
        }
        observed_df, observation = _observe_metrics(
            self._with_generated_columns(df), aggregates
        )
        output_dir = f"{table.name}/write={uuid.uuid4().hex}"
        observed_df.write.options(**self._parquet_options).partitionBy(
            *partition_cols
        ).parquet(self.root.path(output_dir))
        metrics = observation.get
        if metrics["broken_rule"] is not None:
            raise ConstraintError(table.name, table.row_rules[metrics["broken_rule"]])
        written_paths = sorted(
            f"{output_dir}/{partition}" for partition in metrics["partitions"].split()
        )
        return Batch(
            folders=[path for path in written_paths if period_of(path) != REJECTED],
            rejected=[path for path in written_paths if period_of(path) == REJECTED],
            rewritten=[],
            changes=ChangeCounts(inserted=metrics["shown_rows"]),
            spans={
                name: ValueRange(*metrics[f"span_{name}"])
                for name in table.searched_columns
            },
            measured=metrics,
        )

    def _with_generated_columns(self, df: DataFrame) -> DataFrame:
        """Fill in missing row ids and load numbers.

        Each write task generates ids in its own range, so task retries cannot produce duplicates.
        """
        defaults = {
            ROW_ID: f"{self.last_row_id + 1} + monotonically_increasing_id()",
            FIRST_LOAD: self.load_no,
        }
        generated_cols = {
            name: expr(f"coalesce({name}, {defaults[name]})")
            for name in self.table.generated_columns
        }
        return df.withColumns(generated_cols) if generated_cols else df

    @property
    def _parquet_options(self) -> dict[str, Any]:
        options: dict[str, Any] = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False
        }
        if self.table.holds_json:
            options["parquet.block.row.count.limit"] = _JSON_ROWS_PER_ROW_GROUP
        if self.table.indexed:
            key = self.table.key[0]
            # Parquet keeps the smallest of ten candidate Bloom filters that is large enough for the row group.
            options[f"parquet.bloom.filter.enabled#{key}"] = True
            options[f"parquet.bloom.filter.candidates.number#{key}"] = 10
            options["parquet.bloom.filter.adaptive.enabled"] = True
            options["parquet.page.row.count.limit"] = _INDEXED_ROWS_PER_PAGE
        return options | self.root.parquet_options


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def _observe_metrics(
    df: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(observation, *map(expr, _alias_expressions(aggregates))),
        observation,
    )
