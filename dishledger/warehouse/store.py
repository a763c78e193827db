"""Partitioned Parquet tables, each committed atomically with its cursor.

Every batch is written to new folders and becomes visible only once the state file lists them. Data files are
never overwritten, so a job can fail at any point and be rerun safely.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from dishledger.files import StorageDirectory, cached
from dishledger.operators import merge
from dishledger.operators.lookups import KeySet, prefilter_by_batch
from dishledger.operators.sizes import fits_broadcast, row_size_sql
from dishledger.operators.verdicts import (
    LAST_ACCEPTED_ID,
    VALIDATION_COLUMNS,
    filter_accepted,
)
from dishledger.session import configure_session, run_concurrently
from dishledger.warehouse import state
from dishledger.warehouse.batches import Batch, BatchWriter, ChangeCounts
from dishledger.warehouse.checks import AppliedBatch, check_keys
from dishledger.warehouse.layout import (
    Layout,
    filter_overlapping_folders,
    partition_names_sql,
    parse_partition_name,
    period_of,
)
from dishledger.warehouse.state import State
from dishledger.warehouse.table import FIRST_LOAD, WITHHELD, Grain, MergeMode, Table

# Name of the cursor that stores the latest load number, starting at 1.
LOAD_NO = "load_no"

type Periods = Collection[str] | None


class Snapshot:
    """A point-in-time view of the committed tables and cursors."""

    def __init__(self, spark: SparkSession, folder: StorageDirectory, entries: State):
        self.spark = spark
        self.folder = folder
        self.state = entries

    def cursor(self, name: str) -> int | None:
        """Return a job's cursor position, or None if it starts from the beginning."""
        return self.state.get(f"cursor:{name}")

    def changes(self, table: Table) -> ChangeCounts:
        """Return the cumulative change counts of all merges into a table."""
        return ChangeCounts(
            *(
                self.cursor(f"{table.name}.{field}") or 0
                for field in ChangeCounts._fields
            )
        )

    def has(self, table: Table) -> bool:
        return bool(self.folders(table))

    def folders(self, table: Table, periods: Periods = None) -> list[str]:
        """Return the table's folders relative to the warehouse root, optionally only those overlapping `periods`."""
        folders = self.state.get(f"table:{table.name}", [])
        return (
            folders
            if periods is None or table.partitioning is None
            else filter_overlapping_folders(folders, periods)
        )

    def read(self, table: Table, periods: Periods = None) -> DataFrame:
        """Read a table in one scan, partition-pruned by filters or joins on the day column. Only `periods` are listed."""
        df = self._scan(table, self.folders(table, periods))
        return (
            df.filter(f"NOT {WITHHELD}").drop(WITHHELD)
            if WITHHELD in table.columns
            else df
        )

    def read_with(self, side_table: Table, periods: Periods = None) -> DataFrame:
        """Left join a side table onto its parent. The side table's columns are null where they were never set."""
        parent = side_table.parents[0]
        join_keys = [name for name in side_table.columns if name in parent.columns]
        return self.read(parent, periods).join(
            self.read(side_table, periods).drop(FIRST_LOAD), join_keys, "left"
        )

    def lookup(self, table: Table, keys: KeySet) -> DataFrame:
        """Return the rows matching `keys`. If `keys.days` is set, only those partitions are read."""
        return keys.pick(self.read(table, keys.days))

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in table.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        paths = map(self.folder.path, folders)
        day_column = table.day_column
        reader = self.spark.read.options(**self.folder.parquet_options)
        if day_column is None:
            return reader.schema(table.schema).parquet(*paths)
        reader = reader.schema(f"{table.schema}, write string, period date")
        df = reader.option("basePath", self.folder.path(table.name)).parquet(*paths)
        return df.selectExpr(
            *(
                f"period AS {day_column}" if name == day_column else name
                for name in table.columns
            )
        )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to others on commit.

    `start` is the snapshot the transaction began from. Different tables may be written concurrently from separate threads.
    """

    def __init__(self, start: Snapshot, layout: Layout):
        super().__init__(start.spark, start.folder, dict(start.state))
        self.start = start
        buckets, grain = self.state.setdefault(
            "layout", [layout.buckets, layout.grain.name]
        )
        self._layout = Layout(buckets, Grain[grain])
        self._additions: list[AppliedBatch] = []

    @property
    def load_no(self) -> int:
        return self.cursor(LOAD_NO) or 0

    def set_cursor(self, name: str, position: int | None) -> None:
        self.state[f"cursor:{name}"] = position

    def advance_cursor(self, name: str, position: int | None) -> None:
        """Move a cursor forward. A null or earlier position is ignored."""
        if position is not None and (
            self.cursor(name) is None or position > self.cursor(name)
        ):
            self.set_cursor(name, position)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        cursors: Mapping[str, str] | None = None,
        within: Periods = None,
    ) -> DataFrame:
        """Apply a batch with one row per key, using the table's merge mode. Returns the rows that were written.

        `cursors` maps each cursor to the SQL aggregate of the batch that it advances to. In replace and mirror mode,
        `within` limits the overwrite to the given periods.
        """
        df = df.selectExpr(*table.typed_columns)
        cursors = cursors or {}
        if not self._compares(table, within):
            return self._enter(
                table, self._writer(table).add(df, cursors), cursors, within
            )
        with cached(df):
            metrics = self._survey(table, df, cursors)
            return self._enter(
                table, self._reconcile(table, df, metrics, within), cursors, within
            )

    def load(
        self,
        table: Table,
        validated_df: DataFrame,
        cursor: str | None = LAST_ACCEPTED_ID,
        within: Periods = None,
    ) -> DataFrame:
        """Like `merge`, for a validated batch: accepted rows go to the table and rejected rows to its quarantine.

        The table's cursor advances to `cursor`, an SQL aggregate over the table and validation columns.
        """
        df = validated_df.selectExpr(*table.typed_columns, *VALIDATION_COLUMNS)
        cursors = {table.name: cursor} if cursor else {}
        metric_exprs = {
            **cursors,
            "first_rejected": "min(IF(reason IS NULL, NULL, record_id))",
        }
        if not self._compares(table, within):
            batch = self._writer(table).add(df, metric_exprs, accepted="reason IS NULL")
            if batch.rejected and self.has(table.quarantine):
                self._set_aside(
                    table,
                    self._scan(table.quarantine, batch.rejected),
                    batch.measured["first_rejected"],
                )
            else:
                self._exchange(table.quarantine, [], batch.rejected)
            return self._enter(table, batch, cursors, within)
        with cached(df):
            metrics = self._survey(table, df, metric_exprs, "reason IS NULL")
            tasks = [
                partial(self._reconcile, table, filter_accepted(df), metrics, within)
            ]
            if (first_rejected_id := metrics["first_rejected"]) is not None:
                tasks.append(
                    partial(
                        self._set_aside,
                        table,
                        df.filter("reason IS NOT NULL"),
                        first_rejected_id,
                    )
                )
            return self._enter(
                table, run_concurrently(self.spark, *tasks)[0], cursors, within
            )

    def update(
        self,
        side_table: Table,
        updates_df: DataFrame,
        parent_df: DataFrame | None = None,
    ) -> None:
        """Set a side table's columns for the existing parent rows that match `updates_df`.

        No parent rows are inserted and no other columns are rewritten. Pass `parent_df` to reuse an earlier lookup.
        """
        parent_df = self.read(side_table.parents[0]) if parent_df is None else parent_df
        self.merge(
            side_table, merge.get_updated_rows(parent_df, updates_df, side_table.key)
        )

    def verify_keys(self) -> None:
        """Raise `ConstraintError` if any batch applied so far violates a unique or foreign key constraint."""

        def read_other_rows(
            table: Table, periods: Periods, excluded_folders: list[str]
        ) -> DataFrame | None:
            folders = sorted(
                set(self.folders(table, periods)).difference(excluded_folders)
            )
            return self._scan(table, folders) if folders else None

        check_keys(self._additions, read_other_rows)

    def _compares(self, table: Table, within: Periods) -> bool:
        return table.merge not in (MergeMode.APPEND, MergeMode.REPLACE) and bool(
            self.folders(table, within)
        )

    def _writer(self, table: Table) -> BatchWriter:
        return BatchWriter(
            self.folder,
            table,
            self._layout,
            self.cursor(f"{table.name}.row_id") or 0,
            self.load_no,
        )

    def _in_new_period(self, table: Table) -> str:
        """Return an SQL predicate for upsert rows whose keys must be new, because their period has no data yet."""
        if table.merge is not MergeMode.UPSERT or not (
            table.partitioning and table.partitioning.follows_key
        ):
            return "false"
        existing_periods = ", ".join(
            sorted({repr(period_of(folder)) for folder in self.folders(table)})
        )
        return f"coalesce({self._layout.columns(table)['period']} NOT IN ({existing_periods}), false)"

    def _survey(
        self,
        table: Table,
        df: DataFrame,
        metric_exprs: Mapping[str, str],
        condition: str = "true",
    ) -> dict:
        """Compute `metric_exprs` over all rows, plus the `partitions` of the rows matching `condition`.

        `key_bytes` is the total size of the matching rows' keys that must be looked up in the table.
        """
        needs_lookup = f"{condition} AND NOT ({self._in_new_period(table)})"
        aggregates = {
            **metric_exprs,
            "partitions": partition_names_sql(self._layout.columns(table), condition),
            "key_bytes": f"sum(IF({needs_lookup}, {row_size_sql(df.select(*table.key))}, 0))",
        }
        return (
            df.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
            .first()
            .asDict()
        )

    def _reconcile(
        self, table: Table, df: DataFrame, metrics: dict, within: Periods
    ) -> Batch:
        """Write a batch's changes to a non-empty table, reading only the partitions that may contain its keys."""
        if not metrics["partitions"] and table.merge is not MergeMode.MIRROR:
            return Batch([], [], [], ChangeCounts(), {}, metrics)
        writer = self._writer(table)
        folders = self.folders(table, within)
        is_new = self._in_new_period(table)

        def get_partition_folders(partitions: Collection[str]) -> list[str]:
            partition_names = set(partitions)
            return [
                folder
                for folder in folders
                if parse_partition_name(folder) in partition_names
            ]

        def merge_into(existing_df: DataFrame) -> Batch:
            return writer.merge(
                existing_df,
                df,
                lambda partitions: self._scan(table, get_partition_folders(partitions)),
                is_new,
            )

        def filter_by_batch_keys(existing_df: DataFrame) -> DataFrame:
            """Semi join on the batch keys if they can be broadcast. For larger batches this would only add a shuffle."""
            lookup_df = df.filter(f"NOT ({is_new})")
            is_small = fits_broadcast(self.spark, metrics["key_bytes"])
            return (
                merge.with_keys(existing_df, broadcast(lookup_df), table.key)
                if is_small
                else existing_df
            )

        if table.merge is MergeMode.MIRROR:
            batch = merge_into(self._scan(table, folders))
        elif table.merge is MergeMode.INSERT_MISSING:
            existing_df = prefilter_by_batch(
                self._scan(table, self.folders(table)), df, table.key[0]
            )
            batch = writer.add(
                merge.without_keys(df, filter_by_batch_keys(existing_df), table.key), {}
            )
        elif table.partitioning and not table.partitioning.follows_key:
            batch = merge_into(
                filter_by_batch_keys(
                    prefilter_by_batch(self._scan(table, folders), df, table.key[0])
                )
            )
        elif affected_folders := get_partition_folders(metrics["partitions"].split()):
            batch = merge_into(
                filter_by_batch_keys(self._scan(table, affected_folders))
            )
        else:
            batch = writer.add(df, {})
        return batch._replace(measured=metrics | batch.measured)

    def _set_aside(
        self, table: Table, rejected_df: DataFrame, first_record_id: int
    ) -> None:
        """Append rejected rows that are not yet quarantined. Only the newest quarantine files can contain duplicates."""
        quarantine = table.quarantine
        recent_df = self.read(quarantine).filter(f"record_id >= {first_record_id}")
        new_df = merge.without_keys(
            rejected_df.selectExpr(*quarantine.typed_columns), recent_df, quarantine.key
        )
        self._exchange(quarantine, [], self._writer(quarantine).add(new_df, {}).folders)

    def _enter(
        self, table: Table, batch: Batch, cursors: Collection[str], within: Periods
    ) -> DataFrame:
        """Register a written batch in the table's state and advance its counters and cursors."""
        rewritten_partitions = set(batch.rewritten)
        written_df = self._scan(table, batch.folders)
        existing_folders = self.folders(table, within)
        stale_folders = (
            existing_folders
            if table.merge is MergeMode.REPLACE
            else [
                folder
                for folder in existing_folders
                if parse_partition_name(folder) in rewritten_partitions
            ]
        )
        if batch.folders:
            df_to_check = written_df if batch.offered is None else batch.offered
            self._additions.append(
                AppliedBatch(table, batch, df_to_check, self.has(table))
            )
        self._exchange(table, stale_folders, batch.folders)
        totals = dict(
            zip(ChangeCounts._fields, map(add, self.changes(table), batch.changes))
        )
        for counter, value in (
            totals | {"row_id": batch.measured.get("last_row_id")}
        ).items():
            self.advance_cursor(f"{table.name}.{counter}", value or None)
        for name in cursors:
            self.advance_cursor(name, batch.measured[name])
        return written_df

    def _exchange(
        self, table: Table, stale_folders: list[str], new_folders: list[str]
    ) -> None:
        if stale_folders or new_folders:
            self.state[f"table:{table.name}"] = sorted(
                {*self.folders(table), *new_folders}.difference(stale_folders)
            )


class Warehouse:
    """The tables and cursors under one root directory. Row and key constraints are checked before every commit.

    A new warehouse uses the given `layout`, or one derived from the session; an existing one keeps its own.
    Only one application may write to it at a time.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout | None = None):
        self.spark = configure_session(spark)
        self.folder = StorageDirectory(spark, root)
        self._layout = layout or Layout.for_session(spark)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.folder, state.read(self.folder))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        transaction = Transaction(self.snapshot(), self._layout)
        yield transaction
        transaction.verify_keys()
        self.publish(transaction.start, transaction)

    def publish(self, start: Snapshot, end: Snapshot) -> None:
        """Commit a transaction, making its changes visible in a single atomic step."""
        state.publish(self.folder, start.state, end.state)
