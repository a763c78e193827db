"""Apply each micro-batch of a stream to the warehouse exactly once."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dishledger.operators.merge import union_all
from dishledger.session import run_concurrently
from dishledger.sources.landing import LOYALTY_OUTBOX, Source
from dishledger.warehouse.cursors import (
    filter_from_time,
    time_cursor_sql,
    filter_after_position,
)
from dishledger.warehouse.store import Transaction, Warehouse
from dishledger.warehouse.table import Table


def checkpoint_location(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint path. It is inside the target warehouse because the two must stay in sync."""
    return warehouse.folder.path(f"_streams/{name}")


def merge_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_fn: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `merge_fn` in a transaction.

    The caller sets the trigger and starts the query. The batch id is committed together with the changes,
    so a batch that Spark reprocesses after a restart is skipped.
    """
    cursor_name = f"stream_{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            last_batch_id = tx.cursor(cursor_name)
            if last_batch_id is None or batch_id > last_batch_id:
                merge_fn(tx, batch_df)
                tx.set_cursor(cursor_name, batch_id)
            elif batch_id == last_batch_id:
                # Force evaluation: stateful operators commit their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint of stream {name} is older than the tables that it has written"
                )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_location(warehouse, name))


def merge_polls(
    streams: Mapping[Source, DataFrame],
    warehouse: Warehouse,
    name: str,
    merge_fn: Callable[..., object],
    retry_table: Table | None = None,
) -> DataStreamWriter:
    """Like `merge_batches`, for jobs that need complete polls in order. `merge_fn` gets one DataFrame per source.

    A size-limited micro-batch may contain only part of a poll, and a poll's files arrive in no particular order.
    The stream is therefore used only to detect directories with new files, which are then read in full and
    filtered by the job's cursor. The last poll may be passed again, so `merge_fn` must be idempotent.

    While `retry_table` has rows, `merge_fn` is called on every trigger, even if there is no new data.
    """
    folder_sql = (
        "url_decode(replace(regexp_replace(file, '/[^/]*$', ''), '+', '%2B')) AS folder"
    )
    file_sql = "_metadata.file_path AS file"
    new_files_df = union_all(
        rows.selectExpr(f"'{source.name}' AS source", file_sql)
        for source, rows in streams.items()
    )
    if retry_table:
        heartbeat_df = (
            warehouse.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        new_files_df = new_files_df.union(heartbeat_df.selectExpr("NULL", "NULL"))

    def merge_folders(tx: Transaction, batch_df: DataFrame) -> None:
        # Parsing a path costs more than reading a row, so deduplicate first and parse once per file.
        files_df = batch_df.filter("source IS NOT NULL").distinct()
        updated_folders = files_df.selectExpr(
            f"inline(collect_set(struct(source, {folder_sql})))"
        ).collect()
        if not (updated_folders or retry_table and tx.has(retry_table)):
            return
        source_dfs, cursor_updates = [], []
        for source in streams:
            cursor = f"stream_{name}_{source.name}"
            folders = [
                row.folder for row in updated_folders if row.source == source.name
            ]
            source_dfs.append(
                _filter_after_cursor(
                    source, source.reader(tx.spark).parquet(*folders), tx.cursor(cursor)
                )
            )
            cursor_updates.append(
                partial(_advance_read_cursor, tx, cursor, source, source_dfs[-1])
            )
        run_concurrently(tx.spark, partial(merge_fn, tx, *source_dfs), *cursor_updates)

    return merge_batches(new_files_df, warehouse, name, merge_folders)


def _filter_after_cursor(
    source: Source, rows: DataFrame, cursor: int | None
) -> DataFrame:
    if source is LOYALTY_OUTBOX:
        return filter_after_position(rows, source.position, cursor)
    return filter_from_time(rows, source.time, cursor)


def _advance_read_cursor(
    tx: Transaction, cursor: str, source: Source, rows: DataFrame
) -> None:
    max_offset_sql = (
        f"max({source.position})"
        if source is LOYALTY_OUTBOX
        else time_cursor_sql(source.time)
    )
    tx.advance_cursor(cursor, rows.selectExpr(max_offset_sql).first()[0])


def run_streams(
    writers: Sequence[DataStreamWriter], trigger_interval: str | None = None
) -> None:
    """Start streams from their checkpoints and await termination. If one fails, the others are stopped too.

    They terminate after processing all available data, unless a `trigger_interval` such as "5 minutes" is given.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
