"""Replay stored landing tables to a streaming job in batches, simulating live arrival.

This backfills a stream's tables from history with a configurable batch size. No input row is added or changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from dishledger.files import StorageDirectory, create_scratch_dir
from dishledger.functions import times
from dishledger.sources.landing import LOYALTY_OUTBOX, Landing, Source
from dishledger.streaming.sink import run_streams

_ROWS_PER_ROW_GROUP = 8_192


class Replay:
    """A landing table split into consecutive batches: the outbox by id, other tables at poll boundaries.

    `instalments` is either the number of roughly equal-sized batches, or a sequence of landing area snapshots,
    one as of the end of each batch.
    """

    def __init__(
        self, landing: Landing, source: Source, instalments: int | Sequence[Landing] = 3
    ):
        self._folder = StorageDirectory(
            landing.spark, create_scratch_dir(landing.spark, f"replay-{source.name}")
        )
        self._folder.make("inbox")
        df = landing.read(source)
        if isinstance(instalments, int):
            self.instalments = instalments
            batched_df = _assign_equal_batches(df, source, instalments)
        else:
            when_clauses = (
                f"WHEN {snapshot.condition(source)} THEN {index}"
                for index, snapshot in enumerate(instalments)
            )
            self.instalments = len(instalments)
            batched_df = df.selectExpr(
                "*", f"CASE {' '.join(when_clauses)} END AS instalment"
            )
        # Small row groups let the stream parse even a single file in parallel, which avoids shuffling payloads.
        options = self._folder.parquet_options | {
            "parquet.block.row.count.limit": _ROWS_PER_ROW_GROUP
        }
        batched_df.write.options(**options).partitionBy("instalment").parquet(
            self._folder.path("held")
        )
        self.stream = source.stream(landing.spark, self._folder.path("inbox"))

    def release(self, batch_index: int) -> None:
        """Move all files of a batch into the stream's input directory with a single rename."""
        pending_dir = f"held/instalment={batch_index}"
        if self._folder.exists(pending_dir) and not self._folder.rename(
            pending_dir, f"inbox/{batch_index}"
        ):
            raise OSError(f"Could not release {self._folder.path(pending_dir)}")


def _assign_equal_batches(df: DataFrame, source: Source, num_batches: int) -> DataFrame:
    offset_sql = (
        source.position if source is LOYALTY_OUTBOX else times.to_micros(source.time)
    )
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = df.select(percentile_approx(expr(offset_sql), quantiles, 100)).scalar()
    batch_index_sql = f"size(filter(cuts, cut -> cut < {offset_sql})) AS instalment"
    return df.withColumn("cuts", boundaries).selectExpr(*df.columns, batch_index_sql)


def run_replays(replays: Sequence[Replay], writers: Sequence[DataStreamWriter]) -> None:
    """Replay the batches in order. The streams stop after each batch and resume from their checkpoints."""
    for batch_index in range(max(replay.instalments for replay in replays)):
        for replay in replays:
            replay.release(batch_index)
        run_streams(writers)
