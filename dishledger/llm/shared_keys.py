"""Find hashes shared by multiple owners, optimized for data where most hashes occur once.

Keys are 64-bit hashes. They are shuffled as arrays, one per key range, rather than as one row per key. Each stage
forwards only one owner per key and reports the others, so regardless of key skew, a task holds no more than the
distinct keys in its range.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dishledger.llm.arrays import list_array
from dishledger.llm.steps import Columns, coalesce_batches, map_batches

_KEYS_PER_PARTITION = 1 << 19
# Twice the size of a partition's keys and owners, so that a partition is usually sorted only once.
_SORT_BATCH_BYTES = 32 * _KEYS_PER_PARTITION

# Maps a task's rows to pairs of moderately sized arrays: keys and the owner of each key.
type KeyMaker = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
]


def find_shared_keys(
    df: DataFrame, make_keys: KeyMaker, estimated_keys: int, with_keys: bool = True
) -> DataFrame:
    """Return the (`key`, `owner`) pairs of keys with multiple owners, possibly with duplicates.

    If `with_keys` is false, only `owner` is returned. `estimated_keys` is the approximate total number of keys
    in `df` and is only used to choose the partition count.
    """
    parts = max(
        estimated_keys // _KEYS_PER_PARTITION + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "part int, keys array<long>, owners array<long>, found_keys array<long>, found_owners array<long>"
    partitioned_df = map_batches(
        df, partial(_partition_keys, make_keys, parts, with_keys), schema
    )
    shared_df = map_batches(
        partitioned_df.repartitionById(parts, "part"),
        partial(_merge_key_partitions, with_keys),
        "key long, owner long",
    )
    return shared_df if with_keys else shared_df.drop("key")


class _Holdings(NamedTuple):
    keys: np.ndarray
    owners: np.ndarray

    def take(self, selector: np.ndarray) -> "_Holdings":
        return _Holdings(self.keys[selector], self.owners[selector])

    def thin_out(self, with_keys: bool) -> tuple["_Holdings", "_Holdings"]:
        """Return the pairs deduplicated and sorted by key, and the pairs whose key has multiple owners.

        If `with_keys` is false, the latter are deduplicated by owner.
        """
        sorted_pairs = self.take(np.argsort(self.keys))
        is_first = np.ones(len(sorted_pairs.keys), bool)
        is_first[1:] = sorted_pairs.keys[1:] != sorted_pairs.keys[:-1]
        deduplicated = sorted_pairs.take(is_first)
        key_index = np.cumsum(is_first) - 1
        is_shared = np.zeros(len(deduplicated.keys), bool)
        is_shared[key_index[sorted_pairs.owners != deduplicated.owners[key_index]]] = (
            True
        )
        shared = sorted_pairs.take(is_shared[key_index])
        return deduplicated, (
            shared
            if with_keys
            else shared.take(np.unique(shared.owners, return_index=True)[1])
        )


def _buffer_into_chunks(
    array_pairs: Iterable[tuple[np.ndarray, np.ndarray]], chunk_size: int
) -> Iterator[_Holdings]:
    """Concatenate key and owner arrays into chunks, flushing once `chunk_size` keys are buffered."""
    buffer, count = [], 0
    for keys, owners in array_pairs:
        buffer.append((keys, owners))
        count += len(keys)
        if count >= chunk_size:
            yield _Holdings(*np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield _Holdings(*np.hstack(buffer))


def _partition_keys(
    make_keys: KeyMaker, parts: int, with_keys: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Range-partition each chunk into one row per key range, spreading pairs already known to be shared evenly."""
    range_starts = np.array(
        [partition_id * 2**64 // parts - 2**63 for partition_id in range(parts)]
    )
    for chunk in _buffer_into_chunks(make_keys(batches), _KEYS_PER_PARTITION // 2):
        deduplicated, shared = chunk.thin_out(with_keys)
        key_offsets = np.append(
            np.searchsorted(deduplicated.keys, range_starts), len(deduplicated.keys)
        )
        shared_offsets = np.arange(parts + 1) * len(shared.keys) // parts
        non_empty_partitions = np.flatnonzero(
            np.diff(key_offsets + shared_offsets)
        ).astype(np.int32)
        list_columns = [list_array(values, key_offsets) for values in deduplicated] + [
            list_array(values, shared_offsets) for values in shared
        ]
        yield [
            non_empty_partitions,
            *(column.take(non_empty_partitions) for column in list_columns),
        ]


def _merge_key_partitions(
    with_keys: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    seen = _Holdings(*np.empty((2, 0), np.int64))
    for batch in coalesce_batches(batches, _SORT_BATCH_BYTES):
        keys, owners, *map_side_shared = (
            column.flatten().to_numpy() for column in batch.drop_columns("part").columns
        )
        seen, shared = _Holdings(*np.hstack([seen, (keys, owners)])).thin_out(with_keys)
        yield from (map_side_shared, shared)
