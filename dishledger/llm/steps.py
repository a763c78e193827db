"""Spark helpers shared by the operators: batched Python UDFs over text, and materialized intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import ContextVar
from functools import cache
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishledger.files import StorageDirectory, get_checkpoint_root, create_scratch_dir

SLICE_BYTES = 1 << 20

_BATCH_BYTES = 2 << 20
# Both settings reduce executor off-heap memory, which is not bounded by the heap limit and is retained across jobs.
_MEMORY_SETTINGS = {
    # The default batch size is up to 64 MB. The JVM holds two copies and Python one, only for it to be sliced anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
    # Vectored reads from a mounted disk leave each thread with a direct buffer the size of a row group's text data.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_BLOOM_FILTER_SLOTS = 1 << 21
_PACKAGE_ARCHIVE = "dishledger.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORKING_DIR: ContextVar[str | None] = ContextVar("working_folder", default=None)

type Columns = Sequence[pa.Array | np.ndarray | Sequence]


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def quoted_columns(rows: DataFrame) -> list[Column]:
    """Return the columns of `rows`, quoted so that names may contain dots and backticks."""
    return [col(f"`{name.replace('`', '``')}`") for name in rows.columns]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def save(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a Parquet table on shared storage, so that the result survives executor loss.

    The upstream shuffle files are never needed again, so Spark is configured to delete them immediately.
    """
    spark = rows.sparkSession
    path = f"{StorageDirectory(spark, _WORKING_DIR.get() or get_checkpoint_root(spark)).make_temporary(label)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it saved."""
    with StorageDirectory(spark, get_checkpoint_root(spark)).temporary(
        "working"
    ) as working_dir:
        token = _WORKING_DIR.set(working_dir)
        try:
            result_df = compute()
        finally:
            _WORKING_DIR.reset(token)
        return save(result_df, label)


def hint_no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so that the plan is the same at every scale."""
    return rows.hint("merge")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `ids`. Only candidate matches are shuffled."""
    ids = save(ids.select("doc_id").distinct(), "dropped")
    unmatched_df, candidates_df = (
        _bloom_filter_join(docs, ids, how) for how in ("left_anti", "left_semi")
    )
    return unmatched_df.union(
        candidates_df.join(hint_no_broadcast(ids), "doc_id", "left_anti").select(
            quoted_columns(docs)
        )
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is non-null and in `ids`. Only candidate matches are shuffled."""
    candidates_df = _bloom_filter_join(docs, ids, "left_semi")
    return candidates_df.join(
        hint_no_broadcast(ids.select("doc_id")), "doc_id", "left_semi"
    ).select(quoted_columns(docs))


def _bloom_filter_join(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a fixed-size, single-hash Bloom filter by broadcasting its occupied slots."""
    slot_column = unique_column_name(docs, "slot")
    slot = pmod(xxhash64(col("doc_id").cast("long")), lit(_BLOOM_FILTER_SLOTS))
    return docs.join(
        broadcast(ids.select(slot.alias(slot_column)).distinct()),
        slot == col(slot_column),
        how,
    )


def with_shared_key(rows: DataFrame) -> DataFrame:
    """Return the rows whose `key` occurs more than once, with the occurrence count as `holders`.

    Counts are pre-aggregated before the shuffle, and Spark can split the join on a skewed key. `rows` is read twice.
    """
    counts = rows.groupBy("key").agg(count("*").alias("holders"))
    return rows.join(
        hint_no_broadcast(save(counts.where("holders > 1"), "shared-keys")), "key"
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
):
    """Run `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    return _map_batches(rows, func, StructType.fromDDL(schema))


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    size: int = SLICE_BYTES,
    source: str = "text",
) -> DataFrame:
    """Apply `func` to each slice produced by `slice_batches`, which bounds its memory usage."""
    return map_batches(
        rows,
        lambda batches: (
            columns
            for batch in slice_batches(batches, source, size)
            for columns in func(batch)
        ),
        schema,
    )


def add_columns(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    source: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from slices of the `source` column, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    base_df = rows.drop(*added_schema.names)
    # `mapInArrow` would parse a dot in a column name as a nested field, so temporarily name the columns by position.
    positional_df = base_df.toDF(*map(str, range(len(base_df.columns))))
    source_position = str(base_df.columns.index(source))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, source_position, size):
            yield [*batch.columns, *func(batch[source_position])]

    return _map_batches(
        positional_df,
        append_columns,
        StructType([*positional_df.schema, *added_schema]),
    ).toDF(*base_df.columns, *added_schema.names)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
):
    """Apply `func` to each group. The caller must bound the group size."""
    _configure_python_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(list(func(_as_batch(group))), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each `left` group and its possibly empty `right` group. Both must be bounded in size."""
    _configure_python_tasks(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group):
            return arrow_schema.empty_table()
        return pa.table(
            list(func(_as_batch(left_group), _as_batch(right_group))),
            schema=arrow_schema,
        )

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], source: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes or list elements in the `source` column."""
    if size > _BATCH_BYTES:
        # The last slice of each batch is undersized, so make batches large enough for several slices.
        batches = coalesce_batches(batches, 6 * size)
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[source].type)
            else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_func(batch[source]).fill_null(0).to_numpy()) // size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach `size` bytes, for operations that benefit from larger batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            batch = _as_batch(pa.Table.from_batches(buffer))
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield _as_batch(pa.Table.from_batches(buffer))


def _as_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _map_batches(rows: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    _configure_python_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def _configure_python_tasks(spark: SparkSession) -> None:
    """Configure the session for Python text-processing tasks without overriding the user's settings."""
    _ship_package(spark)
    for name, value in _MEMORY_SETTINGS.items():
        if all(
            spark.conf.get(prefix + name, None) is None
            for prefix in ("", "spark.hadoop.")
        ):
            spark.conf.set(name, value)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once, so that it does not have to be installed on them."""
    sc = spark.sparkContext
    if not any(path.endswith(f"/{_PACKAGE_ARCHIVE}") for path in sc.listFiles):
        scratch_dir = StorageDirectory(spark, create_scratch_dir(spark, "code"))
        scratch_dir.write_bytes(_PACKAGE_ARCHIVE, _zip_package())
        sc.addPyFile(scratch_dir.path(_PACKAGE_ARCHIVE))


@cache
def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        stack = [("dishledger", resources.files("dishledger"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
