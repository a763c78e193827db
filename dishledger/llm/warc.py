"""Write pages as WARC archives, and read archives in parallel byte ranges.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore
only report candidate records, each with the offset of its successor, and pointer jumping from the start of
each file keeps the reachable ones. Jumps within a range are resolved by its task, and jumps across ranges by
joins. The number of joins is logarithmic in the number of ranges in the largest file.

Tasks access files through `pyarrow.fs`, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from dishledger.files import StorageDirectory
from dishledger.llm.steps import SLICE_BYTES, Columns, map_batches, save
from dishledger.llm.warc_records import (
    ArchiveRange,
    CorruptArchiveError,
    resolve_filesystem,
    format_record,
    compress_gzip_member,
)
from dishledger.operators.lookups import lookup_table, prepare_for_skew_join

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to string, page_id long, url string, "
    "date string, declared_digest string, payload binary"
)
_POSITION_COLUMNS = ["path", "offset"]
_ACCEPTED = "accepted"
_RANGES_PER_TASK = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to new files, rolling over at about `file_bytes`.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the smallest id is written as a response and the others as revisits. Rows with a null id are
    skipped, and duplicate rows are written again. If `gzip_level` is None, files are uncompressed. They are published
    atomically by renaming a single new subdirectory, so task retries and aborted jobs never expose partial output.
    """
    output_dir = StorageDirectory(pages.sparkSession, folder)
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    crawl_id = f"{date:%Y%m%d%H%M%S}-{uuid.uuid4().hex}"
    output_dir.make(f"_drafts/{crawl_id}/{_ACCEPTED}")
    staging_dir = f"{output_dir.qualified_root()}/_drafts/{crawl_id}"
    payloads_df = pages.filter("page_id IS NOT NULL").selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    with_revisits_df = payloads_df.join(
        lookup_table(_find_revisits(payloads_df, min_revisit_bytes)), "page_id", "left"
    )
    write_partition = partial(
        _write_attempt_files,
        folder=staging_dir,
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
        gzip_level=gzip_level,
        file_bytes=file_bytes,
    )
    output_df = with_revisits_df.withColumn(
        "payload", expr("IF(original_id IS NULL, payload, X'')")
    )
    file_names_df = save(
        map_batches(output_df, write_partition, "name string"), "archive-names"
    )
    map_batches(
        file_names_df, partial(_commit_attempt_files, folder=staging_dir), "name string"
    ).write.format("noop").mode("append").save()
    if not output_dir.rename(f"_drafts/{crawl_id}/{_ACCEPTED}", crawl_id):
        raise OSError(f"Could not publish {output_dir.path(crawl_id)}")


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files under `folder`, with schema `RECORD_SCHEMA`.

    A broken record chain fails the job with `CorruptArchiveError` instead of silently dropping the rest of the file.
    """
    listing_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    files_df = listing_df.selectExpr(
        "path", "length", f"(length + {range_bytes - 1}) DIV {range_bytes} AS ranges"
    )
    files_df = files_df.filter("length > 0")
    total_ranges, max_ranges_per_file = files_df.selectExpr(
        "coalesce(sum(ranges), 1)", "coalesce(max(ranges), 1)"
    ).first()
    num_partitions = min(
        total_ranges,
        max(
            total_ranges // _RANGES_PER_TASK, 4 * spark.sparkContext.defaultParallelism
        ),
    )

    ranges_df = files_df.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS offset"
    )
    jumps_df = map_batches(
        ranges_df.repartition(num_partitions),
        partial(_scan, range_bytes),
        "path string, offset long, target long",
    )
    reachable_df = _find_reachable_offsets(
        files_df.selectExpr("path", "0L AS offset"),
        save(jumps_df, "boundaries"),
        max_ranges_per_file,
    )
    return map_batches(
        reachable_df.repartition(num_partitions),
        partial(_read_records, range_bytes),
        RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, columns: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, and add that page's id as `original_id`.

    These values are null if the response is not in `records`. Only referenced responses are included in the lookup.
    """
    referenced_ids_df = (
        records.filter("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    originals_df = records.filter("record_type = 'response'").join(
        referenced_ids_df, "record_id", "left_semi"
    )
    originals_df = originals_df.selectExpr(
        "record_id AS refers_to", "page_id AS original_id", *columns
    )
    originals_df = originals_df.dropDuplicates(["refers_to"])
    records = records.drop("original_id")
    revisits_df = (
        records.filter("record_type = 'revisit'")
        .drop(*columns)
        .join(prepare_for_skew_join(originals_df), "refers_to", "left")
    )
    return records.filter("record_type IS DISTINCT FROM 'revisit'").unionByName(
        revisits_df, allowMissingColumns=True
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id, shuffling digests rather than payloads."""
    digests_df = pages.filter(length("payload") >= min_bytes).selectExpr(
        "page_id", "sha2(payload, 256) AS digest"
    )
    digests_df = save(digests_df, "payload-digests")
    id_bounds_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")
    )
    duplicate_digests_df = prepare_for_skew_join(
        id_bounds_df.filter("original_id < last_id").drop("last_id")
    )
    return (
        digests_df.join(duplicate_digests_df, "digest")
        .filter("page_id != original_id")
        .dropDuplicates(["page_id"])
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )


def _write_attempt_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    gzip_level: int | None,
    file_bytes: int,
) -> Iterator[Columns]:
    """Write a task's pages to files with names unique to this task attempt, and yield those names."""

    def encode_page(page: dict) -> bytes:
        record = format_record(**page, date=date)
        return (
            record if gzip_level is None else compress_gzip_member(record, gzip_level)
        )

    filesystem, root = resolve_filesystem(folder)
    records = map(encode_page, _iter_rows(batches))
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc{'' if gzip_level is None else '.gz'}"
        bytes_written = 0
        with filesystem.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=SLICE_BYTES
        ) as file:
            for record in chain([first_record], records):
                bytes_written += file.write(record)
                if bytes_written >= file_bytes:
                    break
        yield [[file_name]]


def _commit_attempt_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Columns]:
    """Move the listed files to the accepted directory, leaving those of failed attempts. Retries skip moved files."""
    filesystem, root = resolve_filesystem(folder)
    for row in _iter_rows(batches):
        file_name = row["name"]
        if not filesystem.get_file_info(f"{root}/{_ACCEPTED}/{file_name}").is_file:
            filesystem.move(f"{root}/{file_name}", f"{root}/{_ACCEPTED}/{file_name}")
        yield [[file_name]]


@contextmanager
def _open_range(path: str, offset: int, range_bytes: int) -> Iterator[ArchiveRange]:
    """Open the archive from `offset` to the end of the byte range that contains it."""
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        try:
            yield ArchiveRange(file, offset, (offset // range_bytes + 1) * range_bytes)
        except CorruptArchiveError as error:
            error.add_note(f"in {path}")
            raise


def _scan(range_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each range's candidate record offsets, with the `target` where each chain exits the range or breaks."""
    for position in _iter_rows(batches):
        with _open_range(**position, range_bytes=range_bytes) as archive:
            offsets, targets = (
                np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
            )
        for _ in range(len(offsets).bit_length()):
            successor = np.minimum(np.searchsorted(offsets, targets), len(offsets) - 1)
            targets = np.where(
                offsets[successor] == targets, targets[successor], targets
            )
        yield [[position["path"]] * len(offsets), offsets, targets]


def _find_reachable_offsets(
    starts_df: DataFrame, jumps_df: DataFrame, max_chain_length: int
) -> DataFrame:
    """Find offsets reachable from `starts_df` in under `max_chain_length` jumps. Each pass doubles the jump length."""
    reachable_df = starts_df
    for iteration in range((max_chain_length - 1).bit_length()):
        if iteration:
            next_jumps_df = jumps_df.toDF("path", "target", "further")
            jumps_df = jumps_df.join(next_jumps_df, ["path", "target"]).selectExpr(
                *_POSITION_COLUMNS, "further AS target"
            )
        else:
            # A chain can only enter a range at a file start or a jump target, so prune to about one jump per range.
            jumps_df = jumps_df.join(
                starts_df.union(jumps_df.select("path", "target")).distinct(),
                _POSITION_COLUMNS,
                "left_semi",
            )
        jumps_df = save(jumps_df, "jumps")
        reachable_df = save(
            reachable_df.union(
                reachable_df.join(jumps_df, _POSITION_COLUMNS).select("path", "target")
            ),
            "reached",
        )
    return reachable_df


def _read_records(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Read the records from each verified offset to the end of its range."""
    rows, buffered_bytes = [], 0
    for position in _iter_rows(batches):
        with _open_range(**position, range_bytes=range_bytes) as archive:
            for offset, record in archive.records():
                rows.append((position["path"], offset, *record))
                buffered_bytes += len(record.payload) + 256
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield [list(column) for column in zip(*rows)]
                    rows, buffered_bytes = [], 0
    if rows:
        yield [list(column) for column in zip(*rows)]
