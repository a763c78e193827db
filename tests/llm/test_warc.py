"""All pages in these tests are synthetic, and some archives are intentionally corrupted."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from dishledger.files import StorageDirectory
from dishledger.llm.queries import archived_pages
from dishledger.llm.warc import (
    _commit_attempt_files,
    read_archives,
    resolve_revisits,
    write_archives,
)
from dishledger.llm.warc_records import format_record, compress_gzip_member
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    with_placeholder_columns,
)


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def record(page_id, payload):
    return format_record(
        page_id, "http://example.com/", payload, "2024-01-01T00:00:00Z"
    )


@pytest.mark.parametrize("gzip_level, range_bytes", [(None, 9_000), (1, 2_000)])
def test_round_trip_preserves_pages_with_embedded_warc_records(
    spark, tmp_path, gzip_level, range_bytes
):
    rng = random.Random(11)
    embedded_record = record(999, b"never a page").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        embedded_record * 60,
        "x" + embedded_record[:-4],
        "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
    ]
    texts += [prose(rng, 100) for _ in range(20)]
    rows = [
        (i, f"http://example.com/é/{i}" if i else None, text)
        for i, text in enumerate(texts * 2)
    ]
    archive_dir = str(tmp_path / "with blank")
    pages_df = with_placeholder_columns(
        pages(spark, rows), "payload", "digest", "meta.url"
    )
    write_archives(pages_df, archive_dir, gzip_level=gzip_level, file_bytes=90_000)
    actual = index_by_id(
        resolve_revisits(read_archives(spark, archive_dir, range_bytes)), "page_id"
    )
    assert len(actual) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = (
            page_id - len(texts)
            if page_id >= len(texts) and len(payload) >= 100
            else None
        )
        row = actual[page_id]
        assert (row.url, row.payload, row.original_id) == (url, payload, original_id)
        assert row.record_type == ("response" if original_id is None else "revisit")
        assert row.declared_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"


def test_gzip_members_inside_payload_are_not_parsed_as_records(spark, tmp_path):
    nested_members = b"".join(
        compress_gzip_member(record(900 + i, b"inner"), 1) for i in range(8)
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(compress_gzip_member(record(i, nested_members), 0) for i in range(2))
    )
    actual = read_archives(spark, str(tmp_path), range_bytes=800).collect()
    assert sorted((row.page_id, row.payload) for row in actual) == [
        (0, nested_members),
        (1, nested_members),
    ]


def test_truncated_archive_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(1, b"whole") + record(2, b"cut off")[:-9]
    )
    with pytest.raises(PythonException, match="No whole record at offset"):
        read_archives(spark, str(tmp_path)).collect()


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    write_archives(
        pages(
            spark, [(1, "http://a/\r\nContent-Length: 0", "body"), (None, "", "no id")]
        ),
        str(tmp_path),
    )
    [archive] = tmp_path.rglob("*.warc.gz")
    assert (
        b"WARC-Target-URI: http://a/%0D%0AContent-Length:%200\r\n"
        in gzip.decompress(archive.read_bytes())
    )


def test_failed_write_publishes_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    write_archives(pages(spark, [(0, None, "earlier crawl")]), str(tmp_path))
    pages_df = pages(
        spark, [(page_id, None, f"page {page_id}") for page_id in range(1, 6)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="Could not publish"
    ):
        patch.setattr(StorageDirectory, "rename", lambda *_: False)
        write_archives(pages_df, str(tmp_path), file_bytes=1)
    assert [row.page_id for row in read_archives(spark, str(tmp_path)).collect()] == [0]
    write_archives(pages_df, str(tmp_path), file_bytes=1)
    assert sorted(
        row.page_id for row in read_archives(spark, str(tmp_path)).collect()
    ) == list(range(6))


def test_commit_is_idempotent_and_excludes_failed_attempts(tmp_path):
    (tmp_path / "accepted").mkdir()
    for name in ("a.warc", "b.warc", "failed.warc"):
        (tmp_path / name).write_text(name)
    for names in (["a.warc"], ["a.warc", "b.warc"]):
        list(
            _commit_attempt_files(
                iter([pa.record_batch({"name": names})]), f"file:{tmp_path}"
            )
        )
    assert sorted(file.read_text() for file in (tmp_path / "accepted").iterdir()) == [
        "a.warc",
        "b.warc",
    ]


@pytest.mark.parametrize(
    "sizes", [[], [(7, 100), (3, 100), (3, 100), (9, 100), (1, 99), (2, 99), (4, 0)]]
)
def test_query_emits_revisit_records_for_duplicates_of_at_least_100_bytes(
    spark, tmp_path, sizes
):
    pages_df = pages(
        spark, [(page_id, None, "x" * size or None) for page_id, size in sizes]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (
            page_id,
            size,
            hashlib.sha256(b"x" * size).hexdigest(),
            *(("revisit", 3) if page_id > 4 else ("response", None)),
        )
        for page_id, size in sorted(sizes)
    ]
    assert archived_pages(spark, str(tmp_path)).orderBy("page_id").collect() == expected
