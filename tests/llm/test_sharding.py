import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dishledger.llm.queries import shuffled_shards
from dishledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparison import explain_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_placeholder_columns


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_matches_in_place_shuffle(spark):
    buckets = spark.createDataFrame(
        list(enumerate([*range(1, 40), 256, 257, 5_000])), "bucket int, n long"
    )
    draws_expr = "transform(sequence(0L, n - 1), i -> pmod(xxhash64(7L, bucket, i), i + 1)) AS draws"
    for row in fisher_yates(buckets.selectExpr("*", draws_expr), seed=7).collect():
        permutation = list(range(row.n))
        for i, j in enumerate(row.draws):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert [permutation[position] for position in row.places] == list(range(row.n))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutations_df = fisher_yates(
        spark.range(24_000).selectExpr("int(id) AS bucket", "4L AS n"), seed=0
    )
    counts = [
        row["count"] for row in permutations_df.groupBy("places").count().collect()
    ]
    # The chi-squared critical value for 23 degrees of freedom at p = 0.001 is about 50.
    assert (
        len(counts) == 24 and sum((count - 1_000) ** 2 / 1_000 for count in counts) < 50
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 50)) AS text"
    )
    baseline, repartitioned, reseeded = (
        sorted(shuffle_into_shards(df, 7, seed, bucket_bytes=40_000).collect())
        for df, seed in ((docs, 1), (docs.repartition(5), 1), (docs, 2))
    )
    assert_shards_balanced_and_contiguous(baseline, 7)
    assert baseline == repartitioned and len(set(baseline) & set(reseeded)) < 10
    adjacent_in_same_shard = sum(
        row.shard == next_row.shard for row, next_row in zip(baseline, baseline[1:])
    )
    assert adjacent_in_same_shard == pytest.approx(3_000 / 7, rel=0.2)


def test_write_shards_preserves_edge_case_data_and_sorts_by_slot(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        *[(9, "again")] * 3,
        *enumerate("abcdefgh" * 30, 10),
    ]
    docs = with_placeholder_columns(
        documents(spark, rows), "meta.url", "bucket", "record", "slot"
    )
    written_df = write_shards(
        docs, str(tmp_path / "shards"), shards=3, bucket_bytes=10_000
    )
    assert written_df.columns == [
        "doc_id",
        "text",
        "meta.url",
        "bucket",
        "record",
        "shard",
        "slot",
    ]
    actual = written_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        row[:5] for row in docs.collect()
    )
    assert_shards_balanced_and_contiguous(actual, 3)
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_distinct_rows_with_same_string_representation_are_not_treated_as_duplicates(
    spark,
):
    # DST ends between the first two timestamps in the session time zone, so both are formatted as 01:30.
    docs = spark.sql("""
        SELECT tags, timestamp_seconds(second) AS seen, map('at', timestamp_micros(micros)) AS meta FROM VALUES
            (array('a', 'b'), 1730611800, 1), (array('a', 'b'), 1730615400, 1), (array('a', 'b'), 1730611800, 2),
            (array('a, b'), 1730611800, 1), (array('null'), 0, 1), (array(string(NULL)), 0, 1)
        AS docs(tags, second, micros)""")
    lossless_exprs = "tags", "unix_seconds(seen)", "unix_micros(meta.at)"
    actual, expected = (
        Counter(map(str, df.selectExpr(*lossless_exprs).collect()))
        for df in (shuffle_into_shards(docs), docs)
    )
    assert actual == expected and len(actual) == 6


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs = spark.range(8_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    sharded_df = shuffle_into_shards(docs, shards=8)
    assert not re.search("Python|Arrow|Cartesian", explain_plan(sharded_df))
    rows = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    assert max(Counter(row.task for row in rows).values()) < 1_200


@pytest.mark.parametrize("count", [0, 1, 5])
def test_fewer_rows_than_shards(spark, count):
    rows = shuffle_into_shards(
        documents(spark, random.Random(0).choices("ab", k=count))
    ).collect()
    assert len(rows) == count
    assert_shards_balanced_and_contiguous(rows, 16)


def test_query_reports_size_and_checksum_for_every_document(spark, data_dir):
    rows = shuffled_shards(spark, str(data_dir / "sf0.01")).collect()
    source_rows = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in source_rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_shards_balanced_and_contiguous(rows, 16)
