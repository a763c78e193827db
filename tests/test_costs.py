"""Cost tests for loads and merges: Spark jobs, shuffle volume and files written. All test data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dishledger.operators.lookups import Probe, build_key_set
from dishledger.plans.facts import decode_payments
from dishledger.quality.payloads import profile_payload_keys
from dishledger.sources.extract import Poll
from dishledger.sources.landing import COURIER_FEED, LOYALTY_OUTBOX, Landing
from dishledger.streaming.replay import Replay
from dishledger.warehouse import checks, first_wins
from dishledger.warehouse.batches import ConstraintError
from dishledger.warehouse.table import MergeMode, Partitioning, Table
from tests.builders import LandingBuilder, at, make_payment_line
from tests.comparison import assert_same_rows, make_df, count_shuffled_rows

COUNTERS = Table(
    "counters", {"id": "bigint", "value": "bigint"}, key=("id",), merge=MergeMode.UPSERT
)


def test_lookup_builds_probe_only_above_broadcast_threshold(
    spark, warehouse, configure, monkeypatch
):
    make_probe, probed_columns = Probe.of, []
    monkeypatch.setattr(
        Probe,
        "of",
        lambda df, column: probed_columns.append(column) or make_probe(df, column),
    )
    with warehouse.transaction() as tx:
        tx.merge(COUNTERS, spark.range(1_000).selectExpr("id", "id AS value"))
    for threshold, expected in (("10m", []), ("1k", ["id"])):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert_same_rows(
            tx.lookup(COUNTERS, build_key_set(spark.range(2), ["id"])), [(0, 0), (1, 1)]
        )
        assert probed_columns == expected


def test_large_partition_merge_is_split_across_tasks(spark, warehouse, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    table = replace(
        COUNTERS,
        columns={**COUNTERS.columns, "day": "string"},
        partitioning=Partitioning("day", False),
    )
    with warehouse.transaction() as tx:
        for value in range(2):
            ids_df = spark.range(
                value * 20_000, 40_000 + value * 20_000, numPartitions=8
            )
            tx.merge(
                table,
                ids_df.selectExpr("id", f"{value} AS value", "'2024-01-05' AS day"),
            )
    [folder] = tx.folders(table)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(tx.folder.path(folder)).glob("*.parquet")
        )
        <= 30_000
    )
    assert_same_rows(
        tx.read(table).drop("day"), [(key, int(key >= 20_000)) for key in range(60_000)]
    )
    assert tx.changes(table) == (60_000, 20_000, 0)


def test_merge_rejects_duplicate_key_when_one_row_is_unchanged(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.merge(COUNTERS, spark.range(3).selectExpr("id", "0 AS value"))
    with pytest.raises(ConstraintError, match="unique"), warehouse.transaction() as tx:
        tx.merge(COUNTERS, spark.range(2).selectExpr("id AS value", "1 AS id"))


def test_constraint_check_packs_adjacent_keys_into_bitmaps(
    spark, warehouse, monkeypatch
):
    original_union_all = checks.union_all
    check_dfs = []
    monkeypatch.setattr(
        checks,
        "union_all",
        lambda dfs: check_dfs.append(original_union_all(dfs)) or check_dfs[-1],
    )
    with warehouse.transaction() as tx:
        tx.merge(COUNTERS, spark.range(6_400).selectExpr("id", "0 AS value"))
    with warehouse.transaction() as tx:
        tx.merge(COUNTERS, spark.range(5).selectExpr("id", "1 AS value"))
    assert check_dfs[0].drop("bit").distinct().count() == 100
    assert check_dfs[1].count() == 5


def test_constraint_check_distinguishes_keys_at_bitmap_word_boundaries(
    spark, warehouse
):
    parent = Table(
        "parents", {"id": "bigint"}, key=("id",), merge=MergeMode.APPEND, surrogate="id"
    )
    child = Table(
        "children", {"id": "bigint"}, key=(), merge=MergeMode.APPEND, parents=(parent,)
    )
    ids = [(key,) for key in (-(2**63), -65, -64, -1, 0, 31, 63, 64, 2**63 - 1)]
    with warehouse.transaction() as tx:
        tx.merge(parent, make_df(spark, ids, parent.schema))
        tx.merge(child, make_df(spark, ids * 2, child.schema))
    for table, key, constraint in (
        (parent, 63, "unique"),
        (parent, -1, "unique"),
        (child, 32, "id in parents"),
    ):
        with pytest.raises(
            ConstraintError, match=constraint
        ), warehouse.transaction() as tx:
            tx.merge(table, make_df(spark, [(key,)], table.schema))


def get_compression_codecs(folder: str | Path) -> set[str]:
    footers = [pq.read_metadata(file) for file in Path(folder).rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_stored_tables_use_zstd_compression(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.merge(COUNTERS, spark.range(10).selectExpr("id", "0 AS value"))
    assert get_compression_codecs(warehouse.folder.root) == {"ZSTD"}


def test_replay_batches_are_written_as_splittable_files_without_shuffle(
    spark, tmp_path
):
    columns = (
        "id",
        "TIMESTAMP_NTZ '2024-01-01' AS event_ts",
        "'note' AS event_type",
        "md5(string(id)) AS event_value",
    )
    spark.range(30_000, numPartitions=1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/{LOYALTY_OUTBOX.file_name}"
    )
    replay = Replay(Landing(spark, str(tmp_path)), LOYALTY_OUTBOX)
    pending_dir = Path(replay._folder.path("held").removeprefix("file:"))
    files = [
        pq.ParquetFile(file) for file in sorted(pending_dir.rglob("part-*.parquet"))
    ]
    assert [key for file in files for key in file.read()["id"].to_pylist()] == list(
        range(30_000)
    )
    assert [file.num_row_groups for file in files] == [2, 2, 2]


def test_key_profile_deduplicates_without_shuffling_every_record(spark, tmp_path):
    sources = LandingBuilder()
    sources.rows["courier_feed"] = [
        (seq, sources.now, '{"name": "Some Rider"}') for seq in range(-640, 640)
    ] * 2
    profile_df = profile_payload_keys(Landing(spark, sources.write(tmp_path)))
    assert count_shuffled_rows(profile_df) < 50
    assert_same_rows(
        profile_df,
        [("courier_feed", "name", "string", 1_280, sources.now, sources.now)],
    )


def test_product_name_is_validated_but_pruned_before_joins(spark, tmp_path):
    sources = LandingBuilder()
    sources.payment("o1", make_payment_line("p1", 2, 10))
    sources.payment("o2", make_payment_line("p1", 2, 10) | {"product_name": None})
    payments_df = decode_payments(
        Landing(spark, sources.write(tmp_path)).read(LOYALTY_OUTBOX)
    )
    expected = [(has_name, "p1", 5, 2, 10, 0, 0) for has_name in (True, False)]
    assert_same_rows(payments_df.selectExpr("well_formed", "inline(lines)"), expected)


def test_append_by_month_splits_rows_without_repartitioning(
    spark, warehouse, monkeypatch
):
    batches = []
    monkeypatch.setattr(
        first_wins,
        "append_batch",
        lambda warehouse, table, batch, strict: batches.append(batch),
    )
    time_expr = "make_timestamp_ntz(2024, 1 + id % 2, 1, 0, 0, 0) AS time"
    df = spark.range(60, numPartitions=3).selectExpr("id", "0 AS value", time_expr)
    first_wins.append_by_month(warehouse, COUNTERS, df, "time")
    assert [len(batch_df.inputFiles()) for batch_df in batches] == [3, 3]
    for month, batch_df in enumerate(batches):
        assert_same_rows(batch_df, [(key, 0) for key in range(month, 60, 2)])


def test_landed_polls_use_zstd_compression(spark, tmp_path):
    response_df = make_df(spark, [(0, "{}")], "row_offset bigint, body string")
    Poll(spark, str(tmp_path), at("2024-02-01")).pages(response_df, COURIER_FEED)
    assert_same_rows(
        Landing(spark, str(tmp_path)).read(COURIER_FEED), [(1, at("2024-02-01"), "{}")]
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
