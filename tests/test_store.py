from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dishledger.files import StorageDirectory
from dishledger.operators.lookups import Probe, build_key_set
from dishledger.warehouse.batches import ConstraintError
from dishledger.warehouse.layout import Layout, parse_partition_name
from dishledger.warehouse.state import WriteConflictError
from dishledger.warehouse.store import LOAD_NO, Warehouse
from dishledger.warehouse.table import (
    FIRST_LOAD,
    ROW_ID,
    WITHHELD,
    Grain,
    MergeMode,
    Partitioning,
    Table,
)
from tests.comparison import (
    assert_same_rows,
    make_df,
    explain_plan,
    to_rows,
    count_scanned_rows,
)

SHELVES = Table(
    "shelves",
    {"shelf_sk": "int"},
    key=("shelf_sk",),
    merge=MergeMode.APPEND,
    surrogate="shelf_sk",
)
ITEMS = Table(
    "items",
    {"item": "string", "shelf_sk": "int", "stock": "int"},
    key=("item",),
    merge=MergeMode.UPSERT,
    nullable=("shelf_sk",),
    checks=("stock >= 0",),
    parents=(SHELVES,),
)
READINGS = Table(
    "readings",
    {"id": "int", "day": "string", "value": "int"},
    key=("id",),
    merge=MergeMode.UPSERT,
    partitioning=Partitioning("day", follows_key=False),
)
BY_DAY = Partitioning("day", grain=Grain.DAY)
DAILY_READINGS = replace(
    READINGS, columns={**READINGS.columns, "day": "date"}, partitioning=BY_DAY
)


def merge_into(warehouse: Warehouse, table: Table, *rows: tuple) -> None:
    with warehouse.transaction() as tx:
        tx.merge(table, make_df(warehouse.spark, list(rows), table.schema))


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.folder.root).rglob("*.parquet"))


@pytest.fixture
def warehouse(warehouse):
    merge_into(warehouse, SHELVES, (1,), (2,), (7,))
    return warehouse


@pytest.mark.parametrize(
    "table, expected",
    [
        (ITEMS, [("a", 1, 1), ("b", None, 2), ("c", 2, 2)]),
        (replace(ITEMS, fixed=("shelf_sk",)), [("a", 1, 1), ("b", 1, 2), ("c", 2, 2)]),
        (
            replace(ITEMS, merge=MergeMode.INSERT_MISSING),
            [("a", 1, 1), ("b", 1, 1), ("c", 2, 2)],
        ),
        (replace(ITEMS, merge=MergeMode.REPLACE), [("b", None, 2), ("c", 2, 2)]),
        (replace(ITEMS, merge=MergeMode.MIRROR), [("b", None, 2), ("c", 2, 2)]),
    ],
)
def test_merge_uses_table_merge_mode(spark, warehouse, table, expected):
    merge_into(warehouse, table, ("a", 1, 1), ("b", 1, 1))
    for _ in range(2):
        merge_into(warehouse, table, ("b", None, 2), ("c", 2, 2))
        assert_same_rows(Warehouse(spark, warehouse.folder.root).read(table), expected)


def test_added_nullable_column_is_null_for_existing_rows(warehouse):
    merge_into(
        warehouse,
        replace(ITEMS, columns={"item": "string", "stock": "int"}, parents=()),
        ("a", 1),
        ("b", 1),
    )
    merge_into(warehouse, ITEMS, ("b", 7, 1))
    assert_same_rows(warehouse.read(ITEMS), [("a", None, 1), ("b", 7, 1)])


def test_empty_batch_truncates_table_on_replace_but_not_upsert(warehouse):
    merge_into(warehouse, ITEMS, ("a", 1, 1))
    merge_into(warehouse, ITEMS)
    assert warehouse.read(ITEMS).count() == 1
    merge_into(warehouse, replace(ITEMS, merge=MergeMode.REPLACE))
    assert warehouse.read(ITEMS).count() == 0


def test_failed_transaction_rolls_back(spark, warehouse):
    merge_into(warehouse, ITEMS, ("a", 1, 1))
    initial_state = warehouse.snapshot().state
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as tx:
        tx.merge(ITEMS, make_df(spark, [("a", 1, 5)], ITEMS.schema))
        tx.set_cursor("items", 5)
        assert_same_rows(tx.read(ITEMS), [("a", 1, 5)])
        raise KeyboardInterrupt
    assert warehouse.snapshot().state == initial_state
    assert_same_rows(warehouse.read(ITEMS), [("a", 1, 1)])


@pytest.mark.parametrize(
    "row, rule",
    [
        (("b", 1, None), "stock IS NOT NULL"),
        (("b", 1, -1), "stock >= 0"),
        (("a", 1, 2), "unique"),
        (("b", 9, 1), "shelf_sk in shelves"),
    ],
)
def test_constraint_violation_rejects_entire_batch(warehouse, row, rule):
    with pytest.raises(ConstraintError, match=rule):
        merge_into(warehouse, ITEMS, ("a", None, 1), row)
    assert not warehouse.snapshot().has(ITEMS)


def test_rejects_appending_existing_key_or_reusing_surrogate_key(warehouse):
    with pytest.raises(ConstraintError, match=r"unique \(shelf_sk\)"):
        merge_into(warehouse, SHELVES, (3,), (2,))
    table_with_surrogate = replace(ITEMS, surrogate="stock")
    merge_into(warehouse, table_with_surrogate, ("a", 1, 5))
    with pytest.raises(ConstraintError, match=r"unique \(stock\)"):
        merge_into(warehouse, table_with_surrogate, ("b", 1, 5))
    with pytest.raises(ConstraintError, match="shelf_sk in shelves"):
        merge_into(warehouse, table_with_surrogate, ("a", 3, 5))
    assert (warehouse.read(SHELVES).count(), warehouse.read(ITEMS).count()) == (3, 1)


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.folder.root)
    with warehouse.transaction() as tx:
        tx.merge(ITEMS, make_df(spark, [("a", 1, 1)], ITEMS.schema))
        merge_into(concurrent_writer, SHELVES, (3,))
    assert (
        concurrent_writer.snapshot().has(ITEMS) and warehouse.read(SHELVES).count() == 4
    )

    with pytest.raises(WriteConflictError), warehouse.transaction() as tx:
        tx.merge(ITEMS, make_df(spark, [("a", 1, 2)], ITEMS.schema))
        merge_into(concurrent_writer, ITEMS, ("a", 1, 3))
    assert_same_rows(warehouse.read(ITEMS), [("a", 1, 3)])


def count_rows_on_disk(warehouse: Warehouse) -> int:
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(warehouse))


def test_rows_written_per_load_do_not_grow_with_history(warehouse):
    def make_reading(key: int, load_no: int) -> tuple:
        return key, date(2024, 1, key // 100 + 1), load_no

    rows_written = []
    for load_no in range(26):
        count_before = count_rows_on_disk(warehouse)
        upsert_keys = range(max(100 * load_no - 1, 0), 100 * (load_no + 1))
        merge_into(
            warehouse,
            DAILY_READINGS,
            *(make_reading(key, load_no) for key in upsert_keys),
        )
        rows_written.append(count_rows_on_disk(warehouse) - count_before)
    # Each load writes its batch once and rewrites the rest of the daily partition containing the one updated row.
    assert rows_written == [100] + [200] * 25
    assert_same_rows(
        warehouse.read(DAILY_READINGS),
        [make_reading(key, min((key + 1) // 100, 25)) for key in range(2600)],
    )
    assert "Join" not in explain_plan(warehouse.read(DAILY_READINGS))


def test_update_rewrites_one_bucket_of_one_partition_and_insert_rewrites_none(
    spark, tmp_path
):
    rows = [(key, date(2024, 1, key % 3 + 1), 0) for key in range(1_200)]
    merge_into(
        Warehouse(spark, str(tmp_path), Layout(buckets=4)), DAILY_READINGS, *rows
    )
    reopened = Warehouse(spark, str(tmp_path))
    initial_dirs = set(reopened.snapshot().folders(DAILY_READINGS))
    updated_row = (0, date(2024, 1, 1), 9)
    new_row = (1_200, date(2024, 1, 3), 0)
    merge_into(reopened, DAILY_READINGS, updated_row, *rows[1:50], new_row)

    [replaced_dir] = initial_dirs - set(reopened.snapshot().folders(DAILY_READINGS))
    assert len(initial_dirs) == 12 and parse_partition_name(replaced_dir).startswith(
        "period=2024-01-01/bucket="
    )
    assert (
        count_rows_on_disk(reopened)
        == 1_200 + pq.read_table(tmp_path / replaced_dir).num_rows + 1
    )
    assert_same_rows(reopened.read(DAILY_READINGS), [updated_row, *rows[1:], new_row])
    assert reopened.snapshot().changes(DAILY_READINGS) == (1_201, 1, 0)


def test_reads_use_static_and_dynamic_partition_pruning(spark, warehouse, tmp_path):
    merge_into(
        warehouse,
        DAILY_READINGS,
        *((key, date(2024, 1, key % 10 + 1), 0) for key in range(1_000)),
    )
    assert (
        count_scanned_rows(warehouse.read(DAILY_READINGS).filter("dayofmonth(day) = 2"))
        == 100
    )
    days_df = make_df(
        spark, [(date(2024, 1, 4), 1), (date(2024, 1, 5), 0)], "day date, wanted int"
    )
    days_df.write.parquet(f"{tmp_path}/days")
    joined_df = warehouse.read(DAILY_READINGS).join(
        spark.read.parquet(f"{tmp_path}/days").filter("wanted = 1"), "day"
    )
    assert (
        "dynamicpruning" in explain_plan(joined_df)
        and count_scanned_rows(joined_df) <= 102
    )


def test_row_ids_are_stable_and_later_loads_assign_higher_ids(spark, warehouse):
    table = replace(
        READINGS, columns={**READINGS.columns, ROW_ID: "bigint", FIRST_LOAD: "int"}
    )
    metadata_by_load = []
    for load_no, keys in enumerate((range(0, 60), range(30, 90)), 1):
        with warehouse.transaction() as tx:
            tx.set_cursor(LOAD_NO, load_no)
            tx.merge(
                table,
                make_df(
                    spark,
                    [(key, f"2024-0{key % 3 + load_no}", load_no) for key in keys],
                    READINGS.schema,
                ),
            )
        metadata_by_load.append(
            {row[0]: row[3:] for row in to_rows(warehouse.read(table))}
        )
    old, new = (
        [metadata_by_load[1][key] for key in keys]
        for keys in (range(60), range(60, 90))
    )
    assert (
        metadata_by_load[0].items() <= metadata_by_load[1].items()
        and len({row_id for row_id, _ in old + new}) == 90
    )
    assert (
        max(old) < min(new)
        and {load_no for _, load_no in old} == {1}
        and {load_no for _, load_no in new} == {2}
    )


def test_merge_metrics_count_only_changes_visible_to_readers(warehouse):
    columns = {"id": "int", "value": "int", "source": "int", WITHHELD: "boolean"}
    table = Table(
        "totals", columns, key=("id",), merge=MergeMode.MIRROR, lineage=("source",)
    )
    merge_into(warehouse, table, *((key, 0, 0, key == 6) for key in range(1, 7)))
    assert warehouse.snapshot().changes(table) == (5, 0, 0)
    visible_rows = [(1, 0, 0), (2, 0, 9), (3, 9, 9), (6, 0, 0)]
    merge_into(
        warehouse, table, (4, 0, 0, True), *((*row, False) for row in visible_rows)
    )
    assert warehouse.snapshot().changes(table) == (6, 1, 2)
    assert_same_rows(warehouse.read(table), visible_rows)
    merge_into(warehouse, table)
    assert warehouse.snapshot().changes(table) == (
        6,
        1,
        6,
    ) and not warehouse.snapshot().has(table)


def test_update_sets_only_side_table_columns_and_ignores_unmatched_keys(
    spark, warehouse
):
    labels_table = SHELVES.side_table("labels", {"label": "string"})
    shelf_dirs = warehouse.snapshot().folders(SHELVES)
    for updates in ([(1, "a"), (2, "b"), (9, "no such shelf")], [(2, None)]):
        with warehouse.transaction() as tx:
            tx.update(
                labels_table, make_df(spark, updates, "shelf_sk int, label string")
            )
    assert_same_rows(tx.read_with(labels_table), [(1, "a"), (2, None), (7, None)])
    assert tx.folders(SHELVES) == shelf_dirs and tx.read(labels_table).count() == 2


def test_lookup_with_few_old_keys_avoids_full_scan(spark, warehouse):
    table = replace(
        DAILY_READINGS, columns={**DAILY_READINGS.columns, "id": "string"}, indexed=True
    )
    merge_into(
        warehouse,
        table,
        *((f"{key:05}", date(2024, 1, key // 100 + 1), 0) for key in range(3_000)),
    )
    keys_df = make_df(
        spark, [(f"{key:05}",) for key in (3, 1_507, *range(2_950, 3_000))], "id string"
    )
    for max_listed_keys in (1_000, 5):
        matched_df = Probe.of(keys_df, "id", max_listed_keys).narrow(
            warehouse.read(table)
        )
        assert_same_rows(matched_df.select("id"), keys_df)
        assert count_scanned_rows(matched_df) <= 400


def test_large_lookup_of_recent_keys_skips_older_pages_of_bulk_loaded_table(
    spark, warehouse
):
    table = Table(
        "tickets",
        {"id": "string", "seat": "bigint"},
        key=("id",),
        merge=MergeMode.INSERT_MISSING,
        indexed=True,
    )
    tickets_df = spark.range(100_000).selectExpr(
        "format_string('%06d', id) AS id", "id AS seat"
    )
    with warehouse.transaction() as tx:
        tx.merge(
            table,
            tickets_df.repartition(2, "seat").sortWithinPartitions(F.hash("seat")),
        )
    recent_df = tickets_df.filter("seat >= 98000")
    matched_df = Probe.of(recent_df, "id").narrow(warehouse.read(table))
    assert_same_rows(matched_df, recent_df)
    assert count_scanned_rows(matched_df) < 10_000


def test_corrupt_parquet_page_is_detected_without_checksum_files(warehouse):
    merge_into(warehouse, ITEMS, ("a", 1, 1))
    [file] = Path(warehouse.folder.path(ITEMS.name)).rglob("*.*")
    stock_chunk = pq.read_metadata(file).row_group(0).column(2)
    # Simulate corruption by flipping one bit in the stock column chunk.
    content = bytearray(file.read_bytes())
    content[stock_chunk.data_page_offset + stock_chunk.total_compressed_size - 1] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        warehouse.read(ITEMS).collect()


def test_merge_matches_keys_with_quotes_and_special_characters(warehouse):
    table = replace(ITEMS, merge=MergeMode.INSERT_MISSING)
    rows = [
        (key, None, 1)
        for key in ("", "it's", "back\\slash", "${spark.master}", "two\nlines\n", "é😀")
    ]
    for _ in range(2):
        merge_into(warehouse, table, *rows)
    assert_same_rows(warehouse.read(table), rows)


def test_only_partitions_with_changed_rows_are_rewritten(warehouse):
    rows = [
        (1, "2024-01-05", 0),
        (2, "2024-02-05", 0),
        (3, "2024-02-06", 0),
        (4, "2024-03-05", 0),
    ]
    merge_into(warehouse, READINGS, *rows)
    initial_snapshot = warehouse.snapshot()
    merge_into(warehouse, READINGS, *rows[1:])
    assert warehouse.snapshot().state == initial_snapshot.state

    merge_into(warehouse, READINGS, rows[0], (2, "2024-04-01", 9))
    replaced_dirs = set(initial_snapshot.folders(READINGS)) - set(
        warehouse.snapshot().folders(READINGS)
    )
    assert replaced_dirs == set(initial_snapshot.folders(READINGS, ["2024-02"]))
    assert_same_rows(
        warehouse.snapshot().read(READINGS, ["2024-02", "2024-04-30"]),
        [rows[2], (2, "2024-04-01", 9)],
    )
    assert_same_rows(initial_snapshot.read(READINGS), rows)


def test_moving_row_to_existing_partition_preserves_other_rows(warehouse):
    merge_into(warehouse, READINGS, (1, "2024-01-05", 0), (2, "2024-02-05", 0))
    merge_into(warehouse, READINGS, (1, "2024-02-06", 1))
    assert_same_rows(
        warehouse.read(READINGS), [(1, "2024-02-06", 1), (2, "2024-02-05", 0)]
    )


def test_partition_grain_is_persisted_and_lookup_prunes_partitions(spark, tmp_path):
    table = replace(READINGS, partitioning=Partitioning("day"))
    created = Warehouse(spark, str(tmp_path), Layout(grain=Grain.DAY))
    reopened = Warehouse(spark, str(tmp_path))
    merge_into(created, table, (1, "2024-01-05", 0), (2, "2024-02-05", 0))
    merge_into(
        reopened,
        table,
        (2, "2024-02-05", 1),
        (3, "2024-02-06", 1),
        (4, "2024-02-07", 1),
    )
    keys = build_key_set(
        reopened.read(table).filter("id IN (2, 3)"), ["id", "day"], day="day"
    )
    matched_df = reopened.snapshot().lookup(table, keys)
    assert_same_rows(matched_df, [(2, "2024-02-05", 1), (3, "2024-02-06", 1)])
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "period=2024-02-05",
        "period=2024-02-06",
    }


def test_replace_text_overwrites_file_on_hadoop_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    directory = StorageDirectory(spark, "viewfs://test/data/warehouse")
    for text in ("first", "second"):
        directory.replace_text("note", text)
        assert directory.read_text("note") == text
