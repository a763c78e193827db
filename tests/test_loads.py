"""Multi-run tests of the persisted warehouse, starting from a dataset small enough to verify by hand."""

import json
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dishledger.cli import main
from dishledger.plans import current
from dishledger.plans.rebuild import Rebuild
from dishledger.queries import finance
from dishledger.queries.data_quality import (
    pending_orders,
    rejected_deliveries,
    rejected_payment_events,
)
from dishledger.queries.operations import (
    incremental_settlement_drift,
    payout_audit_trail,
    warehouse_incremental_load,
)
from dishledger.sources.landing import ORDER_DOCS, Landing
from dishledger.streaming.follow import run_streaming_job
from dishledger.warehouse import exports, first_wins, registers, tables, trail, views
from dishledger.warehouse.batches import ConstraintError
from dishledger.warehouse.layout import Layout
from dishledger.warehouse.load import (
    JOBS,
    STEPS,
    resolve_job_dependencies,
    load_warehouse,
    replay_staging,
    run_jobs,
)
from dishledger.warehouse.store import Snapshot, Transaction, Warehouse
from dishledger.warehouse.table import Grain
from tests.builders import LandingBuilder, at, make_payment_line
from tests.brute_force.sources import group_by
from tests.comparison import (
    assert_matches_brute_force,
    assert_same_rows,
    explain_plan,
    to_rows,
)


def parse_amounts(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


def first_day() -> LandingBuilder:
    builder = LandingBuilder("2024-02-01 12:00:00")
    for key in ("1", "2"):
        builder.user(f"u{key}")
        builder.courier(f"c{key}", f"Rider {key}")
    builder.restaurant("r1", "Pasta Place", p1=500, p2=250.5)
    builder.restaurant("r2", "Steak Stop", p3=3000)
    builder.order("o1", "r1", "u1", "2024-01-31 10:00:00")
    builder.order("o2", "r1", "u2", "2024-01-31 23:59:59")
    builder.order("o3", "r2", "u1", "2024-02-01 00:00:00")
    builder.order("o4", "r2", "u2", "2024-02-01 00:00:00", "CANCELLED")
    builder.payment(
        "o1",
        make_payment_line("p1", 2, 1000, 100, 45),
        make_payment_line("p2", 1, 250.5, 0, 12.525),
    )
    builder.event(
        "user_rank", {"user_id": 1, "rank_id": 1, "rank_name": "First", "rank_award": 0}
    )
    builder.payment("o2", make_payment_line("p1", 1, 500, 0, 25))
    builder.payment("o9", make_payment_line("p1", 1, 500))
    builder.payment("o3", make_payment_line("p3", 1, 3000, 2500, 25))
    builder.payment("o4", make_payment_line("p3", 1, 3000))
    builder.payment(
        "o2", make_payment_line("p2", 1, 250.5), make_payment_line("p9", 1, 10)
    )
    builder.delivery("d1", "o1", "c1", 5, "2024-01-31 10:45:00.250", tip_sum=100)
    builder.delivery("d2", "o2", "c1", 3, "2024-02-01 00:30:00")
    builder.delivery("d3", "o3", "c2", 5, "2024-02-01 00:40:00", tip_sum=10)
    builder.delivery("d4", "o4", "c2", 1, "2024-02-01 00:50:00", tip_sum=0)
    builder.delivery("d5", "o9", "c1", 5, "2024-02-01 01:00:00", tip_sum=0)
    builder.delivery("d6", "o1", "c9", 5, "2024-02-01 01:10:00", tip_sum=0)
    builder.now = at("2024-02-02 12:00:00")
    return builder


def write_stream_landing(builder: LandingBuilder, folder: Path, files: int = 1) -> str:
    """Write landing tables as streaming sources. Each table has one poll directory, with later rows in older files."""
    for table_dir in Path(builder.write(folder / "files")).iterdir():
        poll_dir = folder / "landing" / table_dir.name / "poll"
        rows = pq.read_table(table_dir)
        poll_dir.mkdir(parents=True)
        for part in reversed(range(files)):
            pq.write_table(
                rows[part * len(rows) // files : (part + 1) * len(rows) // files],
                poll_dir / f"{part}.parquet",
            )
    return str(folder / "landing")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("first_day")
    return load_warehouse(
        spark, first_day().write(folder / "landing"), str(folder / "warehouse")
    )


@pytest.fixture
def warehouse(spark, loaded, tmp_path):
    """Return a copy of the warehouse after the first day's load."""
    return Warehouse(
        spark, shutil.copytree(loaded.folder.root, str(tmp_path / "warehouse"))
    )


@pytest.fixture
def load(spark, warehouse, tmp_path_factory):
    def run_load(builder: LandingBuilder, *targets: str):
        landing = Landing(spark, builder.write(tmp_path_factory.mktemp("landing")))
        return run_jobs(warehouse, resolve_job_dependencies(*targets), landing)

    return run_load


def test_settlement_counts_units_sold_and_rounds_half_up(loaded):
    assert sorted(to_rows(views.settlement(loaded))) == [
        (
            "r1",
            "Pasta Place",
            date(2024, 1, 31),
            4,
            *parse_amounts("1750.50 100.00 82.53 437.63 1212.88"),
        ),
        (
            "r2",
            "Steak Stop",
            date(2024, 2, 1),
            1,
            *parse_amounts("3000.00 2500.00 25.00 750.00 -250.00"),
        ),
    ]


def test_ledger_counts_tip_per_product_in_order_month(loaded):
    assert sorted(to_rows(views.ledger(loaded))) == [
        (
            "c1",
            "Rider 1",
            2024,
            1,
            2,
            *parse_amounts("1750.50 4.33 437.62 300.00 200.00 490.00"),
        ),
        (
            "c2",
            "Rider 2",
            2024,
            2,
            1,
            *parse_amounts("3000.00 5.00 750.00 300.00 10.00 309.50"),
        ),
    ]


def test_rejected_records_are_quarantined_and_cursor_stops_at_last_accepted(loaded):
    assert sorted(to_rows(views.quarantine(loaded).drop("payload"))) == [
        ("fact_deliveries", 5, "unknown_order"),
        ("fact_deliveries", 6, "unknown_courier"),
        ("fact_product_sales", 4, "unknown_order"),
        ("fact_product_sales", 7, "unknown_product"),
    ]
    assert loaded.cursor("fact_product_sales") == 6


def find_new_files(snapshot, loaded) -> dict[str, list[Path]]:
    """Return the Parquet files added since the warehouse was copied from `loaded`, grouped by table."""
    root = Path(snapshot.folder.root)
    original_root = Path(loaded.folder.root)
    new_files = [
        file
        for file in root.rglob("*.parquet")
        if not (original_root / file.relative_to(root)).exists()
    ]
    return group_by(new_files, lambda file: file.relative_to(root).parts[0])


def corrupt_parquet_files(warehouse: Warehouse, folders: list[str]) -> None:
    # Deliberately corrupt these copies so that any job that reads them fails.
    for file in (
        file
        for folder in folders
        for file in Path(warehouse.folder.path(folder)).glob("*.parquet")
    ):
        file.write_bytes(b"unreadable")


def test_every_job_runs_after_its_dependencies():
    completed = []
    for step in STEPS:
        for chain in step:
            assert all(
                set(JOBS[name].after) <= {*completed, *chain[:index]}
                for index, name in enumerate(chain)
            )
        completed += [name for chain in step for name in chain]
    assert sorted(completed) == sorted(JOBS)


def test_rerun_without_new_data_writes_only_pending_payment_validation_result(
    loaded, load
):
    reloaded = load(first_day(), *JOBS)
    assert find_new_files(reloaded, loaded).keys() == {"payment_verdicts"}
    assert_same_rows(views.settlement(reloaded), views.settlement(loaded))
    assert_same_rows(views.ledger(reloaded), views.ledger(loaded))


def test_late_arriving_user_blocks_subsequent_orders_until_loaded(load):
    builder = first_day()
    for key, user in (("o5", "u1"), ("o6", "late"), ("o7", "u1")):
        builder.order(key, "r1", user, "2024-02-02 09:00:00")
    blocked = load(builder, "dim_timestamps", "dim_orders")
    assert blocked.read(tables.DIM_ORDERS).count() == blocked.cursor("dim_orders") == 5

    builder.user("late")
    builder.order("o7", "r1", "u1", "2024-02-02 11:11:11")
    unblocked = load(builder, "dim_timestamps", "dim_orders")
    joined_df = unblocked.read(tables.DIM_ORDERS).join(
        unblocked.read(tables.DIM_TIMESTAMPS), "timestamp_sk"
    )
    assert sorted(to_rows(joined_df.select("order_key", "time")))[5:] == [
        ("o6", "09:00:00"),
        ("o7", "11:11:11"),
    ]


def test_skipped_payment_is_retried_only_until_cursor_passes_it(load):
    builder = first_day()
    builder.order("o9", "r1", "u1", "2024-02-02 09:00:00")
    builder.restaurant("r3", p9=10, p1=1)
    builder.payment("o1")
    snapshot = load(builder, "fact_product_sales")
    sales_keys = to_rows(views.sales(snapshot).select("order_key", "product_id"))
    assert ("o2", "p9") in sales_keys and ("o9", "p1") not in sales_keys
    assert snapshot.cursor("fact_product_sales") == 8
    products_df = views.products(snapshot).select("id", "product_id", "restaurant_id")
    assert sorted(to_rows(products_df)) == [
        (1, "p1", "r1"),
        (2, "p2", "r1"),
        (3, "p3", "r2"),
        (4, "p9", "r3"),
    ]


def test_document_changes_propagate_to_marts_only_on_replay(loaded, load, warehouse):
    builder = first_day()
    builder.order("o3", "r2", "u1", "2024-02-01 00:00:00", "CANCELLED")
    builder.restaurant("r1", "New Name")
    assert_same_rows(views.orders(load(builder, "dim_orders")), views.orders(loaded))

    replayed = replay_staging(warehouse)
    key_cols = ["order_key", "order_sk", "courier_sk"]
    assert_same_rows(
        *(
            snapshot.read_with(tables.ORDER_COURIERS).select(key_cols)
            for snapshot in (replayed, loaded)
        )
    )
    staleness_df = views.settlement_with_staleness(replayed).select(
        "restaurant_name", "stale"
    )
    assert sorted(to_rows(staleness_df)) == [
        ("Pasta Place", False),
        ("Steak Stop", True),
    ]
    assert to_rows(views.ledger(replayed).select("courier_id")) == [("c1",)]


def test_delivery_reassignment_updates_courier_on_order_but_not_on_fact(loaded, load):
    builder = first_day()
    builder.courier("c1", "Renamed")
    builder.delivery("d3", "o3", "c2", 2, "2024-02-01 00:40:00")
    builder.now = at("2024-02-03")
    builder.delivery("d3", "o3", "c1", 4, "2024-02-01 00:40:00")
    snapshot = load(builder, "courier_ledger")
    assert snapshot.cursor("fact_deliveries") == snapshot.cursor("stg_delivery_polls")
    assert ("d3", "c2", 4) in to_rows(
        views.deliveries(snapshot).select("delivery_id", "courier_id", "rate")
    )
    ledger_df = views.ledger(snapshot).select("courier_name", "settlement_month")
    assert sorted(to_rows(ledger_df)) == [("Renamed", 1), ("Renamed", 2)]
    assert_same_rows(
        *(
            version.read(tables.DIM_COURIERS).drop("courier_name")
            for version in (snapshot, loaded)
        )
    )


def test_delivery_poll_reads_only_affected_partitions_and_does_not_rewrite_orders(
    loaded, load, warehouse
):
    builder = first_day()
    builder.delivery("d4", "o4", "c2", 1, "2024-02-01 00:50:00")
    load(builder, "fact_deliveries")
    builder.now = at("2024-02-03")
    builder.delivery("d3", "o1", "c2", 2, "2024-02-01 00:40:00")
    corrupt_parquet_files(
        warehouse, loaded.folders(tables.FACT_DELIVERIES, ["2024-01-31"])
    )
    snapshot = load(builder, "fact_deliveries")
    written_tables = find_new_files(snapshot, loaded).keys()
    assert written_tables == {
        "stg_deliveries",
        "stg_delivery_polls",
        "fact_deliveries",
        "order_couriers",
    }
    fact_df = snapshot.read(tables.FACT_DELIVERIES).filter("filed_on = '2024-02-01'")
    assert_same_rows(
        fact_df.select("delivery_id", "order_sk", "rate", "source_id"),
        [("d3", 3, 2, 8), ("d4", 4, 1, 7)],
    )


def test_deduplicated_poll_is_cached_for_fact_and_delivery_days(load, monkeypatch):
    original_merge, plans = Transaction.merge, {}

    def merge_spy(tx, table, df, *args):
        plans[table.name] = explain_plan(df)
        return original_merge(tx, table, df, *args)

    monkeypatch.setattr(Transaction, "merge", merge_spy)
    builder = first_day()
    builder.delivery("d7", "o3", "c2", 5, "2024-02-02 09:30:00")
    assert load(builder, "fact_deliveries").read(tables.DELIVERY_DAYS).count() == 5
    assert "InMemoryTableScan" in plans[tables.DELIVERY_DAYS.name]


def test_json_is_rewritten_only_for_changed_documents(loaded, load):
    builder = first_day()
    builder.record("order_docs", builder.rows["order_docs"][0][-1])
    builder.order("o2", "r1", "u2", "2024-01-31 23:59:59", "REOPENED")
    snapshot = load(builder, "stg_orders")
    written = [
        pq.ParquetFile(file).read()
        for files in find_new_files(snapshot, loaded).values()
        for file in files
    ]
    [payload] = [
        row["object_value"]
        for table in written
        for row in table.to_pylist()
        if row.get("object_value")
    ]
    orders_df = (
        views.documents(snapshot)
        .filter("collection = 'orders'")
        .select("object_id", "last_seq", "object_value")
    )
    actual = {
        key: (seq, json.loads(body)["final_status"])
        for key, seq, body in to_rows(orders_df)
    }
    assert actual == {
        "o1": (5, "CLOSED"),
        "o2": (6, "REOPENED"),
        "o3": (3, "CLOSED"),
        "o4": (4, "CANCELLED"),
    }
    assert "REOPENED" in payload


def test_warehouse_audit_trail_has_stable_ids_and_is_read_only(spark, loaded, load):
    def get_audit_trail(snapshot) -> dict:
        rows = to_rows(
            payout_audit_trail(spark, "unused", warehouse_dir=snapshot.folder.root)
        )
        return {(row[0], *row[4:7]): (row[3], *row[7:]) for row in rows}

    builder = first_day()
    builder.payment(
        "o1",
        make_payment_line("p1", 1, 1),
        make_payment_line("p2", 1, 250.5, 0, 12.525),
    )
    snapshot = load(builder, "restaurant_settlement", "courier_ledger")
    files = set(Path(snapshot.folder.root).rglob("*"))
    before = get_audit_trail(loaded)
    after = get_audit_trail(snapshot)
    assert {key: row[:3] for key, row in after.items()} == {
        key: row[:3] for key, row in before.items()
    }
    assert [
        after["restaurant", "sale", "o1", product][3:] for product in ("p1", "p2")
    ] == [(8, 1, 1), (8, 250.5, 1)]
    assert after["courier", "delivery", "o1", "d1"][3:] == (1, 100, 2)
    assert (
        snapshot.changes(tables.FACT_PRODUCT_SALES) == (5, 1, 0)
        and set(Path(snapshot.folder.root).rglob("*")) == files
    )


def test_payout_lineage_scans_sales_once_for_both_payee_types(loaded):
    scans = [
        line
        for line in explain_plan(trail.build_payout_lineage(loaded)).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert (
        len([scan for scan in scans if "total_sum" in scan and "source_id" in scan])
        == 1
    )


def test_incremental_loads_with_multiple_buckets_match_reference_payouts(
    spark, awkward_dir, sources_in, tmp_path
):
    landing = Landing(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), Layout(3, Grain.DAY))
    for landing_as_of in (landing.as_seen_at(at("2024-03-01")), landing):
        snapshot = run_jobs(
            warehouse,
            resolve_job_dependencies("restaurant_settlement", "courier_ledger"),
            landing_as_of,
        )
    assert_matches_brute_force(
        "payout_audit_trail",
        trail.build_payout_lineage(snapshot),
        sources_in(awkward_dir),
    )
    assert_matches_brute_force(
        "warehouse_incremental_load",
        views.settlement(snapshot),
        sources_in(awkward_dir),
    )


def test_streams_resume_from_last_batch_load(spark, warehouse, tmp_path):
    builder = first_day()
    builder.payment("o3", make_payment_line("p3", 1, 4000))
    builder.delivery("d3", "o3", "c1", 5, "2024-02-01 00:40:00")
    landing_dir = write_stream_landing(builder, tmp_path)
    for name in ("restaurant_settlement", "courier_ledger"):
        main(
            [
                "stream",
                name,
                "--landing",
                landing_dir,
                "--warehouse",
                warehouse.folder.root,
            ],
            spark,
        )

    rewards_df = views.settlement(warehouse.snapshot()).select(
        "restaurant_id", "restaurant_reward_sum"
    )
    assert sorted(to_rows(rewards_df)) == [("r1", Decimal("1212.88")), ("r2", 3000)]
    ledger_df = views.ledger(warehouse.snapshot()).select(
        "courier_id", "settlement_month", "courier_reward_sum"
    )
    assert sorted(to_rows(ledger_df)) == [("c1", 1, 490), ("c1", 2, 400)]


@pytest.mark.parametrize(
    "jobs, streams",
    [
        (["dim_orders", "dim_products"], ["product_sales", "restaurant_settlement"]),
        (["dim_orders", "dim_products"], ["restaurant_settlement", "product_sales"]),
        (["fact_product_sales", "fact_deliveries"], ["courier_ledger"]),
        (["fact_deliveries", "dim_products"], ["product_sales", "payouts"]),
    ],
)
def test_mart_stream_includes_rows_already_loaded_by_other_jobs(
    spark, loaded, tmp_path, jobs, streams
):
    landing_dir = write_stream_landing(first_day(), tmp_path)
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    run_jobs(warehouse, resolve_job_dependencies(*jobs), Landing(spark, landing_dir))
    for name in streams:
        run_streaming_job(name, landing_dir, warehouse)
    view = {"courier_ledger": views.ledger, "payouts": views.payees}.get(
        streams[-1], views.settlement
    )
    assert_same_rows(view(warehouse.snapshot()), view(loaded))


def test_multi_file_poll_loses_no_rows_with_max_files_limit(spark, loaded, tmp_path):
    landing_dir = write_stream_landing(first_day(), tmp_path, files=2)
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    run_jobs(
        warehouse,
        resolve_job_dependencies("dim_orders", "dim_products", "dim_couriers"),
        Landing(spark, landing_dir),
    )
    run_streaming_job("payouts", landing_dir, warehouse, max_files=1)
    assert warehouse.snapshot().cursor("stream_payouts") == 1
    assert_same_rows(views.payees(warehouse.snapshot()), views.payees(loaded))


def test_micro_batch_skips_sales_and_mart_partitions_of_unaffected_months(
    warehouse, tmp_path
):
    builder = first_day()
    builder.payment("o3", make_payment_line("p3", 1, 4000))
    builder.delivery("d3", "o3", "c1", 5, "2024-02-01 00:40:00")
    for table in ("loyalty_outbox", "delivery_feed"):
        del builder.rows[table][:-1]

    def list_january_partitions() -> list[str]:
        pruned_tables = (tables.FACT_PRODUCT_SALES, *tables.MARTS)
        return [
            folder
            for table in pruned_tables
            for folder in warehouse.snapshot().folders(table, ["2024-01"])
        ]

    january_partitions = list_january_partitions()
    corrupt_parquet_files(warehouse, january_partitions)
    run_streaming_job("payouts", write_stream_landing(builder, tmp_path), warehouse)
    assert (
        len(january_partitions) == 3 and list_january_partitions() == january_partitions
    )
    february_df = warehouse.snapshot().read(tables.COURIER_LEDGER, ["2024-02"])
    assert to_rows(february_df.select("courier_id", "courier_reward_sum")) == [
        ("c1", 400)
    ]


def test_ledger_stream_lookups_do_not_scan_newly_added_deliveries(
    warehouse, tmp_path, monkeypatch
):
    original_lookup = Snapshot.lookup
    scanned_folders = set()

    def lookup_spy(snapshot, table, keys):
        scanned_folders.update(
            snapshot.folders(table) if table is tables.DELIVERY_DAYS else []
        )
        return original_lookup(snapshot, table, keys)

    monkeypatch.setattr(Snapshot, "lookup", lookup_spy)
    builder = first_day()
    existing_folders = warehouse.snapshot().folders(tables.DELIVERY_DAYS)
    builder.delivery("d7", "o3", "c1", 5, "2024-02-02 09:30:00")
    run_streaming_job(
        "courier_ledger", write_stream_landing(builder, tmp_path), warehouse
    )
    ledger_df = views.ledger(warehouse.snapshot()).select(
        "courier_id", "settlement_month"
    )
    assert sorted(to_rows(ledger_df)) == [
        ("c1", 1),
        ("c1", 2),
    ] and scanned_folders == set(existing_folders)


def test_delivery_for_blocked_order_is_paid_once_unblocked_without_new_poll(load):
    builder = first_day()
    builder.order("o5", "r2", "late", "2024-03-01 09:00:00")
    builder.payment("o5", make_payment_line("p3", 1, 3000))
    builder.delivery("d7", "o5", "c2", 5, "2024-03-01 09:30:00")
    march_filter = "settlement_month = 3"
    assert views.ledger(load(builder, "courier_ledger")).filter(march_filter).isEmpty()
    builder.user("late")
    ledger_df = views.ledger(load(builder, "courier_ledger")).filter(march_filter)
    assert to_rows(ledger_df.select("courier_id", "courier_reward_sum")) == [
        ("c2", 300)
    ]


def test_amount_overflow_quarantines_only_affected_mart_row(spark, loaded, load):
    builder = first_day()
    builder.order("o5", "r2", "u1", "2024-03-01 09:00:00")
    builder.payment("o5", make_payment_line("p3", 1, 2_000_000_000_000))
    builder.delivery("d7", "o5", "c2", 5, "2024-03-01 09:30:00")
    snapshot = load(builder, "restaurant_settlement", "courier_ledger")
    assert_same_rows(views.payees(snapshot), views.payees(loaded))
    quarantined = dict(
        to_rows(
            views.quarantine(snapshot)
            .filter("reason = 'amount_too_large'")
            .select("target", "payload")
        )
    )
    assert (
        json.loads(quarantined["restaurant_settlement"])["settlement_date"]
        == "2024-03-01"
    )
    assert json.loads(quarantined["courier_ledger"])["courier_id"] == "c2"


def test_warehouse_audits_skip_json_parsing_and_match_rebuild(spark, loaded, tmp_path):
    landing_dir = first_day().write(tmp_path / "landing")
    for audit in (finance.mart_reconciliation, finance.courier_overpayment_audit):
        audit_df = audit(spark, "unused", loaded.folder.root)
        assert "Json" not in explain_plan(audit_df)
        assert_same_rows(audit_df, audit(spark, landing_dir))
    assert pending_orders(spark, "unused", loaded.folder.root).isEmpty()
    main(
        [
            "query",
            "settlement_rollup",
            "--warehouse",
            loaded.folder.root,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        finance.settlement_rollup(spark, landing_dir),
    )


def test_rejection_queries_run_on_warehouse_without_landing_tables(
    spark, awkward_dir, sources_in, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    run_jobs(
        warehouse,
        [name for name, job in JOBS.items() if job.reads],
        Landing(spark, awkward_dir),
    )
    for query in (rejected_payment_events, rejected_deliveries):
        rejected_df = query(spark, "unused", warehouse.folder.root)
        assert_matches_brute_force(query.__name__, rejected_df, sources_in(awkward_dir))


def test_settlement_drift_detects_order_closed_after_load(spark, load):
    builder = first_day()
    load(builder, "dim_orders")
    builder.order("o4", "r2", "u2", "2024-02-01 00:00:00")
    snapshot = load(builder, "restaurant_settlement")
    drift_df = incremental_settlement_drift(
        spark, "unused", warehouse_dir=snapshot.folder.root
    )
    assert to_rows(drift_df) == [("r2", date(2024, 2, 1), -250, 2000, 2250)]


def test_unique_violation_in_strict_mode_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    payments_df = current.payments(
        Landing(spark, first_day().write(tmp_path / "landing"))
    )
    lines_df = current.explode_payment_lines(payments_df).withColumnRenamed(
        "event_id", "record_id"
    )
    first_wins.append_batch(
        warehouse,
        first_wins.FIRST_SALES,
        lines_df.filter("record_id <= 3"),
        strict=True,
    )
    state_before = warehouse.snapshot().state
    with pytest.raises(ConstraintError, match="unique"):
        first_wins.append_batch(
            warehouse,
            first_wins.FIRST_SALES,
            lines_df.filter("record_id >= 3"),
            strict=True,
        )
    assert (
        warehouse.snapshot().state == state_before
        and warehouse.read(first_wins.FIRST_SALES).count() == 3
    )


def test_poll_without_parseable_keys_empties_staged_couriers(load):
    builder = first_day()
    builder.record("courier_feed", "service unavailable")
    snapshot = load(builder, "dim_couriers")
    assert (
        snapshot.read(tables.STG_COURIERS).count(),
        snapshot.read(tables.DIM_COURIERS).count(),
    ) == (0, 2)


def test_missing_source_blocks_only_dependent_jobs(spark, tmp_path):
    landing_dir = first_day().write(tmp_path / "landing", without="user_docs")
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_jobs(
            warehouse,
            resolve_job_dependencies("dim_orders"),
            Landing(spark, landing_dir),
        )
    assert warehouse.snapshot().has(
        tables.DIM_RESTAURANTS
    ) and not warehouse.snapshot().has(tables.DIM_ORDERS)


def test_rejected_batch_commits_no_downstream_changes(loaded, load, warehouse):
    builder = first_day()
    builder.payment("o3", make_payment_line("p3", 1, 4000))
    builder.rows["loyalty_outbox"] += builder.rows["loyalty_outbox"][-1:]
    with pytest.raises(ConstraintError, match="stg_events"):
        load(builder, "fact_product_sales")
    assert warehouse.snapshot().state == loaded.state | {"cursor:load_no": 2}


def test_incremental_staging_matches_full_load(
    spark, awkward_dir, sources_in, tmp_path
):
    landing = Landing(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    for landing_as_of in (
        landing.as_seen_at(at("2024-02-10")),
        landing.as_seen_at(at("2024-03-10")),
        landing,
    ):
        snapshot = run_jobs(
            warehouse, [name for name in JOBS if name.startswith("stg_")], landing_as_of
        )
    assert_matches_brute_force(
        "stg_documents", views.documents(snapshot), sources_in(awkward_dir)
    )
    for table in (
        tables.STG_RANKS,
        tables.STG_LOYALTY_USERS,
        tables.STG_EVENTS,
        tables.STG_DELIVERIES,
    ):
        assert_matches_brute_force(
            table.name, snapshot.read(table), sources_in(awkward_dir)
        )


def test_incremental_load_matches_reference_when_dimensions_exceed_broadcast_threshold(
    spark, configure, awkward_dir, sources_in
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "500"})
    settlement_df = warehouse_incremental_load(spark, awkward_dir)
    assert_matches_brute_force(
        "warehouse_incremental_load", settlement_df, sources_in(awkward_dir)
    )


def test_monthly_ledger_partitions_are_sorted_by_courier(
    loaded, warehouse, many_slices
):
    table = tables.COURIER_LEDGER
    ledger_df = (
        loaded.read(table).drop("settlement_month").sort("courier_id", ascending=False)
    )
    with warehouse.transaction() as tx:
        tx.merge(
            table,
            ledger_df.selectExpr("*", "explode(sequence(12, 1)) AS settlement_month"),
        )
    files = [
        file
        for folder in tx.folders(table)
        for file in Path(tx.folder.path(folder)).glob("*.parquet")
    ]
    files.sort(key=lambda file: file.parts[-2:])
    actual = [
        row
        for file in files
        for row in to_rows(
            pq.read_table(file, columns=["courier_id", "settlement_month"])
        )
    ]
    assert actual == [
        (courier, month) for month in range(1, 13) for courier in ("c1", "c2")
    ]


def test_merge_sales_lines_is_idempotent(spark, warehouse, tmp_path):
    payments_df = current.payments(
        Landing(spark, first_day().write(tmp_path / "landing"))
    )
    for action in ("inserted", "unchanged"):
        assert (
            to_rows(
                registers.merge_sales_lines(warehouse, payments_df).select("action")
            )
            == [(action,)] * 8
        )


def test_rejected_poll_leaves_strict_orders_table_unchanged(spark, warehouse, tmp_path):
    builder = first_day()
    builder.order("o1", "r1", "u1", "2024-01-31 10:00:00", "REOPENED")
    builder.now = at("2024-02-03")
    builder.order("o2", "r1", "u2", "2024-01-31 23:59:59", "REOPENED")
    builder.order("o5", "r1", "u2", "1999-01-01 00:00:00")
    order_docs_df = Landing(spark, builder.write(tmp_path / "landing")).read(ORDER_DOCS)
    registers.load_orders_strictly(warehouse, order_docs_df.filter("seq <= 4"))
    poll_results_df = registers.load_orders_strictly(
        warehouse, order_docs_df.filter("seq > 4")
    )
    assert_same_rows(
        poll_results_df.drop("read_ts"), [(1, 0, True, 4), (2, 1, False, 4)]
    )
    statuses = dict(
        to_rows(
            warehouse.read(registers.STRICT_ORDERS).select("order_key", "order_status")
        )
    )
    assert statuses == {
        "o1": "REOPENED",
        "o2": "CLOSED",
        "o3": "CLOSED",
        "o4": "CANCELLED",
    }


def test_repeated_export_overwrites_previous_export(warehouse):
    for _ in range(2):
        assert exports.export_sales_star(warehouse).count() == 5
    partitions = [
        Path(folder).name for folder in warehouse.snapshot().folders(exports.SALES_STAR)
    ]
    assert partitions == ["period=2024-01-31", "period=2024-02-01"]


def test_restate_month_is_idempotent(spark, loaded, warehouse, tmp_path):
    exports.store_settlement_by_month(warehouse, views.settlement(loaded))
    builder = first_day()
    builder.payment("o1", make_payment_line("p1", 1, 1))
    builder.payment("o3", make_payment_line("p3", 1, 4000))
    rebuilt_df = Rebuild(
        Landing(spark, builder.write(tmp_path / "landing"))
    ).restaurant_settlement
    january_partitions = warehouse.snapshot().folders(
        exports.SETTLEMENT_BY_MONTH, ["2024-01"]
    )
    for previous in ("-250", "3000"):
        restated_df = exports.restate_month(warehouse, rebuilt_df, date(2024, 2, 1))
        rewards_df = restated_df.select("restaurant_reward_sum", "previous_reward_sum")
        assert_same_rows(
            rewards_df,
            [
                tuple(parse_amounts("1212.88 1212.88")),
                tuple(parse_amounts(f"3000 {previous}")),
            ],
        )
    assert (
        warehouse.snapshot().folders(exports.SETTLEMENT_BY_MONTH, ["2024-01"])
        == january_partitions
    )
