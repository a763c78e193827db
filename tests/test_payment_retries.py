"""Tests for payments that arrive before their orders and for daily total overflow, in batch and streaming jobs."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dishledger.sources.landing import Landing
from dishledger.streaming.follow import run_streaming_job
from dishledger.streaming.marts import payment_retry_table
from dishledger.warehouse import tables, trail, views
from dishledger.warehouse.load import resolve_job_dependencies, run_jobs
from dishledger.warehouse.store import Snapshot, Warehouse
from tests.builders import LandingBuilder, make_payment_line
from tests.comparison import assert_same_rows, to_rows
from tests.test_streams import FailAfterPublish, FailBeforePublish


class PollingHarness(LandingBuilder):
    """Land source data one poll at a time and load it. The first poll includes a payment whose order has not arrived."""

    def __init__(self, warehouse: Warehouse, folder: Path):
        super().__init__()
        self.warehouse = warehouse
        self._folder = folder
        self._landed = {}
        self._polls = 0
        self.user("u1")
        self.restaurant("r1", p1=100)
        self.order("o1", "r1", "u1", "2024-01-31 10:00:00")
        self.payment("o1", make_payment_line("p1", 1, 1))
        self.payment("o2", make_payment_line("p1", 1, 777))

    def late_order(self) -> None:
        self.order("o2", "r1", "u1", "2024-01-31 11:00:00")

    def load(self, *targets: str) -> Snapshot:
        return run_jobs(
            self.warehouse,
            resolve_job_dependencies(*targets),
            Landing(self.warehouse.spark, self._land()),
        )

    def stream(self, name: str, warehouse_cls: type[Warehouse] = Warehouse) -> Snapshot:
        run_streaming_job(
            name,
            self._land(),
            warehouse_cls(self.warehouse.spark, self.warehouse.folder.root),
        )
        return self.warehouse.snapshot()

    def _land(self) -> str:
        self._polls += 1
        for table_dir in Path(self.write(self._folder / "all")).iterdir():
            rows = pq.read_table(table_dir)
            poll_dir = self._folder / "landing" / table_dir.name / str(self._polls)
            poll_dir.mkdir(parents=True)
            if new_rows := rows[self._landed.get(table_dir, 0) :]:
                pq.write_table(new_rows, poll_dir / "rows.parquet")
            self._landed[table_dir] = len(rows)
        return str(self._folder / "landing")


@pytest.fixture
def platform(warehouse, tmp_path) -> PollingHarness:
    harness = PollingHarness(warehouse, tmp_path)
    harness.load("dim_orders", "dim_products")
    return harness


def get_settlement_totals(snapshot: Snapshot) -> list[Decimal]:
    return [
        total
        for (total,) in to_rows(views.settlement(snapshot).select("orders_total_sum"))
    ]


@pytest.mark.parametrize("name", ["product_sales", "restaurant_settlement", "payouts"])
def test_last_payment_in_poll_is_applied_after_its_order_loads(platform, name):
    assert to_rows(
        platform.stream(name).read(payment_retry_table(name)).select("id")
    ) == [(2,)]
    platform.late_order()
    platform.load("dim_orders")
    platform.payment("o1", make_payment_line("p1", 1, 100))
    snapshot = platform.stream(name)
    assert_same_rows(
        views.sales(snapshot).select("order_key", "total_sum"),
        [("o1", 100), ("o2", 777)],
    )
    assert get_settlement_totals(snapshot) == ([] if name == "product_sales" else [877])
    assert not snapshot.has(payment_retry_table(name))


def test_pending_payment_is_retried_exactly_once_across_failures_without_new_events(
    platform,
):
    platform.payment("o3", make_payment_line("p1", 1, 5))
    platform.stream("product_sales")
    platform.late_order()
    platform.load("dim_orders")
    for failing_warehouse_cls in (FailBeforePublish, FailAfterPublish):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            platform.stream("product_sales", failing_warehouse_cls)
    assert sorted(
        to_rows(trail.build_payment_outcomes(platform.stream("product_sales")))
    ) == [
        (1, 1, 1, "accepted", None, 1),
        (2, 1, 2, "accepted", None, 777),
        (3, 1, 2, "waiting", "unknown_order", 0),
    ]


def test_stream_settles_pending_payment_already_accepted_by_batch_load(platform):
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        platform.stream("restaurant_settlement", FailAfterPublish)
    platform.late_order()
    assert get_settlement_totals(platform.load("fact_product_sales")) == [1]
    assert get_settlement_totals(platform.stream("restaurant_settlement")) == [778]


@pytest.mark.parametrize("way", [PollingHarness.load, PollingHarness.stream])
def test_existing_daily_settlement_is_quarantined_while_total_overflows(platform, way):
    [original_row] = to_rows(
        way(platform, "restaurant_settlement").read(tables.RESTAURANT_SETTLEMENT)
    )
    platform.payment("o1", make_payment_line("p1", 1, 2_000_000_000_000))
    snapshot = way(platform, "restaurant_settlement")
    [(payload,)] = to_rows(
        snapshot.read(tables.RESTAURANT_SETTLEMENT.quarantine).select("payload")
    )
    assert (
        get_settlement_totals(snapshot) == []
        and json.loads(payload)["unrounded"]["orders_total_sum"] == 2_000_000_000_000
    )
    platform.payment("o1", make_payment_line("p1", 1, 1))
    assert to_rows(
        way(platform, "restaurant_settlement").read(tables.RESTAURANT_SETTLEMENT)
    ) == [original_row]
