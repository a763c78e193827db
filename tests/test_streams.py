"""Tests for streaming guarantees: results independent of batching and arrival order, and recovery after failure."""

import pytest
from pyspark.errors import StreamingQueryException

from dishledger.queries.catalog import QUERIES
from dishledger.sources import landing as source
from dishledger.streaming import matching, orders, outbox
from dishledger.streaming.replay import Replay
from dishledger.streaming.sink import run_streams
from dishledger.warehouse.store import Warehouse
from tests.comparison import assert_matches_brute_force

UNORDERED_STREAMS = {
    "stream_current_orders": (
        source.ORDER_DOCS,
        orders.current_orders_writer,
        lambda warehouse: orders.read_current_orders(warehouse.snapshot()),
    ),
    "stream_loyalty_balances": (
        source.LOYALTY_OUTBOX,
        outbox.balances_writer,
        lambda warehouse: warehouse.read(outbox.LOYALTY_BALANCES),
    ),
}
COUNTING_STREAMS = UNORDERED_STREAMS | {
    "stream_payment_windows": (
        source.LOYALTY_OUTBOX,
        outbox.payment_windows_writer,
        lambda warehouse: warehouse.read(outbox.PAYMENT_WINDOWS),
    )
}


class FailBeforePublish(Warehouse):
    def publish(self, start, end):
        raise InterruptedError


class FailAfterPublish(Warehouse):
    def publish(self, start, end):
        super().publish(start, end)
        raise InterruptedError


@pytest.fixture
def landing(spark, awkward_dir):
    return source.Landing(spark, awkward_dir)


@pytest.fixture
def sources(sources_in, awkward_dir):
    return sources_in(awkward_dir)


@pytest.mark.parametrize("name", COUNTING_STREAMS)
def test_micro_batch_is_applied_exactly_once_across_failures(
    spark, landing, warehouse, sources, name
):
    table, make_writer, read_result = COUNTING_STREAMS[name]
    replay = Replay(landing, table)
    for batch_index, failing_warehouse_cls in enumerate(
        (FailBeforePublish, FailAfterPublish)
    ):
        replay.release(batch_index)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_streams(
                [
                    make_writer(
                        replay.stream,
                        failing_warehouse_cls(spark, warehouse.folder.root),
                    )
                ]
            )
    replay.release(2)
    run_streams([make_writer(replay.stream, warehouse)])
    assert_matches_brute_force(name, read_result(warehouse), sources)


@pytest.mark.parametrize("name", UNORDERED_STREAMS)
def test_late_arriving_rows_do_not_overwrite_newer_rows(
    landing, warehouse, sources, name
):
    table, make_writer, read_result = UNORDERED_STREAMS[name]
    replay = Replay(landing, table, instalments=12)
    for batch_indices in (range(1, 12, 2), range(0, 12, 2)):
        for batch_index in batch_indices:
            replay.release(batch_index)
        run_streams([make_writer(replay.stream, warehouse)])
    assert_matches_brute_force(name, read_result(warehouse), sources)


def test_orders_are_buffered_until_lagging_streams_catch_up(
    landing, warehouse, sources
):
    tables = (source.USER_DOCS, source.RESTAURANT_DOCS, source.ORDER_DOCS)
    replays = [Replay(landing, table, instalments=1) for table in tables]
    writer = orders.waiting_orders_writer(
        *(replay.stream for replay in replays), warehouse
    )
    for replay in reversed(replays):
        assert not warehouse.snapshot().has(orders.RELEASED_ORDERS)
        replay.release(0)
        run_streams([writer])
    assert_matches_brute_force(
        "stream_waiting_orders",
        orders.read_order_outcomes(warehouse.snapshot()),
        sources,
    )


@pytest.mark.parametrize("deliveries_first", [False, True])
def test_payments_match_deliveries_regardless_of_arrival_order(
    landing, warehouse, sources, deliveries_first
):
    replays = [
        Replay(landing, table, instalments=1)
        for table in (source.LOYALTY_OUTBOX, source.DELIVERY_FEED)
    ]
    writer = matching.matches_writer(*(replay.stream for replay in replays), warehouse)
    for replay in reversed(replays) if deliveries_first else replays:
        replay.release(0)
        run_streams([writer])
    assert_matches_brute_force(
        "stream_payment_delivery_match",
        warehouse.read(matching.PAYMENT_MATCHES),
        sources,
    )


@pytest.mark.parametrize(
    "name", ["stream_restaurant_settlement", "stream_courier_ledger"]
)
def test_marts_are_updated_with_broadcast_joins_disabled(
    spark, configure, awkward_dir, sources, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_brute_force(name, QUERIES[name](spark, awkward_dir), sources)
