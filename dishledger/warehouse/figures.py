"""Audit inputs read from a warehouse snapshot. `plans.rebuild` computes the same datasets from the landing tables."""

from pyspark.sql import DataFrame

from dishledger.operators.lookups import QueueSplit
from dishledger.plans import dimensions, marts
from dishledger.sources import landing as source
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload, decode
from dishledger.warehouse import documents, tables
from dishledger.warehouse.core_jobs import read_new_documents
from dishledger.warehouse.store import Snapshot
from dishledger.warehouse.table import ROW_ID

_STAGING_BY_SOURCE = {
    source.USER_DOCS: tables.STG_USERS,
    source.RESTAURANT_DOCS: tables.STG_RESTAURANTS,
    source.ORDER_DOCS: tables.STG_ORDERS,
    source.COURIER_FEED: tables.STG_COURIER_POLLS,
    source.DELIVERY_FEED: tables.STG_DELIVERY_POLLS,
}


class StoredStaging:
    """Reader for a warehouse's staging layer, so that a rebuild can run without the landing tables."""

    def __init__(self, snapshot: Snapshot):
        self._stored = snapshot

    def documents(self, collection: source.Source, payload: Payload) -> DataFrame:
        return dimensions.decode_staged(
            documents.read_current_documents(
                self._stored, _STAGING_BY_SOURCE[collection]
            ),
            payload,
        )

    def events(self) -> DataFrame:
        return self._stored.read(tables.STG_EVENTS)

    def polls(self, feed: source.Source, payload: Payload) -> DataFrame:
        return decode(
            self._stored.read(_STAGING_BY_SOURCE[feed]), payload, "object_value"
        )


class StoredFigures:
    def __init__(self, snapshot: Snapshot):
        self._stored = snapshot
        self.staging = StoredStaging(snapshot)

    @property
    def couriers(self) -> DataFrame:
        return self._stored.read(tables.DIM_COURIERS)

    @property
    def order_queue(self) -> QueueSplit:
        """Staged orders not yet loaded into the order dimension."""
        staged_orders = read_new_documents(
            self._stored, tables.STG_ORDERS, payloads.ORDER, tables.DIM_ORDERS
        )
        return dimensions.order_queue(
            staged_orders,
            *map(self._stored.read, (tables.DIM_RESTAURANTS, tables.DIM_USERS))
        )

    @property
    def delivered_orders(self) -> DataFrame:
        orders = marts.get_settled_orders(self._stored.read_with(tables.ORDER_COURIERS))
        return marts.delivered_orders(orders, *map(self._stored.read, tables.FACTS))

    @property
    def restaurant_settlement(self) -> DataFrame:
        return self._stored.read(tables.RESTAURANT_SETTLEMENT).drop(ROW_ID)

    @property
    def courier_ledger(self) -> DataFrame:
        return self._stored.read(tables.COURIER_LEDGER).drop(ROW_ID)
