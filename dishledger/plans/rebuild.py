"""Compute the result of a full load into an empty warehouse, without persisting its tables.

Audits and restatements use this to recompute results from the landing tables or from a warehouse's staging layer.
It runs the same plans as the load jobs.
"""

from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from dishledger.files import materialize
from dishledger.functions import times
from dishledger.operators.lookups import QueueSplit, lookup_table, prepare_for_skew_join
from dishledger.operators.merge import get_updated_rows, with_keys
from dishledger.operators.verdicts import filter_accepted
from dishledger.plans import dimensions, facts, marts, staging
from dishledger.sources import landing as source
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload, valid


class Staging(Protocol):
    """Interface for reading accepted staging rows. Documents and polls are decoded; events are raw text."""

    def documents(self, collection: source.Source, payload: Payload) -> DataFrame: ...

    def events(self) -> DataFrame: ...

    def polls(self, feed: source.Source, payload: Payload) -> DataFrame: ...


class _LandingBackedStaging:
    def __init__(self, landing: source.Landing):
        self._landing = landing

    def documents(self, collection: source.Source, payload: Payload) -> DataFrame:
        records = self._landing.read(collection)
        if payload.has_list:
            return dimensions.decode_staged(
                filter_accepted(staging.documents(records)), payload
            )
        return staging.decode_documents(records, payload)

    def events(self) -> DataFrame:
        return filter_accepted(
            staging.events(self._landing.read(source.LOYALTY_OUTBOX))
        )

    def polls(self, feed: source.Source, payload: Payload) -> DataFrame:
        return staging.decode_polled_objects(self._landing.read(feed), payload)


class Rebuild:
    """Lazily builds each dimension, fact and mart from the landing tables or from staged rows, at most once.

    Pass `save_sales` when both marts are needed, to materialize the sales fact instead of computing it twice.
    If `month` is set, orders and all downstream tables are filtered to that month.
    """

    def __init__(
        self,
        data_source: source.Landing | Staging,
        save_sales: bool = False,
        month: date | None = None,
    ):
        self._staging = (
            _LandingBackedStaging(data_source)
            if isinstance(data_source, source.Landing)
            else data_source
        )
        self._save_sales = save_sales
        self._month = month

    @cached_property
    def users(self) -> DataFrame:
        return filter_accepted(
            dimensions.users(self._staged(source.USER_DOCS, payloads.USER))
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        return filter_accepted(dimensions.restaurants(self._staged_restaurants))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension. It is not persisted, so `product_id` is reused as the surrogate key."""
        restaurants = valid(self._staged_restaurants).selectExpr(
            "*", "first_seq AS restaurant_sk"
        )
        return filter_accepted(dimensions.products(restaurants)).selectExpr(
            "*", "product_id AS product_sk"
        )

    @cached_property
    def couriers(self) -> DataFrame:
        staged = self._staging.polls(source.COURIER_FEED, payloads.COURIER)
        return lookup_table(
            filter_accepted(dimensions.couriers(staged)).drop("load_ts")
        )

    @cached_property
    def order_queue(self) -> QueueSplit:
        staged = self._staged(source.ORDER_DOCS, payloads.ORDER)
        return dimensions.order_queue(
            staged, self.restaurants, prepare_for_skew_join(self.users)
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The order dimension, before couriers are assigned from deliveries."""
        orders = filter_accepted(dimensions.orders(self.order_queue))
        return (
            orders.filter(times.in_month("filed_on", self._month))
            if self._month
            else orders
        )

    @cached_property
    def resolved_payments(self) -> DataFrame:
        payments = facts.decode_payments(self._staging.events())
        if self._month:
            payments = with_keys(
                payments, lookup_table(self.orders.select("order_key")), ["order_key"]
            )
        return facts.resolve_payments(
            payments, self.orders, prepare_for_skew_join(self.products)
        )

    @cached_property
    def sales(self) -> DataFrame:
        sales = filter_accepted(facts.sales(self.resolved_payments))
        return materialize(sales) if self._save_sales else sales

    @cached_property
    def resolved_deliveries(self) -> DataFrame:
        staged = self._staging.polls(source.DELIVERY_FEED, payloads.DELIVERY)
        return facts.resolve_deliveries(staged, self.orders, self.couriers)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        resolved = materialize(
            self.resolved_deliveries.filter("reason IS NULL").drop(
                "order_key", "courier_id"
            )
        )
        orders = get_updated_rows(
            self.orders, facts.order_couriers(resolved), ["order_sk"]
        )
        return marts.delivered_orders(
            marts.get_settled_orders(orders),
            self.sales,
            filter_accepted(facts.deliveries(resolved)),
        )

    @cached_property
    def restaurant_settlement(self) -> DataFrame:
        return filter_accepted(
            marts.restaurant_settlement(
                marts.get_settled_orders(self.orders), self.sales, self.restaurants
            )
        )

    @cached_property
    def courier_ledger(self) -> DataFrame:
        return filter_accepted(
            marts.courier_ledger(self.delivered_orders, self.couriers)
        )

    @cached_property
    def _staged_restaurants(self) -> DataFrame:
        return materialize(self._staged(source.RESTAURANT_DOCS, payloads.RESTAURANT))

    def _staged(self, collection: source.Source, payload: Payload) -> DataFrame:
        """Return decoded documents with the raw JSON set to null, since a rebuild does not quarantine rows."""
        decoded = self._staging.documents(collection, payload)
        return decoded.selectExpr(
            "* EXCEPT (object_value)", "CAST(NULL AS string) AS object_value"
        )
