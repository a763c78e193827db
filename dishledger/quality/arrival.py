"""Measure the arrival lag of source rows against the polling interval and the lookback window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dishledger.functions import times
from dishledger.operators.merge import union_all
from dishledger.operators.ordering import (
    highest,
    add_running_aggregates,
    sort_into_range_partitions,
)
from dishledger.plans.staging import LOOKBACK_DAYS
from dishledger.sources.decoding import decode, valid
from dishledger.sources.landing import LOYALTY_OUTBOX, Landing
from dishledger.sources.payloads import ANY_DOCUMENT, COLLECTIONS

POLLING_INTERVAL_SECONDS = 15 * 60


def compute_arrival_lag(landing: Landing) -> DataFrame:
    """Count rows arriving later than the polling interval or the lookback window allows, per source and change date.

    A document's arrival time is its `read_ts`. The outbox has no arrival time, so events use the
    running maximum of `event_ts` in commit order.
    """
    documents = union_all(
        landing.read(source).selectExpr(f"'{source.name}' AS source", "*")
        for source in COLLECTIONS.values()
    )
    document_timestamps = valid(
        decode(documents, ANY_DOCUMENT.only("update_ts"))
    ).select("source", "seq", "update_ts", "read_ts")
    document_arrivals = document_timestamps.distinct().selectExpr(
        "source", "update_ts AS changed", "read_ts AS arrived"
    )

    events = (
        landing.read(LOYALTY_OUTBOX)
        .filter("event_ts IS NOT NULL")
        .select("id", "event_ts")
    )
    event_arrivals = add_running_aggregates(
        sort_into_range_partitions(events, [], ["id"]), [], arrived=highest("event_ts")
    ).selectExpr(f"'{LOYALTY_OUTBOX.name}' AS source", "event_ts AS changed", "arrived")

    lags = document_arrivals.unionByName(event_arrivals).selectExpr(
        "source",
        f"{times.day_of('changed')} AS day",
        f"{times.to_seconds('arrived')} - {times.to_seconds('changed')} AS lag",
    )
    return lags.groupBy("source", "day").agg(
        count("*").alias("records"),
        expr(f"count_if(lag > {POLLING_INTERVAL_SECONDS}) AS late_records"),
        expr(f"count_if(lag >= {LOOKBACK_DAYS} * 86400) AS beyond_lookback"),
        F.max("lag").alias("max_lag_seconds"),
    )
