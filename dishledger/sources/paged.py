"""Parallel reads of an HTTP API that uses offset/limit pagination."""

import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import batched, count
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from dishledger.operators.merge import union_all
from dishledger.sources.decoding import decode
from dishledger.sources.payloads import COURIER, DELIVERY

# This module's code runs on executors. Pickle it by value so that they do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an endpoint and its query parameters, and returns the JSON text of each object on that page.
PageFetcher = Callable[[str, Mapping[str, object]], list[str]]

PAGE_SIZE = 50
DELIVERY_LOOKBACK_DAYS = 7

_ROWS_PER_ARROW_BATCH = 5000
_ELEMENT_SEPARATOR_PATTERN = re.compile(r"[\s,]*")


class PageError(Exception):
    """Raised when an API response is not a valid page of results."""


@dataclass(frozen=True)
class HttpPageFetcher:
    """A `PageFetcher` over HTTP. An error status, invalid response or timeout fails the task, which Spark retries."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def __call__(self, endpoint: str, parameters: Mapping[str, object]) -> list[str]:
        request = Request(
            f"{self.base_url}/{endpoint}?{urlencode(parameters)}",
            headers=dict(self.headers),
        )
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return split_page(response.read().decode())


def split_page(text: str) -> list[str]:
    """Split a JSON array into the raw text of its elements, so that amounts do not lose precision as floats."""
    try:
        elements = json.loads(text)
    except ValueError as error:
        raise PageError("The answer is not JSON") from error
    if not isinstance(elements, list):
        raise PageError("The answer is not a list")
    decoder = json.JSONDecoder()
    end = text.index("[") + 1
    raw_elements = []
    for _ in elements:
        start = _ELEMENT_SEPARATOR_PATTERN.match(text, end).end()
        _, end = decoder.raw_decode(text, start)
        raw_elements.append(text[start:end])
    return raw_elements


def read_pages(
    spark: SparkSession,
    fetch: PageFetcher,
    endpoint: str,
    parameters: Mapping[str, object],
    readers: int = 8,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Read all pages of an endpoint into a DataFrame of `row_offset`, `page` and `body`.

    The page count is not known in advance. With n readers, reader i fetches pages i, i + n, i + 2n
    and so on, until it gets a partial or empty page. `readers` therefore also caps concurrent API requests.
    """

    def fetch_rows(reader_id: int) -> Iterator[dict]:
        for page in count(reader_id, readers):
            bodies = fetch(
                endpoint, {**parameters, "offset": page * page_size, "limit": page_size}
            )
            if len(bodies) > page_size:
                raise PageError(
                    f"Page {page} of {endpoint} has more than the {page_size} rows asked for"
                )
            for offset, body in enumerate(bodies, page * page_size):
                yield {"row_offset": offset, "page": page, "body": body}
            if len(bodies) < page_size:
                return

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reader_id in batch["id"].to_pylist():
                for rows in batched(fetch_rows(reader_id), _ROWS_PER_ARROW_BATCH):
                    yield pa.RecordBatch.from_pylist(list(rows))

    return spark.range(readers, numPartitions=readers).mapInArrow(
        read_partition, "row_offset bigint, page bigint, body string"
    )


def read_couriers(
    spark: SparkSession, fetch: PageFetcher, readers: int = 8
) -> DataFrame:
    """Read all couriers from the courier service."""
    return read_pages(
        spark,
        fetch,
        "couriers",
        {"sort_field": "_id", "sort_direction": "asc"},
        readers,
    )


def read_deliveries(
    spark: SparkSession,
    fetch: PageFetcher,
    as_of: datetime,
    readers: int = 8,
    days: int | None = DELIVERY_LOOKBACK_DAYS,
) -> DataFrame:
    """Read deliveries from the `days` before `as_of` (unbounded if None). All page requests use the same window."""
    bounds = (
        {"to": as_of}
        if days is None
        else {"from": as_of - timedelta(days=days), "to": as_of}
    )
    window_params = {
        name: f"{timestamp:%Y-%m-%d %H:%M:%S}" for name, timestamp in bounds.items()
    }
    return read_pages(
        spark,
        fetch,
        "deliveries",
        {**window_params, "sort_field": "date", "sort_direction": "asc"},
        readers,
    )


def read_service(
    spark: SparkSession, fetch: PageFetcher, as_of: datetime, readers: int = 8
) -> DataFrame:
    """Read both courier service endpoints, returning each record with its key, row offset and page number."""
    endpoints = {
        "couriers": (read_couriers(spark, fetch, readers), COURIER),
        "deliveries": (read_deliveries(spark, fetch, as_of, readers), DELIVERY),
    }
    return union_all(
        decode(records, payload.only(payload.key)).selectExpr(
            f"'{endpoint}' AS endpoint",
            f"{payload.key} AS object_id",
            "row_offset",
            "page",
            "body AS object_value",
        )
        for endpoint, (records, payload) in endpoints.items()
    )
