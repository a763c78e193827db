"""Poll the three source systems and append the extracted records to the landing tables.

Each poll writes one directory per table, named after the UTC timestamp `as_of`, which also anchors the lookback windows.
Polls are idempotent: a table that already contains the poll is skipped, so a partially failed run can be retried.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sha2
from pyspark.sql.types import StructType

from dishledger.files import StorageDirectory, materialize
from dishledger.functions import times
from dishledger.operators.merge import union_all, without_keys
from dishledger.operators.ordering import add_row_numbers
from dishledger.plans.staging import LOOKBACK_DAYS, INITIAL_OUTBOX_CURSOR
from dishledger.session import configure_session, run_concurrently
from dishledger.sources import landing, paged
from dishledger.sources.decoding import decode
from dishledger.sources.landing import Landing, Source
from dishledger.sources.payloads import COLLECTIONS, PAYLOADS_BY_SOURCE


class Database(Protocol):
    def read(
        self, spark: SparkSession, table: str, after_id: int | None = None
    ) -> DataFrame:
        """Read a full table, or only the rows with an `id` greater than `after_id`."""


class DocumentStore(Protocol):
    def changed_since(
        self, spark: SparkSession, collection: str, since: datetime | None
    ) -> DataFrame:
        """Return `body` and `update_ts` for documents updated after `since`. None means no lower bound."""


@dataclass(frozen=True)
class PollOptions:
    """Lookback settings for a poll. A lookback of None is unbounded, which the initial load needs to be complete.

    Consecutive lookback windows overlap; with `skip_unchanged`, a document is re-ingested only if it has changed.
    """

    document_days: int | None = LOOKBACK_DAYS
    delivery_days: int | None = paged.DELIVERY_LOOKBACK_DAYS
    skip_unchanged: bool = True


def extract_sources(
    spark: SparkSession,
    landing_dir: str,
    as_of: datetime,
    loyalty: Database,
    documents: DocumentStore,
    courier_service: paged.PageFetcher,
    scope: PollOptions = PollOptions(),
) -> None:
    """Run one poll for all eight landing tables concurrently. A failing source does not stop the others."""
    poll = Poll(spark, landing_dir, as_of)
    deliveries = paged.read_deliveries(
        spark, courier_service, as_of, days=scope.delivery_days
    )
    run_concurrently(
        spark,
        partial(poll.snapshot, loyalty, "ranks", landing.LOYALTY_RANKS),
        partial(poll.snapshot, loyalty, "users", landing.LOYALTY_USERS),
        partial(poll.new_events, loyalty, "outbox"),
        *(
            partial(poll.changed_documents, documents, collection, scope)
            for collection in COLLECTIONS
        ),
        partial(
            poll.pages,
            paged.read_couriers(spark, courier_service),
            landing.COURIER_FEED,
        ),
        partial(poll.pages, deliveries, landing.DELIVERY_FEED),
    )


def summarize_poll(landing_zone: Landing) -> DataFrame:
    """Return the row count, position range, latest timestamp and payload bytes of each non-empty landing table."""
    records = union_all(
        landing_zone.read(source).selectExpr(
            f"'{source.name}' AS source",
            f"{source.position} AS position",
            f"{source.time} AS time",
            f"octet_length({source.text or 'NULL'}) AS payload_bytes",
        )
        for source in landing.ALL_SOURCES
    )
    return records.groupBy("source").agg(
        count("*").alias("records"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.max("time").alias("latest_ts"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )


def union_landed_records(landing_zone: Landing) -> DataFrame:
    """Union all landed records, with the poll's `as_of`, the `source`, the `record_key` and source-specific columns."""
    poll_ts_expr = (
        r"regexp_extract(_metadata.file_path, r'/poll-(\d{8}-\d{6})/[^/]*$', 1)"
    )
    as_of = f"to_timestamp_ntz({poll_ts_expr}, 'yyyyMMdd-HHmmss') AS as_of"

    def read_records(source: Source) -> DataFrame:
        records, key = landing_zone.read(source).selectExpr("*", as_of), source.position
        source_columns = [
            name for name in records.columns if name not in (key, "read_ts", "as_of")
        ]
        if source in PAYLOADS_BY_SOURCE:
            key = PAYLOADS_BY_SOURCE[source].key
            records = decode(records, PAYLOADS_BY_SOURCE[source].only(key))
        return records.selectExpr(
            "as_of",
            f"'{source.name}' AS source",
            f"string({key}) AS record_key",
            *source_columns,
        )

    sources = (
        *PAYLOADS_BY_SOURCE,
        landing.LOYALTY_OUTBOX,
        landing.LOYALTY_USERS,
        landing.LOYALTY_RANKS,
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_records, sources),
    )


class Poll:
    """A single extraction run from the source systems into the landing tables under `landing_dir`."""

    def __init__(self, spark: SparkSession, landing_dir: str, as_of: datetime):
        self._spark = configure_session(spark)
        self._folder = StorageDirectory(spark, landing_dir)
        self._as_of = as_of

    def snapshot(self, database: Database, table: str, target: Source) -> None:
        if self._is_due(target):
            self._land(target, database.read(self._spark, table))

    def new_events(self, database: Database, table: str) -> None:
        """Ingest new outbox events. The highest landed id is the cursor, so no event is ingested twice."""
        target = landing.LOYALTY_OUTBOX
        if self._is_due(target):
            cursor = self._last_position(target)
            self._land(
                target,
                database.read(
                    self._spark,
                    table,
                    after_id=INITIAL_OUTBOX_CURSOR if cursor is None else cursor,
                ),
            )

    def changed_documents(
        self, store: DocumentStore, collection: str, scope: PollOptions
    ) -> None:
        """Ingest the documents updated within the lookback window, oldest first and with no row limit."""
        target = COLLECTIONS[collection]
        if not self._is_due(target):
            return
        since = (
            None
            if scope.document_days is None
            else self._as_of - timedelta(days=scope.document_days)
        )
        digest = sha2("body", 256).alias("digest")
        changed_docs = store.changed_since(self._spark, collection, since).select(
            "*", digest
        )
        recent_polls = [
            poll
            for poll in self._polls(target)
            if since is None or poll >= _poll_folder(target, since)
        ]
        if scope.skip_unchanged and recent_polls:
            changed_docs = without_keys(
                changed_docs,
                self._read(target, *recent_polls).select(digest),
                ["digest"],
            )
        self._land(
            target, self._numbered(target, changed_docs, ["update_ts", "digest"])
        )

    def pages(self, records: DataFrame, target: Source) -> None:
        if self._is_due(target):
            self._land(target, self._numbered(target, records, ["row_offset"]))

    def _numbered(
        self, target: Source, records: DataFrame, order: list[str]
    ) -> DataFrame:
        """Assign the table's next `seq` values. The input is materialized first because sorting scans it twice."""
        return add_row_numbers(
            materialize(records),
            order,
            "seq",
            start=(self._last_position(target) or 0) + 1,
        )

    def _land(self, target: Source, records: DataFrame) -> None:
        """Write to a hidden temporary directory and rename it, so that staging never reads a partial poll."""
        temp_dir = f"{target.file_name}/_draft-{uuid.uuid4().hex}"
        with_read_ts = records.withColumn(
            "read_ts", expr(times.timestamp_literal(self._as_of))
        )
        conformed = with_read_ts.to(StructType.fromDDL(target.schema))
        conformed.write.options(**self._folder.parquet_options).parquet(
            self._folder.path(temp_dir)
        )
        if not self._folder.rename(temp_dir, _poll_folder(target, self._as_of)):
            raise OSError(f"Could not publish {self._folder.path(temp_dir)}")

    def _is_due(self, target: Source) -> bool:
        return all(
            poll < _poll_folder(target, self._as_of) for poll in self._polls(target)
        )

    def _last_position(self, target: Source) -> int | None:
        """Return the highest landed id or seq. Reads the latest poll, falling back to a full scan if it is empty."""
        full_table_dirs = (
            [target.file_name] if self._folder.exists(target.file_name) else []
        )
        for folder in self._polls(target)[-1:] + full_table_dirs:
            position = self._read(target, folder).agg(F.max(target.position)).first()[0]
            if position is not None:
                return position
        return None

    def _polls(self, target: Source) -> list[str]:
        folders = (
            self._folder.subfolders(target.file_name)
            if self._folder.exists(target.file_name)
            else []
        )
        return [folder for folder in folders if "/poll-" in folder]

    def _read(self, target: Source, *folders: str) -> DataFrame:
        return target.reader(self._spark).parquet(*map(self._folder.path, folders))


def _poll_folder(target: Source, as_of: datetime) -> str:
    return f"{target.file_name}/poll-{as_of:%Y%m%d-%H%M%S}"
