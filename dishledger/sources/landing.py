"""The landing zone: eight Parquet tables that hold raw data extracted from the source systems."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from dishledger.functions import times
from dishledger.session import configure_session

FILES_PER_BATCH = 1000


class Source(NamedTuple):
    """A landing table definition: its schema and the names of its position, timestamp and JSON payload columns."""

    name: str
    schema: str = "seq bigint, read_ts timestamp_ntz, body string"
    position: str = "seq"
    time: str = "read_ts"
    text: str | None = "body"

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a batch reader that handles a single file, a flat directory or one subdirectory per poll."""
        return spark.read.schema(self.schema).option("recursiveFileLookup", "true")

    def stream(
        self, spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream new files from `folder` and its subdirectories, reading at most `max_files` per trigger."""
        options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": max_files}
        return spark.readStream.schema(self.schema).options(**options).parquet(folder)


LOYALTY_RANKS = Source(
    "loyalty_ranks",
    "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5), read_ts timestamp_ntz",
    position="id",
    text=None,
)
LOYALTY_USERS = Source(
    "loyalty_users",
    "id bigint, order_user_id string, read_ts timestamp_ntz",
    position="id",
    text=None,
)
LOYALTY_OUTBOX = Source(
    "loyalty_outbox",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    position="id",
    time="event_ts",
    text="event_value",
)
USER_DOCS = Source("user_docs")
RESTAURANT_DOCS = Source("restaurant_docs")
ORDER_DOCS = Source("order_docs")
COURIER_FEED = Source("courier_feed")
DELIVERY_FEED = Source("delivery_feed")
SNAPSHOT_SOURCES = (LOYALTY_RANKS, LOYALTY_USERS)
FEED_SOURCES = (COURIER_FEED, DELIVERY_FEED)
ALL_SOURCES = (
    *SNAPSHOT_SOURCES,
    LOYALTY_OUTBOX,
    USER_DOCS,
    RESTAURANT_DOCS,
    ORDER_DOCS,
    *FEED_SOURCES,
)


class Landing:
    """Reads the landing tables under `root`. `condition` returns the SQL predicate used to filter each table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        condition: Callable[[Source], str] = lambda source: "true",
    ):
        self.spark = configure_session(spark)
        self.root = root
        self.condition = condition

    def read(self, source: Source) -> DataFrame:
        """Read a table with its declared schema, filtered by `condition`."""
        return self._scan(source).filter(self.condition(source))

    def dated_before(self, cutoff: datetime) -> "Landing":
        """Return a view of the rows timestamped before `cutoff`, including late-arriving ones."""
        return Landing(
            self.spark,
            self.root,
            lambda source: f"{source.time} < {times.timestamp_literal(cutoff)}",
        )

    def as_seen_at(self, cutoff: datetime | None) -> "Landing":
        """Return a point-in-time view of the data written before `cutoff`.

        Snapshots and feeds are filtered by timestamp. Each log ends just before its first row at or after `cutoff`.
        """
        if cutoff is None:
            return self

        def build_predicate(source: Source) -> str:
            if source in (*SNAPSHOT_SOURCES, *FEED_SOURCES):
                return f"{source.time} < {times.timestamp_literal(cutoff)}"
            later_rows = self._scan(source).filter(
                f"{source.time} >= {times.timestamp_literal(cutoff)}"
            )
            end_position = later_rows.agg(F.min(source.position)).first()[0]
            return (
                "true"
                if end_position is None
                else f"{source.position} < {end_position}"
            )

        return Landing(self.spark, self.root, build_predicate)

    def _scan(self, source: Source) -> DataFrame:
        return source.reader(self.spark).parquet(f"{self.root}/{source.file_name}")
