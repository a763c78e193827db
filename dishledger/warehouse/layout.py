"""Hive-style partition layout of warehouse tables: `<table>/write=<id>/period=<day or month>/bucket=<n>`."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from dishledger.warehouse.table import Grain, MergeMode, Table

# The `period` partition values for unpartitioned tables and for rejected rows.
UNDATED, REJECTED = "all", "rejected"

_SHUFFLE_PARTITIONS_PER_BUCKET = 128


@dataclass(frozen=True)
class Layout:
    """Partition granularity of a warehouse, fixed when the warehouse is created.

    Each period of an upsert table is hash-partitioned by key into `buckets`. Changing a row rewrites only
    its partition. `grain` is the default for tables that do not specify their own.
    """

    buckets: int = 1
    grain: Grain = Grain.MONTH

    def __post_init__(self):
        if self.buckets < 1:
            raise ValueError("buckets must be at least 1")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Layout":
        """Choose a layout whose partitions are about the size of a shuffle partition, given a few months of history."""
        buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            // _SHUFFLE_PARTITIONS_PER_BUCKET
        )
        return cls(buckets, Grain.DAY) if buckets > 1 else cls()

    def columns(self, table: Table) -> dict[str, str]:
        """Return the SQL expression for each partition column."""
        spec = table.partitioning
        period_sql = (
            f"left(CAST({spec.day} AS string), {(spec.grain or self.grain).value})"
            if spec
            else repr(UNDATED)
        )
        if table.merge is MergeMode.UPSERT and self.buckets > 1:
            return {
                "period": period_sql,
                "bucket": f"pmod(xxhash64({table.key[0]}), {self.buckets})",
            }
        return {"period": period_sql}


def partition_name_sql(columns: dict[str, str]) -> str:
    """Return the SQL expression for a row's partition name."""
    return " || '/' || ".join(
        f"'{column}=' || {expr}" for column, expr in columns.items()
    )


def partition_names_sql(columns: dict[str, str], condition: str = "true") -> str:
    """Return an SQL aggregate of the space-separated names of the partitions with rows matching `condition`."""
    return f"array_join(collect_set(IF({condition}, {partition_name_sql(columns)}, NULL)), ' ')"


def parse_partition_name(folder: str) -> str:
    return folder.split("/", 2)[2]


def period_of(folder: str) -> str:
    return folder.split("/")[2].removeprefix("period=")


def filter_overlapping_folders(
    folders: Collection[str], periods: Collection[str]
) -> list[str]:
    """Return the folders whose day or month overlaps one of the given days or months."""
    month_prefix = slice(Grain.MONTH.value)
    requested = set(periods)
    overlapping = {*periods, *(period[month_prefix] for period in periods)}
    return [
        folder
        for folder in folders
        if period_of(folder) in overlapping
        or period_of(folder)[month_prefix] in requested
    ]
