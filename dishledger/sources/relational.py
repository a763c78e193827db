"""Parallel reads of a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class JdbcDatabase:
    """Reads tables that have an integer key `id`. `options`, including credentials, are passed to Spark's JDBC reader."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, after_id: int | None = None
    ) -> DataFrame:
        """Read a full snapshot of a table, or only the rows with an `id` greater than `after_id`.

        The id range is fixed first and then partitioned across the connections, so rows committed
        during the read are left for the next read and a retried task reads the same ids.
        """

        def create_reader() -> DataFrameReader:
            return (
                spark.read.format("jdbc")
                .option("url", self.url)
                .options(**{**_DEFAULT_OPTIONS, **self.options})
            )

        predicate = "1 = 1" if after_id is None else f"id > {after_id:d}"
        bounds_query = f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table} WHERE {predicate}"
        min_id, max_id = create_reader().option("query", bounds_query).load().first()
        if min_id is None:
            return create_reader().option("dbtable", table).load().filter("false")
        partition_options = dict(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )
        return (
            create_reader()
            .options(dbtable=table, **partition_options)
            .load()
            .filter(f"id BETWEEN {min_id} AND {max_id}")
        )
