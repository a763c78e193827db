"""Parallel reads of document store collections, returning one Extended JSON string per document."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from dishledger.functions import times
from dishledger.sources.decoding import decode
from dishledger.sources.payloads import ANY_DOCUMENT

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TO_JSON_OPTIONS = {
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class JsonExport:
    """Reads collections exported as JSON Lines, each from the file or directory `<root>/<collection>`."""

    root: str

    def changed_since(
        self, spark: SparkSession, collection: str, since: datetime | None
    ) -> DataFrame:
        return _filter_changed_documents(
            spark.read.text(f"{self.root}/{collection}").toDF("body"), since
        )


@dataclass(frozen=True)
class ConnectorStore:
    """Reads collections through a Spark connector, such as MongoDB's.

    `{collection}` in an option value is replaced with the collection name.

    Connectors infer the schema from a sample, so rare fields can be dropped. To preserve them, set `json_column`
    to a column that holds the whole document. If `update_ts` is a timestamp column, the time filter is applied
    directly to it to allow predicate pushdown.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    json_column: str | None = None

    def changed_since(
        self, spark: SparkSession, collection: str, since: datetime | None
    ) -> DataFrame:
        options = {
            name: value.replace("{collection}", collection)
            for name, value in self.options.items()
        }
        documents = spark.read.format(self.format).options(**options).load()
        body = (
            col(self.json_column)
            if self.json_column
            else to_json(struct("*"), _TO_JSON_OPTIONS)
        ).alias("body")
        update_ts_type = dict(documents.dtypes).get("update_ts", "")
        if not update_ts_type.startswith("timestamp"):
            return _filter_changed_documents(documents.select(body), since)
        return documents.filter(
            _changed_after_predicate(since, is_zoned=update_ts_type == "timestamp")
        ).select(body, "update_ts")


def _filter_changed_documents(
    raw_documents: DataFrame, since: datetime | None
) -> DataFrame:
    return (
        decode(raw_documents, ANY_DOCUMENT.only("update_ts"))
        .filter(_changed_after_predicate(since))
        .select("body", "update_ts")
    )


def _changed_after_predicate(since: datetime | None, is_zoned: bool = False) -> str:
    if since is None:
        return "update_ts IS NOT NULL"
    return (
        f"update_ts > TIMESTAMP '{since.isoformat()}Z'"
        if is_zoned
        else f"update_ts > {times.timestamp_literal(since)}"
    )
