"""Load, maintain and query a settlement warehouse."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from dishledger.plans.staging import LOOKBACK_DAYS
from dishledger.queries.catalog import QUERIES
from dishledger.session import build_session
from dishledger.sources.documents import ConnectorStore, JsonExport
from dishledger.sources.extract import PollOptions, extract_sources
from dishledger.sources.landing import FILES_PER_BATCH, Landing
from dishledger.sources.paged import DELIVERY_LOOKBACK_DAYS, HttpPageFetcher
from dishledger.sources.relational import JdbcDatabase
from dishledger.streaming.follow import STREAMS, run_streaming_job
from dishledger.warehouse import views
from dishledger.warehouse.layout import Layout
from dishledger.warehouse.load import (
    JOBS,
    resolve_job_dependencies,
    replay_staging,
    run_jobs,
)
from dishledger.warehouse.store import Warehouse
from dishledger.warehouse.table import Grain

_PREVIEW_ROWS = 30


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dishledger").setLevel(logging.INFO)
    handler = {"extract": _run_extract, "query": _run_query, "stream": _run_stream}.get(
        options.command, _run_maintenance
    )
    handler(spark or build_session(options.master), options)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    config = tomllib.loads(options.sources.read_text(encoding="utf-8"))
    store_cls = ConnectorStore if "format" in config["documents"] else JsonExport
    as_of = options.as_of or datetime.now(UTC)
    extract_sources(
        spark,
        options.landing,
        (
            as_of.astimezone(UTC).replace(tzinfo=None, microsecond=0)
            if as_of.tzinfo
            else as_of
        ),
        loyalty=JdbcDatabase(**config["loyalty"]),
        documents=store_cls(**config["documents"]),
        courier_service=HttpPageFetcher(**config["courier_service"]),
        scope=PollOptions(options.document_days, options.delivery_days),
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} reads the landing tables; pass --landing")
    result_df = query(spark, options.landing, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=60)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    run_streaming_job(
        options.name,
        options.landing,
        _open_warehouse(spark, options),
        options.every,
        options.max_files,
    )


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    if options.command == "load":
        run_jobs(
            warehouse,
            resolve_job_dependencies(*options.jobs),
            Landing(spark, options.landing),
            options.document_days,
        )
    elif not warehouse.snapshot().state:
        raise SystemExit(f"There is no warehouse at {options.warehouse}")
    elif options.command == "replay":
        replay_staging(warehouse, options.jobs)
    views.load_summary(warehouse.snapshot()).orderBy("job").show(
        _PREVIEW_ROWS, truncate=60
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        None if options.buckets is None else Layout(options.buckets, Grain.DAY),
    )


def _parse_days(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    landing, warehouse, jobs, lookback = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    landing.add_argument(
        "--landing", required=True, help="folder of the landing tables"
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--buckets",
        type=int,
        help="partition a new warehouse by day, with so many buckets a day",
    )
    days_kwargs = {"type": _parse_days, "metavar": "DAYS|all"}
    lookback.add_argument(
        "--document-days",
        **days_kwargs,
        default=LOOKBACK_DAYS,
        help="how old a document's change may be",
    )
    jobs.add_argument(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=list(JOBS),
        metavar="JOB",
        help="run only these and what they need",
    )

    parser = argparse.ArgumentParser(prog="dishledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    extract = subparsers.add_parser(
        "extract", parents=[landing, lookback], help="poll the source systems once"
    )
    extract.add_argument(
        "--sources", required=True, type=Path, help="TOML file that says where they are"
    )
    extract.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="UTC time of the poll; by default, now",
    )
    extract.add_argument(
        "--delivery-days",
        **days_kwargs,
        default=DELIVERY_LOOKBACK_DAYS,
        help="how old a delivery may be",
    )
    subparsers.add_parser(
        "load",
        parents=[landing, warehouse, jobs, lookback],
        help="create or update a warehouse",
    )
    stream = subparsers.add_parser(
        "stream", parents=[landing, warehouse], help="resume a streaming job"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    stream.add_argument(
        "--max-files",
        type=int,
        default=FILES_PER_BATCH,
        help="landed files per micro-batch",
    )
    subparsers.add_parser(
        "replay",
        parents=[warehouse, jobs],
        help="reset the cursors and load all of staging again",
    )
    subparsers.add_parser(
        "status", parents=[warehouse], help="show row counts and control totals"
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    query = subparsers.add_parser("query", help="run a ready-made query")
    source_group = query.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder of the landing tables")
    source_group.add_argument(
        "--warehouse",
        help="folder of a stored warehouse, for the audits that can read one",
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, a preview is shown",
    )
    return parser
