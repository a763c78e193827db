"""SparkSession setup and the configuration that the library requires."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

REQUIRED_SETTINGS = {
    # Payloads may contain duplicate JSON keys; the last value is used.
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Joins on users, restaurants, couriers and products rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks write rejected rows and a few date partitions to separate directories. Concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Merges cache their batch. Let AQE coalesce small batches to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def require_configured_session(spark: SparkSession) -> None:
    """Raise if the session would silently treat payloads with duplicate JSON keys as malformed."""
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) != "true":
        raise RuntimeError(
            "Pass the session through dishledger.session.prepare before decoding payloads"
        )


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If `master` is omitted, spark-submit supplies it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column costs more than building the column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Each load generates several hundred classes, which the next load can reuse.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Starting a streaming query clones the session. With isolation, each clone would recompile those classes.
        "spark.sql.artifact.isolation.enabled": "false",
        # Spark regenerates the plan description after every stage, even with the UI disabled.
        "spark.sql.ui.explainMode": "simple",
        # By default, every sort and hash table allocates an initial page of up to 64 MB regardless of row count.
        "spark.buffer.pageSize": "4m",
        # JSON parsing far outweighs task startup overhead, so split even small tables across cores.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Streaming queries keep state per account indefinitely, so store it outside the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    }
    builder = SparkSession.builder.appName("dishledger").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs share the cluster, and return their results.

    If a step fails, its exception is raised after the remaining steps finish.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
