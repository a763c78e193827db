"""Shared storage utilities: file system operations, scratch directories and checkpoints."""

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_CHECKPOINT_SETUP_LOCK = threading.Lock()

# zstd compresses ids and JSON to about half the size that Spark's default codec does.
_PARQUET_OPTIONS = {"compression": "zstd"}

# On a local file system, Hadoop writes a checksum file per data file and, without its native library, forks `chmod`
# for both. Parquet pages already have their own checksums. Vectored I/O only helps over a network.
_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.verify-checksum.enabled": "true",
    "parquet.hadoop.vectored.io.enabled": "false",
}


class StorageDirectory:
    """A directory on any Hadoop-compatible file system. File names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified_root(self) -> str:
        """Return the fully qualified root URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._hadoop_path(self.root)).toString()

    @cached_property
    def parquet_options(self) -> dict[str, str]:
        """Parquet read and write options tuned for this directory's file system."""
        return _PARQUET_OPTIONS | (
            _LOCAL_FS_OPTIONS if self.qualified_root().startswith("file:") else {}
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._system.listStatus(self._locate(name))
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def make(self, name: str) -> None:
        self._system.mkdirs(self._locate(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._system.deleteOnExit(self._locate(name))
        return self.path(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subdirectory and delete it when the context exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._hadoop_path(path), True)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or directory unless the destination already exists."""
        return not self.exists(new_name) and self._system.rename(
            self._locate(name), self._locate(new_name)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a file atomically with a single rename, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        root_uri = self._system.makeQualified(self._hadoop_path(self.root)).toUri()
        if root_uri.getScheme() == "file":
            # On a local file system, Hadoop would rename the file and its checksum in two non-atomic steps.
            local_dir = Path(root_uri.getPath())
            local_dir.mkdir(parents=True, exist_ok=True)
            (local_dir / temp_name).write_text(text, encoding="utf-8")
            os.replace(local_dir / temp_name, local_dir / name)
            return
        self.write_bytes(temp_name, text.encode())
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            root_uri, self._system.getConf()
        )
        file_context.rename(self._locate(temp_name), self._locate(name), rename_options)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under the shared `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not shared_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                shared_dir
                or StorageDirectory(spark, tempfile.gettempdir()).make_temporary(
                    "dishledger"
                )
            )
        return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit, and return its path."""
    return StorageDirectory(spark, get_checkpoint_root(spark)).make_temporary(prefix)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregate(
    rows: DataFrame, aggregate_expr: str
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute one SQL aggregate over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"{aggregate_expr} AS measured"))
    )
    return materialized_df, observation.get["measured"]
