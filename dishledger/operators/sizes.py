"""DataFrame size estimates and broadcast threshold checks."""

import re

from pyspark.sql import DataFrame, SparkSession

# Approximate size of a fixed-width value in a broadcast table.
_COLUMN_BYTES = 16

_SIZE_UNITS = "bkmgtp"


def get_input_bytes(scan: DataFrame) -> int:
    """Return the size of a DataFrame's input files, using Spark's existing file listing."""
    return int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_size_sql(rows: DataFrame) -> str:
    """Return SQL estimating a row's in-memory size: a fixed cost per column plus the size of variable-length values."""
    length_exprs = [
        f"coalesce(octet_length(CAST({name} AS string)), 0)"
        for name, sql_type in rows.dtypes
        if sql_type.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return " + ".join([f"{_COLUMN_BYTES * len(rows.columns)}L", *length_exprs])


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Whether `size` bytes are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([a-z]?)", threshold.lower()).groups()
    return size_bytes <= int(number) * 1024 ** _SIZE_UNITS.index(unit)
