"""Cursor filters for incremental loads. They compare against literals, so they are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame

from dishledger.functions import times


def filter_after_position(df: DataFrame, column: str, cursor: int | None) -> DataFrame:
    return df if cursor is None else df.filter(f"{column} > {cursor}")


def filter_after_time(df: DataFrame, column: str, cursor: int | None) -> DataFrame:
    """Return the polls or snapshots strictly after a cursor computed by `time_cursor_sql`."""
    return (
        df if cursor is None else df.filter(f"{column} > {times.from_micros(cursor)}")
    )


def filter_from_time(df: DataFrame, column: str, cursor: int | None) -> DataFrame:
    """Like `filter_after_time`, but include the poll at the cursor."""
    return filter_after_time(df, column, None if cursor is None else cursor - 1)


def time_cursor_sql(column: str) -> str:
    """Return SQL for the latest timestamp in microseconds, the cursor for jobs that load complete polls or snapshots."""
    return times.to_micros(f"max({column})")
