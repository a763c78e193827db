"""Compare query results with expected rows."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.brute_force import loads, quality, reports, streams
from tests.brute_force.sources import TABLES, Sources, parse_object

BRUTE_FORCE = vars(loads) | vars(quality) | vars(reports) | vars(streams)

# Dimensions whose surrogate keys must increase in staging order.
_MONOTONIC_ID_QUERIES = ("dim_users", "dim_restaurants", "dim_orders")


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not need a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def explain_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` plan. Capturing stdout is unreliable because loads run in threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read by file scans, before Spark's post-scan filters."""
    return _sum_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def to_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        [tuple(row.values()) for row in result.to_pylist()]
        if isinstance(result, pa.Table)
        else result
    )


def run_sql(statement: str, landing_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{landing_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, in any order. Doubles are compared to 12 significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual = to_multiset(to_rows(actual))
    expected = to_multiset(to_rows(expected))
    unexpected = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    message = f"{len(unexpected)} unexpected {unexpected[:3]}, {len(missing)} missing {missing[:3]}"
    assert not (unexpected or missing), message


def _assert_row_ids(audit_rows: list[tuple]) -> None:
    """Assert that each mart and fact row has one non-null id, unique per table, and that fact ids follow load order."""
    mart_rows = {
        ((kind, mart_id), (kind, payee, period))
        for kind, payee, period, mart_id, *_ in audit_rows
    }
    fact_rows = {((row[4], row[7]), row[4:7]) for row in audit_rows}
    for pairs in (mart_rows, fact_rows):
        assert len(pairs) == len(dict(pairs)) == len({row for _, row in pairs})
        assert all(row_id is not None for (_, row_id), _ in pairs)
    runs_by_id = [
        (fact, run)
        for fact, _, run in sorted((row[4], row[7], row[8]) for row in audit_rows)
    ]
    assert runs_by_id == sorted(runs_by_id)


def assert_matches_brute_force(
    name: str, result: DataFrame | pa.Table, sources: Sources
) -> None:
    actual, expected = to_rows(result), BRUTE_FORCE[name](sources)
    if name.startswith("dim_"):
        ids = {row[0] for row in actual}
        assert None not in ids and len(ids) == len(actual)
        actual = [row[1:] for row in sorted(actual)]
    if name == "payout_audit_trail":
        _assert_row_ids(actual)
        actual = [(*row[:3], *row[4:7], *row[8:]) for row in actual]
    if name == "stg_documents":
        actual = {row[:2]: (parse_object(row[2]), *row[3:]) for row in actual}, len(
            actual
        )
        assert actual == ({row[:2]: row[2:] for row in expected}, len(expected))
    else:
        assert_same_rows(actual, expected)
    if name in _MONOTONIC_ID_QUERIES:
        assert actual == expected
