"""Queries that check row-level rules, unique keys and foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def any_null(columns: Sequence[str]) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


def find_rule_violations(
    rows: DataFrame, record_id: str, rules: Mapping[str, str]
) -> DataFrame:
    """Return one (record_id, rule, hits) row per input row and violated rule, in a single pass.

    Each rule is a SQL expression: either a predicate that is true on violation, or a violation count.
    """
    rule_structs = ", ".join(
        f"struct('{name}' AS rule, CAST({expr} AS bigint) AS hits)"
        for name, expr in rules.items()
    )
    return rows.selectExpr(
        f"{record_id} AS record_id", f"inline(array({rule_structs}))"
    ).filter("hits > 0")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `copies`."""
    return rows.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def find_orphan_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key` that are missing from the parent table."""
    return (
        rows.select(key)
        .filter(f"{key} IS NOT NULL")
        .distinct()
        .join(parent.select(key), key, "left_anti")
    )
