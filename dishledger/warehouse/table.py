"""Table definitions: schema, merge mode, constraints and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

TEXT = "string"
INT = "int"
BIGINT = "bigint"
TIME = "timestamp_ntz"
DATE = "date"
MONEY = "decimal(19,5)"
CENTS = "decimal(14,2)"

# Optional generated columns, populated on insert and immutable afterwards:
# a monotonically increasing id, and the number of the load that inserted the row.
ROW_ID, FIRST_LOAD = "row_id", "first_load"
# Optional boolean column. Flagged rows remain in storage but are hidden from readers.
WITHHELD = "withheld"


class MergeMode(Enum):
    """How an incoming batch is merged with a table's existing rows."""

    APPEND = auto()
    """Append the batch unchanged. A key that already exists is an error."""
    INSERT_MISSING = auto()
    """Insert new keys only, leaving existing rows unchanged."""
    UPSERT = auto()
    """Insert new keys and update existing ones, except for the table's immutable (`fixed`) columns."""
    MIRROR = auto()
    """Upsert, and delete existing keys that are missing from the batch."""
    REPLACE = auto()
    """Overwrite the table with the batch, without comparing against existing rows."""


class Grain(Enum):
    """Partition granularity. Each value is the length of the partition name: 2024-02 or 2024-02-29."""

    MONTH = 7
    DAY = 10


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the SQL expression `day`, truncated to `grain` (the warehouse's grain by default).

    `follows_key` means a key has the same day in every batch, so a merge can skip the partition lookup.
    """

    day: str
    follows_key: bool = True
    grain: Grain | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, merge behaviour, constraints and storage layout.

    Every column is required unless listed in `nullable`. `key` and `surrogate` are each unique; a log has no key.
    `checks` are row-level SQL constraints. For each of its `parents`, the table has a foreign key column named
    after that parent's surrogate key. `lineage` columns record the source of a row's values: they are kept
    up to date, but a change in them alone is not counted as an update. The files of an `indexed` table are sorted by
    key and use small pages and Parquet Bloom filters. `holds_json` selects small row groups, since JSON rows
    cost far more to parse than to read. `arranged` means each task in a batch covers only a few partitions, so
    new rows can be written without a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    merge: MergeMode
    surrogate: str | None = None
    fixed: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()
    indexed: bool = False
    holds_json: bool = False
    arranged: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def generated_columns(self) -> tuple[str, ...]:
        return tuple(name for name in (ROW_ID, FIRST_LOAD) if name in self.columns)

    @property
    def typed_columns(self) -> list[str]:
        """SQL expressions that cast a batch to the table's schema. Generated columns are set to null."""
        return [
            f"CAST({'NULL' if name in self.generated_columns else name} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]

    @property
    def row_rules(self) -> list[str]:
        return [
            f"{name} IS NOT NULL" for name in self.columns if name not in self.nullable
        ] + list(self.checks)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return list(
            dict.fromkeys(key for key in (self.key, (self.surrogate,)) if any(key))
        )

    @property
    def searched_columns(self) -> list[str]:
        """The lookup columns used to match a batch against existing rows of this table or its parents."""
        return list(
            dict.fromkeys(
                [key[0] for key in self.unique_keys]
                + [parent.surrogate for parent in self.parents]
            )
        )

    @property
    def day_column(self) -> str | None:
        """The date column with a single value per partition, if any."""
        is_daily = self.partitioning and self.partitioning.grain is Grain.DAY
        return (
            self.partitioning.day
            if is_daily and self.columns.get(self.partitioning.day) == DATE
            else None
        )

    @property
    def quarantine(self) -> "Table":
        """The quarantine table for records rejected while loading this table, deduplicated per record and reason."""
        columns = {"record_id": BIGINT, "reason": TEXT, "payload": TEXT}
        return Table(
            f"{self.name}_quarantine", columns, tuple(columns), MergeMode.INSERT_MISSING
        )

    def side_table(
        self, name: str, columns: Mapping[str, str], parents: tuple["Table", ...] = ()
    ) -> "Table":
        """Define a narrow side table for nullable columns that are populated later without rewriting this table.

        It uses this table's surrogate key as its key, its day column for partitioning, and the table as first parent.
        """
        shared_columns = {
            column: self.columns[column]
            for column in (self.surrogate, self.day_column)
            if column
        }
        return Table(
            name,
            {**shared_columns, **columns, FIRST_LOAD: INT},
            key=(self.surrogate,),
            merge=MergeMode.UPSERT,
            nullable=tuple(columns),
            parents=(self, *parents),
            partitioning=self.day_column and Partitioning(self.day_column),
        )
