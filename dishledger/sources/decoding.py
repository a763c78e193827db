"""Parse JSON payloads against a declared schema, flagging invalid records instead of failing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from dishledger.functions import json_fields, json_shapes
from dishledger.operators.verdicts import first_match_sql
from dishledger.session import require_configured_session


@dataclass(frozen=True)
class Field:
    """A column extracted from a dot-separated `path` in the payload.

    `unreadable_if` is a SQL predicate that marks the column as unreadable; it defaults to a null check.
    `only_if` is a SQL predicate that restricts the field to matching rows; elsewhere it is null and not required.
    """

    column: str
    path: str
    read: json_fields.Reader
    unreadable_if: str | None = None
    only_if: str | None = None

    @property
    def top_level_key(self) -> str:
        return self.path.partition(".")[0]

    def value(self, members_col: str, typed_struct_col: str | None) -> str:
        """Return SQL that extracts the column from the typed struct if available, else from the top-level members."""
        variant_sql = f"{members_col}.{self.top_level_key}"
        nested_path = self.path.partition(".")[2]
        value_sql = self.read(
            f"variant_get({variant_sql}, '$.{nested_path}')"
            if nested_path
            else variant_sql
        )
        if typed_struct_col:
            typed_sql = json_shapes.get_reader_shape(self.read).finish(
                f"{typed_struct_col}.{self.path}"
            )
            value_sql = f"IF({typed_struct_col} IS NULL, {value_sql}, {typed_sql})"
        return f"IF({self.only_if}, {value_sql}, NULL)" if self.only_if else value_sql

    @property
    def unreadable(self) -> str:
        condition = self.unreadable_if or f"{self.column} IS NULL"
        return f"{self.only_if} AND ({condition})" if self.only_if else condition


@dataclass(frozen=True)
class Payload:
    """A payload schema: its fields (key first) and validation rules, as named predicates that flag violations."""

    fields: Sequence[Field]
    violations: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.fields[0].column

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def has_list(self) -> bool:
        return any(isinstance(f.read, json_fields.ListReader) for f in self.fields)

    @property
    def regular_shape(self) -> json_shapes.Shape | None:
        """The fast-path shape that lets most payloads skip the strict readers. Only worth checking with list fields."""
        return (
            json_shapes.build_object_shape({f.path: f.read for f in self.fields})
            if self.has_list
            else None
        )

    def only(self, *columns: str) -> "Payload":
        """Return a schema with only the given columns and no validation rules, for jobs that need just a subset."""
        return Payload([f for f in self.fields if f.column in columns])


def decode(df: DataFrame, payload: Payload, json_col: str = "body") -> DataFrame:
    """Add a typed column for each payload field (null if unreadable), plus two validation columns.

    `well_formed` is true if every field is readable. `defect` is null for a valid payload, and otherwise
    holds the first error: `not_object`, `unreadable_field:<path>` or the name of a violated rule.
    """
    require_configured_session(df.sparkSession)
    shape = payload.regular_shape
    members_schema = json_fields.object_type(
        dict.fromkeys(f.top_level_key for f in payload.fields)
    )
    field_exprs = [
        f"{f.value('_members', shape and '_regular')} AS {f.column}"
        for f in payload.fields
    ]
    error_conditions = {"not_object": "_members IS NULL AND _regular IS NULL"}
    error_conditions |= {
        f"unreadable_field:{f.path}": f.unreadable for f in payload.fields
    }
    defect_sql = (
        f"coalesce(_fault, {first_match_sql(payload.violations)})"
        if payload.violations
        else "_fault"
    )
    added_cols_sql = ", ".join(
        [*payload.columns, "_fault IS NULL AS well_formed", f"{defect_sql} AS defect"]
    )
    return (
        df.selectExpr(
            "*",
            f"{json_shapes.parse_if_shape_matches(json_col, shape) if shape else 'NULL'} AS _regular",
        )
        .selectExpr(
            "*",
            f"IF(_regular IS NULL, {json_fields.parse_with_checksum(json_col)}, NULL) AS _framed",
        )
        .selectExpr(
            "*",
            f"{json_fields.extract_validated_object(json_col, '_framed', members_schema)} AS _members",
        )
        .selectExpr("*", *field_exprs)
        .selectExpr("*", f"{first_match_sql(error_conditions)} AS _fault")
        # The generator blocks predicate pushdown. With a plain projection, each pushed filter would reparse the JSON.
        .selectExpr(*df.columns, f"inline_outer(array(struct({added_cols_sql})))")
    )


def valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that are well-formed and pass all validation rules."""
    return decoded.filter("defect IS NULL").drop("defect", "well_formed")
