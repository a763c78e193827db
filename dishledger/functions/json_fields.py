"""Strictly typed JSON parsing: a field is valid only if it is present, non-null and of its declared type.

`from_json` is too permissive: it coerces the number 5 to a string and the string "5" to a decimal. Payloads
are therefore parsed into variants, which preserve their JSON types. Each reader takes a SQL expression for
one variant and returns a SQL expression for its value, which evaluates to null if the value is invalid.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

Reader = Callable[[str], str]

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def parse_with_checksum(json_text: str) -> str:
    """Parse the array [payload, payload hash]. Pass the result to `extract_validated_object`.

    Spark's parser stops after the first JSON value and ignores trailing content. Inside the array, trailing
    content either makes the JSON invalid or displaces the hash, so it can be detected.
    """
    return f"try_parse_json(concat('[', {json_text}, ',', hash({json_text}), ']'))"


def extract_validated_object(json_text: str, parsed_json: str, sql_type: str) -> str:
    """Extract the payload as a struct or map of variants, or null if the text is not exactly one JSON object."""
    checksum_matches = (
        f"try_variant_get({parsed_json}, '$[1]', 'bigint') = hash({json_text})"
    )
    return f"IF({checksum_matches}, try_variant_get({parsed_json}, '$[0]', '{sql_type}'), NULL)"


def object_type(keys: Iterable[str]) -> str:
    """Build a struct type with one variant field per key. A missing key is SQL null; a JSON null is a variant null."""
    return f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"


def text(variant: str) -> str:
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def integer(variant: str) -> str:
    return (
        f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    )


def bigint(variant: str) -> str:
    return (
        f"IF(schema_of_variant({variant}) = 'BIGINT', CAST({variant} AS bigint), NULL)"
    )


def money(variant: str) -> str:
    """Read a number, rounded half up to five decimal places."""
    return _cast_number(variant, "decimal(19,5)")


def cents_or_zero(variant: str) -> str:
    """Read a number, rounded half up to cents. A missing field defaults to 0; an explicit null does not."""
    return f"IF({variant} IS NULL, 0, {_cast_number(variant, 'decimal(14,2)')})"


def time(variant: str) -> str:
    """Read a valid timestamp in yyyy-MM-dd HH:mm:ss format."""
    return _parse_timestamp(
        f"CAST({variant} AS string)", f"({_DATE_PATTERN} {_TIME_PATTERN})"
    )


def precise_time(variant: str) -> str:
    """Like `time`, but also accept and preserve up to six digits of fractional seconds."""
    return _parse_timestamp(
        f"CAST({variant} AS string)",
        rf"({_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,6}})?)",
    )


def document_id(variant: str) -> str:
    """Read a string or the document store's {"$oid": string} wrapper."""
    return f"IF({_is_wrapper(variant, '$oid')}, {_unwrap_value(variant, '$oid')}, {text(variant)})"


def document_time(variant: str) -> str:
    """Read a `time` value or the document store's {"$date": UTC instant} wrapper, truncated to whole seconds."""
    instant = _parse_timestamp(
        _unwrap_value(variant, "$date"), rf"({_DATE_PATTERN}T{_TIME_PATTERN})(\.\d+)?Z"
    )
    return f"IF({_is_wrapper(variant, '$date')}, {instant}, {time(variant)})"


@dataclass(frozen=True, eq=False)
class ListReader:
    """A reader for an array of objects. `members` maps each output struct field to its JSON key and reader."""

    members: Mapping[str, tuple[str, Reader]]

    def __call__(self, variant: str) -> str:
        item_type = object_type(key for key, _ in self.members.values())
        fields = ", ".join(
            f"{reader(f'item.{key}')} AS {name}"
            for name, (key, reader) in self.members.items()
        )
        return f"transform(try_cast({variant} AS array<{item_type}>), item -> struct({fields}))"


def json_type(variant: str) -> str:
    """Return SQL for a value's JSON type name: string, number, boolean, null, array or object."""
    type_names = "map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce(try_element_at({type_names}, left(schema_of_variant({variant}), 3)), 'number')"


def _is_wrapper(variant: str, key: str) -> str:
    return f"schema_of_variant({variant}) = 'OBJECT<`{key}`: STRING>'"


def _unwrap_value(variant: str, key: str) -> str:
    return f"variant_get({variant}, '$.{key}', 'string')"


def _cast_number(variant: str, sql_type: str) -> str:
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS {sql_type}))"


def _parse_timestamp(value: str, pattern: str) -> str:
    return rf"try_cast(regexp_extract({value}, r'^{pattern}\z', 1) AS timestamp_ntz)"
