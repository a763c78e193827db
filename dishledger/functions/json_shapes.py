"""Fast path for payloads that `from_json` parses exactly as the strict readers would.

Validating a payload field by field costs several times as much as parsing it. One regex match confirms that
it is a single JSON object in which every declared key has a simple literal of the expected type. Matching
payloads need only a typed parse. All others, valid or not, fall back to the strict readers.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from dishledger.functions import json_fields
from dishledger.functions.json_fields import ListReader, Reader

# Groups use possessive quantifiers, so long arrays cannot overflow the stack. Character classes use greedy ones,
# which Java runs as a tight loop; the next token never overlaps with the class, so matching stays linear.
_WHITESPACE = r"[ \t\r\n]*"
_UNESCAPED = r"[\x5d-\x{10ffff}\x23-\x5b !]*"
_STRING = rf'"{_UNESCAPED}(?:\\(?:u[0-9a-fA-F]{{4}}|["\\/bfnrt]){_UNESCAPED})*+"'


def _number_pattern(integer_digits: int, scale: int = 0) -> str:
    """Build a regex for a number that fits its SQL type without rounding."""
    return rf"-?+(?:0|[1-9]\d{{0,{integer_digits - 1}}}+)" + (
        rf"(?:\.\d{{1,{scale}}}+)?+" if scale else ""
    )


class Shape(NamedTuple):
    """A value's regex, the SQL type it is parsed as, and a SQL builder that post-processes the parsed value."""

    pattern: str
    sql_type: str
    finish: Callable[[str], str] = str


_SCALAR_SHAPES = {
    json_fields.text: Shape(_STRING, "string"),
    json_fields.integer: Shape(_number_pattern(9), "int"),
    json_fields.bigint: Shape(_number_pattern(18), "bigint"),
    json_fields.money: Shape(_number_pattern(14, 5), "decimal(19,5)"),
    json_fields.time: Shape(_STRING, "string", json_fields.time),
}


def build_object_shape(readers: Mapping[str, Reader]) -> Shape | None:
    """Build the shape of an object with these keys in any order, or return None if any key has no fast path.

    Missing keys are allowed and read as null on both paths. Undeclared keys with simple names may hold scalars.
    """
    shapes = {key: get_reader_shape(reader) for key, reader in readers.items()}
    if not all(key.isidentifier() and shape for key, shape in shapes.items()):
        return None
    value_patterns = {key: shape.pattern for key, shape in shapes.items()}
    value_patterns[rf'(?!(?:{"|".join(shapes)})")\w++'] = (
        f"(?:{_STRING}|{_number_pattern(18, 18)}|true|false|null)"
    )
    member_pattern = "|".join(
        f'{key}"{_WHITESPACE}:{_WHITESPACE}{value}'
        for key, value in value_patterns.items()
    )
    pattern = rf'\{{{_WHITESPACE}(?:"(?:{member_pattern}){_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))*+\}}'
    return Shape(
        pattern,
        f"struct<{', '.join(f'`{key}`: {shape.sql_type}' for key, shape in shapes.items())}>",
    )


def get_reader_shape(reader: Reader) -> Shape | None:
    if not isinstance(reader, ListReader):
        return _SCALAR_SHAPES.get(reader)
    item_shape = build_object_shape(dict(reader.members.values()))
    # Array items are used exactly as parsed, so their fields must not need renaming or post-processing.
    if not item_shape or any(
        name != key or get_reader_shape(field_reader).finish is not str
        for name, (key, field_reader) in reader.members.items()
    ):
        return None
    # Nearly all items have their keys in declared order, which matches without trying every key at every position.
    ordered_pattern = ", ?+".join(
        f'"{key}": ?+{get_reader_shape(field_reader).pattern}'
        for key, field_reader in reader.members.values()
    )
    item_pattern = rf"(?>\{{{ordered_pattern}\}}|{item_shape.pattern})"
    return Shape(
        rf"\[{_WHITESPACE}(?:{item_pattern}{_WHITESPACE}(?:,{_WHITESPACE}(?=\{{)|(?=\])))*+\]",
        f"array<{item_shape.sql_type}>",
    )


def parse_if_shape_matches(json_text: str, shape: Shape) -> str:
    """Return SQL that parses a payload into a typed struct if it matches the shape, and is null otherwise."""
    matches_shape = (
        rf"{json_text} RLIKE r'\A{_WHITESPACE}{shape.pattern}{_WHITESPACE}\z'"
    )
    return f"IF({matches_shape}, from_json({json_text}, '{shape.sql_type}'), NULL)"
