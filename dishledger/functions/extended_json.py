"""Convert the document store's extended JSON to plain JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, to_json, try_parse_json, when

_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_MONTH_AND_DAY = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_VALID_DATE = rf"(?!0000)(?:\d{{4}}-{_MONTH_AND_DAY}|{_LEAP_YEAR}-02-29)"
_VALID_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_ESCAPED_ASCII = r"\\u00[2-7]"


def _wrapper_pattern(key: str, value_pattern: str) -> str:
    """Build a regex for an object that contains only `key`, possibly duplicated.

    Quotes inside a JSON string are escaped, so the regex cannot match wrapper-like text within a string value.
    """
    key_pattern = rf'\s*+"\{key}"\s*+:\s*+'
    return rf"\{{{key_pattern}(?:{_STRING}\s*+,{key_pattern})*?{value_pattern}\s*+\}}"


_ID_WRAPPER = _wrapper_pattern("$oid", f"({_STRING})")
_DATE_WRAPPER = _wrapper_pattern(
    "$date", rf'"({_VALID_DATE})T({_VALID_TIME})(?:\.\d+)?Z"'
)


def unwrap_extended_json(column: str) -> Column:
    """Replace each $oid wrapper with its string value and each $date wrapper with a yyyy-MM-dd HH:mm:ss string.

    The column must contain valid JSON. Wrappers are matched at any depth. Everything else is preserved,
    including invalid wrappers, such as a date of 30 February.
    """
    document = col(column)
    # Unicode escapes could hide a wrapper from the regexes, so first normalize the rare documents with escaped ASCII.
    has_escaped_ascii = document.contains("\\u00") & document.rlike(_ESCAPED_ASCII)
    normalized = when(has_escaped_ascii, to_json(try_parse_json(document))).otherwise(
        document
    )
    return regexp_replace(
        regexp_replace(normalized, _ID_WRAPPER, "$1"), _DATE_WRAPPER, '"$1 $2"'
    )
