"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again after `deobfuscation`, with spans from the second pass
mapped back to their source offsets. All detectors run in linear time, and no shuffle is required.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from dishledger.llm.deobfuscation import DeobfuscatedText
from dishledger.llm.steps import add_columns

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match over code points [`start`, `end`). `disguised` marks matches found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the result of `find_spans` for each text."""
    schema = (
        "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    return add_columns(
        docs,
        lambda texts: [[find_spans(text or "") for text in texts.to_pylist()]],
        schema,
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Add a `redacted` column with each PII span replaced by a placeholder such as `[EMAIL]`. Null text stays null."""
    return add_columns(
        docs,
        lambda texts: [[text and redact(text) for text in texts.to_pylist()]],
        "redacted string",
    )


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by start and then kind. Obfuscated spans or spans of different kinds may overlap."""
    spans = set(_find_plain_spans(text))
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        mapped_spans = {
            Span(span.kind, *deobfuscated.source_span(span.start, span.end))
            for span in _find_plain_spans(deobfuscated.text)
        }
        spans |= {span._replace(disguised=True) for span in mapped_spans - spans}
        spans.update(
            _find_spelled_out_phones(text, deobfuscated, {span.end for span in spans})
        )
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redact(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Substrings of an invalid match are not retried."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spelled_out_phones(
    text: str, deobfuscated: DeobfuscatedText, known_ends: set[int]
) -> Iterator[Span]:
    """Yield spelled-out phone numbers. They need no plus sign, as other long numbers are rarely spelled out."""
    for match in _CARD.finditer(deobfuscated.text):
        start, end = deobfuscated.source_span(*match.span())
        is_sequential = _extract_digits(match[0]) in "01234567890 9876543210"
        if (
            _is_phone(match[0])
            and not is_sequential
            and end not in known_ends
            and any(map(str.isalpha, text[start:end]))
        ):
            yield Span("phone", start, end, disguised=True)


def _find_emails(text: str) -> Iterator[Span]:
    """Scan backward from each domain for the local part. Scanning forward from every letter would be quadratic."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Check whether the text has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(text)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
