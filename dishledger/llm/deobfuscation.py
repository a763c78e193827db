"""Transducers that deobfuscate identifiers and track offsets back to the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Collection
from functools import cache
from operator import attrgetter
from typing import NamedTuple

# Cyrillic letters, Greek letters and symbols, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһӏԛԝ", "aeopcyxijsdhlqw")),
    **dict(zip("АВЕКМНОРСТХІЈЅ", "ABEKMHOPCTXIJS")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("·。−", "..-")),
}
# The names of the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_NAME_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits whose replacement differs in length from the match."""
        edits = []

        def replace(found: re.Match) -> str:
            replacement = self.rewrite(found)
            if len(replacement) != len(found[0]):
                start = found.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *found.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class DeobfuscatedText:
    """A text with all transducers applied, plus an offset mapping back to the original."""

    def __init__(self, text: str):
        self._layers = []
        for transducer in _TRANSDUCERS:
            text, edits = transducer.apply(text)
            self._layers.append(edits)
        self.text = text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` to the corresponding span of the original."""
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    num_preceding = bisect_right(edits, position, key=attrgetter("start"))
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


@cache
def _normalize_char(char: str) -> str:
    """Map a Unicode digit, dash, compatibility form or homoglyph to ASCII. Other characters are unchanged."""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    if unicodedata.category(char) == "Pd":
        return "-"
    normalized = unicodedata.normalize("NFKC", char)
    return (
        normalized
        if len(normalized) == 1 and normalized.isascii()
        else _HOMOGLYPHS.get(char, char)
    )


def _alternation_pattern(words: Collection[str]) -> str:
    """Build a regex matching any of `words`, with a character-class lookahead to reject other prefixes early."""
    char_classes = ("".join(sorted(set(column))) for column in zip(*words))
    return f"(?={''.join(f'[{chars}]' for chars in char_classes)})(?:{'|'.join(words)})"


def _bracketed_pattern(token: str) -> str:
    return rf"(?: {{0,3}}[\[({{<] ?(?:{token}) ?[\])}}>] {{0,3}}| ?_(?:{token})_ ?| -(?:{token})- )"


_DIGIT_NAME = rf"{_alternation_pattern(_NAME_TO_DIGIT)}\b"
_OBFUSCATED_DOT = rf"(?:{_bracketed_pattern(r'dot|point|punkt|punto|\.')}| (?:dot|\.) )"
_OBFUSCATED_AT = _bracketed_pattern("at|arobase|arroba|@")
_DOMAIN = rf"(?>[a-z0-9-]{{1,63}}(?:(?:\.|{_OBFUSCATED_DOT})[a-z0-9-]{{1,63}}){{1,8}})"
_LOCAL_PART_END = re.compile(r"(?:[a-z][0-9]+|[a-z0-9][._+][a-z0-9]+)\Z", re.IGNORECASE)


def _rewrite_bare_at(found: re.Match) -> str:
    """Rewrite a bare "at" before a domain to "@" if it looks obfuscated. "see us at example.com" is left as is."""
    domain = found["domain"]
    has_local_part = _LOCAL_PART_END.search(
        found.string, max(found.start() - 64, 0), found.start()
    )
    is_obfuscated = (
        found["sign"] in ("@", "AT")
        or has_local_part
        or re.search(_OBFUSCATED_DOT, domain, re.IGNORECASE)
    )
    return "@" if is_obfuscated and domain[-2:].isalpha() else found[0]


def _make_transducer(pattern: str, rewrite: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern), rewrite)


_TRANSDUCERS = (
    _make_transducer(
        r"[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+", lambda _: ""
    ),
    _make_transducer(
        r"[^\x00-\x7fÀ-ɏ]+", lambda found: "".join(map(_normalize_char, found[0]))
    ),
    _make_transducer(
        rf"(?i)\b({_DIGIT_NAME})(?:(?:,? |-)(?={_DIGIT_NAME}))?",
        lambda found: _NAME_TO_DIGIT.get(found[1].lower(), found[0]),
    ),
    _make_transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
    _make_transducer(rf"(?i)(?=[ \[({{<_]){_OBFUSCATED_AT}", lambda _: "@"),
    _make_transducer(
        rf"(?i) (?<=\w )(?P<sign>at|@) (?=(?P<domain>{_DOMAIN})(?![\w@]| (?:at|@) {_DOMAIN}))",
        _rewrite_bare_at,
    ),
    _make_transducer(
        rf"(?i)(?=[ \[({{<_])(?<=\w){_OBFUSCATED_DOT}(?=\w)", lambda _: "."
    ),
)
