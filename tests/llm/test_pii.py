"""All addresses and numbers in these tests are synthetic or published test values."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishledger.llm.pii import PII_KINDS, detect_pii, find_spans, redact_pii
from dishledger.llm.queries import personal_data, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_placeholder_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    " ",
    "-",
    "+",
    "(",
    "_",
    "1",
    "0",
    "25",
    "256",
    "1.2",
    "4111 1111",
    "0000",
    "é",
]


def brute_force(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_spans(text) if not span.disguised] == brute_force(
        text
    )


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)mail.example(.)org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo.doe at example.com"),
        ("email", "jo @ example . com"),
        ("email", "jо＠еx\u200bample.cοm"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "four " + "one " * 14 + "ONE"),
        ("card", "４111 1111 one one one one ١111"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "two zero two, five five five, zero one four three"),
        ("phone", "+1 (202) fünf fünf fünf-0143"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguise):
    text = f"😀 so\u00adon, one two: reach me at {disguise}\u200b, or at six."
    detected = [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.disguised
    ]
    assert detected == [(kind, disguise)]


@pytest.mark.parametrize(
    "text",
    [
        "See us at example.com at one.",
        "One, two, three dot four",
        "The dot at the end. Of it",
        "One order has the number 2025550143.",
        "one two three four five six seven eight nine",
    ],
)
def test_ordinary_sentences_produce_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", " ", "a.", "@a", "+1 ", "a at ", "one ", "a dot "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert find_spans(unit * 100_000) == []


def test_detection_and_redaction_handle_edge_case_rows(spark):
    text = "Write jo at example dot com from 192.0.2.1."
    rows = [*EDGE_CASE_TEXTS, (9, text), (9, text), (None, text)]
    docs = with_placeholder_columns(
        documents(spark, rows), "spans", "redacted", "meta.url"
    )
    rows = redact_pii(detect_pii(docs)).collect()
    expected = [(0, edge_case) for edge_case in EDGE_CASE_TEXTS] + [
        (2, "Write [EMAIL] from [IP].")
    ] * 3
    assert [(len(row.spans), row.redacted) for row in rows] == expected
    assert detect_pii(documents(spark, [])).isEmpty()


def test_query_reports_unobfuscated_spans(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    actual = index_by_id(
        personal_data(spark, input_dir).selectExpr(
            "*", "base_sha256 = sha2(spans, 256) AS is_digest"
        )
    )
    for doc in read_table(spark, input_dir, "documents").collect():
        row, spans = actual[doc.doc_id], brute_force(doc.text)
        assert (
            row.spans == ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            and row.is_digest
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
