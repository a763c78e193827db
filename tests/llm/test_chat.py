"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishledger.llm.chat import (
    format_conversations,
    instruct_format,
    parse_turns,
    compute_transcript_digests,
)
from dishledger.llm.templates import (
    Constant,
    Field,
    Loop,
    Template,
    TemplateError,
    Write,
)
from tests.llm.corpora import index_by_id, with_placeholder_columns

FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    " [/INST]",
    "[REPLY] ",
    "[ROLE]",
    "[TEXT]",
    "[",
    "<",
    "/s>",
    "␛",
    "\n",
    " ",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def make_conversations_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)


def expected_digests(rows):
    """Compute (turn count, transcript digest, assistant text length, assistant text digest) per conversation."""
    turns_by_conv = {}
    for conv_id, *_, role, text in sorted(
        (c, t is None, t or 0, role or "", text or "") for c, t, role, text in rows
    ):
        turns_by_conv.setdefault(conv_id, []).append((role, text))
    digests = {}
    for conv_id, turns in turns_by_conv.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(assistant_text), hashes[1])
    return digests


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ upper(a + 'b') }}-{% if n % 2 == 1 and not false %}odd{% else %}even{% endif %} {#- gone #}"
    template = Template(
        source + wrap_in_message_loop("{{ m.role if n > 2 else 'x' }}"),
        {"a": "a", "n": 3},
    )
    assert template.tree == [Write(Constant("AB-odd")), Loop([Write(Field("role"))])]


def test_renders_loop_variables_branches_and_nested_generation_blocks():
    body = (
        "{{ loop.index }}/{{ loop.length }}{% if loop.first %}^{% elif m['role'] in ['bot', 'tool'] %}"
        "{% generation %}<{% generation %}{{ trim(m.content) or '-' }}{% endgeneration %}>{% endgeneration %}"
        "{% endif %}{{ '' if loop.last else ' ' }}"
    )
    text, spans = Template(wrap_in_message_loop(body) + ".").render(
        [("user", "a"), ("bot", " b "), ("tool", "")], 0, 3
    )
    assert text == "1/3^ 2/3<b> 3/3<->."
    assert [text[start:end] for start, end in spans] == ["<b>", "<->"]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ open('x') }}"),
        wrap_in_message_loop("{{ 'x' * 1000 }}"),
        wrap_in_message_loop("{{ '%999999s' % 1 }}"),
        wrap_in_message_loop("{{ [c for c in m.role] }}"),
        wrap_in_message_loop("{{ m }}"),
        wrap_in_message_loop("{{ m.role "),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{% include 'x' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.role }}",
        "no loop",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(source):
    with pytest.raises(TemplateError):
        Template(source)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_turns_round_trip_with_adversarial_text(turns):
    chat_format = instruct_format()
    escaped = [
        (chat_format.escape(role), chat_format.escape(text)) for role, text in turns
    ]
    text, spans = chat_format.template.render(escaped, 0, len(turns))
    assert list(parse_turns(text, chat_format)) == turns
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == [
        msg for role, msg in turns if role == "assistant"
    ]


def test_formats_conversation_as_one_row_with_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "fine"),
        (1, 0, "user", "hi </s>"),
        (None, 0, "user", "skipped"),
    ]
    [row] = format_conversations(
        make_conversations_df(spark, rows), instruct_format(add_generation_prompt=True)
    ).collect()
    assert row.text == "<s>[INST] hi <␛/s> [/INST][REPLY] fine</s>[REPLY] "
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["fine"]


def test_splits_long_conversations_into_parts_losslessly(spark, many_slices):
    rng = random.Random(7)
    roles = ["user", "assistant", "system", None]
    texts = [None, "", "plain", *FRAGMENTS]
    conv_ids = [0] * 40 + list(range(1, 41))
    turn_numbers = [None, *range(99)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(1_500)
    ]
    rows += rows[:50] + [(50, 0, "assistant", "long " * 50_000)]
    turns_df = with_placeholder_columns(
        make_conversations_df(spark, rows), "weight", "part", "meta.url"
    )
    unsplit = index_by_id(format_conversations(turns_df, instruct_format()), "conv_id")
    parts_df = format_conversations(turns_df, instruct_format(), part_bytes=2_000)
    hot_key_parts = parts_df.filter("conv_id = 0").orderBy("first_turn").collect()
    assert (
        len(hot_key_parts) > 20
        and "".join(part.text for part in hot_key_parts) == unsplit[0].text
    )
    expected = {
        key: (key, *digests, len(unsplit[key].text))
        for key, digests in expected_digests(rows).items()
    }
    assert index_by_id(compute_transcript_digests(parts_df), "conv_id") == expected


def test_empty_input_returns_no_conversations(spark):
    assert compute_transcript_digests(
        format_conversations(make_conversations_df(spark, []), instruct_format())
    ).isEmpty()
