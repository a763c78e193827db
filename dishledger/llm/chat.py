"""Render conversations as training text, with the spans that the loss applies to."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from dishledger.llm.steps import Columns, add_columns, map_batches
from dishledger.llm.templates import Template
from dishledger.operators.lookups import lookup_table
from dishledger.operators.ordering import (
    add_running_aggregates,
    sort_into_range_partitions,
    total,
)

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
# Fixed overhead per turn, so that a part made up of empty turns is still bounded in size.
_TURN_BYTES = 64


class ChatFormat:
    """A chat template and the control strings reserved for it.

    Control strings in a text or role are escaped by inserting `escape_char` after their first character, and
    `escape_char` itself is doubled. This prevents a text from injecting a turn and keeps escaping reversible.
    """

    def __init__(
        self,
        template: Template,
        control_strings: Sequence[str],
        escape_char: str = "\N{SYMBOL FOR ESCAPE}",
    ):
        if len(escape_char) != 1 or any(
            len(control) < 2 or escape_char in control for control in control_strings
        ):
            raise ValueError(
                "Control strings need two characters or more, none of them the one escape character"
            )
        self.template = template
        self._escape_char = escape_char
        start_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        ]
        self._needs_escape = re.compile(
            "|".join([re.escape(escape_char), *start_patterns])
        )
        self._escaped = re.compile(f"{re.escape(escape_char)}(.)", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(lambda match: match[0] + self._escape_char, text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)


INSTRUCT_TEMPLATE = """
{{- bos -}}
{%- for message in messages -%}
    {%- if message.role == "user" -%}
        [INST] {{ message.content }} [/INST]
    {%- elif message.role == "assistant" -%}
        [REPLY] {% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
    {%- else -%}
        [ROLE]{{ message.role }}[TEXT] {{ message.content }} [/TEXT]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[REPLY] {% endif -%}
"""
_INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
)
_INSTRUCT_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\] (?P<other>.*?) \[/TEXT\]",
    re.DOTALL,
)


def instruct_format(add_generation_prompt: bool = False) -> ChatFormat:
    """Return the default format, which preserves every role and text. Loss spans cover exactly the assistant text."""
    constants = {
        "bos": "<s>",
        "eos": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatFormat(Template(INSTRUCT_TEMPLATE, constants), _INSTRUCT_CONTROL_TOKENS)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, part_bytes: int = 1 << 20
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `first_turn`, `text` and `loss_spans`.

    Each conversation produces one row. If it exceeds `part_bytes`, it is split at turn boundaries into rows
    whose texts concatenate in order of `first_turn`, the index of each row's first turn. Spans are code point
    offsets within their row. Every input row is a turn, including duplicates. Turns are ordered by `turn`
    (nulls last), then role and text. A null role or text is treated as empty, and rows with a null `conv_id`
    are dropped.
    """
    parts_df = _split_conversations(turns_df, part_bytes)
    schema = "text string, loss_spans array<struct<start: int, end: int>>"
    return add_columns(
        parts_df,
        partial(_render_parts, chat_format),
        schema,
        source="turns",
        size=1_000,
    ).drop("turns")


def _split_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Group consecutive turns into size-bounded parts. Only oversized conversations need a distributed sort."""
    valid_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    valid_df = valid_df.selectExpr(
        "*",
        f"bigint(octet_length(role)) + octet_length(text) + {_TURN_BYTES} AS weight",
    )
    sizes_df = valid_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"), F.sum("weight").alias("bytes")
    )
    oversized_df = lookup_table(
        sizes_df.filter(col("bytes") > part_bytes).drop("bytes")
    )

    unsplit_df = valid_df.join(oversized_df, "conv_id", "left_anti")
    sorted_df = sort_into_range_partitions(
        valid_df.join(oversized_df, "conv_id"), ["conv_id"], _TURN_ORDER
    )
    split_df = add_running_aggregates(
        sorted_df, ["conv_id"], turns_so_far=total("1"), bytes_so_far=total("weight")
    ).selectExpr(
        *valid_df.columns,
        "n_turns",
        "turns_so_far - 1 AS index",
        f"(bytes_so_far - weight) DIV {part_bytes} AS part",
    )
    grouped = unsplit_df.unionByName(split_df, allowMissingColumns=True).groupBy(
        "conv_id", "part"
    )
    return grouped.agg(
        coalesce(F.min("index"), lit(0)).alias("first_turn"),
        sort_array(collect_list(struct("index", *_TURN_ORDER, "n_turns"))).alias(
            "turns"
        ),
    ).drop("part")


def _render_parts(chat_format: ChatFormat, parts: pa.ListArray) -> Columns:
    rendered = []
    for turns in parts.to_pylist():
        escaped = [
            (chat_format.escape(turn["role"]), chat_format.escape(turn["text"]))
            for turn in turns
        ]
        rendered.append(
            chat_format.template.render(
                escaped, turns[0]["index"] or 0, turns[0]["n_turns"] or len(turns)
            )
        )
    return [list(column) for column in zip(*rendered)]


def parse_turns(text: str, chat_format: ChatFormat) -> Iterator[tuple[str, str]]:
    """Yield the original (role, text) pairs from text rendered with `instruct_format`."""
    for match in _INSTRUCT_TURN.finditer(text):
        role = (
            chat_format.unescape(match["role"])
            if match.lastgroup == "other"
            else match.lastgroup
        )
        yield role, chat_format.unescape(match[match.lastgroup])


def compute_transcript_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse and hash `instruct_format` conversations to verify lossless formatting and correct loss masking.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_sha256` covers the
    unescaped text in the loss spans. Hashing is order-dependent, so the parts of a conversation are streamed
    through the hash sequentially.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chat_format = instruct_format()
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *_digest_transcript(conv_parts, chat_format))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        return (
            [list(column) for column in zip(*chunk)] for chunk in batched(rows, 10_000)
        )

    return map_batches(
        formatted_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        ),
        digest_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest_transcript(
    parts: Iterable[dict], chat_format: ChatFormat
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"], chat_format):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
