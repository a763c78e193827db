"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï 😀 çode x\x00y",
    "a" * 70_000,
    "\n" * 50,
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "tur",
    "sen",
    "wa",
    "pé",
    "dro",
    "vi",
    "nu",
    "esh",
    "ob",
]


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate `count` synthetic words as sentences, with a few sentences per line."""
    return "".join(
        word + chance.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in words(chance, count)
    )


def junk(chance: random.Random, count: int) -> str:
    sampled_words = words(chance, count)
    variants = [
        " ".join(word + chance.choice("#$%&") * 3 for word in sampled_words),
        " ".join(f"{word.upper()}!!" for word in sampled_words),
        " | ".join(sampled_words),
    ]
    return chance.choice(variants)


def apply_random_edits(
    chance: random.Random, items: list[str], num_edits: int, alphabet: list[str] | str
) -> list[str]:
    """Return a copy of `items` with `num_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        pos = chance.randint(0, len(items))
        num_removed, num_inserted = chance.choice([(0, 1), (1, 0), (1, 1)])
        items[pos : pos + num_removed] = chance.choices(alphabet, k=num_inserted)
    return items


def edit_distance(pattern, text, match_substring: bool = False) -> int:
    """Return the Levenshtein distance from `pattern` to `text`, or to its closest substring if `match_substring`."""
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def documents(spark: SparkSession, texts: list[str | None] | list[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions from (doc_id, text) pairs, or from texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_placeholder_columns(docs: DataFrame, *names: str) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in names})


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
