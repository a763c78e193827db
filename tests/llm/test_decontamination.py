import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dishledger.llm import decontamination
from dishledger.llm.decontamination import (
    MatchRule,
    PassageIndex,
    WordIndex,
    decontaminate,
    find_contamination,
)
from dishledger.llm.queries import benchmark_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    edit_distance,
    apply_random_edits,
    prose,
    with_placeholder_columns,
    words,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(texts, items, rule):
    """Compute the expected matches by aligning every benchmark passage against every document."""
    matches = {}
    for item_id, item in items:
        item = re.sub(r"[\W_]+", " ", item.lower()).strip()
        last_start = max(len(item) - rule.passage_chars, 0)
        passages = [
            item[i : i + rule.passage_chars]
            for i in {*range(0, last_start, rule.stride), last_start}
        ]
        length = len(passages[0])
        max_edits = min(
            length * rule.max_edits // rule.passage_chars, length // rule.gram_chars - 1
        )
        for doc_id, text in enumerate(texts):
            normalized = re.sub(r"[\W_]+", " ", text.lower()).strip()
            distances = [
                edits
                for passage in passages
                if (edits := edit_distance(passage, normalized, True)) <= max_edits
            ]
            if distances and len(item) >= rule.min_chars:
                matches[doc_id, item_id] = (len(distances), min(distances))
    return matches


@pytest.mark.parametrize("seed", range(6))
def test_passage_index_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(seed)
    alphabet = "abcdé "[seed % 3 :]
    rule = MatchRule(
        passage_chars=20, stride=7, max_edits=3, gram_chars=4 + seed % 2, min_chars=10
    )
    items = [
        (item_id, "".join(rng.choices(alphabet, k=rng.randint(5, 45))))
        for item_id in range(5)
    ]
    texts = []
    for _ in range(40):
        edited_item = apply_random_edits(
            rng, list(rng.choice(items)[1]), rng.randint(0, 9), alphabet
        )
        prefix, suffix = (
            rng.choices(alphabet, k=rng.choice([0, 20])) for _ in range(2)
        )
        texts.append("".join(prefix + edited_item + suffix))
    [columns] = PassageIndex(items, rule).search(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    rows = zip(*(pa.array(column).to_pylist() for column in columns))
    assert {
        (doc_id, item): (n, edits) for doc_id, item, _, _, n, edits in rows
    } == brute_force(texts, items, rule)


@pytest.mark.parametrize("seed", range(3))
def test_word_index_matches_brute_force(seed):
    rng = random.Random(seed)
    alphabet = ["aa", "bb", "cc", "dd", "ee"][seed:]
    expected = {}
    items = [rng.choices(alphabet, k=size) for size in (9, 10, 12, 13, 25)]
    texts = [
        apply_random_edits(rng, rng.choice(items), rng.randint(0, 4), alphabet)
        for _ in range(60)
    ]
    texts = [rng.choices(alphabet, k=rng.choice([0, 9])) + text for text in texts]
    for item_id, item in enumerate(items[1:], 1):
        passages = [item[i : i + 13] for i in range(max(len(item) - 12, 1))]
        for doc_id, text in enumerate(texts):
            if distances := [
                edits
                for passage in passages
                if (edits := edit_distance(passage, text, True)) <= 1
            ]:
                expected[doc_id, item_id] = (len(distances), min(distances))
    index = WordIndex(list(enumerate(map(" ".join, items))), MatchRule())
    [columns] = index.search(
        pa.record_batch(
            {"doc_id": range(len(texts)), "text": list(map(" ".join, texts))}
        )
    )
    rows = zip(*(pa.array(column).to_pylist() for column in columns))
    assert {
        (doc_id, item): (n, edits) for doc_id, item, _, _, n, edits in rows
    } == expected


def test_short_items_match_on_word_boundaries_and_are_flagged(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "Who wrote Middlemarch?"), (2, "Yes")])
    texts = [
        "So: who  WROTE Middlemarch, then?",
        "Who wrote Middlemarches",
        "Who wrote",
        "Middlemarch? Yes.",
        "Eyes",
    ]
    matches = index_by_id(find_contamination(documents(spark, texts), benchmark_df))
    spans = {
        key: (texts[key][row.span_start : row.span_end], row.short_item)
        for key, row in matches.items()
    }
    assert spans == {0: ("who  WROTE Middlemarch", True), 3: ("Yes", True)}
    assert index_by_id(decontaminate(documents(spark, texts), benchmark_df)).keys() == {
        1,
        2,
        3,
        4,
    }


def test_query_finds_all_verbatim_items_and_flags_few_documents(spark, data_dir):
    docs, items = (
        pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    texts = [(item["item_id"], item["text"]) for item in items.to_pylist()]
    verbatim = {
        (doc["doc_id"], key)
        for doc in docs.to_pylist()
        for key, text in texts
        if text in doc["text"]
    }
    matches = {
        row[:2] for row in benchmark_matches(spark, str(data_dir / "sf0.01")).collect()
    }
    assert verbatim and verbatim <= matches and len(matches) < len(docs) / 10


def test_matches_ignore_case_and_whitespace_and_exclude_clean_texts(spark):
    rng = random.Random(1)
    items = [(item_id, prose(rng, 40).rstrip(" .,\n")) for item_id in range(6)]
    prefix = prose(rng, 20_000) + "😀 "
    texts = [
        prefix + items[0][1] + " " + prose(rng, 50),
        items[1][1].upper().replace(" ", " \n "),
        "".join(apply_random_edits(rng, list(items[2][1]), 8, "xyz")),
        prose(rng, 30) + items[3][1][50:150] + prose(rng, 30),
        prose(rng, 30) + items[4][1][:40] + prose(rng, 30),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [*items, items[0], (7, None), (8, ""), (9, "one"), (None, None)]
    )
    for block_chars in (10**6, 600):
        matches = index_by_id(
            find_contamination(
                documents(spark, texts), benchmark_df, block_chars=block_chars
            )
        )
        assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
            0: 0,
            1: 1,
            2: 2,
            3: 3,
            texts.index("one"): 9,
        }
        assert [row.item_id for row in matches.values() if row.short_item] == [9]
        assert texts[0][matches[0].span_start : matches[0].span_end] == items[0][1]


def test_detects_word_substitutions_and_short_excerpts(spark):
    rng = random.Random(3)
    short_item = words(rng, 12)
    long_item = words(rng, 40)
    short_word_item = [f"w{i}" for i in range(40)]
    # Synthetic edits: each substituted word exceeds a passage's character-level edit distance limit.
    copies = [
        [*short_item[:6], "x" * 12, *short_item[7:]],
        ["x" * 12 if i % 10 == 5 else word for i, word in enumerate(long_item)],
        short_word_item[3:16],
    ]
    clean = [short_word_item[3:14], words(rng, 5_000)]
    texts = [
        f"Some words before {' '.join(copy)} after it come more"
        for copy in copies + clean
    ]
    benchmark_df = make_benchmark_df(
        spark, list(enumerate(map(" ".join, [short_item, long_item, short_word_item])))
    )
    matches = index_by_id(find_contamination(documents(spark, texts), benchmark_df))
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        0: 0,
        1: 1,
        2: 2,
    }
    for doc_id, row in matches.items():
        # A word adjacent to an excerpt may count as the passage's one allowed substitution.
        span = texts[doc_id][row.span_start : row.span_end]
        assert span.removeprefix("before ").removesuffix(" after") == " ".join(
            copies[doc_id]
        )


def test_merges_hits_in_repetitive_text_into_one_span():
    docs = pa.record_batch({"doc_id": [1], "text": ["ab" * 2_000]})
    [columns] = PassageIndex([(None, "ab" * 60)], MatchRule()).search(docs)
    assert [pa.array(column).to_pylist() for column in columns] == [
        [1],
        [None],
        [0],
        [4_000],
        [8],
        [0],
    ]


def test_decontaminate_preserves_clean_rows_and_extra_columns(spark):
    item = prose(random.Random(2), 30)
    rows = [(1, item), (1, item), (2, "fine"), (2, "fine"), (3, None), (None, "no id")]
    docs = with_placeholder_columns(
        documents(spark, rows), "item_id", "edits", "slot", "meta.url"
    )
    clean_df = decontaminate(docs, make_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert sorted((row.doc_id or 0, row.edits) for row in clean_df.collect()) == [
        (i, "own edits") for i in (0, 2, 2, 3)
    ]


def test_empty_inputs_return_no_matches(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "x" * 99)])
    ).isEmpty()
    assert find_contamination(
        documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    ).isEmpty()


def test_rejects_rule_without_qgram_lemma_bound():
    with pytest.raises(ValueError):
        MatchRule(max_edits=9)
