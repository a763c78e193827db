import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from dishledger.llm import line_dedup
from dishledger.llm.line_dedup import dedup_lines, drop_repeated_lines, repeated_lines
from dishledger.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    edit_distance,
    apply_random_edits,
    with_placeholder_columns,
    words,
)


def is_near_duplicate(left, right, max_edits, min_words):
    min_len, max_len = sorted([len(left), len(right)])
    max_distance = (
        max(max_edits, max_len // 20) if max_edits and min_len >= min_words else 0
    )
    return (
        max_len - min_len <= max_distance and edit_distance(left, right) <= max_distance
    )


def brute_force(rows, max_edits, min_words):
    """Deduplicate lines by comparing each line with every earlier one."""
    seen, result = [], {}
    for doc_id, text in sorted(rows):
        kept_lines, removed_line_nos = [], []
        for line_no, line in enumerate(text.split("\n")):
            tokens = line.encode().split()
            if tokens and any(
                is_near_duplicate(tokens, other, max_edits, min_words) for other in seen
            ):
                removed_line_nos.append(line_no)
            else:
                kept_lines.append(line)
            seen.append(tokens)
        result[doc_id] = ("\n".join(kept_lines), removed_line_nos)
    return result


@pytest.mark.parametrize("max_edits, min_words", [(0, 1), (1, 4), (2, 5)])
def test_dedup_lines_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    lines = [""] * 10
    for vocabulary in (["a", "b", "c"], words(rng, 500)):
        for _ in range(60):
            original = rng.choices(vocabulary, k=rng.randint(1, 14))
            lines += [
                " ".join(apply_random_edits(rng, original, edits, vocabulary))
                for edits in (0, rng.randint(0, 3))
            ]
    rng.shuffle(lines)
    rows = [
        (rng.randint(-(2**60), 2**60), "\n".join(lines[i : i + 5]))
        for i in range(0, len(lines), 5)
    ]
    actual = index_by_id(dedup_lines(documents(spark, rows), max_edits, min_words))
    assert {
        doc_id: (row.text, row.removed_lines) for doc_id, row in actual.items()
    } == brute_force(rows, max_edits, min_words)


def test_edit_threshold_applies_from_six_words_and_scales_with_line_length(spark):
    rng, lines = random.Random(5), []
    for vocabulary in (["a", "b"], words(rng, 500)):
        for length in (5, 6, 9, 37, 38, 39, 40, 57, 60, 106):
            variants = [rng.choices(vocabulary, k=length)]
            for _ in range(7):
                variants.append(
                    apply_random_edits(
                        rng,
                        rng.choice(variants),
                        rng.randint(1, length // 20 + 2),
                        vocabulary,
                    )
                )
            lines += map(" ".join, variants)
    shortest = words(rng, 38)
    lines += [
        " ".join(shortest),
        " ".join([*shortest[:13], "x", *shortest[13:26], "y", *shortest[26:]]),
    ]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    actual = index_by_id(dedup_lines(documents(spark, rows)))
    assert {
        doc_id: (row.text, row.removed_lines) for doc_id, row in actual.items()
    } == brute_force(rows, 1, 6)


@pytest.fixture
def repeats_and_work(spark, monkeypatch):
    """Provide a function that returns the indices of duplicate lines and the number of candidate pairs verified."""
    original_verify = line_dedup._verified
    candidate_counts = []

    def spy_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    def run(lines):
        candidate_counts.clear()
        duplicates = repeated_lines(
            documents(spark, list(map(" ".join, lines)))
        ).collect()
        return {row.doc_id for row in duplicates}, sum(candidate_counts)

    monkeypatch.setattr(line_dedup, "_verified", spy_verify)
    return run


def test_candidate_pairs_scale_linearly_for_templated_lines(repeats_and_work):
    template = words(random.Random(0), 45)
    lines = [
        [*template[:20], f"a{i}", f"b{i}", f"c{i}", *template[23:]]
        for i in range(2_000)
    ]
    (half_duplicates, half_pairs), (full_duplicates, full_pairs) = repeats_and_work(
        lines[:1_000]
    ), repeats_and_work(lines)
    assert (
        not half_duplicates
        and not full_duplicates
        and full_pairs < min(2.2 * half_pairs, 2 * len(lines))
    )


def test_finds_near_duplicates_far_from_hub_without_comparing_all_pairs(
    repeats_and_work,
):
    # Synthetic boilerplate: a form with six low-cardinality fields and a paragraph with noise at three random positions.
    rng, count = random.Random(1), 500
    form, paragraph = words(rng, 39), words(rng, 70)
    lines = [
        [*(f"{field}{rng.randrange(12)}" for field in "uvwxyz"), *form]
        for _ in range(count)
    ]
    for line_no in range(count):
        noise_positions = rng.sample(range(70), 3)
        lines.append(
            [
                f"n{line_no}" if i in noise_positions else word
                for i, word in enumerate(paragraph)
            ]
        )

    def is_duplicate(line_no):
        line = lines[line_no]
        earlier_lines = lines[line_no // count * count : line_no]
        return any(
            len(set(line) - set(other)) <= 3 and is_near_duplicate(line, other, 1, 6)
            for other in earlier_lines
        )

    (duplicates, num_pairs), sample = repeats_and_work(lines), range(0, len(lines), 10)
    assert duplicates.intersection(sample) == set(
        filter(is_duplicate, sample)
    ) != set() and num_pairs < 2 * len(lines)


def test_candidate_pairs_stay_bounded_for_dense_cluster_around_hub(repeats_and_work):
    # Synthetic boilerplate: a paragraph and variants that replace the words at six of twelve fixed positions.
    rng = random.Random(2)
    paragraph = words(rng, 90)
    edit_sets = [
        set(),
        *map(set, rng.sample(list(combinations(range(0, 84, 7), 6)), 400)),
    ]
    lines = [
        [f"new{i}" if i in positions else word for i, word in enumerate(paragraph)]
        for positions in edit_sets
    ]
    duplicates, num_pairs = repeats_and_work(lines)
    assert duplicates == {
        i
        for i, positions in enumerate(edit_sets)
        if any(len(positions ^ other) <= 4 for other in edit_sets[:i])
    }
    assert num_pairs < 8 * len(lines)


def test_query_removes_all_exact_duplicates_and_reports_removed_lines(spark, data_dir):
    actual = index_by_id(deduplicated_lines(spark, str(data_dir / "sf0.001")))
    seen = {()}
    for doc in (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        row, lines = actual.pop(doc["doc_id"]), doc["text"].split("\n")
        removed_line_nos = [
            int(line_no) for line_no in row.removed_lines.split(",") if line_no
        ]
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
        for line_no, tokens in enumerate(
            tuple(line.encode().split()) for line in lines
        ):
            assert line_no in removed_line_nos or tokens not in seen or not tokens
            seen.add(tokens)
    assert not actual


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_words = words(random.Random(3), 30_000)
    edited_line = " ".join([*long_words[:12_345], "other", *long_words[12_346:]])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(long_words)),
        (21, f"first\n{edited_line}\n one\r"),
        (None, "one"),
    ]
    actual = index_by_id(
        dedup_lines(
            with_placeholder_columns(documents(spark, rows), "line_no", "removed_lines")
        )
    )
    assert [
        actual[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert (actual[21].text, actual[21].removed_lines, actual[21].line_no) == (
        "first",
        [1, 2],
        "own line_no",
    )
    assert (actual[20].removed_lines, actual[None].text) == ([], "one")


def test_keeps_first_variant_and_drops_emptied_documents(spark):
    rows = [
        (doc_id, f"this is page {doc_id} of a long made up list of pages")
        for doc_id in range(2_000)
    ]
    docs = with_placeholder_columns(
        documents(spark, [*rows, rows[0], (-1, ""), (-2, None)]),
        "removed_lines",
        "meta.url",
    )
    deduped_rows = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [row[:2] for row in deduped_rows] == [(-2, None), (-1, ""), rows[0], rows[0]]
    assert {row.removed_lines for row in deduped_rows} == {"own removed_lines"}


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
