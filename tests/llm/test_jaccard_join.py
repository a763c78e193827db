import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishledger.llm import jaccard_join
from dishledger.llm.arrays import Lists, mix64, lengths_to_offsets
from dishledger.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from dishledger.llm.parity_sketch import (
    JaccardBound,
    build_folded_sketches,
    hamming_distance,
)
from dishledger.llm.queries import near_duplicate_groups, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    with_placeholder_columns,
    words,
)


def brute_force(rows, width, threshold):
    """Compare all pairs of shingle sets and merge their groups when Jaccard similarity meets the threshold."""
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
    groups, (numerator, denominator) = {
        doc_id: doc_id for doc_id in shingles
    }, Fraction(str(threshold)).as_integer_ratio()
    for a, b in combinations(shingles, 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and len(shingles[a] & shingles[b]) * denominator
            >= len(shingles[a] | shingles[b]) * numerator
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), groups[doc_id]) for doc_id in shingles
    }


def make_overlapping_sets(shared, only_first, only_second):
    elements = mix64(np.arange(only_first + shared + only_second))
    parts = [elements[: only_first + shared], elements[only_first:]]
    return Lists(
        np.concatenate(parts), lengths_to_offsets([len(part) for part in parts])
    )


@settings(deadline=None)
@given(st.integers(1, 400), st.integers(0, 60), st.integers(0, 60))
def test_hamming_distance_is_at_most_the_symmetric_difference(
    shared, only_first, only_second
):
    assert (
        hamming_distance(
            *build_folded_sketches(
                make_overlapping_sets(shared, only_first, only_second)
            )
        )
        <= only_first + only_second
    )


@settings(deadline=None)
@given(st.integers(1, 3_000), st.floats(0, 1), st.sampled_from([0.3, 0.8, 0.9, 1.0]))
def test_sets_at_threshold_share_blocking_key_after_dropping_spare_keys(
    shared, split, threshold
):
    num_differing = int(shared / Fraction(str(threshold))) - shared
    only_first = round(num_differing * split)
    blocks = JaccardBound(threshold).block_keys(
        make_overlapping_sets(shared, only_first, num_differing - only_first)
    )
    retained_keys = [set(), set()]
    for row, set_index in enumerate(blocks.sets):
        retained_keys[set_index].update(
            sorted(blocks.keys.at(row))[blocks.spare[row] :]
        )
    assert retained_keys[0] & retained_keys[1]


@pytest.mark.parametrize(
    "width, threshold, tile_shingles",
    [(3, 0.9, 250_000), (5, 0.8, 1_500), (1, 0.5, 3_000)],
)
def test_similarity_groups_match_brute_force(spark, width, threshold, tile_shingles):
    rng = random.Random(width)
    vocabulary, texts = words(rng, 3_000), []
    for length in (1, 2, 4, 9, 30, 60, 100, 150, 300):
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(35):
            edits = rng.randint(0, 2 + int(1.5 * length * (1 - threshold) / width))
            variants.append(
                apply_random_edits(rng, rng.choice(variants), edits, vocabulary)
            )
        texts += [
            rng.choice([str.lower, str.title])(" ".join(variant))
            for variant in variants
        ]
    rows = [
        (rng.randint(-(2**60), 2**60), text) for text in texts + EDGE_CASE_TEXTS * 2
    ]
    actual = index_by_id(
        find_similarity_groups(
            documents(spark, rows + rows[::9]), width, threshold, tile_shingles
        )
    )
    assert actual == brute_force(rows, width, threshold)


def test_counts_links_across_tiles_and_exact_duplicates(spark):
    texts = [
        " ".join(f"w{start + i}" for i in range(20))
        for start in [*range(12), 0, 0, 5, 100, 100, 200]
    ]
    texts += ["", ""]
    token_sets = [set(text.split()) for text in texts]
    expected = [
        (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in token_sets)
            - 1
            if left
            else 0
        )
        for left in token_sets
    ]
    actual = index_by_id(
        find_similarity_groups(
            documents(spark, texts), 1, 0.8, tile_shingles=500, count_links=True
        )
    )
    assert {doc_id: row.n_links for doc_id, row in actual.items()} == dict(
        enumerate(expected)
    )
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == brute_force(
        enumerate(texts), 1, 0.8
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    rows = read_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    assert index_by_id(near_duplicate_groups(spark, input_dir)) == brute_force(
        rows, 3, 0.9
    )


def test_deduplicates_large_group_to_one_document(spark):
    rng = random.Random(4)
    short_words = words(rng, 120)
    long_words = words(rng, 40_000)
    texts = [
        " ".join(apply_random_edits(rng, short_words, 1, words(rng, 5)))
        for _ in range(1_500)
    ]
    texts += [
        " ".join(apply_random_edits(rng, long_words, 50, short_words)) for _ in range(2)
    ] + ["", None]
    docs = with_placeholder_columns(
        documents(spark, [*texts, (None, texts[0])]), "component_id", "hub", "meta.url"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert index_by_id(deduped_df).keys() == {0, 1_500, 1_502, 1_503, None}


def test_keys_unique_to_one_document_are_pruned_before_counting(spark, monkeypatch):
    original_with_shared_key = jaccard_join.with_shared_key
    seen_doc_ids = set()

    def spy_with_shared_key(blocks):
        seen_doc_ids.update(
            row.doc_id for row in blocks.select("doc_id").distinct().collect()
        )
        return original_with_shared_key(blocks)

    monkeypatch.setattr(jaccard_join, "with_shared_key", spy_with_shared_key)
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(2_000)) for doc_id in range(20)]
    actual = index_by_id(
        find_similarity_groups(
            documents(spark, [*texts, f"{texts[3]} end"]), threshold=0.99
        )
    )
    assert [actual[doc_id].component_id for doc_id in range(21)] == [*range(20), 3]
    assert seen_doc_ids == {3, 20}


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(documents(spark, [])).isEmpty()
