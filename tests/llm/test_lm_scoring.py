import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from dishledger.llm.arrays import mix64
from dishledger.llm.frequency_filter import FrequencyFilter, build_block, quantise
from dishledger.llm.lm_scoring import (
    Smoothing,
    score_by_shuffle,
    score_documents,
    train_language_model,
    score_unigram_baseline,
)
from dishledger.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_placeholder_columns,
    words,
)


def tokens(text):
    return (*(text or "").encode().lower().split(), "end")


def exact_score(text, counts, smoothed_total, smoothing=Smoothing()):
    """Compute the model's score using quantised counts from a dictionary, which has no false positives."""

    def get_quantised_count(ngram):
        level = counts[ngram].bit_length()
        return 0.75 * 2**level - 0.5 if level else 0

    sequence, score = ("end", *tokens(text)), 0
    for i in range(1, len(sequence)):
        probability = (get_quantised_count(sequence[i : i + 1]) + 0.5) / smoothed_total
        for start in range(i - 1, max(i - smoothing.order, -1), -1):
            context_count = get_quantised_count(sequence[start:i])
            weight = (
                smoothing.max_weight
                * context_count
                / (context_count + smoothing.half_weight_count)
            )
            probability = (
                weight
                * get_quantised_count(sequence[start : i + 1])
                / (context_count or 1)
                + (1 - weight) * probability
            )
        score += math.log10(probability)
    return score


@pytest.fixture(scope="module")
def texts():
    """Generate synthetic texts from recurring phrases so that context predicts the next word."""
    rng = random.Random(10)
    phrases = [" ".join(words(rng, 4)) for _ in range(60)]
    return [
        " ".join([*rng.choices(phrases, k=25), *words(rng, 5)]).title()
        for _ in range(200)
    ] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_language_model(documents(spark, texts[40:]))


@pytest.fixture(scope="module")
def counts(texts):
    sequences = [("end", *tokens(text)) for text in texts[40:]]
    windows = (
        sequence[max(end - 3, 0) : end]
        for sequence in sequences
        for end in range(2, len(sequence) + 1)
    )
    return Counter(window[start:] for window in windows for start in range(len(window)))


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(40_000))
    levels = quantise(np.random.default_rng(0).zipf(1.6, 40_000) - 1)
    estimates = FrequencyFilter({0: build_block(keys, levels)}, 1).levels(keys)
    assert (estimates >= levels).all() and (estimates > levels).mean() < 0.015


@pytest.mark.parametrize("broadcast_tokens", [1, 300, 10**6])
def test_unigram_baseline_is_exact_for_any_broadcast_limit(
    spark, texts, model, counts, broadcast_tokens
):
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    assert model.totals == (sum(unigram_counts), len(unigram_counts))
    docs = with_placeholder_columns(
        documents(spark, [*texts, (0, texts[0]), (None, "no id")]), "token", "count"
    )
    actual = index_by_id(score_unigram_baseline(docs, model, broadcast_tokens))
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token,] for token in tokens(text)]
        score = sum(
            math.log10(
                (count + 0.5) / (sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1))
            )
            for count in token_counts
        )
        assert actual[doc_id][1:] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score, rel=1e-12),
        )


@pytest.mark.parametrize("bundle_bytes", [2_000, 10**6])
def test_broadcast_and_shuffle_scores_agree_and_approximate_exact_scores(
    spark, texts, model, counts, bundle_bytes
):
    docs = with_placeholder_columns(
        documents(spark, [*texts, (0, texts[0])]), "found", "score"
    )
    broadcast_scores = sorted(score_documents(docs, model).collect())
    assert (
        sorted(score_by_shuffle(docs, model, bundle_bytes).collect())
        == broadcast_scores
    )
    assert (
        sorted(
            score_documents(docs, model, shard_bytes=model.filter_bytes // 2).collect()
        )
        == broadcast_scores
    )
    errors = [
        abs(
            row.score / exact_score(texts[row.doc_id], counts, model.totals.smoothed)
            - 1
        )
        for row in broadcast_scores
    ]
    assert len(broadcast_scores) == len(texts) + 1 and np.mean(errors) < 0.01


@pytest.mark.parametrize("score", [score_by_shuffle, score_documents])
def test_model_learns_word_order_from_singleton_ngrams(spark, score):
    unique_words = [f"word{i}" for i in range(2_000)]
    docs = documents(spark, [" ".join(unique_words), " ".join(reversed(unique_words))])
    scores = dict(
        score(docs, train_language_model(docs.filter("doc_id = 0"))).collect()
    )
    assert scores[0] > scores[1] + len(unique_words)


def test_unseen_text_scores_higher_than_its_shuffled_words(spark, texts, model):
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), len(text.split())))
        for text in texts[:40]
    ]
    scores = dict(
        score_documents(documents(spark, texts[:40] + shuffled), model).collect()
    )
    assert all(scores[doc_id] > scores[doc_id + 40] + 20 for doc_id in range(40))


@pytest.mark.parametrize("score", [score_by_shuffle, score_documents])
def test_empty_model_treats_all_tokens_as_unknown(spark, model, score):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, ["a b"])
    assert score(docs, empty_model).first().score == 0
    assert score_unigram_baseline(docs, empty_model).first() == (0, 3, 0, 0)
    assert score(documents(spark, []), model).isEmpty()


def test_lookups_in_empty_filter_blocks_are_treated_as_unseen(spark, texts):
    sparse_model = train_language_model(documents(spark, ["one one one"]))
    docs = documents(spark, texts[-20:])
    assert index_by_id(score_by_shuffle(docs, sparse_model)) == index_by_id(
        score_documents(docs, sparse_model)
    )


def test_query_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    rows = language_model_scores(spark, str(data_dir / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
