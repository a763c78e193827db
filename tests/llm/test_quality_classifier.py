import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dishledger.llm.boosting import BoostingParams, fit_boosted_trees
from dishledger.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    extract_text_features,
    train_classifier,
)
from dishledger.llm.queries import quality_scores, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    junk,
    prose,
    with_placeholder_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [
        (prose if doc_id % 2 else junk)(rng, rng.randint(30, 300))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def forest(spark, texts):
    rows = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return train_classifier(documents(spark, texts), make_labels_df(spark, rows))


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).normal(size=(4_000, 4))
    labels = (samples[:, 0] ** 2 + samples[:, 2] ** 2 < 1.2).astype(int)
    scores = fit_boosted_trees(samples[:3_000], labels[:3_000]).probabilities(
        samples[3_000:]
    )
    assert ((scores >= 0.5) == labels[3_000:]).mean() > 0.97


def test_drops_unseen_low_quality_documents_and_preserves_columns(spark, texts, forest):
    docs = with_placeholder_columns(
        documents(spark, texts), "score", "predicted", "meta.url"
    ).filter("doc_id >= 200")
    actual = index_by_id(drop_low_quality(docs, forest))
    placeholders = "own score", "own predicted", "own meta.url"
    assert actual == {
        doc_id: (doc_id, texts[doc_id], *placeholders) for doc_id in range(201, 300, 2)
    }


def test_scores_edge_case_texts(spark, forest):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")]
    scored = score_quality(
        with_placeholder_columns(documents(spark, rows), "score"), forest
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert score_quality(documents(spark, []), forest).isEmpty()


def test_training_sample_is_independent_of_partitioning(spark, texts):
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    model_a, model_b = (
        train_classifier(
            documents(spark, texts).repartition(n), labels_df, max_training_rows=60
        )
        for n in (1, 5)
    )
    assert np.array_equal(model_a.leaves, model_b.leaves)


def test_score_is_one_half_without_training_labels(spark):
    docs = documents(spark, ["some text"])
    assert (
        score_quality(docs, train_classifier(docs, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    held_out_df = (
        quality_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_text_features_match_python_reference(texts):
    char_classes = [
        rb"a-z",
        rb"A-Z",
        rb"aeiouAEIOU",
        rb"0-9",
        rb" \t",
        rb"\n",
        rb".",
        rb",;:",
        rb"!?",
    ]
    char_classes += [rb"#*$%&|<>@=+^~_\\/", rb"()\[\]{}\"'", rb"\x80-\xff"]
    sample_texts = [*texts[:20], *EDGE_CASE_TEXTS, "x (1) y\n" * 9]
    for text, actual in zip(
        sample_texts, extract_text_features(pa.array(sample_texts))
    ):
        data = (text or "").encode()
        words, lines, size = data.split(), data.split(b"\n"), max(len(data), 1)
        trigrams = set(zip(words, words[1:], words[2:])) or words[:1]
        expected = [
            len(re.findall(b"[%s]" % char_class, data)) / size
            for char_class in char_classes
        ]
        expected += [
            -sum(
                count / size * math.log2(count / size)
                for count in Counter(data).values()
            ),
            len(words),
        ]
        expected += [
            len(data) / max(len(words), 1),
            len(words) / len(lines),
            len(set(words)) / max(len(words), 1),
        ]
        expected += [
            len(trigrams) / max(len(words) - 2, 1),
            len(set(lines)) / len(lines),
        ]
        assert actual.tolist() == pytest.approx(expected)


def test_histogram_trees_match_exact_greedy_reference():
    rng = random.Random(6)
    params = BoostingParams(trees=6, depth=3)
    samples = [tuple(rng.randrange(6) for _ in range(3)) for _ in range(400)]
    labels = [int(a * b + rng.gauss(0, 3) > 2 * c) for a, b, c in samples]

    def sum_grad_hess(rows):
        return sum(probs[row] - labels[row] for row in rows), sum(
            probs[row] * (1 - probs[row]) for row in rows
        )

    def score_nodes(*nodes):
        return sum(
            gradient**2 / (hessian + params.l2)
            for gradient, hessian in map(sum_grad_hess, nodes)
        )

    def split_into_leaves(rows, depth):
        splits = (
            [
                [row for row in rows if (samples[row][feature] > threshold) == is_right]
                for is_right in (False, True)
            ]
            for feature in range(3)
            for threshold in range(5)
        )
        best_split = max(splits, key=lambda children: score_nodes(*children))
        if not depth or score_nodes(*best_split) - score_nodes(rows) <= params.min_gain:
            return [rows]
        return [
            leaf for child in best_split for leaf in split_into_leaves(child, depth - 1)
        ]

    margins = np.full(
        len(labels), math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))
    )
    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-margins))
        for leaf in split_into_leaves(list(range(len(labels))), params.depth):
            gradient, hessian = sum_grad_hess(leaf)
            margins[leaf] -= params.learning_rate * gradient / (hessian + params.l2)
    model = fit_boosted_trees(np.array(samples, float), np.array(labels), params)
    assert model.probabilities(np.array(samples, float)) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
