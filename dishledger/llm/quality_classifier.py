"""Score document quality with gradient-boosted trees over document-level text features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from dishledger.llm.arrays import (
    Lists,
    list_array,
    lengths_to_offsets,
    build_shingle_sets,
    to_utf8_bytes,
    hash_words,
)
from dishledger.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from dishledger.llm.steps import (
    Columns,
    add_columns,
    select_texts_with_id,
    save,
    unique_column_name,
)

# Each byte class produces one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "vowel": b"aeiouAEIOU",
    "digit": string.digits.encode(),
    "blank": b" \t",
    "line_feed": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>@=+^~_\\/",
    "bracket": b"()[]{}\"'",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_TABLE = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)

FEATURE_NAMES = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "byte_entropy",
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order."""
    text_bytes = to_utf8_bytes(texts)
    words = hash_words(texts)
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    byte_counts = np.stack(
        [np.bincount(text_bytes.at(row), minlength=256) for row in range(len(texts))]
    )
    byte_lengths = np.maximum(text_bytes.sizes, 1)[:, None]
    word_counts = np.maximum(words.sizes, 1)
    line_counts = pc.list_value_length(lines).to_numpy()
    line_codes = Lists(
        lines.flatten().dictionary_encode().indices.to_numpy(),
        lengths_to_offsets(line_counts),
    )
    return np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_TABLE / byte_lengths,
            -(
                byte_counts
                / byte_lengths
                * np.log2(np.maximum(byte_counts, 1) / byte_lengths)
            ).sum(axis=1),
            words.sizes,
            text_bytes.sizes / word_counts,
            words.sizes / line_counts,
            words.distinct().sizes / word_counts,
            build_shingle_sets(words, 3).sizes / np.maximum(words.sizes - 2, 1),
            line_codes.distinct().sizes / line_counts,
        ]
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a boosted tree classifier on `labels` (`doc_id`, and `quality` 0 or 1).

    Uses at most `max_training_rows` labelled documents, selected by lowest ID hash. Their features are collected
    to the driver, but their text is not. Other label values and labels for unknown documents are ignored, and
    conflicting labels resolve to 0. If there are no labels, the model scores every document 0.5.
    """
    texts = select_texts_with_id(docs)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = _sample_by_hash(
        save(valid_labels.join(texts, "doc_id", "left_semi"), "labels"),
        max_training_rows,
    )

    def compute_features(text_batch: pa.Array) -> Columns:
        return [
            list_array(
                extract_text_features(text_batch).ravel(),
                np.arange(len(text_batch) + 1) * len(FEATURE_NAMES),
            )
        ]

    features_df = add_columns(
        texts.join(broadcast(sampled_labels), "doc_id"),
        compute_features,
        "statistics array<double>",
    )
    training_table = (
        features_df.drop("text").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(training_table["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(
        feature_matrix, training_table["quality"].to_numpy(), params
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5, else 0) without a shuffle."""
    return _with_score(docs, model, "score").withColumn(
        "predicted", expr("int(score >= 0.5)")
    )


def drop_low_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Keep the rows of `docs` that score at least 0.5, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, model, score_col)
        .filter(col(score_col) >= 0.5)
        .drop(score_col)
    )


def _sample_by_hash(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` rows. A loose pre-filter limits the sort to roughly that size."""
    fraction = (1.2 * max_rows + 100) / max(labels.count(), 1)
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(max_rows)
    )


def _with_score(docs: DataFrame, model: BoostedTrees, score_col: str) -> DataFrame:
    return add_columns(
        docs,
        lambda texts: [model.probabilities(extract_text_features(texts))],
        f"{score_col} double",
    )
