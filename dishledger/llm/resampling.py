"""Sample the documents of a raw corpus that most resemble a target corpus, using importance resampling.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the log ratio of its probabilities
under the two models. Taking the top weights after adding Gumbel noise samples without replacement in proportion to
that ratio (Xie et al., "Data selection for language models via importance resampling", 2023). Weights and noise are
fixed-point integers (thousandths of a nat), so the sample is exactly reproducible.

In this module, a word is a run of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.llm import quickselect
from dishledger.llm.arrays import Lists, lengths_to_offsets, segment_sums
from dishledger.llm.steps import (
    Columns,
    hint_no_broadcast,
    select_texts_with_id,
    map_batches,
    map_slices,
    save,
    slice_batches,
)
from dishledger.operators.ordering import add_row_numbers

_UNITS_PER_NAT = 1000
_BYTE_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_SAMPLE_ORDER = ["negated_score", "doc_id"]


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Feature hasher that assigns each space-joined n-gram of 1 to `max_words` words to a bucket by CRC-32."""

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.buckets < 1:
            raise ValueError("max_words and buckets must be at least 1")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, Lists]:
        """Return each text's word count and the bucket indices of its n-grams."""
        words = [
            text.translate(_BYTE_NORMALIZATION_TABLE).split()
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        n_words = np.fromiter(map(len, words), np.int64)
        offsets = lengths_to_offsets(
            sum(
                np.maximum(n_words - extra_words, 0)
                for extra_words in range(self.max_words)
            )
        )
        hashes = np.fromiter(
            map(zlib.crc32, chain.from_iterable(map(self._runs, words))),
            np.int64,
            offsets[-1],
        )
        return n_words, Lists(hashes % self.buckets, offsets)

    def _runs(self, words: list[bytes]) -> Iterator[bytes]:
        higher_order_ngrams = (
            zip(*(words[start:] for start in range(n)))
            for n in range(2, self.max_words + 1)
        )
        return chain(words, map(b" ".join, chain.from_iterable(higher_order_ngrams)))


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `target` to its probability in `raw`, rounded down.

    All rows are counted. Add-one smoothing is applied to every bucket, so either table may be empty.
    """
    target_counts, raw_counts = (
        _bucket_counts(texts, features) + 1.0 for texts in (target, raw)
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame,
    gains: np.ndarray,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features` and `weight` (summed log ratios from `gains`) for rows with an ID."""
    compute_weights = partial(
        _compute_batch_weights,
        features,
        docs.sparkSession.sparkContext.broadcast(gains),
    )
    return map_slices(
        select_texts_with_id(docs),
        compute_weights,
        "doc_id long, n_words long, n_features long, weight long",
    )


def sample_by_weight(
    weighted_df: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add `score` (the weight plus Gumbel noise) and `rank` to the output of `compute_importance_weights`.

    Samples `percent` percent (rounded down) of the rows with at least `min_words` words and ranks them from 1 by
    descending score, then ascending ID. All other rows get a null rank. Duplicate rows are ranked separately.
    Only the sampled rows are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    uniform_sql = f"(bigint(conv(left(sha2(concat('{seed:d}:', doc_id), 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    scored_df = weighted_df.selectExpr(
        "*", f"weight + floor(-{_UNITS_PER_NAT} * ln(-ln({uniform_sql}))) AS score"
    )
    keyed_df = save(scored_df.selectExpr("*", "-score AS negated_score"), "scores")
    is_eligible = f"n_words >= {min_words:d}"
    sample_size = keyed_df.filter(is_eligible).count() * percent // 100
    is_sampled = "false"
    if sample_size:
        cutoff_key = quickselect.kth_smallest(
            keyed_df.filter(is_eligible), _SAMPLE_ORDER, sample_size, seed=seed
        )
        is_sampled = f"{is_eligible} AND NOT {quickselect.build_key_predicate(_SAMPLE_ORDER, '>', cutoff_key)}"
    sampled_df = add_row_numbers(keyed_df.filter(is_sampled), _SAMPLE_ORDER, "rank")
    combined_df = sampled_df.unionByName(
        keyed_df.filter(f"NOT ({is_sampled})"), allowMissingColumns=True
    )
    # Duplicate rows can tie at the cutoff key, so null out any ranks beyond the sample size.
    return combined_df.selectExpr(
        *scored_df.columns, f"IF(rank <= {sample_size}, rank, NULL) AS rank"
    )


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Compute importance weights for `docs` against the `target` texts, then rank them with `sample_by_weight`.

    Null or empty text has no features and a weight of 0. Rows with a null ID are dropped.
    """
    log_ratios = fit_log_ratios(target, select_texts_with_id(docs), features)
    return sample_by_weight(
        compute_importance_weights(docs, log_ratios, features), percent, min_words, seed
    )


def select_sampled_documents(docs: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` that are ranked in `ranked_df`, with their `rank`. Duplicates get the minimum rank."""
    min_ranks_df = (
        ranked_df.filter("rank IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("rank").alias("rank"))
    )
    return docs.drop("rank").join(hint_no_broadcast(min_ranks_df), "doc_id")


def _bucket_counts(texts: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates its texts, so it emits at most one row per bucket."""
    partial_counts = map_batches(
        texts.select("text"),
        partial(_count_features, features),
        "bucket long, features long",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def _count_features(
    features: HashedNgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in slice_batches(batches):
        _, buckets = features.of(batch["text"])
        counts += np.bincount(buckets.values, minlength=features.buckets)
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _compute_batch_weights(
    features: HashedNgramFeatures, gains: Broadcast, docs: pa.RecordBatch
) -> Iterator[Columns]:
    n_words, buckets = features.of(docs["text"])
    yield [
        docs["doc_id"],
        n_words,
        buckets.sizes,
        segment_sums(gains.value[buckets.values], buckets.offsets),
    ]
