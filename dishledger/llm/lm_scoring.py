"""Score documents with an n-gram language model stored in a log-frequency Bloom filter.

A text is tokenised into its words, with A to Z lowercased, followed by one end token. The end token also serves as
the context of the first word. Tokens and n-grams are compared by their 63-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline, struct, xxhash64

from dishledger.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_utf8_bytes,
    hash_words,
)
from dishledger.llm.frequency_filter import (
    FrequencyFilter,
    get_block_ids,
    build_block,
    expected_counts,
    quantise,
)
from dishledger.llm.steps import (
    Columns,
    hint_no_broadcast,
    select_texts_with_id,
    map_cogroups,
    map_groups,
    map_slices,
    save,
)
from dishledger.operators.merge import union_all

_END_TOKEN = np.uint64(0)
_SCORE_SCHEMA = "doc_id long, score double"
_COUNT_BATCH_BYTES = 3 << 20
# Sized to give each block about a million n-grams of each order, which a single task merges in memory.
_TEXT_BYTES_PER_BLOCK = 4 << 20
# Keys are several times larger than their text, so they are shuffled in waves, with only one wave on disk at a time.
_TASK_WAVES = 2


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    Unigrams use add-0.5 smoothing. Each higher-order n-gram is interpolated with the next lower order, using a weight
    that approaches `max_weight` as its context count grows and is half of that at `half_weight_count`. This weight
    already discounts rare contexts, so no n-grams are pruned, not even singletons. A training document is scored
    partly on its own n-grams, so only scores of held-out documents show how well the model predicts.
    """

    order: int = 3
    max_weight: float = 0.3
    half_weight_count: float = 30.0


class TokenTotals(NamedTuple):
    """Total token count and vocabulary size of the training corpus."""

    tokens: int
    vocabulary: int

    @property
    def smoothed(self) -> float:
        """The total token count plus a pseudocount of 0.5 for each distinct token and for the unknown token."""
        return self.tokens + 0.5 * (self.vocabulary + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `blocks` has a row per filter block, with its `bits`, unigram `tokens` and exact `counts`."""

    blocks: DataFrame
    total_blocks: int
    filter_bytes: int
    totals: TokenTotals
    smoothing: Smoothing


class _BlockRange(NamedTuple):
    """The range at index `number` when the filter's blocks are split into `shares` equal ranges."""

    number: int
    shares: int
    total_blocks: int

    def numbers_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the block range that each key belongs to."""
        return get_block_ids(keys, self.total_blocks) * self.shares // self.total_blocks

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self.numbers_of(keys) == self.number


def train_language_model(
    docs: DataFrame, smoothing: Smoothing = Smoothing()
) -> LanguageModel:
    """Train a model on the n-grams of all rows that have an id. Counts are pre-aggregated before the shuffle."""
    texts = select_texts_with_id(docs)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_blocks = max(
        _total_text_bytes(texts) // _TEXT_BYTES_PER_BLOCK, 4 * shuffle_partitions
    )
    schema = (
        "block long, bits binary, tokens array<long>, counts array<long>, n_tokens long"
    )

    def build_wave_blocks(wave: int) -> DataFrame:
        count_fn = partial(
            _count_ngrams,
            order=smoothing.order,
            share=_BlockRange(wave, _TASK_WAVES, total_blocks),
        )
        counts_schema = "block long, keys array<long>, counts array<int>"
        partial_counts = map_slices(
            texts.select("text"), count_fn, counts_schema, size=_COUNT_BATCH_BYTES
        )
        return save(
            map_groups(partial_counts, ["block"], _merge_block_counts, schema),
            "language-model",
        )

    blocks = union_all(map(build_wave_blocks, range(_TASK_WAVES)))
    sizes = blocks.selectExpr(
        "sum(length(bits))", "sum(n_tokens)", "sum(size(counts))"
    ).first()
    filter_bytes, *totals = (size or 0 for size in sizes)
    return LanguageModel(
        blocks, total_blocks, filter_bytes, TokenTotals(*totals), smoothing
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, shard_bytes: int = 64 << 20
) -> DataFrame:
    """Return `doc_id` and `score`, the log10 probability of the text, for each row that has an id.

    The filter grows with the training corpus, so it is broadcast sequentially in shards of about `shard_bytes`.
    Each pass looks up the n-grams in that shard's key range and stores one byte per n-gram, which is used for scoring.
    This scans the texts once per shard; for a filter with hundreds of shards, `score_by_shuffle` is cheaper.
    """
    texts = select_texts_with_id(docs).withColumn("text_hash", xxhash64("text"))
    n_shards = min(model.filter_bytes // shard_bytes + 1, model.total_blocks)
    join_keys = ["doc_id", "text_hash"]
    shards = [
        _BlockRange(shard_id, n_shards, model.total_blocks)
        for shard_id in range(n_shards)
    ]
    shard_levels = union_all(_probe_shard(texts, model, shard) for shard in shards)
    levels_by_text = shard_levels.groupBy(join_keys).agg(
        collect_set(struct("shard", "levels")).alias("answers")
    )
    score_fn = partial(_score_from_shards, model.totals, model.smoothing, shards[0])
    return map_slices(
        texts.join(hint_no_broadcast(levels_by_text), join_keys),
        score_fn,
        _SCORE_SCHEMA,
    )


def score_by_shuffle(
    docs: DataFrame, model: LanguageModel, bundle_bytes: int = 2 << 20
) -> DataFrame:
    """Compute the same scores as `score_documents` without broadcasting, in linear work for any filter size.

    Texts are hash-partitioned into bundles of about `bundle_bytes`, and each bundle looks up its distinct n-grams in
    the filter blocks. A frequent n-gram is requested only once per bundle, which avoids skew across blocks.
    The shuffle is several times the size of the texts.
    """
    texts = select_texts_with_id(docs)
    bundles_per_wave = _total_text_bytes(texts) // (bundle_bytes * _TASK_WAVES) + 1
    bundled_texts = texts.selectExpr(
        f"pmod(xxhash64(doc_id), {bundles_per_wave * _TASK_WAVES}) AS bundle",
        "doc_id",
        "text",
    )
    waves = (
        bundled_texts.filter(f"bundle DIV {bundles_per_wave} = {wave_id}")
        for wave_id in range(_TASK_WAVES)
    )
    block_levels = union_all(
        save(_probe_blocks(wave, bundles_per_wave, model), "levels") for wave in waves
    )
    score_fn = partial(_score_from_lookups, model.totals, model.smoothing)
    return map_cogroups(
        bundled_texts, block_levels, ["bundle"], score_fn, _SCORE_SCHEMA
    )


def score_unigram_baseline(
    docs: DataFrame, model: LanguageModel, broadcast_tokens: int = 4_000_000
) -> DataFrame:
    """Return `n_tokens`, `n_known` (seen in training) and `base_score` per `doc_id`, using exact unigram counts.

    Tokens that make up more than 1 / `broadcast_tokens` of the corpus are broadcast; there can be at most
    `broadcast_tokens` of them. Only the rare tokens are joined, so the join has no hot key.
    """
    vocabulary = model.blocks.selectExpr(
        "inline(arrays_zip(tokens, counts)) AS (token, count)"
    )
    is_common = col("count") > model.totals.tokens // broadcast_tokens
    common_tokens = vocabulary.filter(is_common).toArrow().sort_by("token")
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_tokens.columns]
    )
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, rare array<struct<token: long, times: long>>"
    partial_scores = save(
        map_slices(
            select_texts_with_id(docs),
            partial(_sum_common_tokens, common=common_broadcast),
            schema,
        ),
        "unigrams",
    )

    rare = partial_scores.select("doc_id", inline("rare")).join(
        vocabulary.filter(~is_common), "token"
    )
    rare = rare.repartition("doc_id").distinct().groupBy("doc_id")
    rare = rare.agg(
        F.sum("times").alias("n_rare"),
        expr("sum(times * log10(count + 0.5D)) AS log_rare"),
    )
    doc_totals = (
        partial_scores.drop("rare")
        .dropDuplicates(["doc_id"])
        .join(rare, "doc_id", "left")
        .fillna(0)
    )
    return doc_totals.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + n_rare AS n_known",
        "log_counts + log_rare + (n_tokens - n_known - n_rare) * log10(0.5)"
        f" - n_tokens * log10({model.totals.smoothed!r}D) AS base_score",
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("coalesce(sum(octet_length(text) + 1L), 0)").first()[0]


def _probe_shard(
    texts: DataFrame, model: LanguageModel, shard: _BlockRange
) -> DataFrame:
    """Broadcast one `shard` of the filter and look up the `levels` (quantised counts) of each text's n-grams in it."""
    shard_blocks = model.blocks.filter(
        f"block * {shard.shares} DIV {shard.total_blocks} = {shard.number}"
    )
    bits_by_block = dict(shard_blocks.select("block", "bits").collect())
    filter_broadcast = texts.sparkSession.sparkContext.broadcast(
        FrequencyFilter(bits_by_block, model.total_blocks)
    )
    schema = "doc_id long, text_hash long, shard long, levels string"
    shard_levels = save(
        map_slices(
            texts,
            partial(_probe, filter_broadcast, shard, model.smoothing.order),
            schema,
        ),
        "levels",
    )
    filter_broadcast.destroy()
    return shard_levels


def _probe_blocks(
    bundled_texts: DataFrame, n_bundles: int, model: LanguageModel
) -> DataFrame:
    """Return the `levels` of the requested keys for each `bundle` and `block`, in ascending key order.

    When the texts are larger than the training corpus, requests are salted and blocks replicated to bound group size.
    """
    n_replicas = n_bundles // model.total_blocks + 1
    build_requests = partial(
        _build_block_requests,
        order=model.smoothing.order,
        total_blocks=model.total_blocks,
    )
    requests = map_groups(
        bundled_texts,
        ["bundle"],
        build_requests,
        "bundle long, block long, keys array<long>",
    )
    return map_cogroups(
        requests.withColumn("copy", col("bundle") % n_replicas),
        model.blocks.selectExpr(
            "block", f"explode(sequence(0L, {n_replicas - 1})) AS copy", "bits"
        ),
        ["block", "copy"],
        partial(_lookup_block_levels, total_blocks=model.total_blocks),
        "bundle long, block long, levels array<tinyint>",
    )


class _Ngrams:
    """Hashed n-grams for a batch of texts. `keys[n - 1, i]` is the key of the n-gram that ends at position `i`.

    Each text spans the positions between consecutive `offsets`, and is left-padded with an end token used only
    as context. The lowest bit of a key distinguishes unigrams (0) from higher-order n-grams (1).
    """

    def __init__(self, texts: pa.Array, order: int):
        words = hash_words(texts, lower=True)
        self.offsets = lengths_to_offsets(words.sizes + 2)
        self.keys = np.full((order, self.offsets[-1]), _END_TOKEN)
        self.keys[0, concat_ranges(self.offsets[:-1] + 1, words.sizes)] = (
            words.values << 1
        )
        for row in range(order - 1):
            self.keys[row + 1, 1:] = (
                mix64(self.keys[row, :-1] * GOLDEN_GAMMA + self.keys[0, 1:]) | 1
            )
        token_positions = concat_ranges(0, words.sizes + 2)
        self.is_token = token_positions > 0
        self.within_text = token_positions >= np.arange(order)[:, None]
        self.keys[~self.within_text] = _END_TOKEN

    def levels(self, lookup_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the level of each key, calling `lookup_fn` with the distinct keys in ascending order."""
        distinct_keys, inverse = np.unique(
            self.keys[self.within_text], return_inverse=True
        )
        levels = np.zeros(self.keys.shape, np.int8)
        levels[self.within_text] = lookup_fn(distinct_keys)[inverse]
        return levels

    def counted(self, mask: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys selected by `mask` in ascending order, along with their counts."""
        return np.unique(
            self.keys[self.within_text & self.is_token & mask], return_counts=True
        )


def _split_into_blocks(
    sorted_keys: np.ndarray, total_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the blocks that contain any of the keys, and each block's offsets into `sorted_keys`."""
    block_ids = get_block_ids(sorted_keys, total_blocks)
    offsets = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    return block_ids[offsets[:-1]], offsets


def _count_ngrams(
    docs: pa.RecordBatch, order: int, share: _BlockRange
) -> Iterator[Columns]:
    ngrams = _Ngrams(docs["text"], order)
    keys, counts = ngrams.counted(share.holds(ngrams.keys))
    block_ids, offsets = _split_into_blocks(keys, share.total_blocks)
    if len(keys):
        yield [
            block_ids,
            list_array(keys.view(np.int64), offsets),
            list_array(counts.astype(np.int32), offsets),
        ]


def _merge_block_counts(partial_counts: pa.RecordBatch) -> Columns:
    keys, counts = (
        partial_counts[name].flatten().to_numpy() for name in ("keys", "counts")
    )
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[group_starts]
    counts = np.add.reduceat(counts[sort_order], group_starts, dtype=np.int64)
    is_unigram = keys & 1 == 0
    bits = build_block(keys.view(np.uint64), quantise(counts))
    return [
        partial_counts["block"][:1],
        [bits],
        [keys[is_unigram]],
        [counts[is_unigram]],
        [counts[is_unigram].sum()],
    ]


def _build_block_requests(
    docs: pa.RecordBatch, order: int, total_blocks: int
) -> Columns:
    keys, _ = _Ngrams(docs["text"], order).counted()
    block_ids, offsets = _split_into_blocks(keys, total_blocks)
    return [
        pa.repeat(docs["bundle"][0], len(block_ids)),
        block_ids,
        list_array(keys.view(np.int64), offsets),
    ]


def _lookup_block_levels(
    questions: pa.RecordBatch, block: pa.RecordBatch, total_blocks: int
) -> Columns:
    block_filter = FrequencyFilter(
        {row["block"]: row["bits"] for row in block.to_pylist()}, total_blocks
    )
    keys = questions["keys"]
    levels = block_filter.levels(keys.flatten().to_numpy().view(np.uint64))
    return [
        questions["bundle"],
        questions["block"],
        list_array(levels, lengths_to_offsets(keys.value_lengths().to_numpy())),
    ]


def _score_from_lookups(
    totals: TokenTotals,
    smoothing: Smoothing,
    docs: pa.RecordBatch,
    answers: pa.RecordBatch,
) -> Columns:
    levels = answers.sort_by("block")["levels"].flatten().to_numpy()
    ngrams = _Ngrams(docs["text"], smoothing.order)
    return [
        docs["doc_id"],
        _compute_scores(ngrams, ngrams.levels(lambda _: levels), totals, smoothing),
    ]


def _probe(
    held: Broadcast, shard: _BlockRange, order: int, docs: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the levels of each text's keys in `shard`, in position order. Levels are below 64, so are valid UTF-8."""
    ngrams = _Ngrams(docs["text"], order)
    key_indices = np.flatnonzero(shard.holds(ngrams.keys).T)
    distinct_keys, inverse = np.unique(
        ngrams.keys[key_indices % order, key_indices // order], return_inverse=True
    )
    buffers = (
        np.searchsorted(key_indices, ngrams.offsets * order).astype(np.int32),
        held.value.levels(distinct_keys)[inverse],
    )
    levels = pa.Array.from_buffers(
        pa.string(), len(docs), [None, *map(pa.py_buffer, buffers)]
    )
    yield [docs["doc_id"], docs["text_hash"], np.full(len(docs), shard.number), levels]


def _score_from_shards(
    totals: TokenTotals, smoothing: Smoothing, shards: _BlockRange, docs: pa.RecordBatch
) -> Iterator[Columns]:
    ngrams = _Ngrams(docs["text"], smoothing.order)
    shard_results = docs["answers"].flatten()
    levels_by_shard = shard_results.field("levels").take(
        np.argsort(shard_results.field("shard").to_numpy(), kind="stable")
    )
    shard_ids = (
        shards.numbers_of(ngrams.keys)
        .astype(np.min_scalar_type(shards.shares))
        .T.ravel()
    )
    levels = np.empty(len(shard_ids), np.int8)
    levels[np.argsort(shard_ids, kind="stable")] = to_utf8_bytes(levels_by_shard).values
    yield [
        docs["doc_id"],
        _compute_scores(
            ngrams,
            levels.reshape(-1, smoothing.order).T * ngrams.within_text,
            totals,
            smoothing,
        ),
    ]


def _compute_scores(
    ngrams: _Ngrams, levels: np.ndarray, totals: TokenTotals, smoothing: Smoothing
) -> np.ndarray:
    counts = expected_counts(levels[0])
    probability = np.minimum(counts + 0.5, totals.smoothed) / totals.smoothed
    for higher_order_levels in levels[1:]:
        # Cap each n-gram's count at those of its prefix and suffix, which removes most of the filter's false positives.
        context_counts = np.roll(counts, 1)
        counts = np.minimum(
            expected_counts(higher_order_levels), np.minimum(context_counts, counts)
        )
        weight_per_count = smoothing.max_weight / (
            context_counts + smoothing.half_weight_count
        )
        probability += weight_per_count * (counts - context_counts * probability)
    return segment_sums(np.log10(probability) * ngrams.is_token, ngrams.offsets)


def _sum_common_tokens(docs: pa.RecordBatch, common: Broadcast) -> Iterator[Columns]:
    """Yield each text's token count, common token count, sum of log10(count + 0.5) over those, and rare tokens."""
    ngrams = _Ngrams(docs["text"], 1)
    tokens = ngrams.keys[0, ngrams.is_token].view(np.int64)
    offsets = ngrams.offsets - np.arange(len(ngrams.offsets))
    common_tokens, common_counts = (
        np.append(values, sentinel)
        for values, sentinel in zip(common.value, (2**63 - 1, 0))
    )
    distinct_tokens, inverse = np.unique(tokens, return_inverse=True)
    lookup_indices = np.searchsorted(common_tokens, distinct_tokens)
    counts = np.where(
        common_tokens[lookup_indices] == distinct_tokens,
        common_counts[lookup_indices],
        0,
    )[inverse]

    rare_indices = np.flatnonzero(counts == 0)
    doc_token_keys, term_frequencies = np.unique(
        (np.searchsorted(offsets, rare_indices, "right") - 1 << 32)
        | inverse[rare_indices],
        return_counts=True,
    )
    rare_entries = pa.StructArray.from_arrays(
        [distinct_tokens[doc_token_keys & 0xFFFFFFFF], term_frequencies],
        ["token", "times"],
    )
    yield [
        docs["doc_id"],
        np.diff(offsets),
        segment_sums(counts > 0, offsets),
        segment_sums(np.log10(counts + 0.5) * (counts > 0), offsets),
        list_array(
            rare_entries, np.searchsorted(doc_token_keys >> 32, np.arange(len(offsets)))
        ),
    ]
