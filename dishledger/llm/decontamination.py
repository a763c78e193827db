"""Find benchmark passages in a corpus using approximate string matching.

By the q-gram lemma, a passage of n characters and a copy with at most e edits share at least
n + 1 - q * (e + 1) q-grams, all on e + 1 adjacent diagonals of their alignment matrix. Shared q-grams are therefore
counted in overlapping diagonal bands, and only bands that reach this threshold are aligned. The filter has no
false negatives (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches", 2006).
The search runs at character level and again at word level, where replacing a word of any length is one edit.

The benchmark is broadcast in blocks of bounded size, so the corpus is never shuffled.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from dishledger.llm.arrays import (
    RollingHasher,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from dishledger.llm.steps import (
    Columns,
    select_texts_with_id,
    map_slices,
    save,
    anti_join_ids,
)
from dishledger.operators.merge import union_all

MATCH_SCHEMA = "doc_id long, item_id long, span_start long, span_end long, n_passages long, edits long"

_SPACE, _TEXT_END = ord(" "), 0
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 100_000


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a document to a benchmark item.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item
    is split into passages of `passage_chars`, one every `stride` characters and one at its end. A document
    matches if it contains a passage with at most `max_edits` insertions, deletions and substitutions. A
    shorter item is a single passage with a smaller edit budget. An item below `min_chars` allows no edits:
    it matches only where a document contains its exact word sequence.

    A document also matches if it contains any `passage_words` consecutive words of an item, or the whole of a
    shorter item of at least `min_words`, with at most `word_edits` inserted, deleted or replaced words.
    """

    passage_chars: int = 64
    stride: int = 8
    max_edits: int = 4
    gram_chars: int = 11
    min_chars: int = 24
    passage_words: int = 13
    word_edits: int = 1
    min_words: int = 10

    def __post_init__(self):
        if (
            not 0 < self.gram_chars <= self.min_chars
            or self.stride < 1
            or self.max_edits < 0
        ):
            raise ValueError(
                "gram_chars must lie between 1 and min_chars, stride above 0 and max_edits at 0 or above"
            )
        if self.gram_chars * (self.max_edits + 1) > self.passage_chars:
            raise ValueError(
                "With so many edits a copy need share no q-gram with its passage; lower gram_chars"
            )
        if not 0 <= self.word_edits < self.min_words <= self.passage_words:
            raise ValueError(
                "word_edits must be at least 0 and below min_words, and that at most passage_words"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edits allowed per passage: proportional to its length, capped so one q-gram stays intact."""
        return np.minimum(
            lengths * self.max_edits // self.passage_chars,
            lengths // self.gram_chars - 1,
        )


class _WordRule(MatchRule):
    """A match rule whose lengths are measured in words. Short items keep the full edit budget."""

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.full_like(lengths, self.max_edits)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with a matching passage.

    `span_start` and `span_end` (code points, end exclusive) enclose the matches, accurate to within their edits.
    `n_passages` counts the item's matched passages, and `edits` is the smallest edit distance. Both refer to
    character-level passages, or to word-level passages if only those match. `short_item` flags an item short
    enough to match by chance. Documents with a null id are skipped; items with a null id are treated as a single
    item with a null `item_id`. The corpus is scanned once per `block_chars` characters of benchmark text;
    if the texts of one id span several blocks, `n_passages` comes from just one of those blocks.
    """
    texts = select_texts_with_id(docs)
    block_matches = []
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        indexes = docs.sparkSession.sparkContext.broadcast(
            [index_type(items, rule) for index_type in _INDEX_TYPES]
        )
        block_matches.append(
            save(
                map_slices(
                    texts,
                    partial(_search_indexes, indexes),
                    f"{MATCH_SCHEMA}, unit long",
                ),
                "leaks",
            )
        )
        indexes.destroy()
    span_aggs = F.min("span_start").alias("span_start"), F.max("span_end").alias(
        "span_end"
    )
    closest = F.min(struct("unit", "edits", "n_passages")).alias("closest")
    matches = (
        union_all(block_matches).groupBy("doc_id", "item_id").agg(*span_aggs, closest)
    )
    metrics = (
        "closest.n_passages",
        "closest.edits",
        f"closest.unit = {_INDEX_TYPES.index(ShortItemIndex)} AS short_item",
    )
    return matches.selectExpr("doc_id", "item_id", "span_start", "span_end", *metrics)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    min_match_chars: int = 16,
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark passage.

    Short-item matches below `min_match_chars`, such as the answer "yes", are ignored.
    """
    matches = find_contamination(docs, benchmark, rule)
    return anti_join_ids(
        docs,
        matches.filter(
            f"NOT short_item OR span_end - span_start >= {min_match_chars:d}"
        ),
    )


def _search_indexes(indexes: Broadcast, docs: pa.RecordBatch) -> Iterator[Columns]:
    for unit, index in enumerate(indexes.value):
        for columns in index.search(docs):
            yield [*columns, np.full(len(columns[0]), unit)]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Stream the distinct benchmark items to the driver in blocks of about `block_chars` characters."""
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    num_partitions = (
        items.selectExpr("coalesce(sum(length(text)), 0)").first()[0] // block_chars + 1
    )
    distinct_items = (
        items.repartition(num_partitions, *items.columns)
        .distinct()
        .sortWithinPartitions(items.columns)
    )
    block, block_size = [], 0
    for item_id, text in distinct_items.toLocalIterator():
        if block and block_size + len(text) > block_chars:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text)
    yield block


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters),
        np.uint32,
    )


class NormalizedTexts:
    """Normalized texts, concatenated into one array of code points with a separator around each text."""

    def __init__(self, texts: list[str]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._separators = lengths_to_offsets([len(text) + 1 for text in texts])
        normalized = _build_normalization_table().take(code_points)
        self._kept = normalized != _SPACE
        self._kept[1:] |= self._kept[:-1].copy()
        self._kept[self._separators] = True
        normalized[self._separators] = _TEXT_END
        self.chars = normalized[self._kept]

    def grams(self, width: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only add candidates, never lose a match."""
        hashes = np.zeros(max(len(self.chars) - width + 1, 0), np.uint32)
        for offset in range(width):
            hashes += self.chars[offset : offset + len(hashes)]
            hashes *= _GRAM_MULTIPLIER
        return hashes

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and stop offsets of each text, excluding any trailing space."""
        separators = np.flatnonzero(self.chars == _TEXT_END)
        return separators[:-1] + 1, separators[1:] - (
            self.chars[separators[1:] - 1] == _SPACE
        )

    def source_offsets(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalized `positions` to character offsets in the original texts at `text_idx`."""
        return np.flatnonzero(self._kept)[positions] - self._separators[text_idx] - 1


class NormalizedWords(NormalizedTexts):
    """Normalized texts tokenized into words, with `chars` holding one 64-bit hash per word."""

    def __init__(self, texts: list[str]):
        super().__init__(texts)
        in_word = self.chars > _SPACE
        is_end = self.chars == _TEXT_END
        self._firsts = np.flatnonzero(is_end | in_word & ~np.roll(in_word, 1))
        self._lasts = np.flatnonzero(is_end | in_word & ~np.roll(in_word, -1))
        self.chars = RollingHasher(self.chars)(self._firsts, self._lasts + 1)
        self.chars[is_end[self._firsts]] = _TEXT_END

    def source_offsets(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the original offsets where the words at `positions[0]` start and those at `positions[1]` end."""
        return super().source_offsets(
            text_idx, np.stack([self._firsts[positions[0]], self._lasts[positions[1]]])
        )


class PassageIndex:
    """A positional q-gram index over the passages of a block of benchmark items."""

    _fold = NormalizedTexts

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule):
        self._rule = rule
        id_to_index = {item_id: index for index, item_id in enumerate(dict(items))}
        self._item_ids = pa.array(list(id_to_index), pa.int64())
        normalized = self._fold([text for _, text in items])
        self._chars = normalized.chars

        starts, stops = normalized.bounds
        max_offsets = np.maximum(stops - starts - rule.passage_chars, 0)
        passage_counts = np.where(
            stops - starts >= rule.min_chars, -(-max_offsets // rule.stride) + 1, 0
        )
        item_idx = owners(passage_counts)
        self._items = np.array(
            [id_to_index[item_id] for item_id, _ in items], np.int64
        )[item_idx]
        self._starts = starts[item_idx] + np.minimum(
            concat_ranges(0, passage_counts) * rule.stride, max_offsets[item_idx]
        )
        self._stops = np.minimum(self._starts + rule.passage_chars, stops[item_idx])

        grams = normalized.grams(rule.gram_chars)
        self._places = np.argsort(grams).astype(np.int32)
        self._grams = grams[self._places]
        # Prefilter on the leading hash bits: a single table lookup rejects nearly every q-gram of a document.
        self._shift = 32 - min(len(grams).bit_length() + 6, 25)
        self._may_occur = np.zeros(2 ** (32 - self._shift), bool)
        self._may_occur[grams >> self._shift] = True

    def search(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the matches for a batch of documents as `MATCH_SCHEMA` columns."""
        normalized = self._fold(docs["text"].to_pylist())
        chunks = [
            self._align(normalized, *self._dense_bands(normalized, *hits))
            for hits in self._shared_grams(normalized)
        ]
        if not any(matches.size for matches in chunks):
            return
        text_idx, passage_idx, start, stop, edits = np.concatenate(chunks, axis=1)
        order = np.lexsort([passage_idx, text_idx])
        text_idx, passage_idx, item_idx = (
            text_idx[order],
            passage_idx[order],
            self._items[passage_idx[order]],
        )
        is_new_text = np.diff(text_idx, prepend=-1) != 0
        group_starts = np.flatnonzero(
            is_new_text | (np.diff(item_idx, prepend=-1) != 0)
        )
        spans = np.stack(
            [
                np.minimum.reduceat(start[order], group_starts),
                np.maximum.reduceat(stop[order], group_starts) - 1,
            ]
        )
        first_char, last_char = normalized.source_offsets(text_idx[group_starts], spans)
        yield [
            docs["doc_id"].take(text_idx[group_starts]),
            self._item_ids.take(item_idx[group_starts]),
            first_char,
            last_char + 1,
            np.add.reduceat(
                is_new_text | (np.diff(passage_idx, prepend=-1) != 0), group_starts
            ),
            np.minimum.reduceat(edits[order], group_starts),
        ]

    def _shared_grams(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document positions and item positions that share a q-gram.

        Repetitive text produces many hits, so they are yielded in chunks that overlap by the maximum match length.
        """
        grams = normalized.grams(self._rule.gram_chars)
        positions = np.flatnonzero(self._may_occur.take(grams >> self._shift))
        hit_starts = np.searchsorted(self._grams, grams[positions])
        counts = np.searchsorted(self._grams, grams[positions], "right") - hit_starts
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(counts) // _HITS_AT_ONCE, prepend=-1)
        )
        overlap = self._rule.passage_chars + self._rule.max_edits
        for start, stop in pairwise([*chunk_starts, len(positions)]):
            chunk = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            yield np.repeat(positions[chunk], counts[chunk]), self._places[
                concat_ranges(hit_starts[chunk], counts[chunk])
            ]

    def _dense_bands(
        self, normalized: NormalizedTexts, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, passage index and lowest diagonal of each band that meets the q-gram threshold."""
        width = self._rule.gram_chars
        step = self._rule.max_edits + 1
        first_passages = np.searchsorted(self._stops, item_pos + width)
        counts = np.maximum(
            np.searchsorted(self._starts, item_pos, "right") - first_passages, 0
        )
        passage_idx = concat_ranges(first_passages, counts)
        text_idx = np.repeat(
            np.searchsorted(normalized.bounds[0][1:], doc_pos, "right"), counts
        )
        band = (
            np.repeat(doc_pos - item_pos, counts) + self._starts[passage_idx]
        ) // step
        # A band spans two steps, so any `step` adjacent diagonals lie within one band.
        hits = np.stack(
            [
                np.concatenate([band, band - 1]),
                np.tile(text_idx * len(self._starts) + passage_idx, 2),
            ]
        )
        hits = hits[:, np.lexsort(hits)]
        group_starts = np.flatnonzero(np.diff(hits, prepend=-1).any(axis=0))
        text_idx, passage_idx = np.divmod(hits[1, group_starts], len(self._starts))
        lengths = self._stops[passage_idx] - self._starts[passage_idx]
        is_dense = np.diff(
            group_starts, append=hits.shape[1]
        ) >= lengths + 1 - width * (self._rule.budget(lengths) + 1)
        return (
            text_idx[is_dense],
            passage_idx[is_dense],
            hits[0, group_starts[is_dense]] * step,
        )

    def _align(
        self,
        normalized: NormalizedTexts,
        text: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances, returning the text, passage, start, stop and edits of bands within budget."""
        if not len(text):
            return np.empty((5, 0), np.int64)
        margin = self._rule.max_edits
        lengths = self._stops[passage] - self._starts[passage]
        text_start, text_stop = (bound[text] for bound in normalized.bounds)
        band_offsets = np.arange(2 * (margin + 1) + 2 * margin)[:, None]
        diagonals = diagonal - margin + band_offsets
        costs = np.zeros(diagonals.shape, np.int64)
        for row in range(lengths.max()):
            pos = diagonals + row
            expected = self._chars.take(self._starts[passage] + row, mode="clip")
            row_costs = costs + (
                (normalized.chars.take(pos, mode="clip") != expected)
                | (pos < text_start)
                | (pos >= text_stop)
            )
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(row_costs - band_offsets) + band_offsets,
                costs,
            )
        edits = costs.min(axis=0)
        start = diagonals[0] + costs.argmin(axis=0)
        matches = np.stack(
            [
                text,
                passage,
                *np.clip([start, start + lengths], text_start, text_stop),
                edits,
            ]
        )
        return matches[:, edits <= self._rule.budget(lengths)]


class WordIndex(PassageIndex):
    """A word-level passage index, with a passage starting at each word and edits counted in words."""

    _fold = NormalizedWords

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule):
        starts, stops = NormalizedTexts([text for _, text in items]).bounds
        eligible_items = [
            item
            for item, length in zip(items, stops - starts)
            if length >= rule.min_chars
        ]
        gram_words = rule.min_words // (rule.word_edits + 1)
        super().__init__(
            eligible_items,
            _WordRule(
                rule.passage_words, 1, rule.word_edits, gram_words, rule.min_words
            ),
        )


class ShortItemIndex:
    """An exact-match index of the items below `min_chars`, keyed by a hash of each item's words."""

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule):
        texts = [text for _, text in items]
        (char_starts, char_stops), words = NormalizedTexts(
            texts
        ).bounds, NormalizedWords(texts)
        starts, stops = words.bounds
        short_idx = np.flatnonzero(
            (char_stops - char_starts < rule.min_chars) & (stops > starts)
        )
        hashes = RollingHasher(words.chars)(starts[short_idx], stops[short_idx])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._widths = np.unique((stops - starts)[short_idx])
        self._item_ids = pa.array(
            [items[index][0] for index in short_idx[order]], pa.int64()
        )

    def search(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield `MATCH_SCHEMA` columns with one row per occurrence of an item in a batch of documents."""
        if not len(self._widths):
            return
        normalized = NormalizedWords(docs["text"].to_pylist())
        hasher = RollingHasher(normalized.chars)
        for width in self._widths:
            positions = np.arange(len(normalized.chars) - width + 1)
            window_hashes = hasher(positions, positions + width)
            hit_starts = np.searchsorted(self._hashes, window_hashes)
            counts = np.searchsorted(self._hashes, window_hashes, "right") - hit_starts
            match_pos = np.repeat(positions, counts)
            text_idx = np.searchsorted(normalized.bounds[0][1:], match_pos, "right")
            first_char, last_char = normalized.source_offsets(
                text_idx, np.stack([match_pos, match_pos + width - 1])
            )
            ids = docs["doc_id"].take(text_idx), self._item_ids.take(
                concat_ranges(hit_starts, counts)
            )
            yield [
                *ids,
                first_char,
                last_char + 1,
                np.ones_like(match_pos),
                np.zeros_like(match_pos),
            ]


_INDEX_TYPES = (PassageIndex, WordIndex, ShortItemIndex)
