"""Executor-side functions for line deduplication: blocking keys that near duplicates must share, and edit distance."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import (
    accumulate,
    chain,
    combinations,
    combinations_with_replacement,
    islice,
)
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishledger.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    RollingHasher,
    list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
    hash_words,
)
from dishledger.llm.steps import Columns, slice_batches

_WORDS_PER_EDIT = 20
# These three only affect performance, not the result.
_FINGERPRINT_WORDS = 7
_VARIANTS_AT_ONCE = 200_000
_VARIANTS_PER_DIFFERENCE = 200


@dataclass(frozen=True)
class EditRule:
    """Edit distance threshold for near-duplicate lines.

    Lines of at least `min_words` words match within `max_edits`, or one edit per 20 words of the longer if greater.
    """

    max_edits: int
    min_words: int

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits must be at least 0 and below min_words")

    def bound(self, longer_size: np.ndarray | int) -> np.ndarray:
        """Return the number of edits allowed between two lines, given the word count of the longer one."""
        return np.maximum(
            longer_size // _WORDS_PER_EDIT * (self.max_edits > 0), self.max_edits
        )

    def reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum edits allowed between a line and any near duplicate, which may be that much longer."""
        return self.bound(sizes + sizes // (_WORDS_PER_EDIT - 1))


def describe_lines(rule: EditRule, docs: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the position, digest and blocking keys of each non-blank line.

    The keys are hashes of word runs, at least one of which is unchanged in any near duplicate.
    """
    lines = pc.split_pattern(docs["text"], "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    words = hash_words(lines.flatten())
    hasher = RollingHasher(words.values)
    non_blank = np.flatnonzero(words.sizes)
    starts = words.offsets[non_blank]
    sizes = words.sizes[non_blank]
    positional_hashes = mix64(
        words.values + GOLDEN_GAMMA * concat_ranges(0, words.sizes).view(np.uint64)
    )

    keys = np.sort(
        np.column_stack(list(_hash_pieces(hasher, starts, sizes, rule.max_edits))),
        axis=1,
    )
    key_mask = np.ones(keys.shape, bool)
    key_mask[:, 1:] = keys[:, 1:] != keys[:, :-1]
    key_mask[(sizes < rule.min_words) | (rule.bound(sizes) > rule.max_edits)] = False
    fingerprints = _winnow_fingerprints(
        hasher, starts, sizes * (sizes >= rule.min_words), rule
    )
    piece_offsets = lengths_to_offsets(key_mask.sum(axis=1))
    keys = np.insert(
        keys[key_mask],
        np.repeat(piece_offsets[1:], fingerprints.sizes),
        fingerprints.values,
    )
    yield [
        np.repeat(docs["doc_id"].to_numpy(), line_counts)[non_blank],
        concat_ranges(0, line_counts)[non_blank].astype(np.int32),
        segment_sums(positional_hashes, words.offsets)[non_blank].view(np.int64),
        hasher(starts, starts + sizes).view(np.int64),
        list_array(keys.view(np.int64), piece_offsets + fingerprints.offsets),
    ]


def run_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Flatten the `keys` produced by `describe_lines`, pairing each key with its line's digest."""
    for lines in slice_batches(batches, "keys", _VARIANTS_AT_ONCE):
        keys = lines["keys"]
        yield keys.flatten().to_numpy(), np.repeat(
            lines["digest_a"].to_numpy(), keys.value_lengths().to_numpy()
        )


def deletion_variants(
    rule: EditRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all deletion variants, each paired with its `line` id."""
    for lines in slice_batches(batches):
        words = hash_words(lines["text"])
        for line_indices, keys in chain(
            _whole_line_variants(rule, words),
            _segment_variants(rule, _hash_word_occurrences(words)),
        ):
            yield keys.view(np.int64), lines["line"].to_numpy()[line_indices]


def close_lines(rule: EditRule, pairs: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each `line` whose `text` is within the edit distance threshold of its `other_text`."""
    line_words, other_words = (_split(pairs[name]) for name in ("text", "other_text"))
    thresholds = rule.bound(
        np.maximum(
            *(
                np.fromiter(map(len, side), np.int64)
                for side in (line_words, other_words)
            )
        )
    )
    yield [
        pairs["line"].filter(
            pa.array(
                map(
                    _is_within_edit_distance,
                    line_words,
                    other_words,
                    thresholds.tolist(),
                ),
                pa.bool_(),
            )
        )
    ]


def differences(rule: EditRule, members: pa.RecordBatch) -> Iterator[Columns]:
    """Yield `other`, `line`, `is_open`, both lines' `reach`, and the symmetric difference of their word multisets.

    Each differing word is a hash, which is odd if only `line` has the word and even if only `other` has it.
    """
    line_words, hub_words = sides = [
        _hash_word_occurrences(hash_words(members[name]))
        for name in ("text", "other_text")
    ]
    row_indices = np.concatenate([owners(side.sizes) for side in sides])
    tagged_hashes = np.concatenate(
        [line_words.values << 1 | 1, hub_words.values << 1]
    ).view(np.int64)
    _, first_indices, counts = np.unique(
        (tagged_hashes >> 1) + mix64(row_indices).view(np.int64),
        return_index=True,
        return_counts=True,
    )
    unmatched = first_indices[counts == 1]
    unmatched = unmatched[np.argsort(row_indices[unmatched])]
    words = list_array(
        tagged_hashes[unmatched],
        np.searchsorted(row_indices[unmatched], np.arange(len(members) + 1)),
    )
    yield [
        *members.select(["other", "line", "is_open"]).columns,
        *(rule.reach(side.sizes) for side in sides),
        words,
    ]


def difference_variants(members: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a row per variant: `line`, `is_open`, `reach`, `key`, and how many `extra` and `lacking` words it deletes.

    `shared` lists, rarest first, the line's differences from its hub that other group members also have; differences
    unique to the line are always deleted. Two lines join on the variant that keeps their first few common differences
    and deletes all preceding ones, or that keeps all common differences and deletes the rest. The deletion counts give
    a lower bound on their edit distance.
    """
    rows = []
    for member in members.to_pylist():
        reach, shared = member["reach"], member["shared"]
        max_kept = _max_kept_differences(member["hub_reach"])
        extra_prefix_sums = list(
            accumulate((word & 1 for word in shared), initial=member["own_extra"])
        )
        n_unique = member["own_extra"] + member["own_lacking"]
        for n_kept in range(
            min(max(n_unique + len(shared) - 2 * reach, 0), max_kept), max_kept + 1
        ):
            for kept_indices in combinations(
                range(min(len(shared), 2 * reach - n_unique + n_kept)), n_kept
            ):
                end, words = (
                    kept_indices[-1] + 1 if n_kept == max_kept else len(shared)
                ), [shared[i] for i in kept_indices]
                n_extra = extra_prefix_sums[end] - sum(word & 1 for word in words)
                n_missing = n_unique + end - n_kept - n_extra
                if n_extra <= reach and n_missing <= reach:
                    key = hash((member["hub"], *words))
                    rows.append(
                        (
                            member["line"],
                            member["is_open"],
                            reach,
                            key,
                            n_extra,
                            n_missing,
                        )
                    )
    if rows:
        yield list(zip(*rows))


def _hash_word_occurrences(words: Lists) -> Lists:
    """Hash each word together with its occurrence number in the line, turning the line's word multiset into a set."""
    line_word_keys = words.values + mix64(owners(words.sizes))
    sort_order = np.argsort(line_word_keys)
    run_lengths = np.diff(
        np.flatnonzero(np.diff(line_word_keys[sort_order])),
        prepend=-1,
        append=len(sort_order) - 1,
    )
    occurrence_numbers = np.empty(len(sort_order), np.uint64)
    occurrence_numbers[sort_order] = concat_ranges(0, run_lengths)
    return Lists(mix64(words.values + occurrence_numbers), words.offsets)


def _max_kept_differences(reach: int) -> int:
    """Return the most differences a variant can keep within the per-line variant budget.

    Keeping more makes it more likely that lines with the same key are near duplicates.
    """
    n_kept = 1
    while (
        reach and comb(2 * reach + n_kept + 1, n_kept + 1) <= _VARIANTS_PER_DIFFERENCE
    ):
        n_kept += 1
    return n_kept


def _hash_pieces(
    hasher: RollingHasher, starts: np.ndarray, sizes: np.ndarray, max_edits: int
) -> Iterator[np.ndarray]:
    """Hash each short line's own pieces, and every span that could match a piece of an equal or shorter near duplicate.

    Some piece `i` is unchanged, with at most `i` edits before it and `max_edits - i` after it, which
    bounds its shift (Li et al., "Pass-Join", 2011).
    """
    n_pieces = max_edits + 1
    for length_diff in range(n_pieces):
        length = sizes - length_diff
        for edits_before in range(n_pieces):
            edits_after = max_edits - edits_before
            for shift in range(
                max(-edits_before, length_diff - edits_after),
                min(edits_before, length_diff + edits_after) + 1,
            ):
                start, stop = (
                    np.clip(length * boundary // n_pieces + shift, 0, sizes)
                    for boundary in (edits_before, edits_before + 1)
                )
                yield hasher(starts + start, starts + stop) + np.uint64(edits_before)


def _winnow_fingerprints(
    hasher: RollingHasher, starts: np.ndarray, sizes: np.ndarray, rule: EditRule
) -> Lists:
    """Fingerprint long lines by taking the minimum shingle hash in each sliding window of words.

    The window size is the run length that any near duplicate must leave unchanged somewhere, so near duplicates
    always share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    is_long = rule.reach(sizes) > rule.max_edits
    n_pieces = rule.bound(sizes) + 1
    window_sizes = np.minimum(
        sizes // n_pieces, _WORDS_PER_EDIT * n_pieces // (n_pieces + 1)
    )
    n_shingles = (sizes - _FINGERPRINT_WORDS + 1) * is_long
    n_windows = (sizes - window_sizes + 1) * is_long
    shingle_starts = concat_ranges(starts, n_shingles)
    hashes = hasher(shingle_starts, shingle_starts + _FINGERPRINT_WORDS)
    window_starts = concat_ranges(lengths_to_offsets(n_shingles)[:-1], n_windows)
    spans = np.repeat(window_sizes - _FINGERPRINT_WORDS, n_windows)
    min_hashes = hashes[window_starts]
    for span in range(1, spans.max(initial=0) + 1):
        hashes = np.minimum(hashes[:-1], hashes[1:])
        span_mask = spans == span
        min_hashes[span_mask] = hashes[window_starts[span_mask]]
    is_new = (min_hashes != np.roll(min_hashes, 1)) | (concat_ranges(0, n_windows) == 0)
    return Lists(
        min_hashes[is_new],
        lengths_to_offsets(segment_sums(is_new, lengths_to_offsets(n_windows))),
    )


def _whole_line_variants(
    rule: EditRule, words: Lists
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deletion variants of short lines. Gap `2i` lies before word `i`, and gap `2i + 1` deletes that word."""
    hasher = RollingHasher(words.values)
    for line_indices, gaps in _iter_gap_combinations(rule, words.sizes):
        run_starts = words.offsets[line_indices]
        keys = np.zeros(len(line_indices), np.uint64)
        for gap in gaps.T:
            keys = mix64(keys) + hasher(
                run_starts, words.offsets[line_indices] + gap // 2
            )
            run_starts = words.offsets[line_indices] + (gap + 1) // 2
        yield line_indices, mix64(keys) + hasher(
            run_starts, words.offsets[line_indices + 1]
        )


def _iter_gap_combinations(
    rule: EditRule, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each short line's index with every gap combination that deletes no word twice, in bounded chunks."""
    short_indices = np.flatnonzero(rule.bound(sizes) == rule.max_edits)
    gap_combinations = (
        (line_index, *gaps)
        for line_index, size in zip(
            short_indices.tolist(), sizes[short_indices].tolist()
        )
        for gaps in combinations_with_replacement(range(2 * size + 1), rule.max_edits)
    )
    while len(
        chunk := np.fromiter(
            chain.from_iterable(islice(gap_combinations, _VARIANTS_AT_ONCE)), np.int64
        )
    ):
        line_indices, gaps = np.hsplit(chunk.reshape(-1, rule.max_edits + 1), [1])
        is_valid = ~((gaps[:, 1:] == gaps[:, :-1]) & (gaps[:, 1:] % 2 == 1)).any(axis=1)
        yield line_indices[is_valid, 0], gaps[is_valid]


def _segment_variants(
    rule: EditRule, words: Lists
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deletion variants of long lines: each segment whole and minus each word, hashed as a bag of words.

    Words are hash-partitioned into segments, so an edit never moves another word. With k edits, at most k // 2 segments
    lose two words and at most k // 2 gain two, so one more segment than their total guarantees a shared variant.
    """
    counts_as_longer, counts_as_shorter = (
        _segment_count(rule, threshold_fn(words.sizes))
        for threshold_fn in (rule.bound, rule.reach)
    )
    for counts in (
        counts_as_longer,
        counts_as_shorter * (counts_as_shorter != counts_as_longer),
    ):
        line_indices = np.flatnonzero(counts)
        counts = counts[line_indices]
        sizes = words.sizes[line_indices]
        hashes = words.values[concat_ranges(words.offsets[line_indices], sizes)]
        segment_ids = np.repeat(lengths_to_offsets(counts)[:-1], sizes) + (
            hashes >> 1
        ).view(np.int64) % np.repeat(counts, sizes)
        segment_hashes = mix64(
            np.repeat(counts, counts) << 32 | concat_ranges(0, counts)
        )
        np.add.at(segment_hashes, segment_ids, hashes)
        yield np.repeat(line_indices, counts), segment_hashes
        yield np.repeat(line_indices, sizes), segment_hashes[segment_ids] - hashes


def _segment_count(rule: EditRule, edits: np.ndarray) -> np.ndarray:
    """Return the number of segments per line, or 0 for short lines.

    Counts are rounded up to three significant bits, so that two counts cover all of a line's near duplicates.
    """
    min_segments = edits | 1
    step = 1 << np.maximum(np.frexp(min_segments)[1] - 3, 0)
    return -(-min_segments // step) * step * (edits > rule.max_edits)


def _split(texts: pa.Array) -> list[list[bytes]]:
    return [text.split() for text in texts.cast(pa.binary()).to_pylist()]


def _is_within_edit_distance(one: list[bytes], other: list[bytes], edits: int) -> bool:
    """Return whether the Levenshtein distance between two word sequences is at most `edits`.

    For each edit count, this tracks the furthest position reached on every alignment diagonal (Ukkonen, 1985). That is
    quadratic in `edits`, so for large thresholds the multiset difference is checked first as a cheap lower bound.
    """
    if (
        edits**2 > len(one)
        and max(
            (Counter(a) - Counter(b)).total() for a, b in ((one, other), (other, one))
        )
        > edits
    ):
        return False
    target_diagonal = len(other) - len(one)
    furthest = {0: -1}
    for cost in range(edits + 1):
        previous = furthest
        furthest = {}
        remaining = edits - cost
        for diagonal in range(
            max(-cost, -len(one), target_diagonal - remaining),
            min(cost, len(other), target_diagonal + remaining) + 1,
        ):
            end = min(len(one), len(other) - diagonal)
            pos = min(
                max(
                    previous.get(diagonal, -2) + 1,
                    previous.get(diagonal + 1, -2) + 1,
                    previous.get(diagonal - 1, -1),
                ),
                end,
            )
            while pos < end and one[pos] == other[pos + diagonal]:
                pos += 1
            furthest[diagonal] = pos
        if furthest.get(target_diagonal) == len(one):
            return True
    return False
