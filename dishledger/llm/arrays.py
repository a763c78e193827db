"""Array helpers for vectorized word hashing over batches of texts.

Nested lists are stored flattened: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class Lists(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Lists(
            values[is_first[:-1]],
            lengths_to_offsets(segment_sums(is_first[:-1], self.offsets)),
        )


def to_utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text. Null text is treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array, lower: bool = False) -> Lists:
    """Return a 64-bit hash of each word in each text. If `lower` is set, ASCII letters are lowercased first."""
    data, offsets = to_utf8_bytes(texts)
    if lower:
        data = data | ((data - ord("A") < 26).view(np.uint8) * 32)
    in_word = (data != ord(" ")) & (data - ord("\t") > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Lists(
        _hash_bytes(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of `data` in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_word_idx] += segment_sums(
        mix64(chunks ^ mix64(chunk_offsets)), lengths_to_offsets(extra_chunk_counts)
    )
    return mix64(hashes + lengths.view(np.uint64))


class RollingHasher:
    """Hashes any slice of a hash sequence in constant time. Equal slices have equal hashes regardless of position."""

    def __init__(self, hashes: np.ndarray):
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)),
            out=self._prefixes[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, _GOLDEN_GAMMA_INVERSE)
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[stops] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


def build_shingle_sets(words: Lists, shingle_size: int) -> Lists:
    """Return each text's distinct hashed shingles of `shingle_size` words. A shorter text with any words is one shingle."""
    shingle_counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    stops = starts + np.repeat(np.minimum(words.sizes, shingle_size), shingle_counts)
    return Lists(
        RollingHasher(words.values)(starts, stops), lengths_to_offsets(shingle_counts)
    ).distinct()
