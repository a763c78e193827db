"""Parity sketches of sets, and the Jaccard similarity bounds derived from them.

Each element toggles the sketch bit selected by its hash. Shared elements toggle the same bits in both
sketches, so the Hamming distance between two sketches is at most the size of the symmetric difference.

The full sketch has 2 ** 64 bits and is only used through two linear projections that preserve this bound. For
joins, it is split into blocks, each keyed by the XOR of its set bit positions: two sets that differ in at most
d elements match in all but at most d blocks. For filtering candidate pairs, it is folded to a few bits per element.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from dishledger.llm.arrays import (
    Lists,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

_BAND_GROWTH = Fraction(3, 2)
_FOLDED_BITS_PER_ELEMENT = 8


class BlockLayout(NamedTuple):
    """Block count for each (set, size band) pair, and the number of blocks a join may skip."""

    sets: np.ndarray
    bands: np.ndarray
    blocks: np.ndarray
    spare: np.ndarray


class BlockKeys(NamedTuple):
    """Block join keys for each (set, size band) pair, and the number of keys a join may skip."""

    sets: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    keys: Lists


class JaccardBound:
    """Bounds implied by a Jaccard similarity of at least `threshold`, computed in exact integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._shared, self._union = ratio.as_integer_ratio()
        upper_bounds = [8]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / ratio))
            )
        self._band_tops = np.array(upper_bounds)

    def max_difference(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the largest symmetric difference at which two sets of this combined size meet the threshold."""
        return total_size * (self._union - self._shared) // (self._union + self._shared)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check exactly whether two non-empty sets meet the similarity threshold."""
        total_size = len(left) + len(right)
        return total_size - 2 * len(
            np.intersect1d(left, right, assume_unique=True)
        ) <= self.max_difference(total_size)

    def cuts(self, sizes: np.ndarray) -> BlockLayout:
        """Compute each non-empty set's block layout for its size band, and for the band below if it may match there.

        A similar pair is joined in the band of its smaller set. Each band has more blocks than the pigeonhole
        principle requires, so every set can skip its most frequent keys, such as those from boilerplate.
        """
        non_empty = np.flatnonzero(sizes)
        own_bands = np.searchsorted(self._band_tops, sizes[non_empty])
        probes_lower = (
            np.searchsorted(
                self._band_tops, -(-sizes[non_empty] * self._shared // self._union)
            )
            < own_bands
        )
        set_indices = np.concatenate([non_empty, non_empty[probes_lower]])
        bands = np.concatenate([own_bands, own_bands[probes_lower] - 1])
        sizes = sizes[set_indices]
        upper_bounds = self._band_tops[bands]
        block_counts = (
            self.max_difference(upper_bounds + self._largest_partner(upper_bounds))
            * 5
            // 4
            + 8
        )
        required_blocks = (
            self.max_difference(
                sizes
                + np.where(
                    sizes > upper_bounds, upper_bounds, self._largest_partner(sizes)
                )
            )
            + 1
        )
        return BlockLayout(
            set_indices, bands, block_counts, block_counts - required_blocks
        )

    def block_keys(self, sets: Lists) -> BlockKeys:
        """Compute the join key of each block in the layout returned by `cuts`."""
        set_indices, bands, block_counts, spare_counts = self.cuts(sets.sizes)
        sizes = sets.sizes[set_indices]
        offsets = lengths_to_offsets(block_counts)
        elements = sets.values[concat_ranges(sets.offsets[set_indices], sizes)]
        block_indices = (
            (elements >> 33).view(np.int64) * np.repeat(block_counts, sizes)
        ) >> 31
        parities = mix64(
            (np.repeat(bands, block_counts) << 40) + concat_ranges(0, block_counts)
        )
        np.bitwise_xor.at(
            parities, np.repeat(offsets[:-1], sizes) + block_indices, elements
        )
        return BlockKeys(set_indices, bands, spare_counts, Lists(parities, offsets))

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self._union // self._shared


def build_folded_sketches(sets: Lists) -> np.ndarray:
    """Return one row of 64-bit words per set, with the row width sized for the largest set."""
    width = int(sets.sizes.max()) * _FOLDED_BITS_PER_ELEMENT // 64 + 1
    sketches = np.zeros(len(sets.sizes) * width, np.uint64)
    word_indices = owners(sets.sizes) * width + ((sets.values >> 6) % width).view(
        np.int64
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, width)


def hamming_distance(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketch ^ other_sketches).sum(axis=-1, dtype=np.int64)
