"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Each count is quantised to its bit length, called its level, and the key is inserted once for each level up to that.
A lookup probes successive levels until one is absent, so a level is never underestimated and only rarely
overestimated. The filter is partitioned by key range into blocks, which tasks build independently.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from dishledger.llm.arrays import mix64, lengths_to_offsets

# These give a false positive rate of about 1% per probe.
_BITS_PER_ENTRY, _HASHES = 10, 5
# Small enough for a batch's working arrays to fit in the CPU cache.
_KEY_BATCH_SIZE = 16_384
_MAX_LEVEL = 63


def get_block_ids(keys: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return the block id of each 64-bit hash. Sorted keys produce sorted block ids."""
    return (((keys >> 32) * np.uint64(num_blocks)) >> 32).view(np.int64)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the range of counts that quantise to each level, or 0 for level 0."""
    return np.where(levels > 0, np.ldexp(0.75, levels.astype(np.int32)) - 0.5, 0)


def build_block(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Build the packed bit array for one block of keys, sized to its number of entries."""
    bits = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 8 * 8 + 64, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _iter_bit_positions(keys, level, np.uint64(len(bits))):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


class FrequencyFilter:
    """A filter loaded with a subset of its `total_blocks` blocks. Keys in missing blocks return level 0."""

    def __init__(self, blocks: Mapping[int, bytes], total_blocks: int):
        self._total_blocks = total_blocks
        self._first_block = min(blocks, default=0)
        buffers = [
            blocks.get(block_id, b"")
            for block_id in range(self._first_block, max(blocks, default=0) + 1)
        ]
        self._bytes = np.frombuffer(b"".join(buffers), np.uint8)
        # An empty sentinel block at each end covers all block ids outside the loaded range.
        self._bit_offsets = 8 * lengths_to_offsets([0, *map(len, buffers), 0])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key. Sorted keys are fastest, since adjacent keys then probe the same block."""
        return np.concatenate(
            [
                self._probe(batch)
                for batch in np.array_split(keys, len(keys) // _KEY_BATCH_SIZE + 1)
            ]
        )

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slot = np.clip(
            get_block_ids(keys, self._total_blocks) - self._first_block + 1,
            0,
            len(self._bit_offsets) - 2,
        )
        starts = self._bit_offsets[slot]
        block_bits = (self._bit_offsets[slot + 1] - starts).view(np.uint64)
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.flatnonzero(block_bits)
        level = 0
        while len(active_idx) and level < _MAX_LEVEL:
            level += 1
            block_starts = starts[active_idx]
            all_set = np.ones(len(active_idx), np.uint8)
            for positions in _iter_bit_positions(
                keys[active_idx], level, block_bits[active_idx]
            ):
                positions += block_starts
                all_set &= self._bytes.take(positions >> 3) >> (
                    positions.astype(np.uint8) & 7
                )
            active_idx = active_idx[all_set.view(bool)]
            levels[active_idx] = level
        return levels


def _iter_bit_positions(
    keys: np.ndarray, level: int, block_bits: np.ndarray | np.uint64
) -> Iterator[np.ndarray]:
    """Yield the bit positions of each key at a level, using double hashing (Kirsch and Mitzenmacher, 2006)."""
    hashes = mix64(keys + np.uint64(level))
    probe_hash = hashes.astype(np.uint32)
    step = (hashes >> 32).astype(np.uint32)
    for _ in range(_HASHES):
        probe_hash += step
        yield ((probe_hash * block_bits) >> 32).view(np.int64)
