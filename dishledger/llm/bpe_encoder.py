"""Byte-pair encoding of a single word by backtracking, without applying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that encoding the pair's concatenated text yields the same two tokens. At each position the encoder picks
the longest token compatible with the previous one, and backtracks if there is none. Every prefix has a
unique encoding, so a failed position is never retried and the running time is linear in the word length
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import math
from array import array
from collections.abc import Sequence
from functools import cached_property

import ahocorasick

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """A BPE word encoder. `vocab` maps token strings to ids, and `merges` lists token string pairs in rank order."""

    def __init__(self, vocab: dict[str, int], merges: Sequence[tuple[str, str]]):
        self._id_count = id_count = max(vocab.values()) + 1
        self._pair_ranks: dict[int, int] = {}
        self._ranks = [-1] * id_count
        self._left_parts = [_NO_TOKEN] * id_count
        self._right_parts = [_NO_TOKEN] * id_count
        reachable = {
            text: token_id for text, token_id in vocab.items() if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right])
            ):
                token_id = reachable[left + right] = vocab[left + right]
                self._left_parts[token_id], self._right_parts[token_id] = (
                    reachable[left],
                    reachable[right],
                )
                self._ranks[token_id] = self._pair_ranks[
                    reachable[left] * id_count + reachable[right]
                ] = rank

        self._lengths = [0] * id_count
        self._shorter = [_NO_TOKEN] * id_count
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token_id in reachable.items():
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
            self._lengths[token_id] = len(text)
            self._automaton.add_word(text, token_id)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word. Every symbol in the word must be in the vocabulary."""
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._known_pairs
        id_count = self._id_count
        word_length = len(word)
        # The longest untried token at each position. Matches are ordered by end index, so longer ones overwrite shorter.
        candidates = [_NO_TOKEN] * word_length
        for end_index, token_id in self._automaton.iter(word):
            candidates[end_index + 1 - lengths[token_id]] = token_id

        token_ids, position = [], 0
        while position < word_length:
            token_id = candidates[position]
            if token_id == _NO_TOKEN:
                position -= lengths[token_ids.pop()]
                continue
            candidates[position] = longest_prefix[token_id]
            if token_ids:
                pair_key = token_ids[-1] * id_count + token_id
                entry = pair_cache[pair_key % _MAX_CACHED_PAIRS]
                if entry != pair_key and (
                    entry == ~pair_key or not self._learn_pair(token_ids[-1], token_id)
                ):
                    continue
            token_ids.append(token_id)
            position += lengths[token_id]
        return token_ids

    @cached_property
    def _known_pairs(self) -> array:
        """Direct-mapped cache: each slot holds its latest pair key, or the bitwise complement if incompatible."""
        empty_slot = self._id_count**2
        return array("q", [empty_slot]) * _MAX_CACHED_PAIRS

    def _learn_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. This is lazy because a full table would have billions of entries."""
        pair_key = left * self._id_count + right
        is_compatible = self._stay_apart(left, right)
        self._known_pairs[pair_key % _MAX_CACHED_PAIRS] = (
            pair_key if is_compatible else ~pair_key
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge across their boundary takes priority.

        Undoes the merges along the boundary in reverse rank order. Ties go to the leftmost merge, so a merge
        across the boundary takes priority over one of equal rank on the right.
        """
        ranks = self._ranks
        pair_ranks = self._pair_ranks
        id_count = self._id_count
        rank_limit = math.inf
        while pair_ranks.get(left * id_count + right, rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._right_parts[left]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = self._left_parts[right]
            else:
                return True
        return False
