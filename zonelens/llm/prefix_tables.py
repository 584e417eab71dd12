"""Vectorized last-token tables (see `pieces`) for batches of short words. All words advance one character per step."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from zonelens.llm.tasks import get_bytes_and_offsets, prefix_sums
from zonelens.llm.vocabulary import Vocabulary

ID_BYTES = 4
# A prime, so that pairs with a token in common are spread over the slots.
PAIR_CACHE_SLOTS = 1_048_573

_CHARACTER_BITS = 21


class PrefixTables:
    """An array-backed Aho-Corasick automaton over the pieces, with a cache of recent `is_compatible` results.

    A pair is encoded as left * size + right. The vocabulary size itself is the sentinel for no token: it precedes a
    word, and is the last token at an out-of-vocabulary character.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        is_compatible: Callable[[int], bool],
        slots: int = PAIR_CACHE_SLOTS,
    ) -> None:
        self._none = sentinel = len(vocabulary.pieces)
        self._test_pair = is_compatible
        self._verdicts = np.full(slots, -1)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._lengths = np.array([*map(len, vocabulary.pieces), 1])
        self._shorter = np.array(
            [
                _lookup_longest_suffix(piece[1:], vocabulary.ids, sentinel)
                for piece in [*vocabulary.pieces, ""]
            ]
        )

        prefixes = sorted(
            {
                piece[:length]
                for piece in vocabulary.ids
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # A state is the index of its transition key, which packs the parent state and the next character.
        self._keys = pd.Index(
            [
                -1,
                *(
                    states[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self._fallback = np.array(
            [_lookup_longest_suffix(prefix[1:], states, 0) for prefix in prefixes]
        )
        self._longest = np.array(
            [
                _lookup_longest_suffix(prefix, vocabulary.ids, sentinel)
                for prefix in prefixes
            ]
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Pack each word's 32-bit ids into a binary value, using byte fallback for out-of-vocabulary characters."""
        data, byte_offsets = get_bytes_and_offsets(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        bounds = prefix_sums(pc.utf8_length(words).to_numpy())
        tokens = self._read_backwards(
            self._fill(code_points, bounds[:-1], bounds[1:]), bounds[:-1], bounds[1:]
        )

        is_lead_byte = data >> 6 != 0b10
        token_per_byte = tokens.take(np.cumsum(is_lead_byte) - 1)
        ids = np.where(
            token_per_byte == self._none,
            self._byte_ids.take(data),
            np.where(is_lead_byte, token_per_byte, -1),
        )
        output_offsets = (ID_BYTES * prefix_sums(ids >= 0)[byte_offsets]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(ids[ids >= 0])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _fill(
        self, code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the last token of the word prefix that ends at each character."""
        last_tokens = np.zeros(len(code_points), np.int64)
        positions = starts
        states = np.zeros(len(starts), np.int64)
        depth = 0
        while len(active := np.flatnonzero(positions < stops)):
            positions = positions.take(active)
            stops = stops.take(active)
            states = self._advance(states.take(active), code_points.take(positions))
            self._settle(last_tokens, positions, self._longest.take(states), depth)
            positions, depth = positions + 1, depth + 1
        return last_tokens

    def _advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        next_states = self._keys.get_indexer(states << _CHARACTER_BITS | code_points)
        if len(unmatched := np.flatnonzero((next_states < 0) & (states > 0))):
            next_states[unmatched] = self._advance(
                self._fallback.take(states.take(unmatched)), code_points.take(unmatched)
            )
        return np.maximum(next_states, 0)

    def _settle(
        self,
        last_tokens: np.ndarray,
        positions: np.ndarray,
        tokens: np.ndarray,
        depth: int,
    ) -> None:
        """Store the compatible piece ending at each position in `last_tokens`.

        Candidates are tried longest first. Exactly one is compatible, so the shortest needs no check.
        """
        while len(positions):
            last_tokens[positions] = tokens
            ambiguous = np.flatnonzero(self._shorter.take(tokens) != self._none)
            positions = positions.take(ambiguous)
            tokens = tokens.take(ambiguous)
            lengths = self._lengths.take(tokens)
            previous_tokens = np.where(
                lengths > depth, self._none, last_tokens.take(positions - lengths)
            )
            incompatible = np.flatnonzero(
                ~self._compatible(previous_tokens * self._none + tokens)
            )
            positions = positions.take(incompatible)
            tokens = self._shorter.take(tokens.take(incompatible))

    def _compatible(self, pairs: np.ndarray) -> np.ndarray:
        """Check pairs through a direct-mapped cache. A slot stores the full pair, with the result in the lowest bit."""
        entries = self._verdicts.take(pairs % len(self._verdicts))
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs.take(misses), return_inverse=True)
            new_entries = new_pairs << 1 | np.fromiter(
                map(self._test_pair, new_pairs.tolist()), bool
            )
            self._verdicts[new_pairs % len(self._verdicts)], entries[misses] = (
                new_entries,
                new_entries.take(inverse),
            )
        return entries & 1 == 1

    def _read_backwards(
        self, last_tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Backtrack to find the token of the full word's encoding that ends at each character, or -1 if none does."""
        tokens = np.full(len(last_tokens), -1, np.int32)
        positions = stops - 1
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions.take(active)
            starts = starts.take(active)
            tokens[positions] = current_tokens = last_tokens.take(positions)
            positions = positions - self._lengths.take(current_tokens)
        return tokens


def _lookup_longest_suffix(text: str, mapping: Mapping[str, int], default: int) -> int:
    """Return the value for the longest suffix of `text` in `mapping`, or `default` if there is none."""
    while text and text not in mapping:
        text = text[1:]
    return mapping.get(text, default)
