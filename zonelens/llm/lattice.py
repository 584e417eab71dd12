"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from zonelens.llm.tasks import expand_counts, get_bytes_and_offsets, prefix_sums
from zonelens.llm.vocabulary import Vocabulary

_CHARACTER_BITS = 21
_END_OF_WORD = (1 << _CHARACTER_BITS) - 1


class PieceFinder:
    """A vocabulary trie with vectorized matching from every character position in a batch of words."""

    def __init__(self, model: bytes) -> None:
        vocabulary = Vocabulary(model)
        self._unknown = vocabulary.library.unk_id()
        prefixes = sorted(
            {
                piece[:length]
                for piece in vocabulary.ids
                for length in range(1, len(piece) + 1)
            }
        )
        states = {"": -1, **{prefix: state for state, prefix in enumerate(prefixes)}}
        # A state's ID is the index of its key, which packs the parent state and the next character.
        self._keys = pd.Index(
            [
                states[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._pieces = np.array([vocabulary.ids.get(prefix, -1) for prefix in prefixes])

    def lattice(self, words: pa.Array) -> Lattice:
        """Build a lattice of all piece matches in `words`. Out-of-vocabulary characters map to the unknown piece."""
        lengths = pc.utf8_length(words).to_numpy()
        characters = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<i4",
        )
        characters = np.insert(characters, prefix_sums(lengths)[1:], _END_OF_WORD)
        starts = np.flatnonzero(characters != _END_OF_WORD)
        states, edges = np.full(len(starts), -1), []
        while len(starts) or not edges:
            states = self._keys.get_indexer(
                states << _CHARACTER_BITS | characters.take(starts + len(edges))
            )
            pieces = np.where(
                states < 0, -1 if edges else self._unknown, self._pieces.take(states)
            )
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero(states >= 0)
            edges.append(
                np.stack(
                    [starts[matched], starts[matched] + len(edges) + 1, pieces[matched]]
                )
            )
            starts, states = starts[active], states[active]
        return Lattice(lengths + 1, *np.concatenate(edges, axis=1))


class Lattice:
    """A segmentation lattice with a node at every character boundary of each word and an edge per matching piece.

    Both public methods take `log_probabilities` with a row per piece and a column per model.
    """

    def __init__(
        self,
        nodes_per_word: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        self._word, self._depth = expand_counts(nodes_per_word)
        self._last_nodes = np.cumsum(nodes_per_word) - 1
        self._starts = starts
        self._stops = stops
        self._pieces = pieces

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations."""
        return self._sweep(self._starts, self._stops, self._depth, log_probabilities)[
            self._last_nodes
        ]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected counts per piece and model, given that each word occurs `word_counts[word, model]` times."""
        distance_to_end = self._depth[self._last_nodes][self._word] - self._depth
        forward = self._sweep(self._starts, self._stops, self._depth, log_probabilities)
        backward = self._sweep(
            self._stops, self._starts, distance_to_end, log_probabilities
        )
        word_ids = self._word[self._stops]
        edge_scores = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._stops]
        )
        edge_counts = (
            np.exp(edge_scores - forward[self._last_nodes][word_ids])
            * word_counts[word_ids]
        )
        return np.column_stack(
            [
                np.bincount(self._pieces, column, len(log_probabilities))
                for column in edge_counts.T
            ]
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        level: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum path probabilities into each node in log space, advancing all words one character at a time."""
        order = np.argsort(level[targets] * len(level) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_offsets[:-1]]
        node_offsets = np.flatnonzero(np.diff(level[nodes], prepend=-1, append=-1))
        log_sums = np.zeros((len(level), weights.shape[1]))
        for start, stop in zip(node_offsets, node_offsets[1:]):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            path_scores = log_sums.take(sources[edges], 0) + weights.take(
                pieces[edges], 0
            )
            log_sums[nodes[start:stop]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:stop] - edges.start
            )
        return log_sums
