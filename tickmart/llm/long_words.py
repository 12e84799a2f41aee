"""Exact lattice marginals for words of any length, such as encoded blobs, separator lines and unspaced scripts.

Processed naively, such a word would need one step per byte and its whole lattice in memory. However, the forward
recursion looks back no further than the longest piece. A small transfer matrix therefore maps the forward scores of
the last positions before a segment to those of the segment's own last positions, and it depends only on the segment's
bytes and a few preceding ones. The matrices of the distinct segments are computed in vectorised blocks, and the
recursion then takes one step per segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmart.llm.lattice import LATTICE_BYTES, Lattice, PieceTrie

# Longer words are split into segments of this size. The value affects results only through rounding.
SEGMENT_BYTES = 2**10

# The piece id and the expected count of each edge.
EdgeCounts = tuple[np.ndarray, np.ndarray]


class _Segments:
    """The lattice edges that end in a block of segments, each prefixed with the left context a piece can span.

    Paths enter from one of the last positions before a segment, with one column per entry position. Entries and
    exits are indexed in reverse order.
    """

    def __init__(self, trie: PieceTrie, segments: pa.Array):
        lattice = trie.lattice(segments, word_start=b"")
        lookback = np.arange(trie.longest)
        boundaries = lattice.offsets[:-1] + lookback[-1]
        edge_boundaries = boundaries[lattice.words()[lattice.starts]]
        in_segment = lattice.ends > edge_boundaries
        self._lattice = Lattice(
            lattice.starts[in_segment],
            lattice.ends[in_segment],
            lattice.pieces[in_segment],
            lattice.offsets,
        )
        self._forward = self._lattice.forward()
        self.width = (edge_boundaries - lattice.starts)[in_segment].max() + 1
        self._entries = boundaries[:, None] - lookback[: self.width]
        self._exits = lattice.offsets[1:, None] - 1 - lookback

    def _no_paths(self) -> np.ndarray:
        return np.full((self._lattice.offsets[-1], self.width), -np.inf)

    def _from_entries(self, log_probs: np.ndarray) -> np.ndarray:
        alpha = self._no_paths()
        alpha[self._entries, np.arange(self.width)] = 0
        return self._forward(log_probs, alpha)

    def transfers(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the total log probability of all paths, indexed by segment, exit and entry."""
        return self._from_entries(log_probs)[self._exits]

    def edge_uses(self, log_probs: np.ndarray, outside: np.ndarray) -> EdgeCounts:
        """Return expected edge counts, given the words' ``outside`` log weights by segment, exit and entry."""
        starts, ends, piece_ids, _ = self._lattice
        exit_scores = self._no_paths()
        weights = log_probs[piece_ids]
        exit_scores[self._exits] = outside[:, :, : self.width]
        by_entry = zip(
            self._from_entries(log_probs).T,
            self._lattice.backward()(log_probs, exit_scores).T,
        )
        return piece_ids, sum(
            np.exp(alpha[starts] + weights + beta[ends]) for alpha, beta in by_entry
        )


def _propagate_chain(transfers: np.ndarray, chain: list[int]) -> np.ndarray:
    """Return the cumulative log scores of the last positions before each segment of ``chain``, and at its end."""
    scores = np.full((len(chain) + 1, transfers.shape[-1]), -np.inf)
    scores[0, 0] = 0
    for step, segment_id in enumerate(chain):
        scores[step + 1] = np.logaddexp.reduce(
            transfers[segment_id] + scores[step], axis=1
        )
    return scores


class LongWords:
    """Binary ``words`` as chains of segments. Segments are deduplicated per word, so periodic runs are cheap."""

    def __init__(
        self, trie: PieceTrie, words: pa.Array, segment_bytes: int = SEGMENT_BYTES
    ):
        size, overlap, distinct = max(segment_bytes, trie.longest), trie.longest - 1, []
        self._trie = trie
        self._at_once = LATTICE_BYTES // size + 1
        self._chains = []
        for word in words.to_pylist():
            padded, segment_ids = b"\n" * overlap + b" " + word, {}
            segments = (
                padded[start : start + overlap + size]
                for start in range(0, len(word) + 1, size)
            )
            self._chains.append(
                [
                    segment_ids.setdefault(segment, len(distinct) + len(segment_ids))
                    for segment in segments
                ]
            )
            distinct += segment_ids
        self._distinct = pa.array(distinct, pa.binary())

    def _blocks(self) -> Iterator[tuple[slice, _Segments]]:
        for start in range(0, len(self._distinct), self._at_once):
            block_slice = slice(start, start + self._at_once)
            yield block_slice, _Segments(self._trie, self._distinct[block_slice])

    def _transfers(self, *models: np.ndarray) -> np.ndarray:
        transfers = np.full(
            (len(models), len(self._distinct), self._trie.longest, self._trie.longest),
            -np.inf,
        )
        for block_slice, block in self._blocks():
            transfers[:, block_slice, :, : block.width] = list(
                map(block.transfers, models)
            )
        return transfers

    def log_marginals(self, *models: np.ndarray) -> list[np.ndarray]:
        """Return each word's log probability, summed over all segmentations, under each model's piece scores."""
        return [
            np.array(
                [_propagate_chain(transfers, chain)[-1, 0] for chain in self._chains]
            )
            for transfers in self._transfers(*models)
        ]

    def edge_uses(
        self, log_probs: np.ndarray, counts: np.ndarray
    ) -> Iterator[EdgeCounts]:
        """Yield the expected edge counts of each block, weighted by the word frequencies in ``counts``."""
        [transfers] = self._transfers(log_probs)
        outside = np.full_like(transfers, -np.inf)
        for chain, count in zip(self._chains, counts):
            alpha = _propagate_chain(transfers, chain)
            beta = _propagate_chain(transfers.swapaxes(1, 2), chain[::-1])[::-1]
            for segment_id, entry_scores, exit_scores in zip(
                chain, alpha - alpha[-1, 0] + np.log(count), beta[1:]
            ):
                outside[segment_id] = np.logaddexp(
                    outside[segment_id], exit_scores[:, None] + entry_scores
                )
        for block_slice, block in self._blocks():
            yield block.edge_uses(log_probs, outside[block_slice])


def _is_long_word(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > SEGMENT_BYTES


def log_marginals(trie: PieceTrie, words: pa.Array, *models: np.ndarray) -> np.ndarray:
    """Return the log marginal probabilities of a block of ``words`` of any length, with one row per model."""
    scores = np.empty((len(models), len(words)))
    is_long = _is_long_word(words)
    scores[:, ~is_long] = trie.lattice(words.filter(~is_long)).log_marginals(*models)
    scores[:, is_long] = LongWords(trie, words.filter(is_long)).log_marginals(*models)
    return scores


def edge_uses(
    trie: PieceTrie, words: pa.Array, log_probs: np.ndarray, counts: np.ndarray
) -> Iterator[EdgeCounts]:
    """Yield the expected edge counts for a block of ``words`` of any length, weighted by their ``counts``."""
    is_long = _is_long_word(words)
    short_lattice = trie.lattice(words.filter(~is_long))
    yield short_lattice.pieces, short_lattice.edge_uses(log_probs, counts[~is_long])
    yield from LongWords(trie, words.filter(is_long)).edge_uses(
        log_probs, counts[is_long]
    )
