"""A unigram subword model and the lattice of all segmentations of a block of words.

Pieces are sampled independently until the end-of-text piece is drawn (Kudo, "Subword Regularization", 2018). A word's
probability is the sum over all its segmentations, computed in log space by the forward algorithm. Pieces never
cross word boundaries, so all words in a block are processed together, one byte position at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tickmart.llm import arrays

# The id of the empty piece, which marks the end of a text.
END_PIECE_ID = 0
# Bytes of input words per lattice. The lattice itself uses about 100 times as much memory.
LATTICE_BYTES = 2**17
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel(NamedTuple):
    """Sorted pieces and their natural log probabilities. Word-initial pieces start with a space."""

    pieces: list[bytes]
    log_probs: np.ndarray


def build_piece_model(scores: Iterable[tuple[bytes, float]]) -> PieceModel:
    """Build a model for lowercased words from ``(piece, log weight)`` pairs.

    Pieces that differ only in ASCII case are merged, and pieces that cannot occur in a word are dropped. The end
    piece and any byte without a piece get the minimum weight, so that every text has non-zero probability.
    """
    merged: dict[bytes, float] = defaultdict(lambda: -np.inf)
    for piece, score in scores:
        merged[piece.lower()] = np.logaddexp(merged[piece.lower()], score)
    fallbacks = dict.fromkeys(
        [b"", *(bytes([byte]).lower() for byte in range(256))],
        min(merged.values(), default=0.0),
    )
    weights = fallbacks | merged
    pieces = sorted(
        piece
        for piece in weights
        if piece.removeprefix(b" ") == b"".join(piece.split())
    )
    log_weights = np.array([weights[piece] for piece in pieces])
    return PieceModel(pieces, log_weights - np.logaddexp.reduce(log_weights))


def read_piece_model(path: str) -> PieceModel:
    """Load pieces and scores from a SentencePiece model file. The file is only needed on the driver.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces by frequency, so they
    are converted to weights using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log(np.searchsorted(np.sort(-scores), -scores, "right"))
    return build_piece_model(
        zip(
            (
                processor.id_to_piece(piece_id)
                .replace(_WORD_START_MARKER, " ")
                .encode()
                for piece_id in ids
            ),
            scores,
        )
    )


class _PathSums:
    """Log-space sums over all paths from one end of each word to each position; ``steps`` gives its distance."""

    def __init__(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        pieces: np.ndarray,
        steps: np.ndarray,
    ):
        order = np.argsort(steps[targets] * len(steps) + targets)
        self._sources = sources[order]
        self._pieces = pieces[order]
        self._bounds = arrays.run_boundaries(targets[order])
        self._places = targets[order[self._bounds[:-1]]]
        self._turns = arrays.run_boundaries(steps[self._places])

    def __call__(self, log_probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Accumulate path sums in place. ``totals`` holds each position's initial log weight, in one or more columns."""
        weights = log_probs[self._pieces].reshape(-1, *[1] * (totals.ndim - 1))
        for start, stop in pairwise(self._turns.tolist()):
            edges = slice(self._bounds[start], self._bounds[stop])
            positions = self._places[start:stop]
            edge_scores = totals[self._sources[edges]] + weights[edges]
            incoming_sums = np.logaddexp.reduceat(
                edge_scores, self._bounds[start:stop] - edges.start
            )
            totals[positions] = np.logaddexp(totals[positions], incoming_sums)
        return totals


class Lattice(NamedTuple):
    """Edges from ``starts`` to ``ends``, labelled with ``pieces``; ``offsets`` delimit each word's positions."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray

    def words(self) -> np.ndarray:
        """Return the word index of each position."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def forward(self) -> _PathSums:
        return _PathSums(
            self.starts,
            self.ends,
            self.pieces,
            np.arange(self.offsets[-1]) - self.offsets[self.words()],
        )

    def backward(self) -> _PathSums:
        return _PathSums(
            self.ends,
            self.starts,
            self.pieces,
            self.offsets[self.words() + 1] - np.arange(self.offsets[-1]),
        )

    def _certain_at(self, positions: np.ndarray) -> np.ndarray:
        totals = np.full(self.offsets[-1], -np.inf)
        totals[positions] = 0
        return totals

    def log_marginals(self, *models: np.ndarray) -> list[np.ndarray]:
        """Return each word's log probability, marginalised over segmentations, for each array of piece scores."""
        forward = self.forward()
        return [
            forward(log_probs, self._certain_at(self.offsets[:-1]))[
                self.offsets[1:] - 1
            ]
            for log_probs in models
        ]

    def edge_uses(self, log_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each edge by forward-backward, given the word frequencies in ``counts``."""
        words = self.words()
        last_positions = self.offsets[1:] - 1
        log_alpha = self.forward()(log_probs, self._certain_at(self.offsets[:-1]))
        log_beta = self.backward()(log_probs, self._certain_at(last_positions))
        edge_words = words[self.starts]
        log_joint = (
            log_alpha[self.starts] + log_probs[self.pieces] + log_beta[self.ends]
        )
        return counts[edge_words] * np.exp(
            log_joint - log_alpha[last_positions][edge_words]
        )


class PieceTrie:
    """A trie stored by level: each prefix has its parent node, its last byte, and its piece id or -1 if it has none."""

    def __init__(self, pieces: list[bytes]):
        piece_ids, parents, self._levels = (
            {piece: piece_id for piece_id, piece in enumerate(pieces)},
            {b"": 0},
            [],
        )
        self.longest = max(map(len, pieces))
        for length in range(1, self.longest + 1):
            prefixes = sorted(
                {piece[:length] for piece in pieces if len(piece) >= length}
            )
            transitions = pa.array(
                [parents[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes],
                pa.int32(),
            )
            self._levels.append(
                (
                    transitions,
                    np.array(
                        [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
                    ),
                )
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}

    def lattice(self, words: pa.Array, word_start: bytes = b" ") -> Lattice:
        """Find all piece occurrences in the binary ``words``. A newline, which no piece contains, ends each traversal."""
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(word_start, words, b"\n", b"")
        )
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        edges = []
        for depth, (transitions, piece_ids) in enumerate(self._levels):
            nodes = (
                pc.index_in(nodes << 8 | data[starts + depth], transitions)
                .fill_null(-1)
                .to_numpy()
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            matches = np.flatnonzero(piece_ids[nodes] >= 0)
            edges.append(
                (
                    starts[matches],
                    starts[matches] + depth + 1,
                    piece_ids[nodes[matches]],
                )
            )
            if not len(nodes):
                break
        return Lattice(*map(np.concatenate, zip(*edges)), offsets)
