"""Bidirectional FM-index over a vocabulary shard, with batched search for words at edit distance 1.

The words are concatenated into one circular text, each preceded by a delimiter. A pattern is represented by two
intervals of equal size: its ranks among the sorted rotations of that text and among those of the reversed text.
Each Burrows-Wheeler transform extends the pattern by one letter in one direction, and the count of smaller letters
keeps the other interval in sync (Lam et al., "High Throughput Short Read Alignment via Bi-directional BWT", 2009).

For very long words, the search skips over long non-branching stretches in a single step and recovers the
intervals by binary search over the same rotations.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmart.llm import arrays

LEFT, RIGHT = -1, 1
_DELIMITER = 0
# Number of single-letter steps that cost about as much as one binary-search skip. Affects performance only.
_STEPS_PER_LEAP = 128
# Big-endian, so that bytewise comparison matches letter order.
_ORDERED = np.dtype(">u4")


def _sort_rotations(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted rotations. Each pass sorts by as many previous ranks as fit in a key."""
    ranks, span = text.astype(np.int64), 1
    while True:
        bits, keys = int(ranks.max()).bit_length(), 0
        for part in range(63 // bits):
            keys = keys << bits | np.roll(ranks, -part * span)
        order = np.argsort(keys)
        is_distinct = np.diff(keys[order]) != 0
        if is_distinct.all():
            return order
        ranks[order], span = arrays.lengths_to_offsets(is_distinct), span * (63 // bits)


class _BurrowsWheelerTransform:
    """Burrows-Wheeler transform of a text, stored as a wavelet matrix so that it stays compact for any alphabet."""

    def __init__(self, text: np.ndarray):
        self._closed = np.append(text, text[:1])
        self._rotations = _sort_rotations(text).astype(np.int32)
        letters = text[self._rotations - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = letters >> bit & 1 == 0
            self._levels.append(
                (bit, arrays.lengths_to_offsets(is_zero).astype(np.int32))
            )
            letters = np.concatenate([letters[is_zero], letters[~is_zero]])
        self._shifts = arrays.lengths_to_offsets(np.bincount(letters)).astype(np.int32)
        run_starts = arrays.run_boundaries(letters)[:-1]
        self._shifts[letters[run_starts]] -= run_starts

    def prepend(
        self, low: np.ndarray, sizes: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend a letter to each pattern; return the new intervals and the counts of smaller preceding letters."""
        num_smaller = np.zeros_like(sizes)
        for bit, zero_ranks in self._levels:
            is_set = letters >> bit & 1
            zeros_before = zero_ranks[low]
            num_zeros = zero_ranks[low + sizes] - zeros_before
            num_smaller += is_set * num_zeros
            low = zeros_before + is_set * (zero_ranks[-1] + low - 2 * zeros_before)
            sizes = num_zeros + is_set * (sizes - 2 * num_zeros)
        return low + self._shifts[letters], sizes, num_smaller

    def letters_before(
        self, low: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct letters that precede each pattern, along with the index of that pattern."""
        high, pattern_ids, letters = (
            low + sizes,
            np.arange(len(low)),
            np.zeros_like(low),
        )
        for bit, zero_ranks in self._levels:
            bounds = [(bound, zero_ranks[bound]) for bound in (low, high)]
            low, high = (
                np.append(zeros_before, zero_ranks[-1] + bound - zeros_before)
                for bound, zeros_before in bounds
            )
            non_empty = np.flatnonzero(low < high)
            low, high = low[non_empty], high[non_empty]
            pattern_ids = np.tile(pattern_ids, 2)[non_empty]
            letters = np.append(letters, letters | 1 << bit)[non_empty]
        return letters, pattern_ids

    def beginning(self, rank: int, length: int) -> np.ndarray:
        """Return the first ``length`` letters of the rotation at ``rank``, stopping at the text's final delimiter."""
        return self._closed[self._rotations[rank] :][:length]

    @cached_property
    def _bytes(self) -> bytes:
        return self._closed.astype(_ORDERED).tobytes()

    def interval(self, pattern: np.ndarray) -> tuple[int, int]:
        """Return the first rank and count of the rotations starting with ``pattern``, which must lie within one word."""
        target = pattern.astype(_ORDERED).tobytes()

        def get_prefix(start: np.int32) -> bytes:
            offset = int(start) * _ORDERED.itemsize
            return self._bytes[offset : offset + len(target)]

        low = bisect_left(self._rotations, target, key=get_prefix)
        return low, bisect_right(self._rotations, target, low, key=get_prefix) - low


class _Matches(NamedTuple):
    """Partial matches: each pattern's query ``word``, next letter position (``place``), ``length`` and intervals."""

    word: np.ndarray
    place: np.ndarray
    length: np.ndarray
    low: np.ndarray
    mirrored_low: np.ndarray
    size: np.ndarray

    def take(self, indices: np.ndarray) -> _Matches:
        return _Matches(*(values[indices] for values in self))


def _concat_matches(parts: list[_Matches]) -> _Matches:
    return _Matches(*map(np.concatenate, zip(*parts)))


class BidirectionalIndex:
    """Bidirectional FM-index over ``words``, which must be distinct, non-empty and sorted.

    Rotations that start with a delimiter sort first, in word order, so the interval of a complete word starts at
    that word's index.
    """

    def __init__(self, words: pa.Array):
        code_points = arrays.code_points(arrays.flatten_bytes(words)[0])
        offsets = arrays.lengths_to_offsets(pc.utf8_length(words))
        letters = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(letters, offsets, _DELIMITER)
        self._starts = offsets + np.arange(len(offsets)) + 1
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(self._text[:-1]),
            RIGHT: _BurrowsWheelerTransform(self._text[:0:-1]),
        }

    def _extend(
        self, matches: _Matches, letters: np.ndarray, direction: int
    ) -> _Matches:
        low, other_low = (matches.mirrored_low, matches.low)[::direction]
        low, sizes, num_smaller = self._transforms[direction].prepend(
            low, matches.size, letters
        )
        return _Matches(
            matches.word,
            matches.place + direction,
            matches.length + 1,
            *(other_low + num_smaller, low)[::direction],
            sizes,
        )

    def _leap(self, matches: _Matches, counts: np.ndarray, direction: int) -> _Matches:
        """Extend each pattern by the next ``counts`` letters of its word. All input patterns must occur in the text."""
        forward_bwt = self._transforms[LEFT]
        reverse_bwt = self._transforms[RIGHT]
        intervals = []
        for position, length, low, count in zip(
            matches.place, matches.length, matches.low, counts
        ):
            extension = self._text[position::direction][:count][::direction]
            pattern = np.concatenate(
                [forward_bwt.beginning(low, length), extension][::direction]
            )
            intervals.append(
                (forward_bwt.interval(pattern)[0], *reverse_bwt.interval(pattern[::-1]))
            )
        interval_fields = np.array(intervals, np.int32).reshape(-1, 3).T
        return _Matches(
            matches.word,
            matches.place + direction * counts,
            matches.length + counts,
            *interval_fields,
        )

    def _letters_left(self, places: np.ndarray, direction: int) -> np.ndarray:
        """Count the letters from each position up to and including the next delimiter in ``direction``."""
        delimiters = self._starts - 1
        nearest = (
            np.searchsorted(delimiters, places)
            if direction == RIGHT
            else np.searchsorted(delimiters, places + 1) - 1
        )
        return direction * (delimiters[nearest] - places) + 1

    def _letters_without_choice(self, matches: _Matches, direction: int) -> np.ndarray:
        """For prefixes or suffixes shared by several words, count the next letters where no edit can yield a match.

        These are the letters common to all of those words. However, a deletion only becomes visible at the end of a
        run of identical letters, so a rightward search must stop at the start of that run.
        """
        bwt = self._transforms[-direction]
        lows = matches.low if direction == RIGHT else matches.mirrored_low
        max_lengths = matches.length + self._letters_left(matches.place, direction)
        counts = []
        for position, length, low, size, max_length in zip(
            matches.place, matches.length, lows, matches.size, max_lengths
        ):
            first, last = (
                bwt.beginning(rank, max_length)[length:]
                for rank in (low, low + size - 1)
            )
            common_length = np.argmax(first[: len(last)] != last[: len(first)])
            run_starts = (
                np.flatnonzero(
                    np.diff(self._text[position - 1 : position + common_length + 1])
                )
                if direction == RIGHT
                else []
            )
            counts.append(run_starts[-1] if len(run_starts) else common_length)
        return np.array(counts, np.int64)

    def _match_exactly(self, matches: _Matches, direction: int) -> _Matches:
        """Extend each pattern through its word's delimiter in ``direction`` and keep those that still occur."""
        finished = [matches.take(slice(0))]
        while len(matches.word) and len(finished) <= _STEPS_PER_LEAP:
            letters = self._text[matches.place]
            matches = self._extend(matches, letters, direction)
            finished.append(
                matches.take(
                    np.flatnonzero((matches.size > 0) & (letters == _DELIMITER))
                )
            )
            matches = matches.take(
                np.flatnonzero((matches.size > 0) & (letters != _DELIMITER))
            )
        matches = self._leap(
            matches, self._letters_left(matches.place, direction), direction
        )
        return _concat_matches([*finished, matches.take(np.flatnonzero(matches.size))])

    def _with_one_error(
        self, matches: _Matches, widths: np.ndarray, direction: int
    ) -> _Matches:
        """Return the patterns that occur with one substitution or deletion in their next ``widths`` letters."""
        candidates, steps = [matches.take(slice(0))], 0
        while len(matches.word):
            query_letters = self._text[matches.place]
            low = matches.low if direction == LEFT else matches.mirrored_low
            letters, pattern_ids = self._transforms[direction].letters_before(
                low, matches.size
            )
            substitutions = np.flatnonzero(letters > query_letters[pattern_ids])
            candidates.append(
                self._extend(
                    matches.take(pattern_ids[substitutions]),
                    letters[substitutions],
                    direction,
                )
            )
            deletions = matches.take(
                np.flatnonzero(query_letters != self._text[matches.place - 1])
            )
            candidates.append(deletions._replace(place=deletions.place + direction))
            matches = self._extend(matches, query_letters, direction)
            steps = steps + 1
            # Prune patterns that occur only in their own word, since they cannot match any other.
            active = np.flatnonzero((widths > 1) & (matches.size > 1))
            matches = matches.take(active)
            widths = widths[active] - 1
            if steps % _STEPS_PER_LEAP == 0:
                counts = np.minimum(
                    self._letters_without_choice(matches, direction), widths - 1
                )
                matches = self._leap(matches, counts, direction)
                widths = widths - counts
        return _concat_matches(candidates)

    def search(
        self, words: np.ndarray, first: np.ndarray, end: np.ndarray, direction: int
    ) -> tuple[np.ndarray, ...]:
        """Pair each of ``words`` with the indexed words that differ from it by one edit in its letters ``first:end``.

        The search starts at one edge of the span and matches outwards exactly. It then reverses and crosses the span
        in ``direction``, making one edit there. A letter is only substituted by a greater one, only the first letter
        of a run is deleted, and an insertion is found as the other word's deletion. Spans that partition every word
        therefore find each pair exactly once.
        """
        edges = self._starts[words] + (first if direction == RIGHT else end - 1)
        zeros = np.zeros(len(words), np.int32)
        full_intervals = zeros, zeros, zeros + len(self._text) - 1
        initial_matches = _Matches(
            np.arange(len(words)), edges - direction, zeros, *full_intervals
        )
        exact_matches = self._match_exactly(initial_matches, -direction)
        seeds = exact_matches._replace(
            word=words[exact_matches.word], place=edges[exact_matches.word]
        )
        results = self._match_exactly(
            self._with_one_error(seeds, (end - first)[exact_matches.word], direction),
            direction,
        )
        return results.word, results.low
