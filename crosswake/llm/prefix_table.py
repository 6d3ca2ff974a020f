"""Byte-pair encoding using a table of each prefix's last piece instead of iterative pair merging.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields
the same two pieces. Each prefix therefore has one possible last piece: the Aho-Corasick match ending there that is
compatible with the preceding piece. Token IDs are recovered by backtracking through the table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# Sentinel last piece for a prefix that is empty, ends mid-character or ends in an out-of-vocabulary character.
NONE = -1

_NO_MERGE = -math.inf
_PAIR_CACHE_SIZE = 1_048_573
# Words up to this many bytes use the vectorized path. Longer words are too rare to benefit and use a scalar loop.
_SHORT_WORD_LENGTH = 256


class _Automaton:
    """Aho-Corasick automaton: ``longest[state]`` is the longest matching piece and ``shorter`` links to the rest."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}, key=len
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
        self.next_state = np.zeros(
            (len(prefixes), 256), np.min_scalar_type(len(prefixes))
        )
        self.longest = np.full(len(prefixes), NONE)
        self.shorter = np.full(max(ids.values()) + 1, NONE)
        for _, level in groupby(prefixes[1:], len):
            rows = [
                (
                    state_ids[prefix],
                    state_ids[prefix[:-1]],
                    prefix[-1],
                    ids.get(prefix, NONE),
                )
                for prefix in level
            ]
            states, parents, last_bytes, pieces = np.array(rows).T
            suffix_links = self.next_state[parents, last_bytes]
            self.next_state[parents, last_bytes] = states
            self.next_state[states] = self.next_state[suffix_links]
            self.longest[states] = np.where(
                pieces == NONE, self.longest[suffix_links], pieces
            )
            self.shorter[pieces[pieces != NONE]] = self.longest[
                suffix_links[pieces != NONE]
            ]


class PrefixTable:
    """BPE encoder equivalent to merging the top-scoring pair first. Unknown characters fall back to ``byte_ids``."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ) -> None:
        self._scores = scores
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pieces = {piece_id: piece for piece, piece_id in ids.items()}
        self._automaton = _Automaton(
            {piece.encode(): piece_id for piece, piece_id in ids.items()}
        )
        # The extra trailing entry is for NONE, which counts as one byte.
        self._n_bytes = np.ones(max(self._pieces) + 2, int)
        self._n_bytes[list(ids.values())] = [len(piece.encode()) for piece in ids]
        self._history = lru_cache(None)(self._merge_history)
        self._cached_pairs = np.full(_PAIR_CACHE_SIZE, -1)
        self._cached_verdicts = np.zeros(_PAIR_CACHE_SIZE, bool)

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece's characters."""
        symbols = list(self._pieces[piece_id])
        history = []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            history.append(
                (symbols[0], symbols[-1], best_score := max(scores, default=_NO_MERGE))
            )
            if best_score == _NO_MERGE:
                return history
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _is_compatible(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE forms ``right_id`` after ``left_id`` (may be NONE) with no merge across their boundary."""
        if self._history(right_id)[-1][0] != self._pieces[right_id]:
            return False
        if left_id == NONE:
            return True
        left_steps = iter(self._history(left_id))
        right_steps = iter(self._history(right_id))
        (_, left_edge, left_score), (right_edge, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            # Break score ties in favor of the leftmost merge.
            boundary_score = self._scores.get(left_edge + right_edge, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_steps)
            else:
                right_edge, _, right_score = next(right_steps)

    def _are_compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        n_ids = len(self._n_bytes)
        keys = (left_ids.astype(np.int64) - NONE) * n_ids + right_ids
        slots = keys % _PAIR_CACHE_SIZE
        results = self._cached_verdicts[slots]
        cache_misses = np.flatnonzero(self._cached_pairs[slots] != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_results = np.array(
                [
                    self._is_compatible(key // n_ids + NONE, key % n_ids)
                    for key in new_keys.tolist()
                ]
            )
            results[cache_misses] = new_results[inverse]
            slots, first_idx = np.unique(new_keys % _PAIR_CACHE_SIZE, return_index=True)
            self._cached_pairs[slots], self._cached_verdicts[slots] = (
                new_keys[first_idx],
                new_results[first_idx],
            )
        return results

    def _fill_together(
        self,
        last_ids: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        automaton = self._automaton
        states = np.zeros(len(starts), int)
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > step)
            starts, lengths = starts[active], lengths[active]
            ends = starts + step
            states = automaton.next_state[states[active], data[ends]]
            pieces = automaton.longest[states]
            while len(pending := np.flatnonzero(pieces != NONE)):
                ends, pieces = ends[pending], pieces[pending]
                sizes = self._n_bytes[pieces]
                is_compatible = self._are_compatible(
                    np.where(sizes > step, NONE, last_ids[ends - sizes]), pieces
                )
                last_ids[ends] = np.where(is_compatible, pieces, NONE)
                pieces = np.where(is_compatible, NONE, automaton.shorter[pieces])

    def _trace_together(
        self, last_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        is_piece_end = np.zeros(len(last_ids), bool)
        ends = starts + lengths - 1
        while (active := ends >= starts).any():
            starts, ends = starts[active], ends[active]
            is_piece_end[ends] = True
            ends = ends - self._n_bytes[last_ids[ends]]
        return is_piece_end

    def _solve_alone(
        self, last_ids: np.ndarray, is_piece_end: np.ndarray, word: bytes
    ) -> None:
        automaton = self._automaton
        state = 0
        table = [NONE]
        is_compatible = lru_cache(_PAIR_CACHE_SIZE // 8)(self._is_compatible)
        for byte in word:
            state = automaton.next_state.item(state, byte)
            piece_id = automaton.longest.item(state)
            while piece_id != NONE and not is_compatible(
                table[-self._n_bytes.item(piece_id)], piece_id
            ):
                piece_id = automaton.shorter.item(piece_id)
            table.append(piece_id)
        last_ids[:], end = table[1:], len(word)
        while end:
            is_piece_end[end - 1] = True
            end -= self._n_bytes.item(table[end])

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs for each UTF-8 encoded word."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][
            : len(words) + 1
        ].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        last_ids = np.full(len(data), NONE, np.int32)
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._fill_together(last_ids, data, starts[is_short], lengths[is_short])
        is_piece_end = self._trace_together(
            last_ids, starts[is_short], lengths[is_short]
        )
        for word_slice in map(slice, starts[~is_short], offsets[1:][~is_short]):
            self._solve_alone(
                last_ids[word_slice],
                is_piece_end[word_slice],
                data[word_slice].tobytes(),
            )

        ends = np.flatnonzero(is_piece_end)
        ids = np.where(
            last_ids[ends] == NONE, self._byte_ids[data[ends]], last_ids[ends]
        )
        return pa.ListArray.from_arrays(np.searchsorted(ends, offsets), ids)
