"""Segment batches of words into vocabulary pieces with a NumPy-vectorized Viterbi search."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from driftload.llm.arrays import flatten_code_points

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
_MEMO_BITS = 21


class Segmenter:
    """Finds the best segmentation of words, given ``pieces`` as a mapping of piece to score.

    Piece ids follow the input order, and ``unknown`` is the id for out-of-vocabulary characters.

    For a unigram model, scores are log probabilities and the best segmentation maximizes their
    sum. With ``merged``, scores are BPE merge priorities. BPE produces the unique segmentation in
    which every adjacent pair, encoded on its own, yields the same two pieces. Transitions score 0
    for such pairs and negative infinity otherwise, so the same search handles both models.
    """

    def __init__(self, pieces: Mapping[str, float], merged: bool):
        self.unknown = len(pieces)
        self._longest = max(map(len, pieces))
        # Index piece suffixes too, so the search at each position can stop at the first miss.
        suffix_ids = {
            piece[start:]: -1 for piece in pieces for start in range(len(piece))
        }
        suffix_ids |= {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._pieces = _SortedTable(
            _hash_strings(list(suffix_ids)), np.array(list(suffix_ids.values())), -2
        )
        scores = [*pieces.values(), min(pieces.values()) - _UNKNOWN_PENALTY]
        self._scores = np.array(scores, np.float32)
        self._merges = _BpeMerges(pieces) if merged else None

    def split(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of all words in order, and each piece's last code point index."""
        lattice = self._lattice(code_points, offsets)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        score = np.zeros(len(code_points), np.float32)
        last_piece, last_length = np.zeros((2, len(code_points)), np.int32)
        # Process all prefixes of the same length together, dropping words as they finish.
        for step, n_active in enumerate(
            (-lengths).searchsorted(-np.arange(lengths[0]))
        ):
            pos = starts[:n_active] + step
            candidates = lattice[pos, : step + 1]
            word_idx, lookback = np.nonzero(candidates >= 0)
            piece = candidates[word_idx, lookback]
            prev_pos = pos[word_idx] - lookback - 1
            is_word_start = lookback == step
            gain = self._gain(
                np.where(is_word_start, self.unknown, last_piece[prev_pos]), piece
            )
            totals = np.full(candidates.shape, -np.inf, np.float32)
            totals[word_idx, lookback] = (
                np.where(is_word_start, 0, score[prev_pos]) + gain
            )
            best = (
                candidates.shape[1] - 1 - totals[:, ::-1].argmax(axis=1)
            )  # Prefer the longer piece on ties
            best_idx = np.arange(n_active), best
            score[pos], last_piece[pos], last_length[pos] = (
                totals[best_idx],
                candidates[best_idx],
                best + 1,
            )
        is_piece_end = np.zeros(len(code_points), bool)
        pos = starts + lengths - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - last_length[pos]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        return last_piece[is_piece_end], np.flatnonzero(is_piece_end)

    def _gain(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        if self._merges is None:
            return self._scores[piece]
        return np.where(
            self._merges.stay_apart(prev_piece, piece), np.float32(0), -np.inf
        )

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a lattice of piece ids by end position and length, with -1 for no match."""
        lattice = np.full((len(code_points), self._longest), -1, np.int32)
        is_word_start = np.zeros(len(code_points), bool)
        is_word_start[offsets[:-1]] = True
        ends = np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint64)
        for lookback in range(self._longest):
            hashes = _extend_hashes(hashes, code_points[ends - lookback])
            piece_ids = self._pieces.get(hashes)
            lattice[ends, lookback] = np.where(
                piece_ids >= 0, piece_ids, -1 if lookback else self.unknown
            )
            can_extend = (piece_ids >= -1) & ~is_word_start[ends - lookback]
            ends = ends[can_extend]
            hashes = hashes[can_extend]
        return lattice


class _SortedTable:
    """An integer-keyed lookup table that uses binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], keys.dtype.type(np.iinfo(keys.dtype).max))
        self._values = np.append(values[order], default)

    def get(self, keys: np.ndarray) -> np.ndarray:
        indices = self._keys.searchsorted(keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class _BpeMerges:
    """The merge history of each BPE piece: the rank and the first and last parts at each step.

    The lowest rank merges first, with ties going to the leftmost pair. The id after the last piece
    is a sentinel for an unknown character or the start of a word, and never merges.
    """

    def __init__(self, pieces: Mapping[str, float]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._size = len(pieces) + 1
        shape = self._size, max(map(len, pieces))
        self._ranks = np.full(shape, np.inf, np.float32)
        self._firsts, self._lasts = np.full((2, *shape), len(pieces), np.int32)
        self._reachable = np.ones(self._size, bool)
        pair_ranks = {}
        for piece in pieces:
            self._trace(piece, pieces, piece_ids)
            for split_at in range(1, len(piece)):
                if piece[:split_at] in piece_ids and piece[split_at:] in piece_ids:
                    pair_ranks[
                        piece_ids[piece[:split_at]] * self._size
                        + piece_ids[piece[split_at:]]
                    ] = -pieces[piece]
        pairs = np.array(list(pair_ranks), np.int64)
        ranks = np.array(list(pair_ranks.values()), np.float32)
        self._join_ranks = _SortedTable(pairs, ranks, np.inf)
        self._memo = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding each concatenated pair yields the same two pieces."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1)
        pairs = left.astype(np.int64) * self._size + right
        slots = (
            pairs.view(np.uint64) * _MULTIPLIER >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[
            slots
        ]  # Each entry packs a pair with its result in the lowest bit
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (
                distinct << 1 | self._replay(*np.divmod(distinct, self._size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _trace(
        self, piece: str, scores: Mapping[str, float], piece_ids: Mapping[str, int]
    ) -> None:
        parts, piece_id = list(piece), piece_ids[piece]
        for step in range(len(piece)):
            self._firsts[piece_id, step] = piece_ids.get(parts[0], len(piece_ids))
            self._lasts[piece_id, step] = piece_ids.get(parts[-1], len(piece_ids))
            adjacent_pairs = enumerate(map(str.__add__, parts, parts[1:]))
            candidates = [
                (-scores[pair], pos) for pos, pair in adjacent_pairs if pair in scores
            ]
            if not candidates:
                break
            self._ranks[piece_id, step], pos = min(candidates)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        self._reachable[piece_id] = len(parts) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank and check that no cross-boundary merge comes first."""
        is_separate = np.zeros(len(left), bool)
        pending = np.flatnonzero(self._reachable[right])
        left_step, right_step = np.zeros((2, len(pending)), np.int64)
        while len(pending):
            left_idx = (left[pending], left_step)
            right_idx = (right[pending], right_step)
            left_rank = self._ranks[left_idx]
            right_rank = self._ranks[right_idx]
            boundary_pairs = (
                self._lasts[left_idx].astype(np.int64) * self._size
                + self._firsts[right_idx]
            )
            boundary_rank = self._join_ranks.get(boundary_pairs)
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_complete = np.isinf(left_rank) & np.isinf(right_rank)
            is_separate[pending[is_complete & ~crosses_boundary]] = True
            is_active = ~(is_complete | crosses_boundary)
            left_step = (left_step + (left_rank <= right_rank))[is_active]
            right_step = (right_step + (left_rank > right_rank))[is_active]
            pending = pending[is_active]
        return is_separate


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return the substring hashes after prepending one code point to each substring."""
    mixed = (hashes + code_points + np.uint64(1)) * _MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def _hash_strings(strings: list[str]) -> np.ndarray:
    code_points, offsets = flatten_code_points(pa.array(strings))
    hashes = np.zeros(len(strings), np.uint64)
    for lookback in range(max(map(len, strings))):
        active = np.flatnonzero(np.diff(offsets) > lookback)
        hashes[active] = _extend_hashes(
            hashes[active], code_points[offsets[active + 1] - 1 - lookback]
        )
    return hashes
