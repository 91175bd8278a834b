"""Locality-sensitive hashing and exact matching for edit distance between word sequences.

Words are represented as 64-bit hashes. The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random
walk over a sequence: each step emits the current word, and a coin flip determined by the step and that word decides
whether to advance. Two walks misaligned by an edit tend to realign, so a small edit distance maps to a small
Hamming distance. Sampling a few positions of the embedding then produces a hash key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SAMPLES_PER_KEY = 3
_KEYS_PER_WALK = 12
_TRIALS = 2000
_MAX_WALKS = 256


def _random_odd_int64(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, shape) | 1


class CGKHasher(NamedTuple):
    """Hashes windows of `width` words with independent random walks, sampling several keys from each walk."""

    width: int
    coins: np.ndarray  # Shape: (walk, step).
    steps: np.ndarray  # Shape: (walk, key, sample).
    weights: np.ndarray  # Shape: (walk, key, sample).

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> CGKHasher:
        shape = (n_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        # A walk advances every second step on average.
        coins = _random_odd_int64(rng, n_walks, 2 * width)
        steps = rng.integers(0, 2 * width, shape)
        return cls(width, coins, steps, _random_odd_int64(rng, *shape))

    def walks(self, selection: slice) -> CGKHasher:
        return CGKHasher(
            self.width,
            self.coins[selection],
            self.steps[selection],
            self.weights[selection],
        )

    def embed(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Embed the windows at `starts` as a (step, walk, window) array. Walks are clamped to end before `stops`."""
        last_positions = np.minimum(starts + self.width, stops) - 1
        positions = np.tile(starts, (len(self.coins), 1))
        embedding = np.empty((self.coins.shape[1], *positions.shape), np.int64)
        for emitted, coins in zip(embedding, self.coins.T):
            words.take(positions, out=emitted, mode="clip")
            positions += (emitted * coins[:, None] < 0) & (positions < last_positions)
        return embedding

    def keys(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the hash keys of the windows at `starts`, one column per window."""
        sampled = self.embed(words, starts, stops)[
            self.steps, np.arange(len(self.coins))[:, None, None]
        ]
        return np.einsum("wksn,wks->wkn", sampled, self.weights).reshape(
            -1, len(starts)
        )


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` substitutions, deletions or insertions per row, then truncate or randomly pad to its length."""
    n_trials, length = words.shape
    edit_mask = rng.permuted(
        np.tile(np.arange(length) < n_edits, (n_trials, 1)), axis=1
    )
    edit_types = rng.integers(0, 3, words.shape)
    substituted, deleted, inserted = (
        edit_mask & (edit_types == edit_type) for edit_type in range(3)
    )
    slots = _random_odd_int64(rng, n_trials, 3 * length)
    present = np.ones(slots.shape, bool)
    slots[:, 1 : 2 * length : 2][~substituted] = words[~substituted]
    present[:, 0 : 2 * length : 2], present[:, 1 : 2 * length : 2] = inserted, ~deleted
    return np.take_along_axis(
        slots, np.argsort(~present, axis=1, kind="stable")[:, :length], axis=1
    )


def calibrate_hasher(
    width: int, length: int, n_edits: int, recall: float, seed: int
) -> CGKHasher:
    """Add walks until the hasher reaches the target `recall` on items of `length` words with `n_edits` random edits.

    The fraction of simulated items that share a key with their copy must exceed the target by two standard errors.
    """
    required_recall = min(recall + 2 * np.sqrt(recall * (1 - recall) / _TRIALS), 1)
    rng = np.random.default_rng([seed, width])
    hasher = CGKHasher.draw(width, _MAX_WALKS, rng)
    items = _random_odd_int64(rng, _TRIALS, length)
    words = np.concatenate([items, _apply_random_edits(items, n_edits, rng)]).ravel()
    starts = np.arange(0, len(words), length)
    matched = np.zeros(_TRIALS, bool)
    for walk in range(_MAX_WALKS):
        keys = hasher.walks(slice(walk, walk + 1)).keys(words, starts, starts + length)
        matched |= (keys[:, :_TRIALS] == keys[:, _TRIALS:]).any(axis=0)
        if matched.mean() >= required_recall:
            return hasher.walks(slice(walk + 1))
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {length} words"
    )


def best_substring_match(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `words`, and the first such match's end.

    Uses Myers' bit-vector algorithm (1999), which encodes a column of the distance matrix as bit vectors of deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        equal = match_masks.get(word, 0) | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        hor_pos = vert_neg | ~(diag_zero | vert_pos)
        hor_neg = vert_pos & diag_zero
        distance += (hor_pos >> last_bit & 1) - (hor_neg >> last_bit & 1)
        vert_pos = (hor_neg << 1 | ~(diag_zero | hor_pos << 1)) & full_mask
        vert_neg = hor_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
