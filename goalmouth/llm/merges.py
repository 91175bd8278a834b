"""Vectorized application of BPE merges to batches of short words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from goalmouth.llm.batches import (
    sizes_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)

# A pair's rank and its position in the word are packed into one integer, with the position in the low bits.
_POSITION_BITS = 5
MAX_WORD_BYTES = 1 << _POSITION_BITS


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of byte-level vocabularies. Unprintable bytes map above U+00FF."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


class Merges:
    """The merge table of a byte-level BPE model. The lowest-ranked pair merges first; ties go to the leftmost."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        pairs: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        self._inner = np.array(
            [vocabulary[char] for char in _byte_alphabet()], np.int32
        )
        self._last = np.array(
            [vocabulary[char + word_suffix] for char in _byte_alphabet()], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    @classmethod
    def of(cls, model: dict) -> Merges | None:
        """Load a tokenizer file's model. Return None if the merges alone do not determine a word's token ids."""
        unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            return None
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        if not all(
            char in vocabulary and char + word_suffix in vocabulary
            for char in _byte_alphabet()
        ):
            return None
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = cls(vocabulary, pairs, word_suffix)
        return merges if merges._pairs.is_unique else None

    def apply(self, words: pa.Array, dtype: np.dtype) -> pa.Array:
        """Encode words of 1 to `MAX_WORD_BYTES` bytes, returning their token ids as packed `dtype` values.

        Words with the same symbol count form the columns of one matrix. Each merge removes one symbol, moving
        the word into the next shorter group. Words with no remaining merges are written out and removed.
        """
        data, offsets = unpack_binary_array(words)
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=1)
        ids = np.full(len(data), -1, np.int32)
        sizes = np.zeros(len(words), np.int64)
        active_words = np.empty(0, np.int64)
        symbols = np.empty((max_length, 0), np.int32)
        ranks = np.empty((max_length - 1, 0), np.int32)
        for width in range(max_length, 0, -1):
            positions = np.arange(width, dtype=np.int32)[:, None]
            new_words = np.flatnonzero(lengths == width)
            word_bytes = data[offsets[new_words] + positions]
            new_symbols = np.vstack(
                [self._inner[word_bytes[:-1]], self._last[word_bytes[-1:]]]
            )
            active_words = np.append(active_words, new_words)
            symbols = np.hstack([symbols, new_symbols])
            ranks = np.hstack([ranks, self._ranks(new_symbols[:-1], new_symbols[1:])])

            best = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=len(self._pairs) << _POSITION_BITS
            )
            done = best >> _POSITION_BITS == len(self._pairs)
            ids[offsets[active_words[done]] + positions], sizes[active_words[done]] = (
                symbols.compress(done, axis=1),
                width,
            )
            active_words = active_words[~done]
            symbols, ranks = self._merge(
                symbols.compress(~done, axis=1),
                ranks.compress(~done, axis=1),
                best[~done],
            )
        return pack_binary_array(ids[ids >= 0].astype(dtype), sizes_to_offsets(sizes))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of ids. Pairs with no merge rank last."""
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).astype(np.int32)
        return np.where(ranks < 0, len(self._pairs), ranks).reshape(left.shape)

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's `best` pair, and rank the pairs that the new symbol forms with its neighbours."""
        position = best & (MAX_WORD_BYTES - 1)
        before = np.arange(len(ranks), dtype=np.int32)[:, None] < position
        symbols = np.where(before, symbols[:-1], symbols[1:])
        ranks = np.where(before[:-1], ranks[:-1], ranks[1:])
        symbols[position, np.arange(len(best))] = self._merged[best >> _POSITION_BITS]
        for pair_position in (position - 1, position):
            word_indices = np.flatnonzero(
                (pair_position >= 0) & (pair_position < len(ranks))
            )
            left = pair_position[word_indices]
            ranks[left, word_indices] = self._ranks(
                symbols[left, word_indices], symbols[left + 1, word_indices]
            )
        return symbols, ranks
