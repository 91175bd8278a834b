"""Tokenization that encodes each distinct pre-token once.

A BPE tokenizer first splits a text into pre-tokens, such as " goal" or ".", and never merges across them. Most
pre-tokens in a corpus repeat, so they are deduplicated before encoding. Plain words are encoded with vectorized
BPE merges, and the rest fall back to the tokenizer library.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goalmouth.llm.batches import (
    sizes_to_offsets,
    pack_binary_array,
    find_indices,
    unpack_binary_array,
)
from goalmouth.llm.merges import MAX_WORD_BYTES, Merges

_PRE_TOKEN_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 256

# The two (normalizer, pre-tokenizer) pipelines with known pre-token boundaries, as serialized in tokenizer files.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_BYTE_LEVEL_PIPELINE = (None, _BYTE_LEVEL)
_LOWERCASE_WORD_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
)

# Latin, Greek and Cyrillic letters whose NFC and lowercase forms are the same in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žά-ώЀ-џ]+$"

# Punctuation that ends a word or number, excluding characters commonly used in special tokens.
_MARKS = '.,;:!?"#$%&()*+@{}'

_GAP = 1
_LINE_BREAK = 2
_SOLID = 4
_ALPHANUMERIC = 8
_PUNCTUATION = 16


def _byte_classes() -> bytes:
    # _SOLID bytes cannot start a special token or whitespace. Multi-byte whitespace starts with C2, E1, E2 or E3.
    non_space_starts = set(range(0x21, 0x7F)).union(range(0xC3, 0xF5)) - set(
        b"<[\xe1\xe2\xe3"
    )
    alphanumeric = (string.ascii_letters + string.digits).encode()
    punctuation = _MARKS.encode()
    bytes_by_flag = {
        _GAP: b" \n",
        _LINE_BREAK: b"\n",
        _SOLID: non_space_starts,
        _ALPHANUMERIC: alphanumeric,
        _PUNCTUATION: punctuation,
    }
    return bytes(
        sum(flag for flag, values in bytes_by_flag.items() if byte in values)
        for byte in range(256)
    )


_BYTE_CLASSES = _byte_classes()


def _has_no_split_boundary(token: dict) -> bool:
    has_options = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
    )
    return (
        not has_options
        and re.fullmatch(rf"[<\[][^\s{re.escape(_MARKS)}]*", token["content"])
        is not None
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so executors need no local copy. Pass the broadcast value to `Encoder`."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Encode text to the same token ids as the `tokenizers` (.json) or `sentencepiece` (.model) library.

    No special tokens, truncation or padding are applied. If the pipeline's pre-token boundaries are unknown,
    each text is treated as a single pre-token, which is slower but still exact.
    """

    def __init__(self, model_bytes: bytes):
        self._steps = self._merges = None
        if model_bytes.lstrip().startswith(b"{"):
            # Avoid oversubscribing the CPU: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_buffer(model_bytes)
            self._library.no_truncation()
            self._library.no_padding()
            config = json.loads(model_bytes)
            pipeline = (config["normalizer"], config["pre_tokenizer"])
            if pipeline in (_BYTE_LEVEL_PIPELINE, _LOWERCASE_WORD_PIPELINE) and all(
                map(_has_no_split_boundary, config["added_tokens"])
            ):
                self._steps = pipeline
                self._merges = Merges.of(config["model"])
            self.size = max(self._library.get_vocab().values()) + 1
        else:
            self._library = SentencePieceProcessor(model_proto=model_bytes)
            self.size = self._library.vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into a flat array of pre-tokens, and return it with each text's offsets into that array.

        Texts are split only where the adjacent bytes guarantee that the tokenizer also splits. Less common
        forms such as " it's" are left intact for the library to split further.
        """
        data, text_offsets = unpack_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._steps and len(data) > 1:
            classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
            current_class = classes[:-1]
            next_class = classes[1:].copy()
            next_class[
                text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
            ] = 0
            before_non_space = next_class & _SOLID != 0
            is_boundary[:-2] = (current_class & _GAP != 0) & before_non_space
            is_boundary[1:-1] |= (current_class & _LINE_BREAK != 0) & before_non_space
            is_boundary[1:-1] |= (current_class & _ALPHANUMERIC != 0) & (
                next_class & _PUNCTUATION != 0
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary_array(data, boundaries).view(
            pa.string()
        ).dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's token ids as packed `dtype` bytes. Plain words need only the BPE merges."""
        if not self._merges:
            return self._encode_all(pre_tokens)
        is_plain = pc.match_substring_regex(pre_tokens, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain &= pc.binary_length(pre_tokens).to_numpy() <= MAX_WORD_BYTES
        words = pre_tokens.filter(is_plain)
        if self._steps == _LOWERCASE_WORD_PIPELINE:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        ids = pa.concat_arrays(
            [
                self._merges.apply(words, self.dtype),
                self._encode_all(pre_tokens.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return each text's token ids as packed `dtype` bytes, with `end_id` appended if given."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        cache_indices = find_indices(pre_tokens.dictionary, self._known)
        cache_misses = pre_tokens.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        known_ids = pa.concat_arrays([self._known_ids, self.pieces(cache_misses)])
        if (
            self._steps
            and len(known_ids) <= _PRE_TOKEN_CACHE_SIZE
            and known_ids.nbytes <= 32 * _PRE_TOKEN_CACHE_SIZE
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                known_ids,
            )
        ids, offsets = unpack_binary_array(
            known_ids.take(cache_indices).take(pre_tokens.indices), self.dtype
        )
        offsets = offsets[text_offsets]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pack_binary_array(ids, offsets)

    def spellings(self) -> list[str]:
        """Return the decoded text of each token id, with word-boundary markers replaced by spaces."""
        if isinstance(self._library, Tokenizer):
            texts = self._library.decode_batch(
                [[token_id] for token_id in range(self.size)]
            )
            return [text.replace("</w>", " ") for text in texts]
        pieces = self._library.id_to_piece(list(range(self.size)))
        return [piece.replace("▁", " ").replace("<0x0A>", "\n") for piece in pieces]

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            for encoded in self._ask_library(
                texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            ):
                ids += encoded
                sizes.append(len(encoded))
        return pack_binary_array(np.array(ids, self.dtype), sizes_to_offsets(sizes))

    def _ask_library(self, texts: list[str]) -> list[list[int]]:
        if isinstance(self._library, Tokenizer):
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(texts, num_threads=1)
