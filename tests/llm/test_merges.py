"""Tests for batched BPE merging, checked against the tokenizers library."""

import json
import random
import string
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from goalmouth.llm.merges import MAX_WORD_BYTES, Merges
from goalmouth.llm.tokenizer import Encoder, tokenizer_file
from tests.llm.support import reference_token_ids

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def make_bpe_model(pairs, **options):
    tokens = dict.fromkeys(
        [*sorted(ByteLevel.alphabet()), *(left + right for left, right in pairs)]
    )
    return {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": pairs,
        **options,
    }


def unpack_token_id_lists(packed_ids, dtype):
    return [np.frombuffer(buffer, dtype).tolist() for buffer in packed_ids.tolist()]


def assert_encoding_matches_reference(name, texts):
    encoder = Encoder(Path(tokenizer_file(name)).read_bytes())
    assert unpack_token_id_lists(
        encoder.encode(pa.array(texts)), encoder.dtype
    ) == reference_token_ids(name, texts)


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_pairs_merge_in_reference_order(seed):
    parts = ["a", "b", "aa", "ab", "ba", "bb"]
    pairs = list(product(parts, parts))
    random.Random(seed).shuffle(pairs)
    model = make_bpe_model(pairs)
    dtype = np.dtype("<u4")
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    words += ["a" * MAX_WORD_BYTES, "c" * (MAX_WORD_BYTES - 2) + "ab"]
    reference = BPE(model["vocab"], pairs)
    expected = [[token.id for token in reference.tokenize(word)] for word in words]
    assert (
        unpack_token_id_lists(Merges.of(model).apply(pa.array(words), dtype), dtype)
        == expected
    )


def test_handles_empty_input_and_empty_merge_list():
    model, dtype = make_bpe_model([]), np.dtype("<u2")
    merges = Merges.of(model)
    assert (
        unpack_token_id_lists(merges.apply(pa.array([], pa.string()), dtype), dtype)
        == []
    )
    assert unpack_token_id_lists(merges.apply(pa.array(["ab"]), dtype), dtype) == [
        [model["vocab"]["a"], model["vocab"]["b"]]
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"type": "WordPiece"},
        {"dropout": 0.1},
        {"ignore_merges": True},
        {"continuing_subword_prefix": "##"},
        {"end_of_word_suffix": "</w>"},
        {"merges": ["a b", "a b"]},
    ],
)
def test_returns_none_for_unsupported_models(options):
    assert Merges.of(make_bpe_model([("a", "b")], **options)) is None


@pytest.mark.parametrize("name", VOCABULARIES)
def test_words_below_and_above_length_limit_match_reference(name):
    rng = random.Random(1)
    alphabets = ["a", "eE", string.ascii_letters, "éÉßñøŸžıſŉ", "αβγςώ", "абвЖЯё"]
    word_specs = product(["", " "], alphabets, range(1, MAX_WORD_BYTES + 4), range(5))
    words = [
        prefix + "".join(rng.choices(letters, k=size))
        for prefix, letters, size, _ in word_specs
    ]
    assert_encoding_matches_reference(name, words)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_punctuation_pairs_after_word_number_or_special_token_match_reference(name):
    prefixes = ["goal", " It's", " 90", "café", "<|endoftext|>", "<|endoftext"]
    suffixes = ["", "s", "̸ x"]
    texts = [
        "".join(parts)
        for parts in product(
            prefixes, string.punctuation, ["", *string.punctuation], suffixes
        )
    ]
    assert_encoding_matches_reference(name, texts)
