"""Helpers for building small test corpora. All texts, URLs and chat turns in this folder are synthetic."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from goalmouth.llm.tokenizer import tokenizer_file
from goalmouth.session import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "copy",
    "words",
    "shard",
    "part",
    "fingerprint",
    "origin",
    "rule",
    "digest",
    "rejected_key",
)

_FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\r", "\xa0", "\u2003", "\x85", "\0"),
    *("a", "Word", "É", "e\u0301", "ß", "İ", "Σ", "ς", "привет", "漢", "😀", "1", "23"),
    *("'s", "'", "ll", ".", ",", "!", "?", "<", "|", "<|endoftext|>"),
]


def make_edge_case_texts(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def make_random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def make_prose(num_words, seed, sentence_length=9):
    return " ".join(
        word + "." * (position % sentence_length == 0)
        for position, word in enumerate(make_random_words(num_words, seed), 1)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = create_literal_df(
        spark,
        padded_rows,
        doc_id="bigint",
        text="string",
        lang="string",
        source="string",
    )
    return with_conflicting_columns(df).repartition(partitions)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())
