"""Tests for the encoder, token counts and token files, checked against the tokenizer libraries."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goalmouth.llm.token_counts import count_tokens, document_token_counts, piece_counts
from goalmouth.llm.token_files import (
    CorruptStoreError,
    TokenFiles,
    document_token_files,
    write_token_files,
)
from goalmouth.llm.tokenizer import Encoder, broadcast_tokenizer, tokenizer_file
from tests.llm.support import (
    unpack_token_ids,
    make_edge_case_texts,
    crc32,
    documents,
    reference_token_ids,
    make_prose,
)
from tests.support import open_duckdb, values

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x" * 30_000,
    make_prose(20_000, 1),
    *make_edge_case_texts(200),
]


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).tolist()
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoding_by_pre_token_matches_reference(name):
    encoder = Encoder(Path(tokenizer_file(name)).read_bytes())
    for texts in (
        [],
        [""],
        ["a"],
        make_edge_case_texts(5000, 1),
        make_edge_case_texts(5000, 2),
    ):
        assert encode_texts(encoder, texts) == reference_token_ids(name, texts)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_unicode_character_encoding_matches_reference(name):
    characters = [
        chr(code)
        for code in [
            *range(0x600),
            *range(0x1680, 0x1681),
            *range(0x2000, 0x2070),
            0x3000,
        ]
    ]
    texts = [f"{char} {char}b\n{char} \n{char}. a{char}" for char in characters]
    assert encode_texts(
        Encoder(Path(tokenizer_file(name)).read_bytes()), texts
    ) == reference_token_ids(name, texts)


def test_other_tokenizer_configs_fall_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_file(BYTES)).read_text())
    texts = make_edge_case_texts(300)
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(config))
    assert encode_texts(Encoder(json.dumps(config).encode()), texts) == [
        reference.encode(text).ids for text in texts
    ]
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    assert encode_texts(Encoder(model), texts) == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 24])
def test_token_counts_are_independent_of_broadcast_limit(
    spark, limit_lookups, broadcast_bytes
):
    limit_lookups(broadcast_bytes)
    texts = [*EDGE_CASE_TEXTS, " a" * 512, " a" * 513]
    counts_df = document_token_counts(
        spark, {"documents": documents(spark, enumerate(texts))}
    )
    texts_with_counts = zip(texts, map(len, reference_token_ids(BYTES, texts)))
    expected = [
        (doc_id, len((text or "").encode()), n_tokens, n_tokens > 512)
        for doc_id, (text, n_tokens) in enumerate(texts_with_counts)
    ]
    assert sorted(values(counts_df)) == expected


def test_each_distinct_pre_token_is_counted_once(spark):
    docs_df = documents(spark, [(1, "Goal, goal. goal"), (2, "Goal zzqx")])
    counts_df = piece_counts(docs_df, broadcast_tokenizer(spark, tokenizer_file(BYTES)))
    assert sorted(values(counts_df)) == [
        (" goal", 2, 1),
        (" zzqx", 1, 4),
        (",", 1, 1),
        (".", 1, 1),
        ("Goal", 2, 1),
    ]


def test_token_counts_are_summed_per_doc_id(spark):
    docs_df = documents(
        spark, [(1, "one two"), (1, "one two"), (None, "three"), (None, None)]
    )
    assert set(values(count_tokens(docs_df, tokenizer_file(BYTES)))) == {
        (1, 14, 4),
        (None, 5, 1),
    }
    assert values(count_tokens(documents(spark, []), tokenizer_file(BYTES))) == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    (token_ids,) = reference_token_ids(BYTES, ["a\N{REPLACEMENT CHARACTER}"])
    assert values(count_tokens(docs_df, tokenizer_file(BYTES))) == [
        (1, 4, len(token_ids))
    ]


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [
        (-(2**63), "lowest"),
        *((7 * n - 50, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [(9000, "twice"), (9000, "twice"), (2**63 - 1, "highest"), (None, "no id")]
    store_dir = str(tmp_path / "a store")
    write_token_files(
        documents(spark, rows[::-1]),
        store_dir,
        tokenizer_file(WORDS),
        end_id=2,
        shard_bytes=1500,
    )
    store = TokenFiles(spark, store_dir)
    expected_ids = [
        token_ids + [2]
        for token_ids in reference_token_ids(WORDS, [text for _, text in rows])
    ]
    stored_rows = store.read().orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == [
        (row[0], token_ids) for row, token_ids in zip(rows, expected_ids)
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, expected_ids[:-1])]
    ).tolist()
    assert (
        store.manifest.count() > 3
        and store.fetch(rows[40][0]).tolist() == expected_ids[40]
    )
    with pytest.raises(KeyError):
        store.fetch(0)


def test_dictionary_improves_short_document_compression_and_corruption_is_detected(
    spark, small_data, tmp_path
):
    result_df = document_token_files(spark, small_data, str(tmp_path))
    texts = [
        text
        for (text,) in open_duckdb(small_data)
        .sql("SELECT text FROM documents ORDER BY doc_id")
        .fetchall()
    ]
    expected_ids = [token_ids + [2] for token_ids in reference_token_ids(WORDS, texts)]
    assert values(result_df.orderBy("doc_id"), "n_tokens", "ids_crc32") == [
        (len(token_ids), crc32(token_ids)) for token_ids in expected_ids
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(token_ids, "<u2").tobytes()))
        for token_ids in expected_ids
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.bin"))
        < 0.95 * size_without_dictionary
    )

    frames_path = next(tmp_path.rglob("*.bin"))
    frames_path.write_bytes(
        frames_path.read_bytes()[:20]
        + b"made-up damage"
        + frames_path.read_bytes()[34:]
    )
    with pytest.raises(CorruptStoreError, match="frame"):
        TokenFiles(spark, str(tmp_path)).fetch(0)
    next(tmp_path.rglob("*.zdict")).write_bytes(b"another dictionary")
    with pytest.raises(CorruptStoreError, match="dictionary"):
        TokenFiles(spark, str(tmp_path)).fetch(1)


def test_empty_input_overwrites_existing_store(spark, tmp_path):
    for rows, expected in ([[(1, None)], [(1, 0, 1)]], [[], []]):
        write_token_files(
            documents(spark, rows), str(tmp_path), tokenizer_file(WORDS), end_id=2
        )
        assert values(TokenFiles(spark, str(tmp_path)).read().drop("ids")) == expected
