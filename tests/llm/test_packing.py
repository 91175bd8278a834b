import random
from itertools import combinations, groupby, pairwise

from goalmouth.llm.packing import (
    assemble_sequences,
    find_optimal_cuts,
    document_packing,
    pack_documents,
)
from goalmouth.llm.tokenizer import tokenizer_file
from tests.llm.support import (
    unpack_token_ids,
    make_edge_case_texts,
    documents,
    reference_token_ids,
    make_prose,
)
from tests.support import values

TOKENIZER_NAME = "byte_bpe_50k.json"


def pack_and_sort(docs_df, sequence_length, **options):
    return pack_documents(
        docs_df, tokenizer_file(TOKENIZER_NAME), sequence_length, end_id=0, **options
    ).orderBy("sequence_id", "offset")


def test_optimal_cuts_match_brute_force_cost():
    rng = random.Random(0)
    for _ in range(200):
        positions = [0]
        for _ in range(rng.randint(1, 9)):
            positions.append(positions[-1] + rng.randint(1, 10))
        penalties = {position: rng.choice([0, 3, 12]) for position in positions}

        def compute_cost(cuts):
            fits = all(stop - start <= 10 for start, stop in pairwise(cuts))
            return (
                sum(
                    10 - (stop - start) + penalties[stop]
                    for start, stop in pairwise(cuts)
                )
                if fits
                else 10**9
            )

        candidates = (
            inner_cuts
            for size in range(len(positions))
            for inner_cuts in combinations(positions[1:-1], size)
        )
        min_cost = min(
            compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
        )
        assert (
            compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
            == min_cost
        )


def test_pieces_contain_every_token_once_in_order(spark):
    texts = [
        None,
        "",
        "x" * 9000,
        make_prose(9000, 1),
        *make_edge_case_texts(80),
        *(make_prose(40, seed) for seed in range(60)),
    ]
    rows = [
        *((3 * n - 20, text) for n, text in enumerate(texts)),
        *[(900, "again " * 30)] * 300,
        (None, "no id"),
    ]
    pieces = pack_and_sort(
        documents(spark, rows[::-1]), 128, shard_bytes=3000
    ).collect()
    reassembled = []
    for piece in pieces:
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        assert (
            piece.start == len(reassembled[-1][2])
            and piece.length == len(unpack_token_ids(piece.ids)) > 0
        )
        reassembled[-1][2].extend(unpack_token_ids(piece.ids))
    expected_ids = reference_token_ids(TOKENIZER_NAME, [text for _, text in rows])
    assert reassembled == [
        (row[0], len(token_ids) + 1, token_ids + [0])
        for row, token_ids in zip(rows, expected_ids)
    ]
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        n_tokens = 0
        for piece in sequence:
            assert piece.offset == n_tokens
            n_tokens += piece.length
        assert n_tokens <= 128
    assert (
        pack_and_sort(
            documents(spark, rows, partitions=7), 128, shard_bytes=3000
        ).collect()
        == pieces
    )


def test_prefers_small_padding_and_splits_at_sentence_boundaries(spark):
    sentence = "a" + " a" * 8 + "."
    pieces_df = pack_and_sort(
        documents(
            spark, [(1, " ".join([sentence] * 5)), (2, " ".join([sentence] * 2))]
        ),
        32,
    )
    assert values(pieces_df, "doc_id", "start", "length", "sequence_id") == [
        (1, 0, 30, 0),
        (1, 30, 21, 1),
        (2, 0, 21, 2),
    ]
    last = (
        assemble_sequences(pieces_df, 32, pad_id=9).orderBy("sequence_id").collect()[-1]
    )
    assert (last.n_tokens, last.offsets, unpack_token_ids(last.ids)[19:]) == (
        21,
        [0],
        [13, 0] + [9] * 11,
    )


def test_sample_corpus_needs_little_padding(spark, data):
    fill_ratio = (
        document_packing(spark, data)
        .selectExpr("sum(length) / count(DISTINCT sequence_id) / 1024")
        .first()[0]
    )
    assert fill_ratio > 0.97


def test_empty_input_returns_no_pieces(spark):
    assert values(pack_and_sort(documents(spark, []), 16)) == []
