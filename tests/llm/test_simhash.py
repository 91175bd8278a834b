import random
import re
from collections import Counter

import pytest
import xxhash

from goalmouth.llm.hamming import best_segment_count, hamming_edges
from goalmouth.llm.simhash import document_near_duplicates, drop_near_duplicates
from goalmouth.session import create_literal_df
from tests.llm.support import make_edge_case_texts, documents, make_prose
from tests.support import values


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_similar_pairs(fingerprints, max_distance):
    pairs = (
        (left, right) for left in fingerprints for right in fingerprints if left < right
    )
    return [
        (left, right)
        for left, right in pairs
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "segments", "tile_rows"),
    [(4, 2, 1024), (4, 3, 16), (4, 5, 16), (7, 4, 64), (0, 2, 8)],
)
def test_hamming_index_components_match_brute_force(
    spark, distance, segments, tile_rows
):
    rng = random.Random(distance)
    hashes = [rng.getrandbits(64) for _ in range(40)] + [
        rng.getrandbits(14) for _ in range(150)
    ]
    for _ in range(400):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 8)))
        )
    fingerprints = {value - 2**63: value - 2**63 for value in hashes}
    fingerprints_df = create_literal_df(
        spark, [[value] for value in fingerprints], fingerprint="bigint"
    )
    edges = values(hamming_edges(fingerprints_df, distance, segments, tile_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_few_edges_and_large_inputs_use_wider_segments(spark):
    assert hamming_edges(spark.range(1024).toDF("fingerprint"), 4).count() < 8 * 1024
    assert [best_segment_count(count, 4) for count in (10**3, 10**7, 10**11)] == [
        5,
        3,
        2,
    ]


def test_skewed_bucket_with_many_components_matches_brute_force(spark):
    rng = random.Random(0)
    fingerprints = {
        value: value for value in (rng.getrandbits(24) << 39 for _ in range(1500))
    }
    fingerprints_df = create_literal_df(
        spark, [[value] for value in fingerprints], fingerprint="bigint"
    )
    edges = values(
        hamming_edges(fingerprints_df, max_distance=4, segments=3, tile_rows=256)
    )
    expected = reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 4)
    )
    assert (
        100 < len(set(expected.values())) < 1400
        and reference_connected_components(fingerprints, edges) == expected
    )


def test_near_duplicate_clusters_match_reference(spark, limit_groups, limit_lookups):
    limit_groups(10)
    limit_lookups(0)
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE",
        "É",
        "é",
        "a b c d e",
        "spam " * 70_000,
        *make_edge_case_texts(60),
    ]
    texts += [
        make_prose(600, seed) + " more" * extra
        for seed in range(5)
        for extra in range(12)
    ]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    cluster_ids = reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 4)
    )
    clusters_df = document_near_duplicates(
        spark, {"documents": documents(spark, enumerate(texts))}
    )
    assert sorted(values(clusters_df)) == [
        (doc_id, f"{value:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (make_prose(2000, seed) for seed in range(3))
    rows = [
        (2, first + " more"),
        (1, first),
        (1, first),
        (1, second),
        (None, third),
        (5, third),
        (6, None),
        (7, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        [(1, first), (1, second), (None, third), (6, None)]
    )
    assert values(drop_near_duplicates(documents(spark, []))) == []
