import random

import pytest

from goalmouth.llm.cgk import best_substring_match
from goalmouth.llm.decontamination import (
    SearchConfig,
    document_contamination,
    drop_contaminated,
    find_leaks,
)
from goalmouth.session import create_literal_df
from tests.llm.support import (
    documents,
    make_random_words,
    make_prose,
    with_conflicting_columns,
)
from tests.support import open_duckdb, values


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, item_id="bigint", text="string")
    )


def reference_edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        previous_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    previous_row[j] + (word != item_word),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = [f"new{i}"] * num_inserted
    return words


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        item, words = (
            rng.choices(range(4), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert best_substring_match(item, words) == reference_edit_distance(item, words)


@pytest.mark.parametrize("recall", [0.95, 0.99])
def test_meets_target_recall_at_edit_limit_without_false_positives(spark, recall):
    rng = random.Random(0)
    config = SearchConfig(recall=recall)
    items = [make_random_words(rng.randint(10, 90), seed) for seed in range(60)]
    rows, expected = [], set()
    for doc_id in range(900):
        item = items[doc_id % 60]
        num_edits = config.edits(len(item)) * (2 if doc_id >= 780 else 1)
        words = [
            *make_random_words(doc_id % 4, -doc_id),
            *apply_random_edits(item, num_edits, rng),
            *make_random_words(doc_id % 3, 9999),
        ]
        rows.append((doc_id, " ".join(words)))
        distance, end = reference_edit_distance(item, words)
        if distance <= config.edits(len(item)):
            expected.add((doc_id, doc_id % 60, distance, end))
    actual = set(
        values(
            find_leaks(
                documents(spark, rows),
                make_benchmark_df(spark, enumerate(map(" ".join, items))),
                config,
            )
        )
    )
    assert actual <= expected and len(actual) >= recall * len(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 24])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, limit_lookups, broadcast_bytes
):
    limit_lookups(broadcast_bytes)
    item = make_prose(30, 1)
    long_item = make_random_words(400, 2)
    cjk_item = "今日の試合は北の町が勝ちました"
    benchmark = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, item), (2, " ".join(long_item)), (3, cjk_item)],
    )
    benchmark = benchmark.union(
        make_benchmark_df(spark, [(4, None), (5, ""), (6, "too short")])
    )
    halves = [" ".join(item.split()[part]) for part in (slice(15), slice(15, None))]
    contaminated_rows = [
        (1, item.upper().replace(" ", "!!\n")),
        (2, f"{make_prose(60_000, 3)} {item}"),
        (None, f"{item} " * 500),
    ]
    contaminated_rows += [
        (3, " ".join(long_item[100:200])),
        (4, f"速報{cjk_item}"),
        (4, f"速報{cjk_item}"),
    ]
    clean_rows = [(1, None), (5, ""), (6, "too short"), (7, halves[0]), (8, halves[1])]
    docs = documents(spark, contaminated_rows + clean_rows, partitions=1)
    expected_leaks = {
        (doc_id, item_id, 0, end)
        for doc_id, end in ((1, 30), (2, 60_030), (None, 30))
        for item_id in (1, None)
    }
    assert sorted(values(find_leaks(docs, benchmark)), key=str) == sorted(
        expected_leaks | {(3, 2, 0, 100), (4, 3, 0, 17)}, key=str
    )
    decontaminated = drop_contaminated(docs, benchmark)
    assert (
        decontaminated.columns == docs.columns
        and sorted(values(decontaminated, "doc_id", "text")) == clean_rows
    )


def test_report_has_one_row_per_input_row_including_null_ids(spark):
    tables = {
        "documents": documents(spark, [(None, make_prose(30, 1)), (1, None), (1, None)])
    }
    report = document_contamination(
        spark,
        tables | {"benchmark": make_benchmark_df(spark, [(5, make_prose(30, 1))])},
    )
    assert values(report.orderBy("doc_id")) == [
        (None, True, 1, 5, 0),
        *[(1, False, 0, None, None)] * 2,
    ]


def test_empty_tables_produce_no_leaks(spark):
    assert (
        values(
            find_leaks(
                documents(spark, []), make_benchmark_df(spark, [(1, make_prose(30, 1))])
            )
        )
        == []
    )
    assert (
        values(
            find_leaks(
                documents(spark, [(1, make_prose(30, 1)), (2, None)]),
                make_benchmark_df(spark, []),
            )
        )
        == []
    )


def test_finds_all_exact_matches_in_sample_corpus(spark, data):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flags_by_doc_id = dict(
        values(document_contamination(spark, data), "doc_id", "contaminated")
    )
    assert [(len(flags_by_doc_id),)] == open_duckdb(data).sql(
        "SELECT count(*) FROM documents"
    ).fetchall()
    assert {
        (doc_id,)
        for doc_id, is_contaminated in flags_by_doc_id.items()
        if is_contaminated
    } == set(open_duckdb(data).sql(exact_match_sql).fetchall())
