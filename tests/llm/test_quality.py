import random
import re
from collections import Counter

import numpy as np
import pytest

from goalmouth.llm import quality
from goalmouth.llm.quality_sql import DOCUMENT_COUNTS_SQL
from goalmouth.llm.quantiles import build_sketches, estimate_quantiles
from goalmouth.session import create_literal_df
from tests.llm.support import documents, make_random_words, make_prose
from tests.support import assert_matches_sql, get_physical_plan, values


def reference_quality_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(interval, seed):
    return " ".join(
        word + "#" * (index % interval == 0)
        for index, word in enumerate(make_random_words(120, seed))
    )


def test_quality_counts_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\x0b",
        "\r",
        "\xa0",
        "😀",
        "#|",
        "a b a ",
    ]
    texts = [None, "", "a a a a", "spam " * 50_000, make_prose(50_000, 0)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    metrics_df = quality.measure_documents(documents(spark, enumerate(texts))).where(
        "n_repeat_words >= 0"
    )
    assert values(metrics_df.orderBy("doc_id"), *quality.COUNTS) == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(metrics_df))


def test_sample_corpus_quality_matches_labels(spark, data):
    quality_df = quality.document_quality(spark, data)
    assert_matches_sql(
        quality_df.drop("kept", "failed_rules"), data, DOCUMENT_COUNTS_SQL
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        spark.read.parquet(f"{data}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        values(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    samples = [0.0] * 400 + np.random.default_rng(0).lognormal(0, 3, 1600).tolist()
    df = create_literal_df(
        spark,
        [(1, n % 7, x) for n, x in enumerate([*samples, None])],
        a="int",
        b="int",
        x="double",
    )
    actual = estimate_quantiles(
        build_sketches(df, ["a", "b"], "x"), ["a"], low=0.1, middle=0.5, high=0.99
    ).first()
    assert actual[1:] == pytest.approx(
        (2000, *np.quantile(samples, [0.1, 0.5, 0.99], method="inverted_cdf")), rel=0.01
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 24])
def test_thresholds_are_per_source_with_language_fallback_for_rare_sources(
    spark, limit_lookups, broadcast_bytes
):
    limit_lookups(broadcast_bytes)
    rows = [(n, make_prose(120, n), None, "news") for n in range(300)]
    rows += [(n, make_text_with_symbols(3, n), None, None) for n in range(300, 360)]
    rows += [
        (400, make_text_with_symbols(3, 0), None, "news"),
        (401, make_text_with_symbols(3, 0), None, "rare"),
    ]
    rows += [
        (402, make_prose(120, 0), "rare", "rare"),
        (403, make_prose(49, 0), None, "news"),
        (404, None, "void", "void"),
    ]
    quality_df = quality.evaluate_quality(documents(spark, rows))
    assert quality_df.count() == len(rows)
    rejected = sorted(
        values(quality_df.where("NOT kept"), "doc_id", "base_failed", "failed_rules")
    )
    assert rejected == [
        (400, False, ["symbols"]),
        (401, False, ["symbols"]),
        (403, True, []),
        (404, True, []),
    ]


def test_filter_evaluates_each_row_and_preserves_columns(spark):
    valid_text = make_prose(50, 0)
    docs_df = documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (1, "short"),
            (None, valid_text),
            (None, None),
        ],
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and Counter(
        values(filtered_df, "doc_id", "text")
    ) == {(1, valid_text): 2, (None, valid_text): 1}
    assert values(quality.drop_low_quality(documents(spark, []))) == []
