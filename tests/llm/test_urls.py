"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from goalmouth.llm import urls
from goalmouth.llm.urls_sql import LISTED_URLS_SQL
from goalmouth.session import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, values


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, page_id="bigint", url="string")
    )


def get_url_verdicts(spark, rows, labels=()):
    labels = create_literal_df(
        spark, labels, doc_id="bigint", quality="int", toxic="int"
    )
    return urls.page_url_verdicts(
        spark, {"pages": make_pages_df(spark, rows), "labels": labels}
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 24])
def test_longest_matching_rule_takes_precedence(spark, limit_lookups, broadcast_bytes):
    limit_lookups(broadcast_bytes)
    cases = {
        "http://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "://NET/fr/\n#": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = get_url_verdicts(
        spark, [*enumerate(cases), *enumerate(cases), (None, None)]
    ).orderBy("page_id")
    assert values(verdicts_df, "host", "path", "rule", "verdict") == [
        cases[None],
        *cases.values(),
    ]


def test_mined_rule_blocks_unseen_urls_unless_allowlisted(spark):
    labelled_hosts = [
        ("free-casino.org", 0),
        ("free-recipes.org", 1),
        ("casino-history.org", 1),
        ("news.org", 1),
    ]
    rows = [(n, f"http://{labelled_hosts[n % 4][0]}/{n}") for n in range(80)]
    labels = [(n, labelled_hosts[n % 4][1], None) for n in range(80)] + [
        (100, None, None)
    ]
    rows += [
        (100, "http://casino.free.info/x"),
        (101, "http://free.info/casino"),
        (102, "http://free-casino.com/"),
    ]
    verdicts_df = (
        get_url_verdicts(spark, rows, labels)
        .filter("page_id >= 100")
        .orderBy("page_id")
    )
    rule = "host:casino host:free"
    expected = [("block", rule, 1.0), ("allow", None, None), ("allow", rule, 1.0)]
    assert values(verdicts_df, "verdict", "mined_rule", "confidence") == expected


def test_rules_require_min_support_and_confidence_and_stay_bounded_for_duplicate_long_urls(
    spark,
):
    long_url = "http://long/" + "/".join(f"w{n}" for n in range(60))
    rows = (
        [(long_url, True)] * 12
        + [("http://rare", True)] * 9
        + [("http://mixed", n < 14) for n in range(20)]
    )
    rows += [("http://mostly", n < 16) for n in range(20)] + [(None, True)] * 19
    rules_df = urls.mine_url_rules(
        create_literal_df(spark, rows, url="string", bad="boolean")
    )
    expected_host_rules = [
        (["host:long"], 1.0, 0.15, "host:long"),
        (["host:mostly"], 0.8, 0.2, "host:mostly"),
    ]
    assert (
        sorted(values(rules_df.filter("rarest_token LIKE 'host:%'")))
        == expected_host_rules
    )
    assert rules_df.count() == 62


def mine_url_patterns(spark, examples, **options):
    rows = [("http:///" + "/".join(words), is_bad) for words, is_bad in examples]
    rules_df = urls.mine_url_rules(
        create_literal_df(spark, rows, url="string", bad="boolean").repartition(3),
        **options,
    )
    rules = values(rules_df, "tokens", "confidence", "support")
    return sorted(
        (tuple(token.removeprefix("path:") for token in tokens), *metrics)
        for tokens, *metrics in rules
    )


@pytest.mark.parametrize("tree_tokens", [0, 6, 16])
def test_mined_rules_match_brute_force_regardless_of_url_token_count(
    spark, tree_tokens
):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(400)
    ]
    examples = [
        (words, {*"ab"} <= {*words} or {*"cde"} <= {*words} or rng.random() < 0.1)
        for words in baskets
    ]
    labels_by_itemset = defaultdict(list)
    for words, is_bad in examples:
        for tokens in (
            tokens for size in range(1, 5) for tokens in combinations(words, size)
        ):
            labels_by_itemset[tokens].append(is_bad)
    candidate_rules = {
        tokens: labels
        for tokens, labels in labels_by_itemset.items()
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.8
    }
    expected = [
        (tokens, sum(labels) / len(labels), sum(labels) / len(examples))
        for tokens, labels in sorted(candidate_rules.items())
        if not any(set(other) < set(tokens) for other in candidate_rules)
    ]
    assert {len(tokens) for tokens, _, _ in expected} == {2, 3, 4}
    assert mine_url_patterns(spark, examples, tree_tokens=tree_tokens) == expected


def test_duplicate_long_urls_count_towards_rule_support(spark):
    filler = [f"w{n}" for n in range(3000)]
    examples = [(["x", "y"], True), (["x", "y", *filler], True)] * 10
    examples += [(["x", *filler], False), (["y", *filler], False)] * 9
    assert mine_url_patterns(spark, examples, min_examples=20) == [
        (("x", "y"), 1.0, 20 / 38)
    ]
    assert mine_url_patterns(spark, examples, min_examples=10) == [
        (("x", "y"), 1.0, 20 / 38)
    ]


def test_sample_page_verdicts_match_sql(spark, data):
    verdicts_df = urls.page_url_verdicts(spark, data)
    listed_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(listed_df, data, LISTED_URLS_SQL)
    assert values(get_url_verdicts(spark, [])) == []
