"""URL filtering with an allow/block list of hosts and paths, plus association rules mined from labelled pages.

A matching list entry takes precedence. Other URLs are blocked if they contain a token itemset that is strongly
associated with bad pages. No step runs Python on the executors.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.operators.sizes import prepare_lookup
from goalmouth.session import create_empty_df, create_literal_df, materialize
from goalmouth.sources.source import Source, open_tables

# Default allow/block list for `page_url_verdicts`, as (verdict, host, path) tuples.
DEFAULT_LIST = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ITEMSET_SCHEMA = "tokens array<string>"
_MINED_RULE_SCHEMA = (
    f"{_ITEMSET_SCHEMA}, confidence double, support double, rarest_token string"
)


def _url_part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL_PATTERN, group), F.lit(""))


def url_host(url_col: str) -> Column:
    """Extract the host (after the first "://", up to "/", "?" or "#") with A-Z lowercased; empty if absent."""
    return F.translate(
        _url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url_col: str) -> Column:
    """Extract the path (after the host, up to "?" or "#")."""
    return _url_part(url_col, 2)


def url_tokens(url_col: str) -> Column:
    """Extract distinct lowercase tokens, prefixed by URL component: "host:casino", "path:en", "query:ref"."""

    def extract_tokens(component: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url_col, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def _fp_growth_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int
) -> DataFrame:
    """Mine the itemsets (`tokens`) that occur in at least `min_count` baskets, using FP-growth."""
    if min_count > num_baskets:
        return create_empty_df(baskets.sparkSession, _ITEMSET_SCHEMA)
    model = FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets)
    return model.freqItemsets.selectExpr("sort_array(items) AS tokens")


def _levelwise_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int, max_tokens: int
) -> DataFrame:
    """Mine frequent itemsets of up to `max_tokens` tokens level-wise, extending them one token at a time."""
    itemsets = create_empty_df(baskets.sparkSession, _ITEMSET_SCHEMA)
    if min_count > num_baskets:
        return itemsets
    candidates = (
        baskets.groupBy("items")
        .count()
        .withColumn("tokens", F.array().cast("array<string>"))
    )
    for _ in range(max_tokens):
        candidates = candidates.selectExpr(
            "*", "posexplode(items) AS (place, token)"
        ).selectExpr(
            "slice(items, place + 2, size(items)) AS items",
            "count",
            "array_append(tokens, token) AS tokens",
        )
        counts = candidates.groupBy("tokens").agg(
            *aliased_columns(holders="sum(count)")
        )
        frequent = materialize(
            counts.filter(F.col("holders") >= min_count).select("tokens")
        )
        itemsets = itemsets.union(frequent)
        candidates = candidates.join(prepare_lookup(frequent), "tokens", "left_semi")
    return itemsets


def _candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int, tree_tokens: int
) -> DataFrame:
    """Return candidate itemsets of 2 to `max_tokens` tokens, including all found in at least `min_count` baskets.

    FP-growth enumerates all 2^n subsets of n co-occurring tokens, so it only handles baskets of up to
    `tree_tokens` tokens; wider baskets are mined level-wise. The support threshold is split between the two
    partitions so that an itemset below the local threshold in both cannot be globally frequent (Savasere,
    Omiecinski and Navathe, 1995).
    """
    is_wide = F.size("items") > tree_tokens
    num_narrow, num_wide = baskets.select(
        F.count_if(~is_wide), F.count_if(is_wide)
    ).first()
    wide_support_share = min(num_wide, min_count // 2)
    narrow_itemsets = _fp_growth_itemsets(
        baskets.filter(~is_wide), num_narrow, min_count - wide_support_share
    )
    wide_itemsets = _levelwise_itemsets(
        baskets.filter(is_wide), num_wide, wide_support_share + 1, max_tokens
    )
    return narrow_itemsets.union(wide_itemsets).filter(
        F.size("tokens").between(2, max_tokens)
    )


def _match_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each basket (`items`) to every itemset (`tokens`) it contains, using `rarest_token` as the join key."""
    index = prepare_lookup(itemsets.select("tokens", "rarest_token"))
    probes = baskets.withColumn("rarest_token", F.explode("items"))
    return probes.join(index, "rarest_token").filter(
        "forall(tokens, wanted -> array_contains(items, wanted))"
    )


def mine_url_rules(
    examples: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.8,
    min_examples: int = 10,
    max_tokens: int = 4,
    tree_tokens: int = 10,
) -> DataFrame:
    """Mine association rules of up to `max_tokens` tokens that predict bad pages from (`url`, `bad`) rows.

    Each rule has `tokens`, `support` (the fraction of all examples that match and are bad) and `confidence` (the
    fraction of matching examples that are bad). A rule must meet `min_support` and `min_confidence` and match at
    least `min_examples` bad examples. FP-growth finds the itemsets that are frequent in bad URLs, and both
    metrics are then computed over all tokens of all examples. `tree_tokens` only affects performance.

    Redundant rules are pruned: supersets of another rule are dropped, and when several tokens occur in exactly
    the same examples, only the first is used in multi-token rules. Unlabelled examples are ignored, and
    duplicate examples are all counted.
    """
    labelled = examples.filter("bad IS NOT NULL").select(
        url_tokens("url").alias("tokens"), "bad"
    )
    labelled = materialize(
        labelled.withColumn("example", F.monotonically_increasing_id())
    )
    num_examples = labelled.count()
    min_count = max(math.ceil(min_support * num_examples), min_examples, 1)
    if min_count > num_examples:
        return create_empty_df(examples.sparkSession, _MINED_RULE_SCHEMA)
    confidence = F.col("bad_holders") / F.col("holders")
    is_frequent = F.col("bad_holders") >= min_count
    support = F.col("bad_holders") / num_examples
    rule_columns = (
        "tokens",
        confidence.alias("confidence"),
        support.alias("support"),
        "rarest_token",
    )

    occurrences = labelled.select("example", "bad", F.explode("tokens").alias("token"))
    agg_exprs = aliased_columns(
        holders="count(*)",
        bad_holders="count_if(bad)",
        holders_hash="bit_xor(xxhash64(example))",
    )
    frequent = materialize(
        occurrences.groupBy("token").agg(*agg_exprs).filter(is_frequent)
    )
    single_token_rules = frequent.filter(confidence >= min_confidence).selectExpr(
        "*", "array(token) tokens", "token rarest_token"
    )

    low_confidence = frequent.filter(confidence < min_confidence).groupBy(
        "holders", "holders_hash"
    )
    low_confidence = prepare_lookup(
        low_confidence.agg(*aliased_columns(token="min(token)"))
    )
    baskets = occurrences.join(low_confidence, "token").groupBy("example", "bad")
    baskets = materialize(
        baskets.agg(*aliased_columns(items="sort_array(collect_list(token))")).filter(
            "size(items) > 1"
        )
    )
    candidates = _candidate_itemsets(
        baskets.filter("bad").select("items"), min_count, max_tokens, tree_tokens
    )
    by_token = candidates.withColumn("token", F.explode("tokens")).join(
        low_confidence, "token"
    )
    indexed = by_token.groupBy("tokens").agg(
        *aliased_columns(rarest_token="min(struct(holders, token)).token")
    )

    basket_counts = baskets.groupBy("items").agg(
        *aliased_columns(copies="count(*)", bad_copies="count_if(bad)")
    )
    itemset_counts = _match_itemsets(basket_counts, indexed).groupBy(
        "tokens", "rarest_token"
    )
    itemset_counts = itemset_counts.agg(
        *aliased_columns(holders="sum(copies)", bad_holders="sum(bad_copies)")
    )
    multi_token_rules = materialize(
        itemset_counts.filter(is_frequent & (confidence >= min_confidence)).select(
            *rule_columns
        )
    )
    redundant = _match_itemsets(
        multi_token_rules.selectExpr("tokens AS items"), multi_token_rules
    ).filter("size(tokens) < size(items)")
    return single_token_rules.select(*rule_columns).union(
        multi_token_rules.join(
            redundant.selectExpr("items AS tokens"), "tokens", "left_anti"
        )
    )


def _with_longest_match(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Add the longest matching allow/block list `entry`, looking up each host and its parent domains."""
    listed = listed.dropna(subset=["verdict", "host", "path"])
    listed = prepare_lookup(
        listed.selectExpr("verdict", "host AS domain", "path AS prefix")
    )
    max_depth = listed.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains_expr = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    probes = urls.selectExpr("*", f"explode_outer({domains_expr}) AS asked")
    matches = probes.join(
        listed, F.expr("asked = domain AND startswith(path, prefix)"), "left"
    )
    entry_expr = "struct(length(domain || prefix) AS size, length(domain) AS depth, verdict, domain || prefix AS rule)"
    return matches.groupBy(*urls.columns).agg(
        *aliased_columns(entry=f"max(IF(domain IS NULL, NULL, {entry_expr}))")
    )


def _with_most_confident_rule(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """Add the highest-confidence matching rule as `match`, using an inverted index on each rule's rarest token."""
    index = prepare_lookup(
        mined.selectExpr("rarest_token AS token", "tokens AS required", "confidence")
    )
    probes = urls.withColumn("held", url_tokens("url")).select(
        "*", F.explode_outer("held").alias("token")
    )
    match_expr = "struct(confidence, -size(required) AS brevity, array_join(required, ' ') AS rule)"
    best_match_expr = f"max(IF(forall(required, wanted -> array_contains(held, wanted)), {match_expr}, NULL))"
    return (
        probes.join(index, "token", "left")
        .groupBy(*urls.columns)
        .agg(*aliased_columns(match=best_match_expr))
    )


def classify_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Classify (`page_id`, `url`) rows using a (`verdict`, `host`, `path`) list and rules from `mine_url_rules`.

    Returns `page_id`, `host`, `path`, the matching list `rule`, the `verdict`, and the highest-confidence matching
    `mined_rule` with its `confidence`, even if the list overrides it.

    A list entry matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    entry takes precedence, then the longer host, then "block". Entries containing a null are ignored. A URL that
    is null or lacks "://" has an empty host and path and is allowed. Duplicate rows produce one output row.
    """
    urls = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    return _with_most_confident_rule(
        _with_longest_match(urls, listed), mined
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "entry.rule",
        "coalesce(entry.verdict, IF(match IS NULL, 'allow', 'block')) AS verdict",
        "match.rule AS mined_rule",
        "match.confidence",
    )


def page_url_verdicts(
    spark: SparkSession, source: Source, listed: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL. Rules are mined from labelled pages, treating low-quality or toxic as bad."""
    tables = open_tables(spark, source)
    pages = tables["pages"].select("page_id", "url")
    labels = tables["labels"].filter("coalesce(quality, toxic) IS NOT NULL")
    labels = labels.selectExpr(
        "doc_id AS page_id", "quality <=> 0 OR toxic <=> 1 AS bad"
    )
    if listed is None:
        listed = create_literal_df(
            spark, DEFAULT_LIST, verdict="string", host="string", path="string"
        )
    return classify_urls(pages, listed, mine_url_rules(pages.join(labels, "page_id")))
