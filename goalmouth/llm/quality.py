"""Quality rules with adaptive thresholds per language and source, implemented entirely as Spark expressions.

German words are longer than English ones, and a programming forum has more symbols than a newspaper, so no single
threshold fits them all. A document is rejected if a metric lies far outside the interquartile range (IQR) for its
language and source. Unlike a percentile cutoff, this drops nothing from a source that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import let
from goalmouth.llm.corpus import read_corpus, row_key, drop_rejected
from goalmouth.llm.quantiles import build_sketches, estimate_quantiles
from goalmouth.operators.sizes import prepare_lookup
from goalmouth.session import materialize
from goalmouth.sources.source import Source

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityRule(NamedTuple):
    """An outlier check on a SQL metric over the counts. High outliers fail, as do low ones if `two_sided`.

    Most documents have no symbols or duplicate lines, which makes the IQR zero. `least_spread` sets a lower
    bound on the IQR to handle this.
    """

    measure: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("try_divide(word_chars, n_words)", 0.6, two_sided=True),
    "symbols": QualityRule("try_divide(n_symbols, n_words)", 0.04),
    "repeated_lines": QualityRule("try_divide(n_dup_lines, n_lines)", 0.17),
    "repeated_phrases": QualityRule("try_divide(n_repeat_words, n_words)", 0.14),
}

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    trigram = f"concat_ws(' ', word, {words}[i + 1], {words}[i + 2])"
    start_words = f"slice({words}, 1, greatest(size({words}) - 2, 0))"
    trigrams = f"sort_array(transform({start_words}, (word, i) -> struct({trigram} AS phrase, i AS start)))"
    is_duplicate = "one.phrase = get(windows, i - 1).phrase OR one.phrase = get(windows, i + 1).phrase"
    starts = let(
        "windows",
        trigrams,
        f"sort_array(filter(windows, (one, i) -> {is_duplicate}).start)",
    )
    newly_covered = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    return let(
        "starts",
        starts,
        f"aggregate({newly_covered}, 0L, (total, more) -> total + more)",
    )


def measure_documents(
    docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50
) -> DataFrame:
    """Return `doc_id`, `lang` and `source` with the counts used by the rules. Null text has zero words.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points and `n_symbols` counts the
    characters #*$%&|<>. `n_lines` counts non-blank lines and `n_dup_lines` those that duplicate an earlier
    line. `n_repeat_words` counts the words covered by repeated trigrams. `base_failed` flags documents that
    are too short or too repetitive regardless of source.
    """
    counts = f"""named_struct(
        'n_words', bigint(size(words)),
        'word_chars', bigint(length(array_join(words, ''))),
        'n_symbols', bigint(regexp_count(body, '[#*$%&|<>]')),
        'n_lines', bigint(size(lines)),
        'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
        'n_repeat_words', {_count_repeated_words("words")}
    )"""
    counts = let(
        "lines",
        rf"filter(split(body, '\n'), line -> line RLIKE {_WORD_PATTERN})",
        counts,
    )
    counts = let(
        "body",
        "coalesce(text, '')",
        let("words", f"regexp_extract_all(body, {_WORD_PATTERN}, 0)", counts),
    )
    counts_df = (
        docs.select("doc_id", "lang", "source", "text")
        .selectExpr("*", f"inline(array({counts}))")
        .drop("text")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def sketch_measures(
    counts_df: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and rule, over all documents that pass the base rules."""
    values = [
        F.struct(F.lit(name).alias("rule"), F.expr(rule.measure).alias("value"))
        for name, rule in rules.items()
    ]
    unpivoted_df = counts_df.filter("NOT base_failed").select(
        "lang", "source", F.inline(F.array(values))
    )
    return build_sketches(unpivoted_df, ["lang", "source", "rule"], "value")


def fit_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `lang`, `source` and `rule`, at `reach` IQRs beyond the quartiles.

    A source with fewer than `min_documents` in a language falls back to that language's merged sketches, or to
    the corpus-wide sketches if the language also has too few. `scope` records which level was used.
    """
    sketches = materialize(sketches.withColumn("language", F.struct("lang")))

    def estimate_quartiles(scope: str, *keys: str) -> DataFrame:
        quartiles_df = estimate_quantiles(
            sketches, [*keys, "rule"], lower=0.25, upper=0.75
        )
        stats = F.struct(F.lit(scope).alias("scope"), "n", "lower", "upper")
        return quartiles_df.select(*keys, "rule", stats.alias(f"of_{scope}"))

    scopes_df = (
        estimate_quartiles("source", "language", "source")
        .join(
            prepare_lookup(estimate_quartiles("language", "language")),
            ["language", "rule"],
        )
        .join(
            estimate_quartiles("corpus").hint("broadcast"), "rule"
        )  # Safe to broadcast: one row per rule.
    )
    candidates = [
        F.when(F.col(f"{scope}.n") >= min_documents, F.col(scope))
        for scope in ("of_source", "of_language")
    ]
    stats_df = scopes_df.select(
        "language.lang",
        "source",
        "rule",
        F.inline(F.array(F.coalesce(*candidates, "of_corpus"))),
    )
    min_iqr = F.coalesce(
        *(
            F.when(F.col("rule") == name, rule.least_spread)
            for name, rule in rules.items()
        )
    )
    margin = reach * F.greatest(F.col("upper") - F.col("lower"), min_iqr)
    two_sided = F.col("rule").isin(
        [name for name, rule in rules.items() if rule.two_sided]
    )
    low = F.when(two_sided, F.col("lower") - margin)
    high = F.col("upper") + margin
    return stats_df.select(
        "lang", "source", "rule", "scope", low.alias("low"), high.alias("high")
    )


def apply_thresholds(
    counts_df: DataFrame,
    thresholds: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Join per-document counts to thresholds, adding `failed_rules` and `kept`. Rules with no threshold pass."""
    join_key = F.struct("lang", "source").alias("origin")
    limits_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    limits_df = prepare_lookup(
        thresholds.groupBy(join_key).agg(limits_by_rule.alias("limits"))
    )

    def check_rule(name: str, rule: QualityRule):
        value = F.expr(rule.measure)
        limit = F.try_element_at("limits", F.lit(name))
        return F.when((value < limit["low"]) | (value > limit["high"]), name)

    failures = F.array_compact(
        F.array([check_rule(name, rule) for name, rule in rules.items()])
    )
    evaluated_df = (
        counts_df.select("*", join_key)
        .join(limits_df, "origin", "left")
        .withColumn("failed_rules", failures)
    )
    return evaluated_df.drop("origin", "limits").withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute metrics for every document, fit thresholds on the corpus, and flag passing documents as `kept`.

    The text is read once and never shuffled. Returns one row per input row, including duplicates, which also
    count towards the thresholds. A null language or source forms its own group, null text fails the base
    rules, and a metric exactly equal to its threshold passes.
    """
    counts_df = materialize(measure_documents(docs))
    thresholds = fit_thresholds(
        sketch_measures(counts_df, rules), rules, reach, min_documents
    )
    return apply_thresholds(counts_df, thresholds, rules)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    key = row_key("text", "lang", "source")
    evaluated_df = evaluate_quality(
        docs.select(key.alias("doc_id"), "text", "lang", "source"), **options
    )
    return drop_rejected(docs, key, evaluated_df.filter("NOT kept"))


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's counts, whether it is kept, and the adaptive rules that it fails."""
    evaluated_df = evaluate_quality(read_corpus(spark, source, "documents"))
    return evaluated_df.selectExpr(
        "doc_id",
        *COUNTS,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )
