"""Detect exact and approximate matches of benchmark items in training documents.

1. Items are bucketed by length, and each bucket gets enough CGK walks (see `cgk`) to reach the target recall.
2. For each bucket, a window slides over every document one word at a time. Windows with too few benchmark bigrams
   and trigrams to be within the edit limit are pruned, which provably causes no false negatives.
3. The remaining windows are embedded and hashed, and their keys are joined to the item keys.
4. Every candidate is verified by its exact edit distance.

The corpus is read once, and only passages with a candidate key are shuffled. The benchmark stays a DataFrame and
can be of any size; the tasks that scan the corpus receive two Bloom filters built from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import Batches, sizes_to_offsets, map_rows, slice_batches
from goalmouth.llm.bloom import probe_bloom_filter, broadcast_bloom_filter
from goalmouth.llm.cgk import CGKHasher, calibrate_hasher, best_substring_match
from goalmouth.llm.corpus import id_field, read_corpus, row_key, drop_rejected
from goalmouth.operators.sizes import prepare_lookup
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables

# Japanese and Chinese are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

_GRAM_SIZES = (2, 3)
_GRAM_MULTIPLIER = 0x2545F4914F6CDD1D
_SIZE_RATIO = 1.25
_EMBEDDING_BATCH_SIZE = 1 << 20


class SearchConfig(NamedTuple):
    """Match thresholds and target recall for leak detection.

    An item of n words has leaked if a substring of a document is within `max_edit_share` * n word edits of it.
    Exact matches are always found, and matches at the edit limit with probability at least `recall`. Items
    shorter than `min_item_words` are inconclusive and are ignored. Items longer than `max_item_words` are split
    into equal parts, and a match on any part counts as a leak.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_item_words: int = 5
    max_item_words: int = 128
    seed: int = 0

    def edits(self, length: int) -> int:
        return math.floor(self.max_edit_share * length + 1e-9)


class _LengthBucket(NamedTuple):
    """Search parameters for items of `hasher.width` to `longest` words.

    A match has at most `span` words. An edit changes at most q of an item's q-grams, so a match retains at
    least `least_grams` of them, with one threshold per gram size.
    """

    hasher: CGKHasher
    longest: int
    span: int
    least_grams: list[int]

    def keys(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Hash windows in chunks of bounded size, yielding each chunk's slice and keys."""
        chunk_size = max(_EMBEDDING_BATCH_SIZE // self.hasher.coins.size, 1)
        for chunk in (
            slice(offset, offset + chunk_size)
            for offset in range(0, len(starts), chunk_size)
        ):
            yield chunk, self.hasher.keys(words, starts[chunk], stops[chunk])


def _build_length_buckets(
    lengths: Iterable[int], search: SearchConfig
) -> list[_LengthBucket]:
    buckets = []
    for _, group in groupby(
        sorted(lengths), lambda length: math.floor(math.log(length, _SIZE_RATIO))
    ):
        group = list(group)
        worst_length = max(group, key=lambda length: search.edits(length) / length)
        hasher = calibrate_hasher(
            group[0],
            worst_length,
            search.edits(worst_length),
            search.recall,
            search.seed,
        )
        min_grams = [
            min(length - q + 1 - q * search.edits(length) for length in group)
            for q in _GRAM_SIZES
        ]
        buckets.append(
            _LengthBucket(
                hasher, group[-1], group[-1] + search.edits(group[-1]), min_grams
            )
        )
    return buckets


def _hash_words(text_col: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _flatten_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["words"].flatten().to_numpy(), sizes_to_offsets(
        batch["words"].value_lengths()
    )


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    return (
        words
        if size == 1
        else _hash_ngrams(words[:-1], size - 1) * _GRAM_MULTIPLIER + words[size - 1 :]
    )


def _split_items(items: DataFrame, search: SearchConfig) -> DataFrame:
    """Return `item_id`, `words` and their hash `part`, splitting long items into equal parts."""
    tokenized = items.select(
        "item_id", F.explode(F.array(_hash_words("text"))).alias("all_words")
    )
    tokenized = tokenized.withColumn("length", F.size("all_words").cast("bigint"))
    tokenized = tokenized.filter(F.col("length") >= max(search.min_item_words, 1))
    df = tokenized.withColumn("parts", F.ceil(F.col("length") / search.max_item_words))
    start = "n * length DIV parts"
    stop = "(n + 1) * length DIV parts"
    slices = f"transform(sequence(0, parts - 1), n -> slice(all_words, int({start} + 1), int({stop} - {start})))"
    return (
        df.selectExpr("item_id", f"explode({slices}) AS words")
        .withColumn("part", F.xxhash64("words"))
        .distinct()
    )


def _item_grams(parts: DataFrame) -> DataFrame:
    def extract_grams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            words, offsets = _flatten_words(batch)
            remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
            for size in _GRAM_SIZES:
                yield pa.record_batch(
                    {
                        "gram": _hash_ngrams(words, size)[
                            np.flatnonzero(remaining >= size)
                        ]
                    }
                )

    return parts.mapInArrow(extract_grams, "gram bigint")


def _item_keys(parts: DataFrame, buckets: list[_LengthBucket]) -> DataFrame:
    def hash_items(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            words, offsets = _flatten_words(batch)
            for bucket in buckets:
                rows = np.flatnonzero(
                    (np.diff(offsets) >= bucket.hasher.width)
                    & (np.diff(offsets) <= bucket.longest)
                )
                for chunk, keys in bucket.keys(words, offsets[rows], offsets[rows + 1]):
                    part_ids = batch["part"].take(np.tile(rows[chunk], len(keys)))
                    yield pa.record_batch({"key": keys.ravel(), "part": part_ids})

    return parts.mapInArrow(hash_items, "key bigint, part bigint")


def _candidate_windows(
    words: np.ndarray,
    offsets: np.ndarray,
    buckets: list[_LengthBucket],
    gram_filter: np.ndarray,
):
    """Yield each bucket, the starts of its windows with enough benchmark q-grams, and their documents' end offsets."""
    prefix_sums = []
    for q in _GRAM_SIZES:
        hits = np.zeros(
            len(words) + max((bucket.span for bucket in buckets), default=0) + 1,
            np.int32,
        )
        hits[probe_bloom_filter(gram_filter, _hash_ngrams(words, q)) + 1] = 1
        prefix_sums.append(np.cumsum(hits, out=hits))
    for bucket in buckets:
        # The first filter ignores document boundaries, which is cheaper and only adds false positives.
        starts = np.flatnonzero(
            prefix_sums[0][bucket.span :][: len(words)] - prefix_sums[0][: len(words)]
            >= bucket.least_grams[0]
        )
        stops = offsets[np.searchsorted(offsets, starts, "right")]
        for q, counts, min_grams in zip(_GRAM_SIZES, prefix_sums, bucket.least_grams):
            ends = np.maximum(np.minimum(starts + bucket.span, stops) - q + 1, starts)
            is_candidate = counts[ends] - counts[starts] >= min_grams
            starts = starts[is_candidate]
            stops = stops[is_candidate]
        yield bucket, starts, stops


def _candidate_passages(
    docs: DataFrame,
    buckets: list[_LengthBucket],
    gram_filter: Broadcast,
    key_filter: Broadcast,
) -> DataFrame:
    """Extract passages whose window `keys` pass the item key Bloom filter, padded to fit a complete match."""
    max_span = max((bucket.span for bucket in buckets), default=1)

    def scan(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            words, offsets = _flatten_words(batch)
            hits = [np.empty((2, 0), np.int64)]
            for bucket, starts, stops in _candidate_windows(
                words, offsets, buckets, gram_filter.value
            ):
                for chunk, keys in bucket.keys(words, starts, stops):
                    hit_indices = probe_bloom_filter(key_filter.value, keys.ravel())
                    hits.append(
                        np.stack(
                            [
                                starts[chunk][hit_indices % keys.shape[1]],
                                keys.ravel()[hit_indices],
                            ]
                        )
                    )
            hits = np.hstack(hits)
            starts, keys = hits[:, np.argsort(hits[0])]
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            # Group hits into fixed-size ranges per document, so passage length does not grow with document length.
            _, first_hits = np.unique(
                starts - (starts - offsets[doc_indices]) % (4 * max_span),
                return_index=True,
            )
            group_offsets = np.append(first_hits, len(starts))
            doc_indices = doc_indices[first_hits]
            lows = np.maximum(starts[first_hits] - max_span, offsets[doc_indices])
            highs = np.minimum(
                starts[group_offsets[1:] - 1] + 2 * max_span, offsets[doc_indices + 1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "first_word": lows - offsets[doc_indices],
                    "passage": pa.array(
                        [words[low:high] for low, high in zip(lows, highs)],
                        pa.list_(pa.int64()),
                    ),
                    "keys": pa.ListArray.from_arrays(group_offsets, keys),
                }
            )

    schema = f"{id_field(docs)}, first_word bigint, passage array<bigint>, keys array<bigint>"
    return docs.select("doc_id", _hash_words("text").alias("words")).mapInArrow(
        scan, schema
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the benchmark `items` (`item_id`, `text`) in `docs` (`doc_id`, `text`).

    Returns one row per `doc_id` and leaked `item_id`, with the `edit_distance` of the closest match and its
    `end_word` offset from the start of the document. Texts are compared as word sequences, ignoring case,
    punctuation and whitespace. Null and empty texts match nothing. Rows with the same id, including null,
    produce one result; ties are broken by the earliest match.
    """
    item_parts = materialize(_split_items(items, search))
    parts = materialize(item_parts.select("part", "words").distinct())
    lengths = dict(
        parts.groupBy(F.size("words")).count().collect()
    )  # At most `max_item_words` rows.
    buckets = _build_length_buckets(lengths, search)
    item_keys = prepare_lookup(_item_keys(parts, buckets))
    gram_filter = broadcast_bloom_filter(
        _item_grams(parts),
        len(_GRAM_SIZES) * sum(length * n for length, n in lengths.items()),
    )
    passages = _candidate_passages(
        docs,
        buckets,
        gram_filter,
        broadcast_bloom_filter(item_keys.select("key"), item_keys.count()),
    )
    passages = materialize(passages.withColumn("content", F.xxhash64("passage")))

    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for content_hash, part_id, passage, words in rows:
            distance, end = best_substring_match(words, passage)
            if distance <= search.edits(len(words)):
                yield content_hash, part_id, distance, end

    # Deduplicate by content hash so a passage shared by many documents is verified only once.
    probes = passages.select("content", F.explode("keys").alias("key"))
    candidates = probes.join(item_keys, "key").select("content", "part").distinct()
    distinct_passages = passages.select("content", "passage").distinct()
    pairs = candidates.join(prepare_lookup(parts), "part").join(
        distinct_passages, "content"
    )
    pairs = pairs.select("content", "part", "passage", "words")
    verified = map_rows(
        pairs, verify, "content bigint, part bigint, edit_distance int, end int"
    )
    verified = prepare_lookup(
        verified.join(prepare_lookup(item_parts.select("part", "item_id")), "part")
    )
    matches = passages.select("doc_id", "first_word", "content").join(
        verified, "content"
    )
    closest = aliased_columns(
        closest="min(struct(edit_distance, first_word + end AS end_word))"
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(*closest)
        .select("doc_id", "item_id", "closest.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows in which `find_leaks` finds a benchmark item, preserving all columns."""
    key = row_key("text")
    return drop_rejected(
        docs, key, find_leaks(docs.select(key.alias("doc_id"), "text"), items, search)
    )


def document_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and closest match."""
    tables = open_tables(spark, source)
    leaks = find_leaks(read_corpus(spark, tables, "documents"), tables["benchmark"])
    agg_exprs = aliased_columns(
        n_items="count(*)", closest="min(struct(edit_distance, item_id))"
    )
    leak_stats = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(*agg_exprs)
    all_docs = (
        tables["documents"]
        .select("doc_id")
        .join(leak_stats, F.expr("doc_id <=> leaking_id"), "left")
    )
    return all_docs.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.edit_distance",
    )
