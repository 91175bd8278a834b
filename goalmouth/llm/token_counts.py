"""Count tokens per document from piece counts per distinct pre-token, without building documents' token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import Batches, sizes_to_offsets, find_indices, slice_batches
from goalmouth.llm.corpus import select_id_and_text, id_field, read_corpus
from goalmouth.llm.tokenizer import Encoder, broadcast_tokenizer, tokenizer_file
from goalmouth.operators.sizes import lookup_limit
from goalmouth.session import materialize_as_parquet
from goalmouth.sources.source import Source


def piece_counts(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `pre_token` in the corpus with its `occurrences` and its number of `pieces`."""

    def count_occurrences(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer.value)
        for batch in slice_batches(batches, "text"):
            pre_tokens, _ = encoder.pre_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.dictionary,
                    "occurrences": np.bincount(pre_tokens.indices),
                }
            )

    def count_pieces(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer.value)
        for batch in slice_batches(batches, "pre_token"):
            num_pieces = (
                pc.binary_length(encoder.pieces(batch["pre_token"])).to_numpy()
                // encoder.dtype.itemsize
            )
            yield batch.append_column("pieces", pa.array(num_pieces, pa.int32()))

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_occurrences, "pre_token string, occurrences bigint")
    )
    counts = partial_counts.groupBy("pre_token").agg(
        *aliased_columns(occurrences="sum(occurrences)")
    )
    return materialize_as_parquet(
        counts.mapInArrow(
            count_pieces, "pre_token string, occurrences bigint, pieces int"
        ),
        "pre-tokens",
    )


def _collect_most_frequent(counts: DataFrame) -> pa.Table:
    """Collect the most frequent pre-tokens that fit the lookup limit, using at most 64 log2 frequency buckets."""
    bucketed = counts.withColumn("band", F.floor(F.log2("occurrences")))
    remaining_bytes = lookup_limit(counts.sparkSession)
    selected_buckets = []
    bucket_sizes = (
        bucketed.groupBy("band").agg(F.sum(F.octet_length("pre_token") + 16)).collect()
    )
    for bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            selected_buckets.append(bucket)
    return (
        bucketed.filter(F.col("band").isin(selected_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _pre_token_frequencies(
    docs: DataFrame, tokenizer: Broadcast, frequent_lookup: Broadcast
) -> DataFrame:
    """Return the frequency of each rare pre-token in each document.

    Frequent pre-tokens are resolved with a map-side join. Their piece counts are summed into one extra row per
    document, with a null `pre_token`.
    """

    def count_frequencies(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer.value)
        lookup = frequent_lookup.value
        lookup_keys = lookup["pre_token"].combine_chunks()
        num_pieces = np.append(lookup["pieces"].to_numpy(), 0)
        for batch in slice_batches(batches, "text"):
            pre_tokens, offsets = encoder.pre_tokens(batch["text"])
            codes = pre_tokens.indices.to_numpy()
            lookup_indices = find_indices(pre_tokens.dictionary, lookup_keys)
            piece_totals = np.diff(
                sizes_to_offsets(num_pieces[lookup_indices][codes])[offsets]
            )
            sizes = pc.binary_length(batch["text"]).cast(pa.int64())
            zeros = np.zeros(len(batch), np.int64)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.nulls(len(batch), pa.string()),
                    zeros,
                    piece_totals,
                    sizes,
                ],
                column_names,
            )

            rare_positions = np.flatnonzero((lookup_indices < 0)[codes])
            doc_indices = np.searchsorted(offsets, rare_positions, "right") - 1
            pairs, counts = np.unique(
                doc_indices << 32 | codes[rare_positions], return_counts=True
            )
            keys = [
                batch["doc_id"].take(pairs >> 32),
                pre_tokens.dictionary.take(pairs & 0xFFFFFFFF),
            ]
            zeros = 0 * counts
            yield pa.record_batch([*keys, counts, zeros, zeros], column_names)

    column_names = ["doc_id", "pre_token", "frequency", "summed", "n_bytes"]
    schema = f"{id_field(docs)}, pre_token string, frequency bigint, summed bigint, n_bytes bigint"
    return select_id_and_text(docs).mapInArrow(count_frequencies, schema)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each full `text`, matching the tokenizer library.

    Pieces are counted once per distinct pre-token and joined to the documents' pre-token frequencies. The
    frequent pre-tokens, which are the hot keys of that join, are broadcast up to the session's lookup limit;
    the long tail goes through a shuffle.

    A null or empty text counts as 0. Rows with the same `doc_id`, including null, are summed into one output row.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    counts = piece_counts(docs, tokenizer)
    frequencies = _pre_token_frequencies(
        docs, tokenizer, spark.sparkContext.broadcast(_collect_most_frequent(counts))
    )
    # Salt null join keys to avoid skew. These rows have frequency 0, so an accidental match is harmless.
    salted = frequencies.withColumn(
        "pre_token", F.coalesce("pre_token", F.col("doc_id").cast("string"))
    )
    joined = salted.join(counts.select("pre_token", "pieces"), "pre_token", "left")
    return joined.groupBy("doc_id").agg(
        *aliased_columns(
            n_bytes="sum(n_bytes)",
            n_tokens="sum(summed + frequency * coalesce(pieces, 0))",
        )
    )


def document_token_counts(
    spark: SparkSession,
    source: Source,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `limit` tokens."""
    docs = read_corpus(spark, source, "documents")
    counts = count_tokens(docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
