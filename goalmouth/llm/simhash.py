"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import map_rows
from goalmouth.llm.corpus import (
    select_id_and_text,
    id_field,
    read_corpus,
    row_key,
    drop_rejected,
)
from goalmouth.llm.hamming import hamming_edges
from goalmouth.operators.graphs import find_component_roots
from goalmouth.operators.joins import join_grouped
from goalmouth.operators.sizes import prepare_lookup
from goalmouth.session import materialize
from goalmouth.sources.source import Source

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and the SimHash `fingerprint` of its full `text`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every shingle of `shingle_words` words counts,
    including duplicates. A shorter text forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, simhash(text, shingle_words)) for doc_id, text in rows)

    texts = select_id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    return map_rows(
        texts, compute_fingerprints, f"{id_field(docs)}, fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **search_options
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the lowest id in its connected component).

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`; `search_options` is passed
    to `hamming_edges`. Fingerprints are deduplicated first, so exact duplicates add no search cost, and all texts
    without words form one group. Returns one row per input row, including duplicates. `component_id` is null if
    every id in the group is null.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(first_id="min(doc_id)", copies="count(*)")
        )
    )
    roots = find_component_roots(
        hamming_edges(distinct, max_distance, **search_options)
    )
    members = roots.selectExpr(
        "explode(array(high, low)) AS fingerprint", "low AS root"
    ).distinct()
    duplicates = distinct.join(members, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.selectExpr(
            "fingerprint", "first_id", "coalesce(root, fingerprint) AS root"
        )
    )
    labels = join_grouped(
        duplicates,
        duplicates.groupBy("root").agg(*aliased_columns(lowest_id="min(first_id)")),
        ["root"],
    )
    labelled = fingerprints.join(
        prepare_lookup(labels.select("fingerprint", "lowest_id")), "fingerprint", "left"
    )
    return labelled.selectExpr(
        "doc_id", "fingerprint", "coalesce(lowest_id, doc_id) AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept (nulls first), with ties broken by a hash of the text. Rows that tie on
    both are deduplicated to one.
    """
    key = row_key("text")
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), **options)
    representatives = drop_rejected(docs, key, groups.filter("doc_id <> component_id"))
    if (
        groups.filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return representatives
    keyed_rows = representatives.select(key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return keyed_rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
