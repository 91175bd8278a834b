"""Pack documents into fixed-length training sequences, preserving document order."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import (
    Batches,
    sizes_to_offsets,
    pack_binary_array,
    iter_rows,
)
from goalmouth.llm.corpus import read_corpus
from goalmouth.llm.shards import plan_shards
from goalmouth.llm.tokenizer import Encoder, broadcast_tokenizer, tokenizer_file
from goalmouth.sources.source import Source

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

_TERMINAL_PUNCTUATION = re.compile(r"""[.!?…]["')\]]*\Z""")
_SENTENCE_END = re.compile(r"""([.!?…]["')\]]*\s|[\n。！？])\Z""")

# Spacing, in tokens, between candidate cuts within a sentence.
_CUT_STEP = 64


class CutPenalties(NamedTuple):
    """The cost of cutting a document, measured in padding tokens. Cuts between documents have no penalty."""

    between_sentences: int = 16
    inside_sentence: int = 96


class _SentenceBoundaryFlags(NamedTuple):
    """Flags indexed by token id: ends a sentence, ends one if followed by whitespace, and starts with whitespace."""

    closes: np.ndarray
    stops: np.ndarray
    spaced: np.ndarray

    @classmethod
    def of(cls, token_texts: Sequence[str]) -> _SentenceBoundaryFlags:
        predicates = (
            _SENTENCE_END.search,
            _TERMINAL_PUNCTUATION.search,
            lambda text: text[:1].isspace(),
        )
        return cls(
            *(
                np.array([bool(predicate(text)) for text in token_texts])
                for predicate in predicates
            )
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero((self.closes | self.stops)[ids[:-1]])
        return (
            candidates[self.closes[ids[candidates]] | self.spaced[ids[candidates + 1]]]
            + 1
        )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select cuts from ascending `positions`, including the first and last, to minimize padding plus penalties.

    Ending a window at position j costs `penalties[j] + length - positions[j]` plus the minimum of
    `cost[i] + positions[i]` over positions i at most `length` tokens earlier. A monotonic queue gives each
    minimum in amortized constant time. Ties are broken by filling earlier windows first.
    """
    previous = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_value, _, previous[index] = queue[0]
        value = min_value + length + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(previous[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _candidate_cuts(
    sentence_ends: np.ndarray,
    doc_bounds: np.ndarray,
    length: int,
    penalties: CutPenalties,
):
    """Return candidate cut positions and their penalties. Consecutive candidates are at most `length` apart."""
    cut_types = np.zeros(doc_bounds[-1] + 1, np.uint8)
    cut_types[sentence_ends] = 2
    cut_types[doc_bounds[1:] - 1] = (
        0  # The end-of-document token belongs to the last sentence.
    )
    cut_types[doc_bounds] = 1
    boundaries = np.flatnonzero(cut_types)
    step = min(_CUT_STEP, length)
    for index in np.flatnonzero(np.diff(boundaries) > step):
        cut_types[boundaries[index] + step : boundaries[index + 1] : step] = 3
    positions = np.flatnonzero(cut_types)
    return (
        positions.tolist(),
        np.array([0, 0, *penalties])[cut_types[positions]].tolist(),
    )


def _batch_by_shard(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Batch (shard, doc_id, ids) rows by shard, starting a new batch once the current one reaches `max_bytes`."""
    batch, batch_bytes = [], 0
    for row in rows:
        if batch and (row[0] != batch[0][0] or batch_bytes >= max_bytes):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += len(row[2]) + 16
    if batch:
        yield batch


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int,
    end_id: int,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them in `doc_id` order into sequences of `length`.

    Returns one row per document piece: `doc_id`, its `start` in the document, its `length`, the document's
    `doc_tokens`, its `sequence_id`, its `offset` in that sequence, and its `ids` as little-endian uint32
    values. Sequence ids increase in document order, with gaps between shards.

    Each shard of about `shard_bytes` of text is solved exactly by `find_optimal_cuts`, so sharding costs at most
    one partly filled sequence per shard. Null or empty text produces only `end_id`. Every row is packed,
    including duplicates; rows with the same id are ordered by a hash of their text, and null ids sort last.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    driver_encoder = Encoder(tokenizer.value)
    flags = _SentenceBoundaryFlags.of(driver_encoder.spellings())
    dtype = driver_encoder.dtype

    def make_encoder():
        encoder = Encoder(tokenizer.value)
        return lambda texts: {"ids": encoder.encode(texts, end_id)}

    def cut_into_pieces(batches: Batches) -> Batches:
        next_sequence_id = 0
        for shard_rows in _batch_by_shard(iter_rows(batches), 4 * shard_bytes):
            shards, doc_ids, encoded = zip(*shard_rows)
            ids = np.frombuffer(b"".join(encoded), dtype)
            doc_bounds = sizes_to_offsets(
                [len(data) // dtype.itemsize for data in encoded]
            )
            cuts = np.array(
                find_optimal_cuts(
                    *_candidate_cuts(flags.ends(ids), doc_bounds, length, penalties),
                    length,
                )
            )
            bounds = np.union1d(doc_bounds, cuts)
            doc_index, seq_index = (
                np.searchsorted(starts, bounds[:-1], "right") - 1
                for starts in (doc_bounds, cuts)
            )
            next_sequence_id = max(next_sequence_id, shards[0] << 40)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
                    "start": bounds[:-1] - doc_bounds[doc_index],
                    "length": np.diff(bounds),
                    "doc_tokens": np.diff(doc_bounds)[doc_index],
                    "sequence_id": next_sequence_id + seq_index,
                    "offset": bounds[:-1] - cuts[seq_index],
                    "ids": pack_binary_array(ids.astype("<u4"), bounds),
                }
            )
            next_sequence_id += len(cuts) - 1

    return (
        plan_shards(docs, shard_bytes)
        .encode(make_encoder, "ids binary")
        .mapInArrow(cut_into_pieces, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens`, piece `offsets` and padded `ids`."""
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, ids)))",
        )
    )
    ids = F.expr("aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids))")
    padded = F.rpad(ids, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def packed_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents, by default with the byte-level vocabulary, and add an `ids_crc32` checksum to each piece."""
    pieces_df = pack_documents(
        docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"), length, end_id
    )
    checksum = "crc32(ids) AS ids_crc32"
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_packing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the position of every document piece after packing the corpus into 1,024-token sequences."""
    return packed_pieces(read_corpus(spark, source, "documents")).drop("ids")
