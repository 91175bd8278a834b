"""On-disk storage for token ids, compressed per document to allow random access.

Short documents compress poorly on their own, so all share one trained zstandard dictionary. A store contains:

- `dictionary.zdict`;
- a `.bin` file per shard: one zstandard frame of little-endian token ids per document, ordered by `doc_id`;
- an `.idx` file per shard: a header with the token id width and the dictionary's SHA-256, followed by one
  fixed-size entry per document;
- `manifest.parquet`: each shard's file name, document id range and global token offset.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.llm.batches import Batches, map_rows, slice_batches
from goalmouth.llm.corpus import read_corpus
from goalmouth.llm.shards import ShardPlan, plan_shards
from goalmouth.llm.task_files import MANIFEST, attempt_name, create_file, open_file
from goalmouth.llm.tokenizer import Encoder, broadcast_tokenizer, tokenizer_file
from goalmouth.operators.numbering import with_prefix_sum
from goalmouth.session import materialize, new_scratch_folder
from goalmouth.sources.commits import get_current_output, atomic_overwrite
from goalmouth.sources.files import Folder
from goalmouth.sources.source import Source

DICTIONARY = "dictionary.zdict"

_MAGIC = b"GMTOKEN1"
_HEADER = "<8sB32s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_SHARD_FILE_SCHEMA = "shard bigint, name string, first_id bigint, last_id bigint, documents bigint, n_tokens bigint"

# The dictionary targets texts up to this size; longer texts have enough context to compress well without it.
_SHORT_TEXT_BYTES = 8192


class CorruptStoreError(ValueError):
    """Raised when a store's files are corrupt or inconsistent with each other."""


def _train_dictionary(
    plan: ShardPlan,
    tokenizer: Broadcast,
    end_id: int,
    dictionary_bytes: int,
    sample_documents: int,
) -> bytes:
    """Train a dictionary on the serialized token ids of up to `sample_documents` hash-sampled short documents."""

    def train(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer.value)
        samples = [
            ids
            for batch in slice_batches(batches, "text")
            for ids in encoder.encode(batch["text"], end_id).tolist()
        ]
        try:
            dictionary = zstandard.train_dictionary(
                dictionary_bytes, samples, k=256, d=6
            ).as_bytes()
        except zstandard.ZstdError:
            # Too few samples to train on. Fall back to a raw-content dictionary, which can hold any bytes.
            dictionary = b"".join(samples)[:dictionary_bytes]
        yield pa.record_batch({"dictionary": pa.array([dictionary], pa.binary())})

    hash_bucket = F.pmod(F.xxhash64("sort_key"), F.lit(max(plan.documents, 1)))
    candidates = plan.docs.filter(
        (hash_bucket < 2 * sample_documents)
        & (F.octet_length("text") <= _SHORT_TEXT_BYTES)
    )
    sample = (
        candidates.orderBy(hash_bucket, "sort_key")
        .limit(sample_documents)
        .select("text")
        .coalesce(1)
    )
    return b"".join(
        row.dictionary
        for row in sample.mapInArrow(train, "dictionary binary").collect()
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 16 << 20,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 2000,
) -> None:
    """Tokenize documents, append `end_id` to each, and write them to `folder`, atomically replacing any store.

    Sampling is used only to train the dictionary, on at most `sample_documents` documents; it affects file size
    but not the stored token ids. A null or empty text is stored as just `end_id`. Every row is stored, including
    duplicates, ordered by id (nulls last) and then by a hash of the text. Empty input produces a store with no
    shards.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    plan = plan_shards(docs, shard_bytes)
    dictionary = _train_dictionary(
        plan, tokenizer, end_id, dictionary_bytes, sample_documents
    )
    dictionary_hash = hashlib.sha256(dictionary).digest()

    def make_encoder():
        encoder = Encoder(tokenizer.value)
        width = encoder.dtype.itemsize
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True, write_dict_id=False
        )

        def encode(texts: pa.Array) -> dict[str, pa.Array]:
            encoded = encoder.encode(texts, end_id).tolist()
            return {
                "width": pa.array([width] * len(encoded), pa.int8()),
                "n_tokens": pa.array(
                    [len(ids) // width for ids in encoded], pa.int64()
                ),
                "frame": pa.array(map(compressor.compress, encoded), pa.binary()),
            }

        return encode

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            name = attempt_name(f"shard-{shard:06d}")
            first_id = None
            last_id = None
            num_docs = 0
            total_tokens = 0
            with create_file(f"{root}/{name}.bin") as data_file, create_file(
                f"{root}/{name}.idx"
            ) as index_file:
                for _, doc_id, width, n_tokens, frame in shard_rows:
                    if not num_docs:
                        index_file.write(
                            struct.pack(_HEADER, _MAGIC, width, dictionary_hash)
                        )
                        first_id = doc_id
                    entry = (
                        doc_id or 0,
                        doc_id is not None,
                        data_file.tell(),
                        len(frame),
                        n_tokens,
                    )
                    index_file.write(np.array(entry, _INDEX_ENTRY_DTYPE).tobytes())
                    data_file.write(frame)
                    last_id, num_docs, total_tokens = (
                        last_id if doc_id is None else doc_id,
                        num_docs + 1,
                        total_tokens + n_tokens,
                    )
            yield shard, name, first_id, last_id, num_docs, total_tokens

    with atomic_overwrite(spark, folder) as run_folder:
        root = Folder(spark, run_folder).full_path()
        with create_file(f"{root}/{DICTIONARY}") as dictionary_file:
            dictionary_file.write(dictionary)
        frames = plan.encode(
            make_encoder, "width tinyint, n_tokens bigint, frame binary"
        )
        manifest = materialize(map_rows(frames, write_shards, _SHARD_FILE_SCHEMA))
        with_prefix_sum(manifest, "shard", "n_tokens", "start").write.parquet(
            f"{root}/{MANIFEST}"
        )


class _ShardIndex:
    """Index of a single shard, validated against the store's dictionary."""

    def __init__(self, root: str, name: str):
        with open_file(f"{root}/{DICTIONARY}") as dictionary_file, open_file(
            f"{root}/{name}.idx"
        ) as index_file:
            dictionary = dictionary_file.read()
            magic, width, dictionary_hash = struct.unpack(
                _HEADER, index_file.read(struct.calcsize(_HEADER))
            )
            self.entries = np.frombuffer(index_file.read(), _INDEX_ENTRY_DTYPE)
        if magic != _MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
            raise CorruptStoreError(
                f"{name} was not written with the dictionary in {root}"
            )
        self._path = f"{root}/{name}.bin"
        self._dtype = f"<u{width}"
        self._decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, entries: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
        with open_file(self._path) as data_file:
            for doc_id, has_id, offset, size, _ in entries.tolist():
                try:
                    ids = np.frombuffer(
                        self._decompressor.decompress(data_file.read_at(size, offset)),
                        self._dtype,
                    )
                except zstandard.ZstdError as error:
                    raise CorruptStoreError(
                        f"the frame at byte {offset} of {self._path} is damaged"
                    ) from error
                yield doc_id if has_id else None, ids


class TokenFiles:
    """Reader for the latest committed token store in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Folder(spark, get_current_output(spark, folder)).full_path()
        self.manifest = spark.read.schema(
            f"{_SHARD_FILE_SCHEMA}, start bigint"
        ).parquet(f"{self.root}/{MANIFEST}")

    def read(self) -> DataFrame:
        """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        Token ids are little-endian uint32 values. A corrupt frame or mismatched dictionary raises an error.
        """
        root = self.root

        def read_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
            for name, num_docs, start in rows:
                shard = _ShardIndex(root, name)
                if len(shard.entries) != num_docs:
                    raise CorruptStoreError(
                        f"the index of {name} lists {len(shard.entries)} of {num_docs} documents"
                    )
                for doc_id, ids in shard.read(shard.entries):
                    yield doc_id, start, len(ids), ids.astype("<u4").tobytes()
                    start += len(ids)

        shards = self.manifest.repartitionByRange(
            max(self.manifest.count(), 1), "shard"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_rows(
            shards.select("name", "documents", "start"), read_shards, schema
        )

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`, reading only one index and one frame."""
        in_range = F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        manifest_row = self.manifest.filter(in_range).orderBy("shard").first()
        if manifest_row:
            shard = _ShardIndex(self.root, manifest_row.name)
            for _, ids in shard.read(
                shard.entries[
                    shard.entries["has_id"] & (shard.entries["doc_id"] == doc_id)
                ][:1]
            ):
                return ids
        raise KeyError(doc_id)


def document_token_files(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, length and checksum."""
    folder = folder or new_scratch_folder(spark, "token-files")
    docs = read_corpus(spark, source, "documents")
    write_token_files(
        docs, folder, tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id
    )
    return (
        TokenFiles(spark, folder)
        .read()
        .selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
    )
