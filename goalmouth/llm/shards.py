"""Range-partition a corpus by document id into shards of roughly equal size.

Shard boundaries come from exact prefix sums rather than sampling, so they are deterministic: the same corpus
produces the same shards on any cluster and after any retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import Batches, slice_batches, unpack_binary_array
from goalmouth.llm.corpus import select_id_and_text
from goalmouth.operators.numbering import with_prefix_sum

# Caps the number of shard boundaries. The requested shard size is increased if needed to stay within this limit.
MAX_SHARDS = 1 << 19

# Fixed-width string key that sorts by id (nulls last), then by a hash of the text.
_KEY_TYPE = np.dtype("S32")
_SORT_KEY = """concat(
    coalesce(lpad(hex(doc_id ^ shiftleft(1L, 63)), 16, '0'), repeat('~', 16)), lpad(hex(xxhash64(text)), 16, '0')
)"""


class ShardPlan(NamedTuple):
    """Documents with their `sort_key`, the document count, the target shard size, and each shard's first key."""

    docs: DataFrame
    documents: int
    shard_bytes: int
    first_keys: Broadcast

    def encode(
        self,
        make_encoder: Callable[[], Callable[[pa.Array], dict[str, pa.Array]]],
        fields: str,
    ) -> DataFrame:
        """Encode the texts into `fields` before the shuffle, then partition by shard and sort within each.

        `make_encoder` is called once per task. Returns `shard`, `doc_id` and the encoded fields.
        """
        first_keys = self.first_keys

        def encode_batches(batches: Batches) -> Batches:
            encoder = make_encoder()
            for batch in slice_batches(batches, "text"):
                shard = (
                    np.searchsorted(
                        first_keys.value,
                        unpack_binary_array(batch["sort_key"], _KEY_TYPE)[0],
                        "right",
                    )
                    - 1
                )
                key_columns = {
                    "sort_key": batch["sort_key"],
                    "shard": shard,
                    "doc_id": batch["doc_id"],
                }
                yield pa.record_batch(key_columns | encoder(batch["text"]))

        encoded = self.docs.mapInArrow(
            encode_batches, f"sort_key string, shard bigint, doc_id bigint, {fields}"
        )
        return (
            self._by_shard(encoded)
            .sortWithinPartitions("shard", "sort_key")
            .drop("sort_key")
        )

    def _by_shard(self, df: DataFrame) -> DataFrame:
        """Repartition into groups of consecutive shards, so a larger corpus gets more tasks, not larger ones."""
        spark = df.sparkSession
        num_shards = max(len(self.first_keys.value), 1)
        max_shards_per_task = spark._jconf.filesMaxPartitionBytes() // self.shard_bytes
        shards_per_task = max(
            min(
                max_shards_per_task, num_shards // spark.sparkContext.defaultParallelism
            ),
            1,
        )
        return df.repartitionById(
            math.ceil(num_shards / shards_per_task),
            F.expr(f"int(shard DIV {shards_per_task})"),
        )


def plan_shards(docs: DataFrame, shard_bytes: int) -> ShardPlan:
    """Compute boundaries so that each shard holds about `shard_bytes` of text. Requires integer document ids."""
    docs = select_id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    docs = docs.withColumn("sort_key", F.expr(_SORT_KEY))
    sizes = docs.groupBy("sort_key").agg(
        *aliased_columns(size="sum(octet_length(text) + 16)", copies="count(*)")
    )
    with_offsets = with_prefix_sum(sizes, "sort_key", "size", "before")
    num_docs, total_bytes = with_offsets.selectExpr(
        "coalesce(sum(copies), 0)", "coalesce(sum(size), 0)"
    ).first()
    shard_bytes = max(shard_bytes, total_bytes // MAX_SHARDS + 1)
    boundaries = with_offsets.groupBy(F.expr(f"before DIV {shard_bytes}")).agg(
        F.min("sort_key").alias("first_key")
    )
    first_keys = np.sort(
        np.array(boundaries.toArrow()["first_key"].to_pylist(), _KEY_TYPE)
    )
    return ShardPlan(
        docs,
        num_docs,
        shard_bytes,
        docs.sparkSession.sparkContext.broadcast(first_keys),
    )
