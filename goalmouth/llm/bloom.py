"""A Bloom filter of bounded size over 64-bit keys, built by Spark and probed with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.batches import Batches

# The filter is capped at 2^27 bits (16 MB). Exceeding its capacity only raises the false positive rate.
_MAX_ADDRESS_BITS = 27
_BITS_PER_KEY = 64

# Odd multipliers, one per hash function.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _hash_to_slots(
    keys: np.ndarray, multiplier: np.uint64, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and its bit mask within that cell. `n_cells` must be a power of two."""
    address = ((keys.view(np.uint64) * multiplier) >> (59 - n_cells.bit_length())).view(
        np.int64
    )
    return address >> 6, 1 << (address & 63)


def broadcast_bloom_filter(keys: DataFrame, expected_count: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of about `expected_count` keys."""
    n_cells = 1 << (
        min((max(expected_count, 64) * _BITS_PER_KEY).bit_length(), _MAX_ADDRESS_BITS)
        - 6
    )

    def hash_keys(batches: Batches) -> Batches:
        for batch in batches:
            for multiplier in _HASH_MULTIPLIERS:
                yield pa.record_batch(
                    list(_hash_to_slots(batch[0].to_numpy(), multiplier, n_cells)),
                    ["cell", "bits"],
                )

    cell_masks = (
        keys.mapInArrow(hash_keys, "cell bigint, bits bigint")
        .groupBy("cell")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bits = np.zeros(n_cells, np.int64)
    bits[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits)


def probe_bloom_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all `keys` that may be in the filter. The false positive rate is about 1 in 10,000."""
    indices = None
    for multiplier in _HASH_MULTIPLIERS:
        cell, mask = _hash_to_slots(keys, multiplier, len(bits))
        hits = np.flatnonzero(bits[cell] & mask)
        keys = keys[hits]
        indices = hits if indices is None else indices[hits]
    return indices
