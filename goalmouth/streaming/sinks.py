"""Idempotent Parquet sinks. Each commits a micro-batch exactly once, however often it is retried."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.operators.joins import covering_filter
from goalmouth.operators.merge import last_per_key
from goalmouth.session import create_empty_df, materialize
from goalmouth.sources.commits import CommitLog
from goalmouth.sources.files import Folder


def _cast_to_schema(template: DataFrame, df: DataFrame, *extra_exprs: str) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({column} AS {column_type})"
            for column, column_type in template.dtypes
        ),
        *extra_exprs,
    )


class AppendTable:
    """An append-only Parquet dataset with one `batch=<id>` folder per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._files = Folder(spark, folder)
        self._empty = create_empty_df(spark, schema)
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Rows are staged in a folder that readers ignore, then committed with a single rename."""
        staging_folder = f"_{uuid.uuid4().hex}"
        batch_folder = f"batch={batch_id}"
        if not self._files.exists(batch_folder):
            writer = _cast_to_schema(self._empty, df).write.partitionBy(
                *self._partition_by
            )
            writer.parquet(f"{self._files.path}/{staging_folder}")
            self._files.rename(staging_folder, batch_folder)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if not self._files.exists():
            return self._empty
        reader = self._empty.sparkSession.read.schema(self._empty.schema)
        return reader.parquet(self._files.path).select(*self._empty.columns)


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch reads and writes only the affected rows.

    Reads return the greatest row per key by `precedence`, which by default is the latest written. Files are sorted
    by key to allow data skipping. Compaction is tiered: every `fold_size` writes are merged into one part, as are
    every `fold_size` parts of the same tier, so a row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = ("_batch",),
        fold_size: int = 8,
    ):
        self._folder = folder
        self._empty = create_empty_df(spark, schema)
        self._keys = list(keys)
        self._precedence = precedence
        self._fold_size = fold_size
        self._log = CommitLog(spark, folder)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Batch -1 is the initial load."""
        version, manifest = self._log.latest()
        if batch_id <= manifest.get("batch", -2):
            return
        df = _cast_to_schema(self._empty, df, f"{batch_id}L AS _batch")
        parts = manifest.get("parts", [])
        # Treat the batch count as a number in base `fold_size`: each carry compacts the parts of one tier.
        num_batches = batch_id + 1
        num_retained = len(parts)
        while num_batches and num_batches % self._fold_size == 0:
            num_batches = num_batches // self._fold_size
            num_retained = max(num_retained - self._fold_size + 1, 0)
        if num_retained < len(parts):
            df = last_per_key(
                self._scan(parts[num_retained:]).unionByName(df),
                self._keys,
                self._precedence,
            )
        sort_by = (
            df.orderBy
            if num_retained < len(parts) or batch_id < 0
            else df.sortWithinPartitions
        )
        new_part = f"part-{batch_id}-{uuid.uuid4().hex[:8]}"
        sort_by(*self._keys).write.parquet(f"{self._folder}/{new_part}")
        self._log.publish(
            {"batch": batch_id, "parts": [*parts[:num_retained], new_part]},
            after=version,
        )

    def accumulate(
        self, deltas: DataFrame, batch_id: int, **agg_overrides: str
    ) -> None:
        """Merge `deltas` into the stored rows by key, summing each column that has no entry in `agg_overrides`."""
        aggregations = {
            column: f"sum({column})"
            for column in self._empty.columns
            if column not in self._keys
        } | agg_overrides
        deltas = materialize(deltas)
        combined = deltas.unionByName(self.read(only=deltas.select(*self._keys)))
        self.write(
            combined.groupBy(*self._keys).agg(*aliased_columns(**aggregations)),
            batch_id,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by `batch_id`, which must be the latest batch."""
        latest_part = self._log.latest().content["parts"][-1:]
        return self._scan(latest_part).filter(f"_batch = {batch_id}").drop("_batch")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those matching a row of `only` on the leading key columns."""
        parts = self._log.latest().content.get("parts", [])
        if not parts:
            return self._empty
        df = self._scan(parts)
        if only is not None:
            df = df.filter(covering_filter(only, self._keys[0]))
            lookup_keys = only.distinct().toDF(
                *(f"_{column}" for column in only.columns)
            )
            df = df.join(
                lookup_keys,
                F.expr(" AND ".join(f"{key} <=> _{key}" for key in only.columns)),
                "left_semi",
            )
        if len(parts) > 1:
            df = last_per_key(df, self._keys, self._precedence)
        return df.select(*self._empty.columns)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        reader = self._empty.sparkSession.read.schema(
            f"{self._empty.schema.toDDL()}, _batch bigint"
        )
        return reader.parquet(*(f"{self._folder}/{part}" for part in parts))
