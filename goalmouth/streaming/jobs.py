"""Streaming sources and the job wrapper that runs streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from goalmouth.schema import TABLE_TYPES, to_ddl
from goalmouth.session import new_scratch_folder
from goalmouth.sources.tables import parquet_path


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of `table`."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


def replay_table(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: Sequence[str] = (),
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table, or selected columns, in about `num_batches` micro-batches to backfill a live table.

    The table's files are streamed in place. A table with too few files is first split into more in a scratch folder.
    """
    path = parquet_path(folder, table)
    columns = list(columns or TABLE_TYPES[table])
    reader = spark.read.schema(to_ddl(TABLE_TYPES[table]))
    df = reader.parquet(path)
    if len(df.inputFiles()) < 2 * num_batches:
        path = new_scratch_folder(spark, f"replay-{table}")
        df.select(*columns).write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (2 * num_batches))
        ).parquet(path)
        df = reader.parquet(path)
    return read_file_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    ).select(*columns)


class StreamJob:
    """A stream with its micro-batch handler and a reader for the current result, checkpointed under `folder`.

    After a restart Spark may pass the last batch to `process_batch` again; sinks skip batches they have committed.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], None],
        result: Callable[[], DataFrame],
    ):
        self.result = result
        self._writer = stream.writeStream.option(
            "checkpointLocation", f"{folder}/progress"
        ).foreachBatch(process_batch)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Process new rows at the given trigger interval until the returned query is stopped."""
        return self._writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all rows that have arrived since the last run, then stop and return the result."""
        self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()
