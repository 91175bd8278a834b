"""Resolve the `source` argument that every job accepts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from goalmouth.sources.files import Folder
from goalmouth.sources.tables import Tables, read_parquet_table
from goalmouth.sources.warehouse import Warehouse

Source = str | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a warehouse root, a folder of `<table>.parquet` datasets, or a mapping of table names to DataFrames."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(source.__getitem__)
    warehouse = Warehouse.open(spark, source)
    if warehouse.version:
        return warehouse
    if not Folder(spark, source).exists():
        raise FileNotFoundError(f"no warehouse or tables at {source}")
    return Tables(partial(read_parquet_table, spark, source))
