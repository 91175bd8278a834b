"""Helpers for reading a corpus and filtering its rows by results computed on narrow projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.operators.sizes import prepare_lookup, repartition_if_small
from goalmouth.sources.source import Source, open_tables


def read_corpus(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read a text table whose first column is its id, with enough partitions for expensive per-row work."""
    df = open_tables(spark, source)[table_name]
    return repartition_if_small(df, df.columns[0])


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")


def id_field(docs: DataFrame, name: str = "doc_id") -> str:
    """Return the DDL field for an id column, preserving its input type for use in an output schema."""
    return f"{name} {docs.schema[name].dataType.simpleString()}"


def row_key(*content_cols: str) -> Column:
    """Build a composite key from the document id and a hash of `content_cols`.

    The key sorts by id and is never null, so rows with duplicate or null ids are evaluated by their own content.
    """
    content_hash = F.xxhash64(
        *(expr for name in content_cols for expr in (F.col(name), F.isnull(name)))
    )
    return F.struct(F.col("doc_id").alias("id"), content_hash.alias("content"))


def drop_rejected(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Drop rows whose `key` matches a `doc_id` in `rejected`. No text is shuffled as long as `rejected` is small."""
    rejected = prepare_lookup(rejected.selectExpr("doc_id AS rejected_key").distinct())
    return docs.join(rejected, key == rejected["rejected_key"], "left_anti")
