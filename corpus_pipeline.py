"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus tables. The first
three stages filter rows and preserve the input schema. See the operator docstrings in `goalmouth.llm` for how
null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.llm.decontamination import drop_contaminated
from goalmouth.llm.packing import packed_pieces
from goalmouth.llm.quality import drop_low_quality
from goalmouth.llm.simhash import drop_near_duplicates
from goalmouth.operators.sizes import repartition_if_small
from goalmouth.session import materialize_as_parquet
from goalmouth.sources.source import open_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or are outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the `benchmark` table."""
    return drop_contaminated(docs, open_tables(spark, sf_dir)["benchmark"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document chunk with its token ids."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = repartition_if_small(open_tables(spark, sf_dir)["documents"], "doc_id")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
