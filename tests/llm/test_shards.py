"""Tests for how corpus shards are partitioned across Spark tasks."""

from collections import Counter

import pyarrow.compute as pc
import pytest

from goalmouth.llm.shards import plan_shards
from tests.llm.support import documents
from tests.support import values

TASK_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_tasks(spark):
    original_value = spark.conf.get(TASK_BYTES_SETTING)
    spark.conf.set(TASK_BYTES_SETTING, "2000")
    yield
    spark.conf.set(TASK_BYTES_SETTING, original_value)


@pytest.mark.parametrize("count", [1, 210, 810])
def test_partition_size_is_bounded_and_document_order_is_preserved(
    spark, small_tasks, count
):
    shards = plan_shards(
        documents(spark, [(doc_id, "x" * 84) for doc_id in reversed(range(count))]),
        shard_bytes=1000,
    )
    encoded_df = shards.encode(
        lambda: lambda texts: {"size": pc.binary_length(texts)}, "size int"
    )
    rows = values(
        encoded_df.selectExpr("doc_id", "shard", "spark_partition_id() AS task")
    )
    assert [row[:2] for row in rows] == [
        (doc_id, doc_id // 10) for doc_id in range(count)
    ]
    assert len({(shard, task) for _, shard, task in rows}) == len(
        {shard for _, shard, _ in rows}
    )
    assert max(Counter(task for *_, task in rows).values()) <= 20
