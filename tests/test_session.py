from types import SimpleNamespace

import pytest

from goalmouth.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    new_scratch_folder,
    get_shared_folder,
)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = new_scratch_folder(spark, "work")
    second = new_scratch_folder(spark, "work")
    assert first != second and first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_get_shared_folder_raises_when_unconfigured_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly load")
    assert run_concurrently(
        spark, [spark.range(3).count, lambda: sc.getLocalProperty("owner")]
    ) == [3, "nightly load"]
    sc.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
