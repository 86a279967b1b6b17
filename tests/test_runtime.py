"""Shared storage, size checks and concurrent jobs."""

import threading
from unittest.mock import Mock

import pytest

from tablewright.runtime import sizing, storage
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.frames import cached


def mock_session_without_shared_storage(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialise_writes_to_configured_checkpoint_dir(spark, frame):
    materialised = storage.materialise(frame("x int", [(1,)]))
    checkpoint_dir = spark.conf.get(
        storage.CHECKPOINT_DIR_KEY, spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialised.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(mock_session_without_shared_storage(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dir = storage.get_checkpoint_dir(
        mock_session_without_shared_storage("local[2]")
    )
    assert checkpoint_dir.startswith(str(tmp_path))


def test_repartitions_only_inputs_that_underutilise_cores(spark):
    for df in (spark.range(10), spark.range(10**13)):
        assert sizing.repartition_if_small(df) is df
    medium_df = sizing.repartition_if_small(spark.range(0, 10**6, 1, 1))
    assert medium_df.rdd.getNumPartitions() == sizing.task_slots(spark)


def test_nested_cache_unpersists_only_on_outer_exit(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            df.count()
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(3)

    def run_job(name):
        sc.setLocalProperty("own", name)
        barrier.wait(timeout=30)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert map_concurrently(spark, run_job, "abc") == [
        ("yes", "a"),
        ("yes", "b"),
        ("yes", "c"),
    ]


def test_replace_materialised_deletes_only_intermediate_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    first = storage.replace_materialised(
        source := spark.read.parquet(f"{tmp_path}/own"), source
    )
    files = first.inputFiles()
    assert storage.replace_materialised(first, first.union(source)).count() == 6
    assert source.count() == 3 and not any(
        storage.exists(spark, file) for file in files
    )


def test_skips_repartition_with_at_least_one_file_per_core(spark, monkeypatch):
    monkeypatch.setattr(sizing, "task_slots", lambda _: 2)
    one_file_df, four_file_df = (
        storage.materialise(
            spark.range(0, 400_000, 1, num_files).selectExpr("xxhash64(id) AS x")
        )
        for num_files in (1, 4)
    )
    assert sizing.repartition_if_small(four_file_df) is four_file_df
    assert (
        sizing.repartition_if_small(one_file_df) is not one_file_df
        and sizing.repartition_if_small(four_file_df, "x") is not four_file_df
    )
