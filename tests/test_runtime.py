"""Tests for materializing intermediate tables in shared storage and running actions concurrently."""

from types import SimpleNamespace

import pytest

from fraudmart.runtime import (
    run_concurrently,
    materialize,
    path_exists,
    get_shared_folder,
    work_scope,
)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert files and all(shared_folder in file for file in files)


def test_work_scope_cleans_up_only_its_own_tables(spark):
    unscoped_path = materialize(spark.range(3)).inputFiles()[0]
    with work_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()[0]]
        )
        assert path_exists(spark, scoped_path)
    assert path_exists(spark, unscoped_path) and not path_exists(spark, scoped_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session)
    stub_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(stub_session) == "hdfs:///shared"


def test_run_concurrently_waits_for_other_actions_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
